"""Tests that large Parquet row groups are repartitioned before aggregation or sorting.

Spark cannot split a row group, so the task that scans one must not buffer its rows.
"""

import re

import pytest

from epitally.operators import tasks
from epitally.queries import all_queries, get_query_sql
from epitally.schemas import COUNTY_DAILY
from epitally.sinks.tables import PartitionedTable
from tests.building import multiset, day, append_parquet_file, collect_rows
from tests.comparing import assert_matches_sql

COUNTIES, DAYS = 80_000, 20


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("one-row-group")
    spark.range(COUNTIES * DAYS, numPartitions=1).selectExpr(
        f"id div {DAYS} AS uid",
        f"date_add(DATE '2021-10-01', int(id % {DAYS})) AS date",
        "id % 7 - 2 AS confirmed_daily",
    ).write.parquet(f"{data_dir}/county_daily.parquet")
    return str(data_dir)


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower the per-task row limit so that even small tables are repartitioned."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(tasks, "TOLERATED_EXCESS", 0)


def assert_repartitions_after_scan(plan: str) -> None:
    scan_stage = plan.split("Exchange hashpartitioning")[-1]
    assert not re.search("Aggregate|Sort", scan_stage)
    assert ", 4), REPARTITION_BY_NUM" in scan_stage


AGGREGATING_QUERIES = [
    "absorb_negative_corrections",
    "smooth_county_cases",
    "fit_growth_rates",
]


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_daily_cases_are_repartitioned_before_aggregation_and_sort(
    spark, one_row_group, capsys, name
):
    all_queries()[name](spark, one_row_group).explain()
    plan = capsys.readouterr().out
    assert_repartitions_after_scan(plan)
    assert plan.count("Exchange") == plan.count(", 4), REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_daily_cases_match_sql_when_repartitioned(
    spark, awkward_tables, tiny_tasks, name
):
    query = all_queries()[name]
    assert_matches_sql(
        query(spark, awkward_tables), get_query_sql(query), awkward_tables
    )


def test_latest_reports_are_repartitioned_before_sort(
    spark, one_row_group, capsys, monkeypatch
):
    original_replace = PartitionedTable.replace

    def explain_and_replace(table, df):
        df.explain()
        original_replace(table, df)

    monkeypatch.setattr(PartitionedTable, "replace", explain_and_replace)
    reports_df = all_queries()["stream_latest_county_report"](spark, one_row_group)
    assert_repartitions_after_scan(capsys.readouterr().out)
    date_ranges_df = reports_df.groupBy("first_date", "date", "records").count()
    assert collect_rows(date_ranges_df) == multiset((day(1), day(DAYS), DAYS, COUNTIES))


def test_latest_reports_match_sql_when_repartitioned(spark, awkward_tables, tiny_tasks):
    query = all_queries()["stream_latest_county_report"]
    assert_matches_sql(
        query(spark, awkward_tables), get_query_sql(query), awkward_tables
    )


def test_duplicate_county_check_repartitions_before_counting(
    spark, one_row_group, capsys
):
    all_queries()["validate_county_feed"](spark, one_row_group).explain()
    assert_repartitions_after_scan(capsys.readouterr().out)


def test_distinguishes_uids_of_any_magnitude_and_sign(spark, tmp_path, tiny_tasks):
    uids = [*range(-130, 130), 2**32, 2**38, 2**63 - 1, -(2**63), None]
    rows = [
        {"uid": uid, "date": date}
        for uid in uids + uids[::3]
        for date in (day(1), None)
    ]
    append_parquet_file(tmp_path / "county_daily.parquet", COUNTY_DAILY, rows)
    query = all_queries()["validate_county_feed"]
    assert_matches_sql(query(spark, str(tmp_path)), get_query_sql(query), str(tmp_path))
