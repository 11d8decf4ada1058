"""Tests for jobs that fetch directly from the feed, stubbed with files of synthetic responses."""

import json

import pytest

from epitally.plans.backfill import backfill_from_feed
from epitally.plans.feed import analyse_feed_day
from epitally.plans.gaps import backfill_gaps
from epitally.schemas import STATE_DAILY, STATE_GEO
from epitally.sinks.warehouse import Warehouse
from epitally.sources.live_feed import Feed, FetchSettings
from tests.building import multiset, list_data_files, day, make_df, record, collect_rows
from tests.failing import stopped_at_write


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    areas_df = make_df(spark, STATE_GEO, [("A", 10), ("B", 20)])
    return Feed(
        tmp_path.as_uri() + "/{state}-{date}",
        areas_df,
        FetchSettings(tasks=2, attempts=1),
    )


@pytest.fixture
def serve(tmp_path):
    def write_response(day_number: int, state: str, body: object) -> None:
        (tmp_path / f"{state}-{day(day_number)}").write_text(json.dumps(body))

    return write_response


def test_analysis_reports_failed_requests_and_rejected_records(
    spark, tmp_path, feed, serve
):
    serve(2, "A", [record(2, cases=3), record(1, cases=50), record(2, cases="<5")])
    history_df = make_df(
        spark, STATE_DAILY, [(day(1), "B", 9, 0, 0, 5), (day(2), "A", 1, 0, 0, 9)]
    )

    result_df = analyse_feed_day(
        feed, day(2), history_df, feed.states, f"{tmp_path}/report"
    )

    assert collect_rows(result_df, "state", "confirmed_daily") == multiset(
        ("A", 3), ("B", 5)
    )
    unready_df = spark.read.parquet(f"{tmp_path}/report/unready_requests")
    assert collect_rows(unready_df, "state", "outcome") == multiset(("B", "failed"))
    rejects_df = spark.read.parquet(f"{tmp_path}/report/feed_records")
    assert collect_rows(rejects_df, "status") == multiset(
        ("wrong_date",), ("bad_number",)
    )


def test_backfill_fills_only_gaps_and_recovers_after_failure(
    spark, tmp_path, feed, serve
):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    existing_rows = [
        (day(n), state, 0, 0, 0, 1, 0) for n, state in ((1, "A"), (1, "B"), (3, "A"))
    ]
    warehouse.adopt(make_df(spark, STATE_DAILY, existing_rows))
    unchanged_files = list_data_files(warehouse.history.path)
    unchanged_files |= list_data_files(f"{warehouse.indices.path}/date={day(1)}")
    for day_number in (1, 2, 4):
        serve(
            day_number,
            "A",
            [record(day_number, cases=10), record(day_number, "B"), record(3)],
        )

    with stopped_at_write("state_indices"):
        backfill_gaps(feed, day(1), day(9), warehouse, f"{tmp_path}/report")
    backfill_gaps(feed, day(1), day(9), warehouse, f"{tmp_path}/report")

    assert unchanged_files < list_data_files(warehouse.root)
    assert collect_rows(warehouse.history.read()) == multiset(
        *existing_rows, (day(2), "A", 0, 0, 0, 10, 0)
    )
    totals_df = warehouse.indices.read().filter("state = 'A'")
    assert collect_rows(totals_df, "confirmed_daily") == multiset((1,), (11,), (12,))
    open_gaps_df = spark.read.parquet(f"{tmp_path}/report/open_gaps")
    assert collect_rows(open_gaps_df, "feed_date", "state") == multiset(
        (day(2), "B"), (day(3), "B")
    )
