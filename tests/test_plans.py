"""Tests for physical plan properties that let queries scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from epitally.operators.indices import (
    get_recent_history,
    compute_rolling_indices,
    state_indices,
)
from epitally.operators.messages import encode_messages
from epitally.queries import all_queries
from epitally.schemas import STATE_DAILY, STATE_GEO
from epitally.sinks.tables import PartitionedTable
from epitally.sources.feed import scan_feed
from epitally.sources.tables import read_table
from tests.building import day, make_df

# Maximum number of shuffles allowed for each report.
EXPECTED_SHUFFLE_COUNTS = {
    "absorb_negative_corrections": 2,
    "approx_affected_counties": 2,
    "approx_county_index_quantiles": 3,
    "county_indices": 2,
    "county_outbreak_episodes": 2,
    "county_report_spikes": 2,
    "cumulative_daily_mismatch": 2,
    "fill_reporting_gaps": 2,
    "fit_death_lag": 4,
    "fit_growth_rates": 2,
    "history_gap_plan": 2,
    "national_indices": 4,
    "population_periods": 2,
    "smooth_county_cases": 2,
    "state_window_trends": 2,
    "top_states_by_index": 4,
    "validate_county_feed": 3,
    "weekly_subtotals": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, awkward_tables):
    return lambda name: all_queries()[name](spark, awkward_tables)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_reports_aggregate_before_first_shuffle_and_avoid_python_udfs(
    plan_of, query, name
):
    plan = plan_of(query(name))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[name]
    pre_shuffle_plan = plan.split("FileScan")[0].split("Exchange hashpartitioning")[-1]
    assert "Aggregate" in pre_shuffle_plan


def test_state_indices_push_down_run_date_and_prune_columns(plan_of, query):
    plan = plan_of(query("state_indices"), "formatted")
    assert "EqualTo(date,2021-10-07)" in plan
    assert "LessThan(date,2021-10-07)" in plan
    assert not re.search("ReadSchema: .*(county|combined_name|uid|confirmed:)", plan)


def test_state_indices_scan_county_records_once(plan_of, query):
    result_df = query("state_indices")
    result_df.collect()
    final_plan = plan_of(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("partial_sum(population") == 1


def test_feed_scan_pushes_down_date_and_state_filters(spark, awkward_tables, plan_of):
    records_df = scan_feed(
        read_table(spark, awkward_tables, "feed_responses"), day(1), day(2), "A"
    )
    pushed_filters = re.search("PushedFilters: .*", plan_of(records_df, "formatted"))[0]
    assert "LessThanOrEqual(feed_date,2021-10-02)" in pushed_filters
    assert "EqualTo(state,A)" in pushed_filters


def test_recent_history_uses_dynamic_partition_pruning(spark, tmp_path, plan_of):
    table = PartitionedTable(spark, str(tmp_path), STATE_DAILY)
    table.append(make_df(spark, STATE_DAILY, [(day(n), "A") for n in range(1, 5)]))
    assert "dynamicpruning" in plan_of(
        get_recent_history(table.read(), day(4), 2), "formatted"
    )


def test_area_lookup_is_not_broadcast_above_threshold(spark, awkward_tables, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    plan = plan_of(all_queries()["state_indices"](session, awkward_tables))
    assert "BroadcastHashJoin [state" not in plan


def test_rolling_indices_use_sort_merge_join_for_exploded_rows(
    spark, awkward_tables, plan_of
):
    history_df = read_table(spark, awkward_tables, "state_daily")
    plan = plan_of(
        compute_rolling_indices(
            history_df, read_table(spark, awkward_tables, "state_geo")
        )
    )
    assert re.search(r"SortMergeJoin \[state#\d+, stretch", plan)


def test_rolling_indices_stay_within_shuffle_and_sort_limits(
    spark, awkward_tables, plan_of
):
    history_df = read_table(spark, awkward_tables, "state_daily")
    plan = plan_of(
        compute_rolling_indices(
            history_df, read_table(spark, awkward_tables, "state_geo")
        )
    )
    assert plan.count("Exchange hashpartitioning") <= 6
    assert plan.count("Sort [") <= 4


def test_message_encoding_sorts_on_one_key_and_shuffles_records_once(
    spark, awkward_tables, plan_of
):
    plan = plan_of(encode_messages(read_table(spark, awkward_tables, "county_daily")))
    assert re.findall(r"Sort \[(\w+)#\w+ ASC NULLS FIRST\]", plan) == ["hash"]
    assert (
        plan.count("Sort [")
        == len(re.findall(r"hashpartitioning\(date#\d+, bucket", plan))
        == 1
    )


@pytest.mark.parametrize("all_dates", [False, True])
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, plan_of, all_dates):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    history_df = make_df(
        session, STATE_DAILY, [(day(1), "Hot", n) for n in range(5000)]
    )
    areas_df = make_df(session, STATE_GEO, [("Hot", 1)])
    if all_dates:
        result_df = compute_rolling_indices(history_df, areas_df)
    else:
        result_df = state_indices(history_df, history_df, areas_df, day(1))
    assert len(result_df.collect()) == 5000
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("name", ["top_states_by_index", "top_counties_per_state"])
def test_rank_limits_apply_before_shuffle(plan_of, query, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(name)))
