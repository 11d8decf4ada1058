"""Tests for window totals and indices against hand-calculated values."""

from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators.calendar import ReportingCalendar, collect_dates
from epitally.operators.indices import (
    IndexSettings,
    compute_rolling_indices,
    state_indices,
)
from epitally.operators.rollup import rollup
from epitally.schemas import COUNTY_DAILY, STATE_DAILY, STATE_GEO
from epitally.sources.tables import read_table
from tests.building import multiset, day, make_df, collect_rows

HISTORY = [
    (day(1), "A", 1000, 100, 10, 100, 10),
    (day(1), "Old", 10, 1, 0, 1, 0),
    (day(2), "A", 1000, 110, 11, 10, 1),
    (day(5), "A", 1000, 130, 13, 20, 2),
    (day(5), "B", 2000, 8, 0, 8, 0),
    (day(5), "C", 400, 6, 0, 6, None),
]
BATCH = [
    (day(6), "A", 1000, 160, 16, 30, 3),
    (day(6), "C", 500, 4, 0, -2, None),
    (day(6), "Pad", 100, 5, 0, 5, 0),
    (day(6), "Ship", 0, 3, 0, 3, 0),
    (day(6), "Z", 50, 1, 0, 1, 0),
    (day(6), None, 70, 9, 0, 9, 0),
]
AREAS = [
    ("A", 50),
    ("A", 50),
    ("B", 16),
    ("C", 8),
    ("Pad  ", 10),
    ("Ship", 0),
    ("Unused", 7),
]


def compute_indices(spark, batch=BATCH, history=HISTORY, **options) -> DataFrame:
    return state_indices(
        make_df(spark, STATE_DAILY, batch),
        make_df(spark, STATE_DAILY, history),
        make_df(spark, STATE_GEO, AREAS),
        day(6),
        IndexSettings(**{"history_dates": 2, **options}),
    )


def test_single_day_indices_match_expected_values(spark):
    assert collect_rows(compute_indices(spark)) == multiset(
        ("A", 60, 6, day(6), 1000, 50, 60.0, 1200.0),
        ("B", 8, 0, day(6), 2000, 16, 4.0, 500.0),
        ("C", 4, 0, day(6), 400, 8, 10.0, 500.0),
        ("C", 4, 0, day(6), 500, 8, 8.0, 500.0),
        ("Pad", 5, 0, day(6), 100, None, 50.0, None),
        ("Ship", 3, 0, day(6), 0, 0, None, None),
        ("Z", 1, 0, day(6), 50, None, 20.0, None),
    )


def test_latest_population_returns_one_row_per_state(spark):
    result_df = compute_indices(spark, latest_population=True).filter("state = 'C'")
    assert collect_rows(result_df, "population", "active_idx") == multiset((500, 8.0))


def test_trim_names_matches_padded_area_join_keys(spark):
    result_df = compute_indices(spark, trim_names=True).filter("state = 'Pad'")
    assert collect_rows(result_df, "area", "density_idx") == multiset((10, 500.0))


def test_multiplier_and_window_length_are_configurable(spark):
    result_df = compute_indices(spark, per=100, history_dates=0).filter("state = 'A'")
    assert collect_rows(
        result_df, "confirmed_daily", "active_idx", "density_idx"
    ) == multiset((30, 3.0, 60.0))


def test_rejects_negative_window_length():
    with pytest.raises(ValueError, match="history_dates"):
        IndexSettings(history_dates=-1)


def test_ignores_history_on_or_after_run_date(spark):
    later_rows = [*BATCH, (day(9), "A", 1000, 0, 0, 999, 9)]
    assert collect_rows(
        compute_indices(spark, history=HISTORY + later_rows)
    ) == collect_rows(compute_indices(spark))


def test_totals_equal_batch_when_history_is_empty(spark):
    result_df = compute_indices(
        spark, batch=[(day(6), "A", None, 0, 0, 3_000_000_000, 1)], history=[]
    )
    assert collect_rows(result_df) == multiset(
        ("A", 3_000_000_000, 1, day(6), None, 50, None, 6e10)
    )


def test_counts_duplicate_history_rows_and_keeps_states_with_equal_totals(spark):
    history = [(day(5), state, 10, 0, 0, 1, 0) for state in "XY"] * 150
    result_df = compute_indices(spark, batch=[], history=history)
    assert collect_rows(result_df, "state", "confirmed_daily") == multiset(
        ("X", 150), ("Y", 150)
    )


def test_rollup_drops_null_keys_and_sums_nulls_to_zero(spark):
    rows = [
        {"uid": 1, "date": day(1), "state": "A", "population": 5, "confirmed_daily": 3},
        {
            "uid": 2,
            "date": day(1),
            "state": "A",
            "population": 6,
            "confirmed_daily": -4,
        },
        {"uid": 3, "date": day(1), "confirmed_daily": 100},
        {"uid": 4, "state": "A", "confirmed_daily": 100},
    ]
    assert collect_rows(rollup(make_df(spark, COUNTY_DAILY, rows))) == multiset(
        (day(1), "A", 11, 0, 0, -1, 0)
    )


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(),
        IndexSettings(history_dates=3, latest_population=True, trim_names=True),
    ],
)
def test_rolling_indices_equal_daily_runs(spark, awkward_tables, settings):
    history = read_table(spark, awkward_tables, "state_daily")
    areas = read_table(spark, awkward_tables, "state_geo")
    dates = collect_dates(history)[::10]
    daily_dfs = [
        state_indices(
            history.filter(col("date") == run_date), history, areas, run_date, settings
        )
        for run_date in dates
    ]
    rolling_df = compute_rolling_indices(history, areas, settings).filter(
        col("date").isin(dates)
    )
    assert (
        collect_rows(rolling_df)
        == collect_rows(reduce(DataFrame.union, daily_dfs))
        != Counter()
    )


def test_changed_date_affects_subsequent_reporting_dates():
    calendar = ReportingCalendar(map(day, [1, 2, 5, 6, 9, 10]))
    assert calendar.affected_by([day(2)], length=3) == [day(2), day(5), day(6)]
    assert calendar.affected_by([day(7)], length=2) == [day(7), day(9)]
    assert calendar.needed_for([day(2), day(10)], length=3) == list(
        map(day, [1, 2, 6, 9, 10])
    )
