"""Tests for time series analytics, with iterative references for corrections and smoothing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.analytics.counties import find_outbreak_episodes
from epitally.analytics.series import (
    apply_negative_corrections,
    detect_spikes,
    smooth_cases,
)
from epitally.schemas import COUNTY_DAILY
from tests.building import multiset, day, make_df, collect_rows

SERIES_BATCH_STRATEGY = st.lists(
    st.lists(st.integers(-9, 9), min_size=1, max_size=25), min_size=40
)


def counties(spark, all_series: list[list[int]]):
    rows = [
        {
            "uid": uid,
            "date": day(2 * step),
            "confirmed_daily": cases,
            "population": 1000,
        }
        for uid, series in enumerate(all_series)
        for step, cases in enumerate(series)
    ]
    return make_df(spark, COUNTY_DAILY, rows)


def compute_expected_absorption(series: list[int]) -> list[tuple[int, int]]:
    adjusted, uncovered = [], []
    for cases in series:
        remaining_correction = max(-cases, 0)
        for i in reversed(range(len(adjusted))):
            deduction = min(remaining_correction, adjusted[i])
            adjusted[i] -= deduction
            remaining_correction -= deduction
        adjusted.append(max(cases, 0))
        uncovered.append(remaining_correction)
    return list(zip(adjusted, uncovered, strict=True))


def compute_expected_smoothing(series: list[int]) -> list[float]:
    means = [max(series[0], 0)]
    for cases in series[1:]:
        means.append(2 / 15 * max(cases, 0) + 13 / 15 * means[-1])
    return means


@settings(max_examples=4, deadline=None, database=None)
@given(SERIES_BATCH_STRATEGY)
def test_negative_corrections_are_deducted_from_most_recent_prior_days(
    spark, all_series
):
    rows = apply_negative_corrections(counties(spark, all_series)).collect()
    expected = [
        pair for series in all_series for pair in compute_expected_absorption(series)
    ]
    assert [(row.adjusted, row.uncovered) for row in sorted(rows)] == expected


def test_exponential_smoothing_uses_full_history(spark):
    all_series = [[10**15, *[0] * 1500], [5] * 30, [-4, 7, 0, -1, 30]]
    rows = smooth_cases(counties(spark, all_series)).collect()
    expected = [
        mean for series in all_series for mean in compute_expected_smoothing(series)
    ]
    assert [row.smoothed for row in sorted(rows)] == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_spike_requires_seven_prior_reports_and_both_thresholds(spark):
    baseline = [1, 2, 3, 4, 5, 6, 7, 8]
    records_df = counties(
        spark, [[*baseline[:6], 99], [*baseline, 22], [*baseline, 23], [0] * 7 + [19]]
    )
    assert collect_rows(
        detect_spikes(records_df), "uid", "confirmed_daily", "typical"
    ) == multiset((2, 23, 4.5))
    assert collect_rows(
        detect_spikes(records_df, min_cases=19, factor=6), "uid"
    ) == multiset((3,))


def test_episode_ends_when_index_falls_below_threshold(spark):
    episodes_df = find_outbreak_episodes(
        counties(spark, [[2, 1, 0, -2, 4]]), threshold=2
    )
    assert collect_rows(episodes_df) == multiset(
        (0, day(0), day(4), 3, 3.0, day(2), False),
        (0, day(8), day(8), 1, 5.0, day(8), True),
    )
