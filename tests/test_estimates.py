"""Tests for sketches and models against brute-force results and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from epitally.analytics.clustering import cluster_curves
from epitally.analytics.fits import estimate_death_lag, growth_rates
from epitally.analytics.forecast import forecast_cases
from epitally.analytics.sketches import estimate_affected_counties
from epitally.operators.calendar import collect_dates
from epitally.queries import counties, states
from epitally.schemas import COUNTY_DAILY, STATE_DAILY
from epitally.sources.tables import read_table
from tests.building import multiset, day, make_df, collect_rows


def group_rows_by_window(records_df) -> dict:
    """Map each reporting date to the rows in its trailing window of 14 reporting dates."""
    rows_by_date = defaultdict(list)
    for row in records_df.filter("date IS NOT NULL").toArrow().to_pylist():
        rows_by_date[row["date"]].append(row)
    dates = sorted(rows_by_date)
    return {
        date: [
            row
            for window_date in dates[max(0, n - 13) : n + 1]
            for row in rows_by_date[window_date]
        ]
        for n, date in enumerate(dates)
    }


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_affected_county_estimates_approximate_distinct_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = defaultdict(set)
    for date, rows in group_rows_by_window(
        read_table(spark, data_dir, "county_daily")
    ).items():
        for row in rows:
            if (
                None not in (row["uid"], row["state"])
                and (row["confirmed_daily"] or 0) > 0
            ):
                exact[date, row["state"]].add(row["uid"])
                exact[date, None].add(row["uid"])

    estimates = counties.approx_affected_counties(spark, data_dir).collect()

    assert Counter((row.date, row.state) for row in estimates) == Counter(exact.keys())
    for row in estimates:
        assert row.counties == pytest.approx(len(exact[row.date, row.state]), rel=0.02)


def test_estimate_stays_within_tolerance_beyond_sketch_exact_range(spark):
    records_df = spark.range(300_000).select(
        (col("id") % 200_000).alias("uid"),
        lit("A").alias("state"),
        date_add(lit(day(1)), (col("id") / 150_000).cast("int")).alias("date"),
        lit(1).alias("confirmed_daily"),
    )
    estimates = dict(
        estimate_affected_counties(records_df)
        .filter("state = 'A'")
        .drop("state")
        .collect()
    )
    assert estimates == pytest.approx({day(1): 150_000, day(2): 200_000}, rel=0.03)


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {}
    for date, rows in group_rows_by_window(
        read_table(spark, data_dir, "county_daily")
    ).items():
        cases, population = Counter(), Counter()
        for row in rows:
            cases[row["uid"]] += row["confirmed_daily"] or 0
            population[row["uid"]] = max(population[row["uid"]], row["population"] or 0)
        del population[None]
        exact[date] = sorted(
            cases[uid] * 1000 / size for uid, size in population.items() if size
        )

    quantiles = counties.approx_county_index_quantiles(spark, data_dir).collect()

    expected_keys = [
        (date, pct) for date in exact if exact[date] for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert sorted((row.date, row.pct) for row in quantiles) == expected_keys
    for date, pct, count, value in quantiles:
        min_rank = bisect_left(exact[date], value) + 1
        max_rank = bisect_right(exact[date], value)
        tolerance = 0.005 * count + 1
        assert count == len(exact[date])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_growth_fit_recovers_exact_doubling_time(spark):
    rows = [
        {"uid": 1, "date": day(2 * n), "confirmed_daily": 3 * 2**n} for n in range(7)
    ]
    (fit,) = growth_rates(make_df(spark, COUNTY_DAILY, rows)).collect()
    assert tuple(fit) == pytest.approx((1, 7, math.sqrt(2), 192, 2))


def test_recovers_known_death_lag(spark):
    cases = [50 * (n * n % 17) for n in range(60)]
    deaths = [None] * 9 + [count // 50 for count in cases]
    rows = [(day(n), "A", 1, 0, 0, cases[n], deaths[n]) for n in range(60)]
    (best_fit,) = (
        estimate_death_lag(make_df(spark, STATE_DAILY, rows)).filter("best").collect()
    )
    assert tuple(best_fit) == pytest.approx((9, 51, 0.02, 1.0, True))


@pytest.fixture(scope="module")
def forecasts(spark, medium_tables) -> list:
    return counties.forecast_county_cases(spark, medium_tables).collect()


STEADY_HISTORIES = [(15, 2, 28), (16, 2, 28), (20, 2, 28), (36, 2, 28), (70, -1, 0)]


class TestForecast:
    def test_training_includes_oldest_dates(self, spark, medium_tables, forecasts):
        records_df = read_table(spark, medium_tables, "county_daily")
        is_early_date = col("date") <= collect_dates(records_df)[2]
        altered_cases = when(is_early_date, 12_345).otherwise(col("confirmed_daily"))
        result_df = forecast_cases(
            records_df.withColumn("confirmed_daily", altered_cases)
        )
        assert collect_rows(result_df, "uid", "forecast") != multiset(
            *[(r.uid, r.forecast) for r in forecasts]
        )

    def test_trains_model_on_short_history(self, spark):
        rows = [
            {"uid": uid, "date": day(n), "confirmed_daily": round(100 * uid * 1.05**n)}
            for uid in range(1, 30)
            for n in range(34)
        ]
        for row in forecast_cases(make_df(spark, COUNTY_DAILY, rows)).collect():
            assert abs(row.forecast - row.actual) < abs(row.baseline - row.actual) / 4

    def test_outperforms_baseline_on_held_out_dates(self, forecasts):
        high_case_rows = [row for row in forecasts if row.baseline >= 50]

        def sum_abs_log_error(column: str) -> float:
            return sum(
                abs(math.log1p(row[column]) - math.log1p(max(row.actual, 0)))
                for row in high_case_rows
            )

        assert len(high_case_rows) >= 300
        assert sum_abs_log_error("forecast") <= 0.9 * sum_abs_log_error("baseline")

    def test_is_independent_of_held_out_values_and_partitioning(
        self, spark, medium_tables, forecasts
    ):
        records_df = read_table(spark, medium_tables, "county_daily")
        is_held_out = col("date") >= collect_dates(records_df)[-14]
        altered_cases = when(is_held_out, 12_345).otherwise(col("confirmed_daily"))
        result_df = forecast_cases(
            records_df.withColumn("confirmed_daily", altered_cases).repartition(5)
        )
        assert collect_rows(result_df, "uid", "forecast") == multiset(
            *[(r.uid, r.forecast) for r in forecasts]
        )

    def test_baseline_and_actual_match_window_sums(self, spark, awkward_tables):
        records_df = read_table(spark, awkward_tables, "county_daily")
        windows = list(group_rows_by_window(records_df).values())
        baseline, actual = Counter(), Counter()
        for sums, rows in ((baseline, windows[-15]), (actual, windows[-1])):
            for row in rows:
                sums[row["uid"]] += row["confirmed_daily"] or 0
        del baseline[None]
        expected = [(uid, cases, actual[uid]) for uid, cases in baseline.items()]
        assert collect_rows(
            forecast_cases(records_df), "uid", "baseline", "actual"
        ) == multiset(*expected)

    @pytest.mark.parametrize(("dates", "cases", "total"), STEADY_HISTORIES)
    def test_forecasts_constant_rate_for_any_history_length(
        self, spark, dates, cases, total
    ):
        rows = [
            {"uid": 1, "date": day(n), "confirmed_daily": cases} for n in range(dates)
        ]
        (row,) = forecast_cases(make_df(spark, COUNTY_DAILY, rows)).collect()
        assert row.forecast == pytest.approx(total, rel=1e-3)


@pytest.fixture(scope="module")
def clusters(spark, medium_tables) -> list:
    return states.cluster_state_curves(spark, medium_tables).collect()


class TestClusters:
    def test_clusters_are_compact_and_states_map_to_nearest_centroid(self, clusters):
        shapes = np.array([row.shape for row in clusters])
        cluster_ids, labels = np.unique(
            [row.cluster_id for row in clusters], return_inverse=True
        )
        centroids = np.array(
            [shapes[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
        )
        distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(shapes)), labels]

        assert set(cluster_ids) <= set(range(8))
        assert [row.distance for row in clusters] == pytest.approx(assigned_distances)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.99
        assert (assigned_distances**2).sum() <= 0.4 * (
            (shapes - shapes.mean(axis=0)) ** 2
        ).sum()

    def test_cluster_assignments_are_independent_of_partitioning(
        self, spark, medium_tables, clusters
    ):
        result_df = cluster_curves(
            read_table(spark, medium_tables, "state_daily").repartition(5)
        )
        expected = [(row.state, row.cluster_id) for row in clusters]
        assert collect_rows(result_df, "state", "cluster_id") == multiset(*expected)

    def test_shapes_are_normalized_block_sums(self, spark, awkward_tables):
        history_df = read_table(spark, awkward_tables, "state_daily")
        dates = collect_dates(history_df)
        block_sums = defaultdict(lambda: np.zeros(math.ceil(len(dates) / 14)))
        for row in history_df.dropna(subset=["date", "state"]).collect():
            block_sums[row.state][dates.index(row.date) // 14] += (
                row.confirmed_daily or 0
            )
        clipped_sums = {
            state: sums.clip(0) for state, sums in block_sums.items() if sums.max() > 0
        }
        expected = [
            (state, tuple(sums / sums.sum())) for state, sums in clipped_sums.items()
        ]
        assert collect_rows(cluster_curves(history_df), "state", "shape") == multiset(
            *expected
        )

    def test_single_state_forms_its_own_cluster(self, spark):
        rows = [
            (day(1), "A", 1, 0, 0, 5, 0),
            (day(1), "Only corrections", 1, 0, 0, -5, 0),
        ]
        result_df = cluster_curves(make_df(spark, STATE_DAILY, rows))
        assert collect_rows(result_df) == multiset(("A", (1.0,), 0, 0.0))
