"""State-level and national report queries."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import states
from epitally.analytics.clustering import cluster_curves
from epitally.analytics.fits import estimate_death_lag
from epitally.queries import common_sql as sql
from epitally.sources.tables import read_table

_STATE_WINDOWS = (
    f"{sql.window_figures('state_daily', 'state')} LEFT JOIN {sql.AREAS} USING (state)"
)


def national_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national active and density indices for each reporting date."""
    history = read_table(spark, data_dir, "state_daily")
    return states.national_indices(history, read_table(spark, data_dir, "state_geo"))


NATIONAL_INDICES_SQL = f"""
SELECT date, states, confirmed_daily, deaths_daily, population, area,
       {sql.index("peopled_cases", "population")} AS active_idx,
       {sql.index("mapped_cases", "area")} AS density_idx
FROM (
    SELECT date, count(*) AS states, {sql.DAILY_SUMS},
           {sql.total("CASE WHEN population > 0 THEN population END")} AS population,
           {sql.total("CASE WHEN area > 0 THEN area END")} AS area,
           {sql.total("CASE WHEN population > 0 THEN confirmed_daily END")} AS peopled_cases,
           {sql.total("CASE WHEN area > 0 THEN confirmed_daily END")} AS mapped_cases
    FROM {_STATE_WINDOWS} GROUP BY date
)"""


def state_window_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling totals and growth and fatality rates per state and reporting date."""
    return states.compute_window_trends(read_table(spark, data_dir, "state_daily"))


STATE_WINDOW_TRENDS_SQL = f"""
SELECT * EXCLUDE (n),
       CASE WHEN n >= 28 AND previous_14 > 0
            THEN (cases_14 - previous_14) / previous_14 END AS growth,
       CASE WHEN n >= 28 AND previous_14 > 0 THEN deaths_14 / previous_14 END AS fatality
FROM (
    SELECT date, n, state,
           {sql.total("CASE WHEN age < 7 THEN confirmed_daily END")} AS cases_7,
           {sql.total("CASE WHEN age < 14 THEN confirmed_daily END")} AS cases_14,
           {sql.total("CASE WHEN age >= 14 THEN confirmed_daily END")} AS previous_14,
           {sql.total("CASE WHEN age < 14 THEN deaths_daily END")} AS deaths_14
    FROM {sql.windows("state_daily", 28)} WHERE state IS NOT NULL GROUP BY date, n, state
)"""


def top_states_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst-hit states on every reporting date, by each of the two indices."""
    history = read_table(spark, data_dir, "state_daily")
    return states.get_top_states(history, read_table(spark, data_dir, "state_geo"))


TOP_STATES_BY_INDEX_SQL = f"""
WITH figures AS (SELECT *, confirmed_daily AS cases FROM {_STATE_WINDOWS}), scored AS (
    SELECT date, 'active' AS metric, state, cases, {sql.index("cases", "population")} AS index_value
    FROM figures WHERE population > 0
    UNION ALL
    SELECT date, 'density', state, cases, {sql.index("cases", "area")} FROM figures WHERE area > 0
)
SELECT date, metric, CAST(row_number() OVER ranking AS INTEGER) AS place, state, cases, index_value
FROM scored WINDOW ranking AS (PARTITION BY date, metric ORDER BY index_value DESC, state)
QUALIFY place <= 10"""


def population_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods (SCD Type 2) for each state's reported population."""
    return states.population_periods(read_table(spark, data_dir, "state_daily"))


POPULATION_PERIODS_SQL = """
WITH daily AS (
    SELECT state, date, max(population) AS population FROM state_daily
    WHERE date IS NOT NULL AND state IS NOT NULL AND population IS NOT NULL GROUP BY state, date
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY date)
            - row_number() OVER (PARTITION BY state, population ORDER BY date) AS run
    FROM daily
), periods AS (
    SELECT state, population, min(date) AS valid_from, count(*) AS dates
    FROM runs GROUP BY state, population, run
)
SELECT state, valid_from, lead(valid_from) OVER in_order AS valid_to, population,
       lag(population) OVER in_order AS previous_population, dates
FROM periods WINDOW in_order AS (PARTITION BY state ORDER BY valid_from)"""


def fit_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days from cases to deaths, and the fatality rate at each lag."""
    return estimate_death_lag(read_table(spark, data_dir, "state_daily"))


FIT_DEATH_LAG_SQL = """
WITH daily AS (
    SELECT state, date, CAST(sum(confirmed_daily) AS DOUBLE) AS x,
           CAST(sum(deaths_daily) AS DOUBLE) AS y
    FROM state_daily GROUP BY state, date
), paired AS (
    SELECT later.date - own.date AS lag_days, own.x, later.y
    FROM daily own JOIN daily later ON own.state = later.state
     AND later.date BETWEEN own.date AND own.date + 28
    WHERE own.x IS NOT NULL AND later.y IS NOT NULL
), fits AS (
    SELECT CAST(lag_days AS INTEGER) AS lag_days, count(x) AS pairs,
           sum(x * y) / nullif(sum(x * x), 0) AS rate,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM range(29) lags(lag_days) LEFT JOIN paired USING (lag_days) GROUP BY 1
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
              ORDER BY round(correlation, 12) DESC NULLS LAST, lag_days) = 1 AS best
FROM fits"""


def cluster_state_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into eight groups by epidemic curve shape, independent of magnitude."""
    return cluster_curves(read_table(spark, data_dir, "state_daily"))
