"""Reports, corrections, estimates and models at county level."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import counties, series, sketches
from epitally.analytics.fits import growth_rates
from epitally.analytics.forecast import forecast_cases
from epitally.queries import common_sql as sql
from epitally.sources.tables import read_table

_DAILY_CASES_CTES = f"""
daily AS (
    SELECT uid, date, {sql.total("confirmed_daily")} AS cases,
           row_number() OVER (PARTITION BY uid ORDER BY date) AS step,
           count(*) OVER (PARTITION BY uid) AS steps
    FROM county_daily WHERE uid IS NOT NULL AND date IS NOT NULL GROUP BY uid, date
)"""


def county_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window totals and the active index for each county and reporting date."""
    return counties.county_indices(read_table(spark, data_dir, "county_daily"))


COUNTY_INDICES_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}
SELECT *, {sql.index("confirmed_daily", "population")} AS active_idx FROM (
    SELECT date, uid, arg_min_null(state, age) AS state,
           arg_min_null(population, age) AS population, count(*) AS reports, {sql.DAILY_SUMS}
    FROM {sql.windows("reports")} GROUP BY date, uid
)"""


def county_outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's contiguous periods of high active index, with their duration and peak."""
    return counties.find_outbreak_episodes(read_table(spark, data_dir, "county_daily"))


COUNTY_OUTBREAK_EPISODES_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}, high AS (
    SELECT uid, date, {sql.index("confirmed_daily", "population")} AS idx,
           n - row_number() OVER (PARTITION BY uid ORDER BY n) AS run
    FROM {sql.window_figures("reports", "uid")} WHERE population > 0 AND idx >= 5
)
SELECT uid, min(date) AS start_date, max(date) AS end_date, count(*) AS dates,
       max(idx) AS peak_idx, first(date ORDER BY idx DESC, date) AS peak_date,
       max(date) = (SELECT max(date) FROM reports) AS ongoing
FROM high GROUP BY uid, run"""


def fill_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing county reports, forward-filling cumulative measures."""
    return counties.fill_gaps(read_table(spark, data_dir, "county_daily"))


FILL_REPORTING_GAPS_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}, expected AS (
    SELECT uid, date FROM (SELECT uid, min(date) AS since FROM reports GROUP BY uid)
    JOIN {sql.numbered_dates("reports")} ON date >= since
)
SELECT e.uid, e.date, r.uid IS NOT NULL AS reported,
       last_value(population IGNORE NULLS) OVER so_far AS population,
       last_value(confirmed IGNORE NULLS) OVER so_far AS confirmed,
       last_value(deaths IGNORE NULLS) OVER so_far AS deaths,
       coalesce(confirmed_daily, 0) AS confirmed_daily, coalesce(deaths_daily, 0) AS deaths_daily,
       CAST(e.date - max(r.date) OVER so_far AS INTEGER) AS stale_days
FROM expected e LEFT JOIN reports r ON r.uid = e.uid AND r.date = e.date
WINDOW so_far AS (PARTITION BY e.uid ORDER BY e.date)"""


def top_counties_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top three counties by cases in the current window."""
    return counties.get_top_counties(read_table(spark, data_dir, "county_daily"))


TOP_COUNTIES_PER_STATE_SQL = f"""
WITH recent AS (
    SELECT * FROM county_daily WHERE date IN (
        SELECT date FROM {sql.numbered_dates("county_daily")} ORDER BY date DESC LIMIT 14)
)
SELECT state, CAST(row_number() OVER ranking AS INTEGER) AS place, uid, cases, state_cases,
       CASE WHEN state_cases > 0 THEN cases / state_cases END AS case_share
FROM (SELECT state, uid, {sql.total("confirmed_daily")} AS cases
      FROM recent WHERE uid IS NOT NULL GROUP BY state, uid)
JOIN (SELECT state, {sql.total("confirmed_daily")} AS state_cases FROM recent GROUP BY state)
    USING (state)
WINDOW ranking AS (PARTITION BY state ORDER BY cases DESC, uid) QUALIFY place <= 3"""


def weekly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases and deaths per calendar week at county, state and national level."""
    return counties.weekly_subtotals(read_table(spark, data_dir, "county_daily"))


WEEKLY_SUBTOTALS_SQL = f"""
SELECT week_start,
       CASE grouping(state, uid) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'total' END AS grain,
       state, uid, {sql.total("confirmed_daily")} AS cases, {sql.total("deaths_daily")} AS deaths,
       count(DISTINCT date) AS dates
FROM (SELECT *, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start FROM county_daily)
WHERE date IS NOT NULL GROUP BY week_start, ROLLUP (state, uid)"""


def cumulative_daily_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county reports whose daily count differs from the change in the cumulative count."""
    return series.find_cumulative_mismatches(
        read_table(spark, data_dir, "county_daily")
    )


CUMULATIVE_DAILY_MISMATCH_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}, checks AS (
    SELECT r.uid, r.date, unnest(['confirmed', 'deaths']) AS measure,
           unnest([r.confirmed_daily, r.deaths_daily]) AS stated,
           unnest([r.confirmed - p.confirmed, r.deaths - p.deaths]) AS implied
    FROM reports r JOIN reports p ON p.uid = r.uid AND p.date = r.date - 1
)
SELECT *, stated - implied AS difference FROM checks WHERE stated <> implied"""


def county_report_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting backlogs: daily case counts far above the county's recent median."""
    return series.detect_spikes(read_table(spark, data_dir, "county_daily"))


COUNTY_REPORT_SPIKES_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}
SELECT uid, date, confirmed_daily, median(CAST(confirmed_daily AS DOUBLE)) OVER earlier AS typical
FROM reports WHERE confirmed_daily IS NOT NULL
WINDOW earlier AS (PARTITION BY uid ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 7 AND confirmed_daily >= 20 AND confirmed_daily > 5 * typical"""


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily counts by deducting each negative correction from the preceding days."""
    return series.apply_negative_corrections(
        read_table(spark, data_dir, "county_daily")
    )


ABSORB_NEGATIVE_CORRECTIONS_SQL = f"""
WITH RECURSIVE {_DAILY_CASES_CTES}, forwards AS (
    SELECT uid, step, greatest(cases, 0) AS stock, greatest(-cases, 0) AS uncovered
    FROM daily WHERE step = 1
    UNION ALL
    SELECT d.uid, d.step, greatest(stock + cases, 0), greatest(-stock - cases, 0)
    FROM forwards f JOIN daily d ON d.uid = f.uid AND d.step = f.step + 1
), backwards AS (
    SELECT uid, step, greatest(-cases, 0) AS debt, greatest(cases, 0) AS adjusted
    FROM daily WHERE step = steps
    UNION ALL
    SELECT d.uid, d.step, greatest(debt - cases, 0), greatest(cases - debt, 0)
    FROM backwards b JOIN daily d ON d.uid = b.uid AND d.step = b.step - 1
)
SELECT uid, date, cases AS reported, adjusted, uncovered
FROM daily JOIN forwards USING (uid, step) JOIN backwards USING (uid, step)"""


def smooth_county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each county's daily cases."""
    return series.smooth_cases(read_table(spark, data_dir, "county_daily"))


SMOOTH_COUNTY_CASES_SQL = f"""
WITH RECURSIVE {_DAILY_CASES_CTES}, smooth AS (
    SELECT uid, step, CAST(greatest(cases, 0) AS DOUBLE) AS smoothed FROM daily WHERE step = 1
    UNION ALL
    SELECT d.uid, d.step, (2 / 15) * greatest(cases, 0) + (13 / 15) * smoothed
    FROM smooth s JOIN daily d ON d.uid = s.uid AND d.step = s.step + 1
)
SELECT uid, date, cases, smoothed FROM daily JOIN smooth USING (uid, step)"""


def fit_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's growth rate and doubling time over the last four weeks."""
    return growth_rates(read_table(spark, data_dir, "county_daily"))


FIT_GROWTH_RATES_SQL = f"""
WITH {_DAILY_CASES_CTES}, points AS (
    SELECT uid, date - (SELECT max(date) FROM county_daily) AS x, ln(cases) AS y
    FROM daily WHERE cases > 0
)
SELECT uid, count(*) AS points, exp(regr_slope(y, x)) AS growth_factor,
       exp(regr_intercept(y, x)) AS fitted_cases,
       CASE WHEN regr_slope(y, x) > 0.001 THEN ln(2) / regr_slope(y, x) END AS doubling_days
FROM points WHERE x > -28 GROUP BY uid HAVING count(*) >= 7"""


def forecast_county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's latest window from earlier dates and return it with the actuals."""
    return forecast_cases(read_table(spark, data_dir, "county_daily"))


def approx_affected_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of counties with new cases in each window, per state and overall."""
    return sketches.estimate_affected_counties(
        read_table(spark, data_dir, "county_daily")
    )


def approx_county_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the county active index, as class breaks for maps and alerts."""
    return sketches.estimate_county_index_quantiles(
        read_table(spark, data_dir, "county_daily")
    )
