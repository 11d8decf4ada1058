"""Data quality checks on the feed, stored history and totals published before corrections."""

from pyspark.sql import DataFrame, SparkSession

from epitally.analytics import quality, revisions
from epitally.queries import common_sql as sql
from epitally.sources.tables import read_table


def validate_county_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, invalid counts, duplicate counties and volume change per feed date."""
    return quality.validate_feed(read_table(spark, data_dir, "county_daily"))


VALIDATE_COUNTY_FEED_SQL = """
SELECT date, count(*) AS records,
       count(*) FILTER (uid IS NULL) AS no_uid,
       count(*) FILTER (state IS NULL) AS no_state,
       count(*) FILTER (population IS NULL OR population <= 0) AS no_population,
       count(*) FILTER (confirmed IS NULL OR deaths IS NULL
                        OR confirmed_daily IS NULL OR deaths_daily IS NULL) AS null_counts,
       count(*) FILTER (confirmed < 0 OR deaths < 0
                        OR confirmed_daily < 0 OR deaths_daily < 0) AS negative_counts,
       count(uid) - count(DISTINCT uid) AS surplus_rows,
       CASE WHEN date IS NOT NULL
            THEN count(*) - lag(count(*)) OVER (ORDER BY date NULLS LAST) END AS records_change
FROM county_daily GROUP BY date"""


def geo_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which states have no density index and why, and which area lookup rows are unused."""
    records = read_table(spark, data_dir, "county_daily")
    return quality.audit_area_matches(records, read_table(spark, data_dir, "state_geo"))


GEO_MATCH_AUDIT_SQL = f"""
WITH reported AS (
    SELECT state, count(*) AS records, {sql.total("confirmed_daily")} AS cases
    FROM county_daily WHERE state IS NOT NULL GROUP BY state
), matches AS (
    SELECT r.*, g.state AS geo_state,
           CASE WHEN g.state IS NULL THEN 5 WHEN g.state = r.state AND area <> 0 THEN 1
                WHEN g.state = r.state THEN 2 WHEN trim(g.state, ' ') = trim(r.state, ' ') THEN 3
                ELSE 4 END AS grade
    FROM reported r LEFT JOIN state_geo g ON lower(trim(g.state, ' ')) = lower(trim(r.state, ' '))
)
SELECT state, ['ok', 'no_area', 'spaces', 'case', 'missing'][grade] AS status, geo_state,
       records, cases
FROM matches QUALIFY row_number() OVER (PARTITION BY state ORDER BY grade, geo_state) = 1
UNION ALL
SELECT DISTINCT state, 'unused', NULL, 0, 0 FROM state_geo ANTI JOIN reported USING (state)"""


def reconcile_history_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile history with a fresh rollup of the feed to find (date, state) keys to reload."""
    history = read_table(spark, data_dir, "state_daily")
    return quality.reconcile(history, read_table(spark, data_dir, "county_daily"))


RECONCILE_HISTORY_WITH_FEED_SQL = f"""
SELECT date, state,
       CASE WHEN f.date IS NULL THEN 'only_stored' WHEN s.date IS NULL THEN 'only_feed'
            WHEN s.confirmed_daily = f.confirmed_daily AND s.deaths_daily = f.deaths_daily
            THEN 'equal' ELSE 'differs' END AS status,
       s.confirmed_daily AS stored_cases, f.confirmed_daily AS feed_cases,
       s.deaths_daily AS stored_deaths, f.deaths_daily AS feed_deaths,
       coalesce(f.confirmed_daily, 0) - coalesce(s.confirmed_daily, 0) AS case_gap
FROM ({sql.rollup("state_daily")}) s FULL JOIN ({sql.rollup("county_daily")}) f USING (date, state)
WHERE date BETWEEN (SELECT min(date) FROM state_daily) AND (SELECT max(date) FROM state_daily)
  AND date BETWEEN (SELECT min(date) FROM county_daily) AND (SELECT max(date) FROM county_daily)"""


def history_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's missing date ranges in stored history, for use as backfill bounds."""
    return quality.find_history_gaps(read_table(spark, data_dir, "state_daily"))


HISTORY_GAP_PLAN_SQL = """
WITH present AS (
    SELECT DISTINCT state, date FROM state_daily WHERE state IS NOT NULL AND date IS NOT NULL
), expected AS (
    SELECT state, latest,
           CAST(unnest(generate_series(since, latest, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT state, min(date) AS since, max(max(date)) OVER () AS latest
          FROM present GROUP BY state)
), missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY state ORDER BY date) AS INTEGER) AS run,
           date NOT IN (SELECT date FROM present) AS everywhere
    FROM expected ANTI JOIN present USING (state, date)
)
SELECT state, min(date) AS min_date, max(date) AS max_date, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (everywhere) AS INTEGER) AS days_missing_everywhere,
       bool_or(date = latest) AS still_open
FROM missing GROUP BY state, run"""


def restate_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of published window totals changed by late or corrected data."""
    history = read_table(spark, data_dir, "state_daily")
    return revisions.compute_restated_totals(
        history, read_table(spark, data_dir, "staged_files")
    )


RESTATE_WINDOW_TOTALS_SQL = f"""
WITH {sql.STAGED_CTES}, revised AS (
    SELECT {sql.STATE_COLUMNS} FROM state_daily ANTI JOIN staged_files ON date = batch_date
    UNION ALL SELECT * FROM newest_staged WHERE date <= (SELECT max(date) FROM state_daily)
)
SELECT date, state, o.confirmed_daily AS old_cases, n.confirmed_daily AS new_cases,
       o.deaths_daily AS old_deaths, n.deaths_daily AS new_deaths
FROM {sql.window_figures("state_daily", "state")} o
FULL JOIN {sql.window_figures("revised", "state")} n USING (date, state)
WHERE old_cases IS DISTINCT FROM new_cases OR old_deaths IS DISTINCT FROM new_deaths"""


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the totals as of each upload, excluding later corrections and late data."""
    history = read_table(spark, data_dir, "state_daily")
    return revisions.replay_runs(history, read_table(spark, data_dir, "staged_files"))


REPLAY_DAILY_RUNS_SQL = f"""
WITH {sql.STAGED_CTES}, uploads AS (
    SELECT batch_date, version,
           row_number() OVER (ORDER BY max(created_at), batch_date, version) AS turn
    FROM staged_files GROUP BY batch_date, version
), replaced AS (
    SELECT u.turn, e.batch_date AS date, max(e.version) AS version
    FROM uploads u JOIN uploads e ON e.turn < u.turn AND e.batch_date < u.batch_date GROUP BY 1, 2
), seen AS (
    SELECT turn, {sql.STATE_COLUMNS} FROM replaced JOIN staged USING (date, version)
    UNION ALL
    SELECT turn, {sql.STATE_COLUMNS}
    FROM (SELECT * FROM uploads JOIN state_daily ON date < batch_date)
    ANTI JOIN replaced USING (turn, date)
), window_rows AS (
    SELECT * FROM seen QUALIFY dense_rank() OVER (PARTITION BY turn ORDER BY date DESC) <= 13
    UNION ALL
    SELECT turn, {sql.STATE_COLUMNS} FROM uploads JOIN staged USING (batch_date, version)
)
SELECT batch_date, version, state, {sql.DAILY_SUMS}, count(DISTINCT date) AS dates
FROM window_rows JOIN uploads USING (turn) WHERE state IS NOT NULL GROUP BY ALL"""
