"""Jobs that produce the index table: daily runs, full rebuilds and initial loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators import indices
from epitally.operators.calendar import get_date_range
from epitally.operators.indices import DEFAULT_SETTINGS, IndexSettings
from epitally.operators.rollup import rollup
from epitally.plans import append_runs
from epitally.plans.backfill import bootstrap_pipeline
from epitally.plans.chain import run_pipeline
from epitally.plans.daily_run import run_daily_load
from epitally.plans.history import rebuild_from_feed
from epitally.queries import common_sql as sql
from epitally.session import scratch_folder
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.sources.tables import read_table, stream_table

# Default run dates for the ad-hoc analysis and the daily run.
ANALYSIS_DATE = date(2021, 10, 7)
LOAD_DATE = date(2021, 10, 10)


def state_indices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = ANALYSIS_DATE,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute state window totals and indices from one day of county records and stored history."""
    records = read_table(spark, data_dir, "county_daily").filter(
        col("date") == run_date
    )
    history = read_table(spark, data_dir, "state_daily")
    areas = read_table(spark, data_dir, "state_geo")
    return indices.state_indices(rollup(records), history, areas, run_date, settings)


STATE_INDICES_SQL = sql.indices(
    sql.single_window(f"({sql.rollup('county_daily')})", ANALYSIS_DATE)
)


def rolling_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index table for every reporting date in stored history in a single job."""
    table = Warehouse(spark, scratch_folder(spark, "rolling")).indices
    history = read_table(spark, data_dir, "state_daily")
    table.overwrite(
        indices.compute_rolling_indices(
            history, read_table(spark, data_dir, "state_geo")
        )
    )
    return table.read()


ROLLING_INDICES_SQL = sql.indices(sql.windows("state_daily"))


def daily_etl(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Load the run date's staged files into history and return the indices stored for that date."""
    root = scratch_folder(spark, "daily")
    warehouse = Warehouse(spark, root)
    warehouse.history.create_from(read_table(spark, data_dir, "state_daily"))
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    run_daily_load(
        read_table(spark, data_dir, "staged_files"),
        run_date,
        warehouse,
        f"{root}/rejects",
    )
    return warehouse.indices.read([run_date])


DAILY_ETL_SQL = f"""
WITH {sql.STAGED_CTES}
{sql.indices(sql.single_window("newest_staged", LOAD_DATE))}"""


def append_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each staged upload in append-only mode and return the index rows added."""
    root = scratch_folder(spark, "append-runs")
    warehouse = Warehouse(spark, root)
    warehouse.history.create_from(read_table(spark, data_dir, "state_daily"))
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    staged_files = read_table(spark, data_dir, "staged_files")
    append_runs.append_daily_runs(staged_files, warehouse, f"{root}/rejects")
    return append_runs.versioned_indices_table(warehouse).read()


APPEND_DAILY_RUNS_SQL = f"""
WITH {sql.STAGED_CTES}, uploads AS (
    SELECT batch_date, version,
           row_number() OVER (ORDER BY max(created_at), batch_date, version) AS run
    FROM staged_files GROUP BY batch_date, version
), history AS (
    SELECT 0 AS added, {sql.STATE_COLUMNS} FROM state_daily
    UNION ALL SELECT run, {sql.STATE_COLUMNS} FROM staged JOIN uploads USING (batch_date, version)
), seen AS (
    (SELECT * FROM uploads JOIN history ON added < run AND date < batch_date
     QUALIFY dense_rank() OVER (PARTITION BY run ORDER BY date DESC) <= 13)
    UNION ALL SELECT * FROM uploads JOIN history ON added = run
)
SELECT state, confirmed_daily, deaths_daily, batch_date AS date, population, area,
       {sql.index("confirmed_daily", "population")} AS active_idx,
       {sql.index("confirmed_daily", "area")} AS density_idx, version
FROM (SELECT run, state, {sql.DAILY_SUMS} FROM seen GROUP BY run, state)
JOIN (SELECT DISTINCT run, batch_date, version, state, population FROM seen) USING (run, state)
LEFT JOIN {sql.AREAS} USING (state)"""


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty warehouse with the 18 days before the latest feed date and return indices."""
    root = scratch_folder(spark, "backfill")
    warehouse = Warehouse(spark, root)
    feed = read_table(spark, data_dir, "county_daily")
    as_of_date = get_date_range(feed)[1] or date.today()
    areas = read_table(spark, data_dir, "state_geo")
    bootstrap_pipeline(
        feed, areas, as_of_date, Topic(spark, f"{root}/topic"), warehouse
    )
    return warehouse.indices.read()


BACKFILL_SQL = f"""
WITH recent AS (
    SELECT * FROM county_daily WHERE (SELECT max(date) FROM county_daily) - date BETWEEN 1 AND 18
), history AS ({sql.rollup("recent")})
{sql.indices(sql.windows("history"))}"""


def feed_to_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (feed, topic, archive, staging, history) and return the index table."""
    responses = stream_table(spark, data_dir, "feed_responses")
    areas = read_table(spark, data_dir, "state_geo")
    return run_pipeline(responses, areas, scratch_folder(spark, "chain")).indices.read()


FEED_TO_INDICES_SQL = f"""
WITH {sql.RESPONSE_CTES}, records AS (
    SELECT {sql.cast_fields_sql(sql.STATE_FIELDS)}
    FROM {sql.json_records("(SELECT response_id, objects FROM first_answers)")} WHERE {sql.VALID_FOR_ROLLUP}
), history AS ({sql.rollup("records")})
{sql.indices(sql.windows("history"))}"""


def rebuild_clean_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history and indices with deduplicated reports, trimmed names and latest population."""
    settings = IndexSettings(latest_population=True, trim_names=True)
    warehouse = Warehouse(spark, scratch_folder(spark, "clean"), settings)
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    rebuild_from_feed(read_table(spark, data_dir, "county_daily"), warehouse)
    return warehouse.indices.read()


REBUILD_CLEAN_INDICES_SQL = f"""
WITH {sql.DEDUPLICATED_REPORTS_CTES}, history AS (
    {sql.rollup("(SELECT * REPLACE (trim(state, ' ') AS state) FROM reports)")}
), sums AS (
    SELECT date, state, {sql.DAILY_SUMS}, arg_min(population, age) AS population
    FROM {sql.windows("history")} GROUP BY date, state
), areas AS (
    SELECT trim(state, ' ') AS state, max(area) AS area FROM state_geo GROUP BY 1
)
SELECT state, confirmed_daily, deaths_daily, date, population, area,
       {sql.index("confirmed_daily", "population")} AS active_idx,
       {sql.index("confirmed_daily", "area")} AS density_idx
FROM sums LEFT JOIN areas USING (state)"""
