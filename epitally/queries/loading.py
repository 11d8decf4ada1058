"""Table loading queries: validation, staging, compaction, upserts and deduplication."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from epitally.operators.validation import STATUS_OK, cast_fields
from epitally.plans.archive import compact_archive, stage_state_days
from epitally.plans.history import (
    append_uploads,
    export_rollup,
    import_rows,
    sort_by_date_and_state,
    repair_history,
    upsert_feed_days,
)
from epitally.queries import common_sql as sql
from epitally.schemas import STATE_DAILY
from epitally.session import scratch_folder
from epitally.sinks.csv_folders import StagingArea
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import scan_staged_files
from epitally.sources.tables import read_parquet, read_table


def scan_batch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged CSV line with its validation status and, if valid, its typed values."""
    lines = scan_staged_files(read_table(spark, data_dir, "staged_files"))
    validated = lines.withColumn(
        "record", when(col("status") == STATUS_OK, col("record"))
    )
    return validated.select("file_id", "line_no", "status", *cast_fields(STATE_DAILY))


SCAN_BATCH_CSV_SQL = f"""
WITH {sql.STAGED_CTES}
SELECT file_id, line_no, status, {sql.STATE_COLUMNS}
FROM checked_lines LEFT JOIN staged USING (file_id, line_no)"""


def stage_state_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw archive by date and state, stage the result and return the staged rows."""
    scratch_dir = scratch_folder(spark, "stage")
    staging = StagingArea(spark, f"{scratch_dir}/staged")
    stage_state_days(
        read_table(spark, data_dir, "raw_files"), staging, f"{scratch_dir}/rejects"
    )
    return staging.days()


STAGE_STATE_BATCHES_SQL = f"""
WITH records AS (
    SELECT {sql.cast_fields_sql(sql.STATE_FIELDS)} FROM {sql.csv_lines("raw_files", sql.STATE_FIELDS)}
    WHERE complete AND {sql.VALID_FOR_ROLLUP}
)
{sql.rollup("records")}"""


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw archive into one typed county table, preserving undeclared fields."""
    scratch_dir = scratch_folder(spark, "compact")
    raw_files = read_table(spark, data_dir, "raw_files")
    return compact_archive(
        raw_files, f"{scratch_dir}/records", f"{scratch_dir}/rejects"
    ).read()


COMPACT_RAW_ARCHIVE_SQL = f"""
SELECT file_id, line_no, {sql.cast_fields_sql(sql.COUNTY_FIELDS)},
       [header[i] || '=' || cells[i] FOR i IN generate_series(1, len(header))
        IF header[i] NOT IN {sql.COUNTY_FIELDS} AND cells[i] IS NOT NULL] AS extras
FROM {sql.csv_lines("raw_files", sql.COUNTY_FIELDS)} WHERE complete"""


def import_positional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map positional string arrays to the history schema, then cast and load them."""
    scratch_dir = scratch_folder(spark, "import")
    rows = read_table(spark, data_dir, "fetched_rows")
    return import_rows(rows, f"{scratch_dir}/history", f"{scratch_dir}/rejects").read()


IMPORT_POSITIONAL_ROWS_SQL = f"""
SELECT row_id, {sql.cast_fields_sql(sql.STATE_FIELDS)}
FROM (SELECT row_id, {sql.NAMED_CELLS} FROM fetched_rows WHERE len(cells) = 7)
WHERE {sql.day("date_text")} IS NOT NULL AND NOT {sql.HAS_INVALID_MEASURE}"""


def rollup_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum county records by date and state, export the totals and return them sorted by key."""
    path = scratch_folder(spark, "rollup")
    export_rollup(read_table(spark, data_dir, "county_daily"), path)
    return sort_by_date_and_state(read_parquet(spark, path, STATE_DAILY))


ROLLUP_STATE_DAILY_SQL = f"{sql.rollup('county_daily')} ORDER BY date, state"


def upsert_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into history by date and read the table back by its registered name.

    The upsert runs twice to exercise idempotency.
    """
    history = Warehouse(spark, scratch_folder(spark, "upsert")).history
    for _ in range(2):
        history.create_from(read_table(spark, data_dir, "state_daily"))
        upsert_feed_days(read_table(spark, data_dir, "county_daily"), history)
    table_name = f"state_daily_{uuid.uuid4().hex}"
    history.register(table_name)
    return spark.table(table_name).select(*STATE_DAILY.names)


UPSERT_STATE_DAILY_SQL = f"""
WITH fresh AS ({sql.rollup("county_daily")})
SELECT {sql.STATE_COLUMNS} FROM state_daily ANTI JOIN fresh USING (date)
UNION ALL SELECT * FROM fresh"""


def append_staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all staged uploads, regardless of version, to the history table and return it."""
    scratch_dir = scratch_folder(spark, "append")
    history = Warehouse(spark, scratch_dir).history
    history.create_from(read_table(spark, data_dir, "state_daily"))
    append_uploads(
        read_table(spark, data_dir, "staged_files"), history, f"{scratch_dir}/rejects"
    )
    return history.read()


APPEND_STAGED_DAYS_SQL = f"""
WITH {sql.STAGED_CTES}
SELECT {sql.STATE_COLUMNS} FROM state_daily UNION ALL SELECT {sql.STATE_COLUMNS} FROM staged"""


def dedup_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history by date and state, reporting the original row count for each key."""
    scratch_dir = scratch_folder(spark, "repair")
    history = read_table(spark, data_dir, "state_daily")
    return repair_history(
        history, f"{scratch_dir}/history", f"{scratch_dir}/rejects"
    ).read()


DEDUP_STATE_DAILY_SQL = f"""
WITH distinct_rows AS (
    SELECT {sql.STATE_COLUMNS}, count(*) AS n FROM state_daily
    WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY ALL
)
SELECT {sql.STATE_COLUMNS}, CAST(sum(n) OVER same_key AS BIGINT) AS copies,
       count(*) OVER same_key AS variants
FROM distinct_rows WINDOW same_key AS (PARTITION BY date, state)
QUALIFY row_number() OVER (PARTITION BY date, state ORDER BY {sql.PRECEDENCE_ORDER}) = 1"""
