"""Jobs that load, merge, repair, rebuild and export state-level history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from epitally.formats import PARQUET
from epitally.operators.rollup import (
    REPORT_PRECEDENCE,
    deduplicate_daily_reports,
    rollup,
    trim_state_names,
)
from epitally.operators.rows import all_not_null, left_join_skewed
from epitally.operators.validation import get_valid_records, get_rejected_records
from epitally.schemas import MEASURES, STATE_DAILY
from epitally.session import cached
from epitally.sinks.tables import PartitionedTable, write_rejects
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import LINE_REPORT_COLUMNS, scan_staged_files
from epitally.sources.positional import scan_positional_rows

STATE_DAY_KEY = ["date", "state"]


def sort_by_date_and_state(df: DataFrame) -> DataFrame:
    """Sort by date, then by state in code point order. Used only for final output."""
    return df.orderBy(*STATE_DAY_KEY)


def export_rollup(records: DataFrame, path: str) -> None:
    """Aggregate county records by date and state and write them as sorted Parquet files.

    The sort uses range partitioning, so tasks write in parallel and reading the files in name
    order preserves the sort order. The path must not already exist.
    """
    PARQUET.writer(sort_by_date_and_state(rollup(records))).save(path)


def upsert_feed_days(records: DataFrame, history: PartitionedTable) -> None:
    """Upsert state totals into history, overwriting only the dates present in ``records``."""
    history.create()
    history.replace(rollup(records))


def append_uploads(
    staged_files: DataFrame, history: PartitionedTable, rejects_dir: str
) -> None:
    """Append the valid rows from every version of every staged file to history.

    This is the only non-idempotent load; :func:`repair_history` removes duplicates after a rerun.
    """
    history.create()
    with cached(scan_staged_files(staged_files)) as lines:
        write_rejects(
            get_rejected_records(lines).select(*LINE_REPORT_COLUMNS),
            f"{rejects_dir}/unappended_lines",
        )
        history.append(get_valid_records(lines, STATE_DAILY))


def import_rows(
    fetched_rows: DataFrame, path: str, rejects_dir: str
) -> PartitionedTable:
    """Parse positional rows into a date-partitioned table and write invalid rows to rejects."""
    with cached(scan_positional_rows(fetched_rows)) as rows:
        write_rejects(
            get_rejected_records(rows).drop("record"), f"{rejects_dir}/positional_rows"
        )
        valid_rows = get_valid_records(rows, STATE_DAILY, "row_id")
        table = PartitionedTable.for_rows(valid_rows, path)
        table.replace(valid_rows)
    return table


def repair_history(history: DataFrame, path: str, rejects_dir: str) -> PartitionedTable:
    """Write history deduplicated by date and state, keeping the highest-precedence row.

    ``copies`` is the row count per key and ``variants`` is the distinct row count. Each distinct
    removed row is written to rejects once, with the number of copies removed.
    """
    by_key = _count_copies(history.filter(all_not_null(*STATE_DAY_KEY))).groupBy(
        *STATE_DAY_KEY
    )
    summary = by_key.agg(
        F.max(struct(*REPORT_PRECEDENCE)).alias("kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
    )
    with cached(summary) as key_summary:
        write_rejects(
            _get_removed_rows(history, key_summary), f"{rejects_dir}/removed_history"
        )
        measure_columns = [f"kept.{name}" for name in MEASURES]
        repaired = key_summary.select(
            *STATE_DAY_KEY, *measure_columns, "copies", "variants"
        )
        table = PartitionedTable.for_rows(repaired, path)
        table.overwrite(repaired)
    return table


def rebuild_from_feed(records: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the history and index tables from the full feed, deduplicated by county and date.

    If ``trim_names`` is set, state names are trimmed before the rollup so that whitespace
    variants are aggregated together.
    """
    reports = deduplicate_daily_reports(records)
    if warehouse.settings.trim_names:
        reports = trim_state_names(reports)
    warehouse.history.overwrite(rollup(reports))
    warehouse.rebuild_indices()


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*STATE_DAILY.names).agg(count("*").alias("copies"))


def _get_removed_rows(history: DataFrame, key_summary: DataFrame) -> DataFrame:
    duplicate_keys = key_summary.filter(col("copies") > 1).select(
        *STATE_DAY_KEY, "kept"
    )
    status = (
        when(~all_not_null(*STATE_DAY_KEY), "no_key")
        .when(struct(*REPORT_PRECEDENCE) == col("kept"), "repeated")
        .when(all_not_null("kept"), "superseded")
    )
    retained_count = (col("status") == "repeated").cast("int")
    return (
        left_join_skewed(history, duplicate_keys, STATE_DAY_KEY)
        .withColumn("status", status)
        .filter(all_not_null("status"))
        .groupBy(*STATE_DAILY.names, "status")
        .agg((count("*") - retained_count).alias("copies"))
        .filter(col("copies") > 0)
    )
