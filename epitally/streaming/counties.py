"""Streaming jobs that incrementally maintain tables from individual county records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epitally.formats import COMPACT_PARQUET
from epitally.functions.measures import sum_columns
from epitally.operators.calendar import collect_dates
from epitally.operators.rollup import COUNTY_PRECEDENCE
from epitally.operators.rows import (
    all_not_null,
    with_column_evaluated_once,
    null_safe_anti_join,
)
from epitally.operators.tasks import repartition_if_oversized
from epitally.schemas import (
    BIGINT,
    COUNTY_DAILY,
    DAILY_COUNTS,
    DATE,
    MEASURE_TYPES,
    MEASURES,
    STRING,
    schema,
)
from epitally.sinks.tables import BatchLog, PartitionedTable
from epitally.sinks.upsert import MergeOnReadTable
from epitally.streaming.runner import start

CALENDAR_WINDOW_DAYS = 14
STATE_DAY_KEY = ["date", "state"]
COUNT_TYPES = dict.fromkeys(("records", *DAILY_COUNTS), BIGINT)


def state_sums_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table of :func:`keep_state_sums`."""
    table_schema = schema(date=DATE, state=STRING, records=BIGINT, **MEASURE_TYPES)
    return PartitionedTable(spark, f"{folder}/state_sums", table_schema)


def keep_state_sums(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain sums per date and state, deduplicating redelivered records.

    Records are duplicates only if every column matches. Each batch's row hashes are compared with
    those already stored for its dates, and earlier records are read only on a hash match. The table
    is aggregated from per-batch partial sums rather than from the raw records.
    """
    spark = records.sparkSession
    log_schema = StructType([*COUNTY_DAILY, *schema(row_hash=BIGINT)])
    record_log = BatchLog(
        spark, f"{folder}/records", log_schema, "date", COMPACT_PARQUET, rebalance=False
    )
    table = state_sums_table(spark, folder)
    sums_log = BatchLog(spark, f"{folder}/batch_sums", table.layout, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_hash = xxhash64(*COUNTY_DAILY.names)
        new_records = _unseen(
            batch_df.withColumn("row_hash", row_hash), record_log, batch_id
        ).drop("row_hash")
        record_log.record(
            _deduplicate_for_write(new_records).withColumn("row_hash", row_hash),
            batch_id,
        )
        by_state = record_log.of_batch(batch_id).groupBy(*STATE_DAY_KEY)
        sums_log.record(
            by_state.agg(count("*").alias("records"), *sum_columns(MEASURES)), batch_id
        )
        grouped_sums = sums_log.read(sums_log.days_of(batch_id)).groupBy(*STATE_DAY_KEY)
        table.replace(grouped_sums.agg(*sum_columns(["records", *MEASURES])))

    valid_records = records.filter(all_not_null(*STATE_DAY_KEY)).select(
        *COUNTY_DAILY.names
    )
    return start(valid_records, process_batch, folder, interval)


def _unseen(hashed_df: DataFrame, record_log: BatchLog, batch_id: int) -> DataFrame:
    previous_records = record_log.read(collect_dates(hashed_df)).filter(
        col("batch_id") < batch_id
    )
    hash_matches = previous_records.join(
        hashed_df.select("row_hash"), "row_hash", "left_semi"
    )
    batch_ids = [
        row.batch_id for row in hash_matches.select("batch_id").distinct().collect()
    ]
    return null_safe_anti_join(
        hashed_df,
        hash_matches.filter(col("batch_id").isin(batch_ids)),
        hashed_df.columns,
    )


def _deduplicate_for_write(records: DataFrame) -> DataFrame:
    """Deduplicate and sort records for a date-partitioned write, using a single shuffle.

    Each task gets a range of counties within one week, so it writes few files, and repeated county
    names are adjacent and compress well in the shuffle. Range partitioning on all columns avoids skew.
    """
    leading_columns = ["week", "state", "uid"]
    week = floor(unix_date("date") / 7)
    # Spark would optimize away the sort if only a plain projection separated it from the shuffle.
    return (
        with_column_evaluated_once(records.sortWithinPartitions("uid"), "week", week)
        .repartitionByRange(
            *leading_columns,
            *[name for name in records.columns if name not in leading_columns],
        )
        .distinct()
        .drop("week")
        .sortWithinPartitions(*STATE_DAY_KEY, "uid")
    )


def calendar_totals_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table of :func:`keep_calendar_totals`."""
    table_schema = schema(first_day=DATE, last_day=DATE, state=STRING, **COUNT_TYPES)
    return PartitionedTable(
        spark, f"{folder}/calendar_totals", table_schema, "first_day"
    )


def keep_calendar_totals(
    records: DataFrame,
    folder: str,
    interval: str | None = None,
    days: int = CALENDAR_WINDOW_DAYS,
) -> StreamingQuery:
    """Maintain per-state totals over sliding windows of ``days`` calendar days.

    Each batch logs its daily sums, and only those are exploded into windows. A sliding ``window``
    over the raw records would first copy each record ``days`` times. The sums are repartitioned by
    state before the explode, so each task holds only the windows for its own states.
    """
    spark = records.sparkSession
    daily_log = BatchLog(
        spark, f"{folder}/daily", schema(date=DATE, state=STRING, **COUNT_TYPES), "date"
    )
    table = calendar_totals_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.groupBy(*STATE_DAY_KEY)
        daily_log.record(
            by_day.agg(count("*").alias("records"), *sum_columns(DAILY_COUNTS)),
            batch_id,
        )
        affected_days = [_to_epoch_day(day) for day in daily_log.days_of(batch_id)]
        window_starts = {
            epoch_day - offset for epoch_day in affected_days for offset in range(days)
        }
        required_days = {
            epoch_day + offset for epoch_day in window_starts for offset in range(days)
        }
        daily_sums = daily_log.read(
            [day for day in daily_log.dates() if _to_epoch_day(day) in required_days]
        )
        first_days = sequence(date_sub("date", days - 1), col("date"))
        window_totals = (
            daily_sums.repartition("state")
            .withColumn("first_day", explode(first_days))
            .filter(unix_date("first_day").isin(window_starts))
            .groupBy("first_day", "state")
            .agg(*sum_columns(COUNT_TYPES))
        )
        table.replace(
            window_totals.withColumn("last_day", date_add("first_day", days - 1))
        )

    return start(
        records.filter(all_not_null(*STATE_DAY_KEY)), process_batch, folder, interval
    )


def latest_reports_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the output table of :func:`keep_latest_reports`."""
    table_schema = schema(
        uid=BIGINT,
        date=DATE,
        state=STRING,
        **MEASURE_TYPES,
        first_date=DATE,
        records=BIGINT,
    )

    def merge_reports(reports: DataFrame) -> DataFrame:
        # To compute the max of a struct, Spark sorts all rows in the partition.
        by_county = repartition_if_oversized(reports, "uid").groupBy("uid")
        merged_df = by_county.agg(
            F.max(struct("date", *COUNTY_PRECEDENCE)).alias("report"),
            F.min("first_date").alias("first_date"),
            F.sum("records").alias("records"),
        )
        return merged_df.select("*", "report.*").select(*table_schema.names)

    return MergeOnReadTable(
        spark, f"{folder}/latest_reports", table_schema, merge_reports
    )


def keep_latest_reports(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest report, earliest date and record count for each county.

    Each batch upserts one row per county. Late or duplicate records never overwrite a newer report.
    """
    table = latest_reports_table(records.sparkSession, folder)
    reports = records.filter(all_not_null("uid", "date")).select(
        "uid", "date", *COUNTY_PRECEDENCE
    )
    updates = reports.withColumns({"first_date": col("date"), "records": lit(1)})
    return start(updates, table.upsert, folder, interval)


def _to_epoch_day(day: date) -> int:
    """Return days since the epoch, like ``unix_date``. Integers avoid date arithmetic overflow."""
    return (day - date(1970, 1, 1)).days
