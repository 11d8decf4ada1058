"""Streaming monitors for topic deliveries and feed polling wait times.

Each batch is aggregated into a small summary and written to a log. The report is then recomputed
for the dates affected by that batch.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.measures import sum_columns
from epitally.functions.values import utc_day
from epitally.operators.messages import parse_messages, filter_valid_messages
from epitally.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, TIMESTAMP, schema
from epitally.sinks.tables import BatchLog, PartitionedTable
from epitally.sources.feed import FAILED, NOT_READY, READY, REQUEST_KEY, with_outcome
from epitally.streaming.runner import start

# Retries run hourly, so an inactivity gap longer than this ends a polling session.
SESSION_GAP = timedelta(minutes=90)
POLL_COUNT_TYPES = dict.fromkeys(("polls", "empty_polls", "failed_polls"), BIGINT)
MICROSECOND = timedelta(microseconds=1)


def delivery_audit_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table of :func:`audit_deliveries`."""
    table_schema = schema(
        batch_date=DATE,
        **dict.fromkeys(
            ("version", "deliveries", "messages", "chunks", "records"), BIGINT
        ),
        first_published=TIMESTAMP,
        last_published=TIMESTAMP,
        lag_days=INT,
        is_current=BOOLEAN,
    )
    return PartitionedTable(
        spark, f"{folder}/delivery_audit", table_schema, "batch_date"
    )


def audit_deliveries(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts, publish lag and a current-version flag per date and version."""
    table = delivery_audit_table(messages.sparkSession, folder)
    return _start_monitor(
        messages, _count_deliveries, _build_delivery_audit, table, folder, interval
    )


def poll_sessions_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the output table of :func:`keep_poll_sessions`."""
    table_schema = schema(
        feed_date=DATE,
        state=STRING,
        first_poll=TIMESTAMP,
        last_poll=TIMESTAMP,
        **POLL_COUNT_TYPES,
        wait_seconds=BIGINT,
    )
    return PartitionedTable(spark, f"{folder}/poll_sessions", table_schema, "feed_date")


def keep_poll_sessions(
    responses: DataFrame,
    folder: str,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain polling sessions per request, with each session's wait time for a ready response.

    A late-arriving poll can merge two sessions.
    """
    return _start_monitor(
        responses,
        lambda batch_df: _aggregate_polls_by_slot(batch_df, gap),
        lambda slots: _sessionize_polls(slots, gap),
        poll_sessions_table(responses.sparkSession, folder),
        folder,
        interval,
    )


def _start_monitor(
    stream: DataFrame,
    summarize_batch: Callable[[DataFrame], DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    summary_schema = summarize_batch(stream).schema.toNullable()
    summary_log = BatchLog(
        stream.sparkSession, f"{folder}/summaries", summary_schema, table.partition_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_log.record(summarize_batch(batch_df), batch_id)
        table.replace(build_report(summary_log.read(summary_log.days_of(batch_id))))

    return start(stream, process_batch, folder, interval)


def _count_deliveries(messages: DataFrame) -> DataFrame:
    group_columns = [
        "batch_date",
        "version",
        "chunk",
        "message_id",
        "publish_time",
        "records",
    ]
    return (
        filter_valid_messages(parse_messages(messages))
        .groupBy(*group_columns)
        .agg(count("*").alias("deliveries"))
    )


def _build_delivery_audit(deliveries: DataFrame) -> DataFrame:
    messages = deliveries.groupBy(
        *deliveries.drop("deliveries", "batch_id").columns
    ).agg(*sum_columns(["deliveries"]))
    version_stats = messages.groupBy("batch_date", "version").agg(
        *sum_columns(["deliveries", "records"]),
        count("*").alias("messages"),
        count_distinct("chunk").alias("chunks"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )
    latest_version = F.max("version").over(Window.partitionBy("batch_date"))
    return version_stats.withColumns(
        {
            "lag_days": datediff(utc_day(col("first_published")), "batch_date"),
            "is_current": col("version") == latest_version,
        }
    )


def _aggregate_polls_by_slot(responses: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate polls per request into tumbling windows (slots) of length ``gap``.

    Polls in the same slot always belong to the same session. Each request therefore contributes at
    most one row per slot to the sessionization sort, however often it is polled.
    """
    requested_at = col("requested_at")
    outcome = col("outcome")
    polls = with_outcome(responses).select(
        *REQUEST_KEY,
        (
            unix_micros(requested_at)
            - pmod(unix_micros(requested_at), lit(gap // MICROSECOND))
        ).alias("slot"),
        requested_at.alias("first_poll"),
        requested_at.alias("last_poll"),
        when(outcome == READY, requested_at).alias("first_ready"),
        lit(1).alias("polls"),
        (outcome == NOT_READY).cast("int").alias("empty_polls"),
        (outcome == FAILED).cast("int").alias("failed_polls"),
    )
    return _merge_polls(polls, "slot")


def _sessionize_polls(slots: DataFrame, gap: timedelta) -> DataFrame:
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("slot")
    idle_micros = unix_micros("first_poll") - unix_micros(
        lag("last_poll").over(request_window)
    )
    sessionized_df = (
        _merge_polls(slots, "slot")
        .withColumn("starts_session", idle_micros > gap // MICROSECOND)
        .withColumn("session", count_if("starts_session").over(request_window))
    )
    wait_micros = unix_micros("first_ready") - unix_micros("first_poll")
    return _merge_polls(sessionized_df, "session").withColumn(
        "wait_seconds", floor(wait_micros / 1_000_000)
    )


def _merge_polls(polls: DataFrame, group_column: str) -> DataFrame:
    return polls.groupBy(*REQUEST_KEY, group_column).agg(
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
        F.min("first_ready").alias("first_ready"),
        *sum_columns(POLL_COUNT_TYPES),
    )
