"""Threshold alerts on a stream of daily state-level records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.values import date_literal, is_in_dates
from epitally.operators.calendar import ReportingCalendar
from epitally.operators.indices import HIGH_INDEX_THRESHOLD, with_active_index
from epitally.operators.rows import all_not_null, get_max_row_per_key
from epitally.operators.windows import compute_daily_metrics, compute_window_metrics
from epitally.schemas import DATE, DOUBLE, STRING, schema
from epitally.sinks.tables import BatchLog, PartitionedTable
from epitally.streaming.runner import start

RAISED, CLEARED = "raised", "cleared"
ALERTS_SCHEMA = schema(state=STRING, date=DATE, kind=STRING, active_idx=DOUBLE)
ALERT_LEVELS_SCHEMA = schema(state=STRING, date=DATE, kind=STRING, before=DATE)


def alerts_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table written by :func:`maintain_alerts`."""
    return PartitionedTable(spark, f"{folder}/alerts", ALERTS_SCHEMA)


def maintain_alerts(
    state_daily_df: DataFrame,
    folder: str,
    interval: str | None = None,
    threshold: float = HIGH_INDEX_THRESHOLD,
) -> StreamingQuery:
    """Record when a state's active index reaches the threshold and when it drops back below it.

    A state is evaluated on the dates it reports, using its maximum population in the window. The
    input has no completeness signal, so each date is evaluated immediately and re-evaluated when
    late data arrives.
    """
    spark = state_daily_df.sparkSession
    # Keep rows with a null state, because their dates still count as reporting dates.
    dated_df = state_daily_df.filter(all_not_null("date"))
    daily_schema = compute_daily_metrics(dated_df, "state").schema.toNullable()
    daily_log = BatchLog(spark, f"{folder}/daily", daily_schema, "date")
    levels_log = BatchLog(spark, f"{folder}/levels", ALERT_LEVELS_SCHEMA, "before")
    alerts = alerts_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_log.record(compute_daily_metrics(batch_df, "state"), batch_id)
        if not (batch_dates := daily_log.days_of(batch_id)):
            return
        start_date = min(batch_dates)
        calendar = ReportingCalendar(daily_log.dates())
        affected_dates = [day for day in calendar.dates if day >= start_date]
        metrics_df = compute_window_metrics(
            daily_log.read(calendar.needed_for(affected_dates)), "state", calendar
        )
        indices_df = with_active_index(metrics_df).filter(
            col("reported") & (col("population") > 0) & is_in_dates(affected_dates)
        )
        levels_log.record(
            _get_alert_levels_before(start_date, alerts, levels_log, batch_id - 1),
            batch_id,
        )
        alerts.replace(
            _detect_level_changes(indices_df, levels_log.of_batch(batch_id), threshold),
            affected_dates,
        )

    return start(dated_df, process_batch, folder, interval)


def _get_alert_levels_before(
    cutoff_date: date,
    alerts: PartitionedTable,
    levels_log: BatchLog,
    previous_batch_id: int,
) -> DataFrame:
    """Return each state's latest alert before ``cutoff_date``.

    Combines the previous batch's snapshot of alert levels with subsequent alerts. All earlier
    alerts are read only if that batch has no snapshot on or before the cutoff.
    """
    snapshot_dates = [
        day for day in levels_log.days_of(previous_batch_id) if day <= cutoff_date
    ]
    snapshot_df = levels_log.read(snapshot_dates).filter(
        col("batch_id") == previous_batch_id
    )
    alert_dates = [
        day
        for day in alerts.dates()
        if max(snapshot_dates, default=date.min) <= day < cutoff_date
    ]
    level_dfs = [
        df.select("state", "date", "kind")
        for df in (snapshot_df, alerts.read(alert_dates))
    ]
    latest_df = get_max_row_per_key(
        level_dfs[0].union(level_dfs[1]), ["state"], ["date"]
    )
    return latest_df.withColumn("before", date_literal(cutoff_date))


def _detect_level_changes(
    indices_df: DataFrame, levels_df: DataFrame, threshold: float
) -> DataFrame:
    initial_levels_df = levels_df.select("state", col("kind").alias("standing"))
    current_level = when(col("active_idx") >= threshold, RAISED).otherwise(CLEARED)
    previous_level = lag("kind").over(Window.partitionBy("state").orderBy("position"))
    return (
        indices_df.withColumn("kind", current_level)
        .withColumn("previous", previous_level)
        .join(initial_levels_df, "state", "left")
        .filter(col("kind") != coalesce("previous", "standing", lit(CLEARED)))
        .select(*ALERTS_SCHEMA.names)
    )
