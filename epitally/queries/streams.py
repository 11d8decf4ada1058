"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators.validation import cast_fields
from epitally.queries import common_sql as sql
from epitally.schemas import COUNTY_DAILY
from epitally.session import scratch_folder
from epitally.sinks.csv_folders import RawArchive
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.sources.tables import read_table, stream_table
from epitally.streaming import alerts, counties, monitors
from epitally.streaming.publisher import publish_ready_days
from epitally.streaming.subscriber import archive_messages, index_messages
from epitally.streaming.uploads import load_uploads


def stream_feed_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first ready response to each request and return the topic's messages."""
    scratch_dir = scratch_folder(spark, "publisher")
    topic = Topic(spark, f"{scratch_dir}/topic")
    responses = stream_table(spark, data_dir, "feed_responses")
    publish_ready_days(responses, topic, scratch_dir).awaitTermination()
    return topic.read().select(
        "feed_date",
        "state",
        col("message_id").alias("response_id"),
        col("publish_time").alias("requested_at"),
        "records",
        "data",
    )


STREAM_FEED_POLL_SQL = f"""
WITH {sql.RESPONSE_CTES}
SELECT feed_date, state, response_id, requested_at, len(objects) AS records,
       to_base64(encode(body)) AS data
FROM first_answers"""


def stream_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest version of each date's messages and return the typed records."""
    scratch_dir = scratch_folder(spark, "subscriber")
    archive = RawArchive(spark, f"{scratch_dir}/archive")
    archive_messages(
        stream_table(spark, data_dir, "messages"), archive, scratch_dir
    ).awaitTermination()
    return archive.records().select("batch_date", *cast_fields(COUNTY_DAILY))


_EMPTY_NAMES_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in sql.NAME_FIELDS
)
STREAM_LAND_RAW_SQL = f"""
WITH {sql.MESSAGE_CTES}
SELECT * REPLACE ({_EMPTY_NAMES_AS_NULL})
FROM (SELECT batch_date, {sql.cast_fields_sql(sql.COUNTY_FIELDS)}
      FROM {sql.json_records("current_chunks")})"""


def stream_state_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged uploads into the existing history and return the index table."""
    scratch_dir = scratch_folder(spark, "uploads")
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    warehouse.adopt(read_table(spark, data_dir, "state_daily"))
    staged_files = stream_table(spark, data_dir, "staged_files")
    load_uploads(staged_files, warehouse, scratch_dir).awaitTermination()
    return warehouse.indices.read()


STREAM_STATE_INDICES_SQL = f"""
WITH {sql.STAGED_CTES}, history AS (
    SELECT {sql.STATE_COLUMNS} FROM state_daily ANTI JOIN staged_files ON date = batch_date
    UNION ALL SELECT * FROM newest_staged
)
{sql.indices(sql.windows("history"))}"""


def stream_messages_to_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the index table directly from the topic in a single streaming job and return it."""
    scratch_dir = scratch_folder(spark, "indexer")
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    index_messages(
        stream_table(spark, data_dir, "messages"), warehouse, scratch_dir
    ).awaitTermination()
    return warehouse.indices.read()


STREAM_MESSAGES_TO_INDICES_SQL = f"""
WITH {sql.MESSAGE_CTES}, records AS (
    SELECT {sql.cast_fields_sql(sql.STATE_FIELDS)} FROM {sql.json_records("current_chunks")}
    WHERE {sql.VALID_FOR_ROLLUP}
), history AS ({sql.rollup("records")})
{sql.indices(sql.windows("history"))}"""


def stream_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of county records and sum them by date and state."""
    scratch_dir = scratch_folder(spark, "state-sums")
    records = stream_table(spark, data_dir, "county_daily")
    counties.keep_state_sums(records, scratch_dir).awaitTermination()
    return counties.state_sums_table(spark, scratch_dir).read()


STREAM_STATE_ROLLUP_SQL = f"""
SELECT date, state, count(*) AS records, {sql.MEASURE_SUMS}
FROM (SELECT DISTINCT * FROM county_daily)
WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY date, state"""


def stream_calendar_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's totals over a sliding window of 14 calendar days."""
    scratch_dir = scratch_folder(spark, "calendar-totals")
    records = stream_table(spark, data_dir, "county_daily")
    counties.keep_calendar_totals(records, scratch_dir).awaitTermination()
    return counties.calendar_totals_table(spark, scratch_dir).read()


STREAM_CALENDAR_WINDOW_TOTALS_SQL = f"""
SELECT first_day, first_day + 13 AS last_day, state, count(*) AS records, {sql.DAILY_SUMS}
FROM (SELECT *, date - CAST(unnest(range(14)) AS INTEGER) AS first_day FROM county_daily)
WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY first_day, state"""


def stream_latest_county_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-status table, which holds the latest report for each county."""
    scratch_dir = scratch_folder(spark, "latest-reports")
    records = stream_table(spark, data_dir, "county_daily")
    counties.keep_latest_reports(records, scratch_dir).awaitTermination()
    return counties.latest_reports_table(spark, scratch_dir).read()


STREAM_LATEST_COUNTY_REPORT_SQL = f"""
SELECT uid, {sql.STATE_COLUMNS}, min(date) OVER (PARTITION BY uid) AS first_date,
       count(*) OVER (PARTITION BY uid) AS records
FROM county_daily WHERE uid IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY date DESC, {sql.PRECEDENCE_ORDER}) = 1"""


def stream_index_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each state's alert was raised or cleared."""
    scratch_dir = scratch_folder(spark, "alerts")
    alerts.maintain_alerts(
        stream_table(spark, data_dir, "state_daily"), scratch_dir
    ).awaitTermination()
    return alerts.alerts_table(spark, scratch_dir).read()


STREAM_INDEX_ALERTS_SQL = f"""
WITH rated AS (
    SELECT state, date, {sql.index("confirmed_daily", "population")} AS active_idx
    FROM {sql.window_figures("state_daily", "state")} WHERE reported AND population > 0
)
SELECT state, date, CASE WHEN active_idx >= 5 THEN 'raised' ELSE 'cleared' END AS kind, active_idx
FROM rated WINDOW in_order AS (PARTITION BY state ORDER BY date)
QUALIFY (active_idx >= 5) <> lag(active_idx >= 5, 1, false) OVER in_order"""


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's delivery counts and publish lag per batch date and version."""
    scratch_dir = scratch_folder(spark, "deliveries")
    monitors.audit_deliveries(
        stream_table(spark, data_dir, "messages"), scratch_dir
    ).awaitTermination()
    return monitors.delivery_audit_table(spark, scratch_dir).read()


STREAM_DELIVERY_AUDIT_SQL = f"""
WITH {sql.MESSAGE_CTES}, counted AS (
    SELECT *, row_number() OVER (PARTITION BY message_id) = 1 AS is_first FROM deliveries
)
SELECT batch_date, version, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT chunk) AS chunks,
       {sql.total("CASE WHEN is_first THEN len(objects) END")} AS records,
       min(publish_time) AS first_published, max(publish_time) AS last_published,
       CAST(CAST(make_timestamp(epoch_us(min(publish_time))) AS DATE) - batch_date AS INTEGER)
           AS lag_days,
       version = max(version) OVER (PARTITION BY batch_date) AS is_current
FROM counted GROUP BY batch_date, version"""


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed polls and report how long each session waited for data."""
    scratch_dir = scratch_folder(spark, "sessions")
    responses = stream_table(spark, data_dir, "feed_responses")
    monitors.keep_poll_sessions(responses, scratch_dir).awaitTermination()
    return monitors.poll_sessions_table(spark, scratch_dir).read()


STREAM_POLL_SESSIONS_SQL = f"""
WITH {sql.RESPONSE_CTES}, spaced AS (
    SELECT feed_date, state, requested_at, len(objects) AS records,
           epoch_us(requested_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY feed_date, state ORDER BY micros) AS silence
    FROM polls
), numbered AS (
    SELECT *, count(*) FILTER (silence > 5400000000)
                  OVER (PARTITION BY feed_date, state ORDER BY micros) AS session_no
    FROM spaced
)
SELECT feed_date, state, min(requested_at) AS first_poll, max(requested_at) AS last_poll,
       count(*) AS polls, count(*) FILTER (records = 0) AS empty_polls,
       count(*) FILTER (records IS NULL) AS failed_polls,
       (min(micros) FILTER (records > 0) - min(micros)) // 1000000 AS wait_seconds
FROM numbered GROUP BY feed_date, state, session_no"""
