"""Readers for the feed's response log.

A request covers one state and date. The feed returns an empty array until the data is ready, may
fail intermittently, and may revise the data later, so a request can have any number of responses.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, when, xxhash64

from epitally.functions.payloads import to_base64
from epitally.operators.json_records import (
    DECLARED_FIELDS_SCHEMA,
    explode_records,
    with_parsed_objects,
)
from epitally.operators.rows import get_max_row_per_key, get_min_row_per_key
from epitally.operators.validation import first_failed_check, has_invalid_measure

REQUEST_KEY = ["feed_date", "state"]
POLL_ORDER = ["requested_at", "response_id"]
READY = "ready"
NOT_READY = "empty"
FAILED = "failed"
# Enough days to fill a whole window even if the feed skipped a few.
BACKFILL_DAYS = 18


def with_outcome(responses_df: DataFrame) -> DataFrame:
    """Add each body's ``records`` count and the poll's ``outcome``: ready, empty or failed."""
    record_count = col("records")
    outcome = (
        when(record_count > 0, READY)
        .when(record_count == 0, NOT_READY)
        .otherwise(FAILED)
    )
    return (
        with_parsed_objects(responses_df, col("body"))
        .withColumn("records", array_size("objects").cast("bigint"))
        .withColumn("outcome", outcome)
        .drop("objects")
    )


def get_failed_responses(polls_df: DataFrame) -> DataFrame:
    """Return the responses whose body is not a JSON array of objects."""
    return polls_df.filter(col("outcome") == FAILED).drop("records")


def get_first_ready_responses(polls_df: DataFrame) -> DataFrame:
    """Return the first ready response per request, which is the one that gets published."""
    return get_min_row_per_key(
        polls_df.filter(col("outcome") == READY), REQUEST_KEY, POLL_ORDER
    )


def get_latest_ready_responses(polls_df: DataFrame) -> DataFrame:
    """Return the latest ready response per request, which reflects the feed's current data."""
    return polls_df.join(_get_latest_response_ids(polls_df), "response_id", "left_semi")


def responses_to_messages(responses_df: DataFrame, version: int = 0) -> DataFrame:
    """Convert ready responses to topic messages, one chunk each so that none overwrites another.

    Version 0 uses the response ID as the message ID. Other versions get a distinct message ID.
    """
    message_id = (
        xxhash64("response_id", lit(version)) if version else col("response_id")
    )
    return responses_df.select(
        message_id.alias("message_id"),
        col("requested_at").alias("publish_time"),
        to_base64(col("body")).alias("data"),
        lit(version).cast("bigint").alias("version"),
        col("response_id").alias("chunk"),
        *REQUEST_KEY,
        "records",
    )


def parse_response_records(responses_df: DataFrame) -> DataFrame:
    """Parse bodies into records with their ``feed_date``, ``requested_state`` and response ID."""
    parsed_df = with_parsed_objects(responses_df, col("body"), DECLARED_FIELDS_SCHEMA)
    renamed_df = parsed_df.withColumnRenamed("state", "requested_state")
    return explode_records(renamed_df, "feed_date", "requested_state", "response_id")


def scan_feed(
    responses_df: DataFrame, min_date: date, max_date: date, state: str | None = None
) -> DataFrame:
    """Parse and validate records from the latest ready responses in an inclusive date range.

    The date and state filters apply to the request, so they are pushed down ahead of body parsing.
    """
    filtered_df = responses_df.filter(col("feed_date").between(min_date, max_date))
    if state is not None:
        filtered_df = filtered_df.filter(col("state") == state)
    records_df = parse_response_records(
        filtered_df.join(
            _get_latest_response_ids(with_outcome(filtered_df)),
            "response_id",
            "left_semi",
        )
    )
    return records_df.withColumn(
        "status", first_failed_check(bad_number=has_invalid_measure())
    )


def filter_previous_days(
    records_df: DataFrame, today: date, days: int = BACKFILL_DAYS
) -> DataFrame:
    """Filter to the ``days`` calendar days before today. Today is excluded as it is incomplete."""
    return records_df.filter(
        (col("date") >= today - timedelta(days)) & (col("date") < today)
    )


def _get_latest_response_ids(polls_df: DataFrame) -> DataFrame:
    """Return the latest ready response ID per request, keeping response bodies out of the sort."""
    ready_df = polls_df.filter(col("outcome") == READY).select(
        *REQUEST_KEY, *POLL_ORDER
    )
    return get_max_row_per_key(ready_df, REQUEST_KEY, POLL_ORDER).select("response_id")
