"""Jobs that fetch daily data from the feed and publish, analyse or extract the responses."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, unix_micros
from pyspark.sql.types import StructType

from epitally.formats import PAYLOAD_PARQUET
from epitally.operators.calendar import collect_dates
from epitally.operators.indices import DEFAULT_SETTINGS, IndexSettings, state_indices
from epitally.operators.rollup import rollup
from epitally.operators.validation import (
    get_valid_records,
    validate_for_rollup,
    has_date_mismatch,
    get_rejected_records,
)
from epitally.schemas import (
    BIGINT,
    COUNTY_DAILY,
    FEED_RESPONSES,
    STATE_DAILY,
    STRING,
    schema,
)
from epitally.session import cached, checkpoint_dataframe, releasing_shuffles
from epitally.sinks.tables import PartitionedTable, write_rejects
from epitally.sinks.topic import Topic
from epitally.sources.feed import (
    READY,
    responses_to_messages,
    parse_response_records,
    scan_feed,
)
from epitally.sources.live_feed import Feed, get_pending_requests


def response_log_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that logs every feed response, partitioned by requested date."""
    metadata_schema = schema(error=STRING, records=BIGINT, outcome=STRING)
    table_schema = StructType([*FEED_RESPONSES, *metadata_schema])
    return PartitionedTable(spark, path, table_schema, "feed_date", PAYLOAD_PARQUET)


def fetch_into_log(
    feed: Feed,
    requests: DataFrame,
    response_log: PartitionedTable,
    run_time: datetime | None = None,
) -> None:
    """Send the requests concurrently and append every response or failure to the log."""
    with releasing_shuffles(requests.sparkSession):
        response_log.append(feed.ask(requests, run_time))


def poll_feed(
    feed: Feed,
    min_date: date,
    max_date: date,
    response_log: PartitionedTable,
    run_time: datetime | None = None,
) -> None:
    """Fetch a date range and retry all logged requests, skipping any with a ready response.

    When run hourly, this retries late data indefinitely. Each request is sent at most once per
    ``run_time``. The log stores each response's outcome, so response bodies are not read.
    """
    run_time = run_time or datetime.now(UTC)
    pending_requests = get_pending_requests(
        feed.requests(min_date, max_date), response_log.read(), run_time
    )
    fetch_into_log(feed, pending_requests, response_log, run_time)


def poll_and_publish(
    feed: Feed, run_time: datetime, response_log: PartitionedTable, topic: Topic
) -> None:
    """Run one hourly poll: request the previous UTC day and publish any newly ready responses.

    Each run's ready responses form one publication, and a run without any creates none. Responses
    that an earlier run logged but failed to publish are also published.

    A run rarely fetches more than a day of data, so each fetch task writes its own log files.
    Repartitioning by date would write the response bodies to disk an extra time.
    """
    yesterday = run_time.astimezone(UTC).date() - timedelta(1)
    poll_feed(feed, yesterday, yesterday, response_log.without_rebalancing(), run_time)
    requested_at_micros = unix_micros("requested_at")
    ready_responses = response_log.read().filter(col("outcome") == READY)
    published = set(topic.publications())
    with releasing_shuffles(response_log.spark):
        runs = (
            ready_responses.groupBy(requested_at_micros)
            .agg(collect_set("feed_date"))
            .collect()
        )
    for run_micros, dates in sorted(runs):
        if f"poll-at-{run_micros}" not in published:
            responses = response_log.read(dates).filter(
                (col("outcome") == READY) & (requested_at_micros == run_micros)
            )
            topic.publish(responses_to_messages(responses), f"poll-at-{run_micros}")


def analyse_feed_day(
    feed: Feed,
    run_date: date,
    history: DataFrame,
    areas: DataFrame,
    rejects_path: str,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fetch and aggregate one day, then compute its indices against history. No table is modified.

    Requests that were not ready and records that failed validation are written to ``rejects_path``.
    """
    responses = checkpoint_dataframe(feed.ask(feed.requests(run_date, run_date)))
    write_rejects(
        responses.filter(col("outcome") != READY), f"{rejects_path}/unready_requests"
    )
    records = validate_for_rollup(
        parse_response_records(responses), wrong_date=has_date_mismatch("feed_date")
    )
    write_rejects(get_rejected_records(records), f"{rejects_path}/feed_records")
    return state_indices(
        rollup(get_valid_records(records, STATE_DAILY)),
        history,
        areas,
        run_date,
        settings,
    )


def extract_days(
    responses: DataFrame,
    min_date: date,
    max_date: date,
    path: str,
    rejects_path: str,
    state: str | None = None,
) -> PartitionedTable:
    """Write the feed's typed county records for a date range, optionally for a single state.

    Existing rows for the extracted dates are overwritten, limited to that ``requested_state`` if
    ``state`` is given. Records with a non-integer measure are written to ``rejects_path``.
    """
    with cached(scan_feed(responses, min_date, max_date, state)) as records:
        write_rejects(get_rejected_records(records), f"{rejects_path}/feed_records")
        county_records = get_valid_records(
            records, COUNTY_DAILY, "feed_date", "requested_state"
        )
        table = PartitionedTable.for_rows(county_records, path, "feed_date")
        if state is not None:
            existing_records = table.read(collect_dates(county_records, "feed_date"))
            county_records = county_records.unionByName(
                checkpoint_dataframe(
                    existing_records.filter(col("requested_state") != state)
                )
            )
        table.replace(county_records)
    return table
