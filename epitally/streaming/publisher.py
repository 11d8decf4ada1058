"""Streaming job that publishes feed responses to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from epitally.operators.calendar import collect_dates
from epitally.schemas import DATE, STRING, schema
from epitally.session import cached
from epitally.sinks.tables import BatchLog
from epitally.sinks.topic import Topic
from epitally.sources.feed import (
    READY,
    REQUEST_KEY,
    responses_to_messages,
    get_failed_responses,
    get_first_ready_responses,
    with_outcome,
)
from epitally.streaming.runner import write_batch_rejects, start


def publish_ready_days(
    responses: DataFrame, topic: Topic, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the first ready response for each request and ignore subsequent ones.

    A request that is not ready publishes nothing and does not block others. Publishing cannot be
    undone, so batches must arrive in poll order. Row order within a batch does not matter.
    """
    log_schema = schema(feed_date=DATE, state=STRING)
    published_log = BatchLog(
        responses.sparkSession, f"{folder}/answered", log_schema, "feed_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_outcome(batch_df)) as polls:
            write_batch_rejects(
                get_failed_responses(polls), folder, "responses", batch_id
            )
            ready_requests = (
                polls.filter(col("outcome") == READY).select(*REQUEST_KEY).distinct()
            )
            if feed_dates := collect_dates(ready_requests, "feed_date"):
                published_requests = published_log.before(batch_id, feed_dates)
                new_responses = get_first_ready_responses(polls).join(
                    published_requests, REQUEST_KEY, "left_anti"
                )
                topic.publish(
                    responses_to_messages(new_responses), f"poll-{batch_id:09d}"
                )
                published_log.record(ready_requests, batch_id)

    return start(responses, process_batch, folder, interval)
