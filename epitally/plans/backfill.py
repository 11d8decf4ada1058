"""Backfill recent feed data, either once as an initial load or daily to pick up revisions."""

import re
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from epitally.functions.values import is_in_dates
from epitally.operators.calendar import collect_dates
from epitally.operators.messages import encode_messages
from epitally.operators.rollup import rollup
from epitally.plans.feed import fetch_into_log, response_log_table
from epitally.session import cached
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.sources.feed import (
    BACKFILL_DAYS,
    responses_to_messages,
    filter_previous_days,
    get_latest_ready_responses,
)
from epitally.sources.live_feed import Feed
from epitally.streaming.subscriber import index_messages


def bootstrap_pipeline(
    feed: DataFrame,
    areas: DataFrame,
    today: date,
    topic: Topic,
    warehouse: Warehouse,
    lookback_days: int = BACKFILL_DAYS,
) -> None:
    """Publish county records for the days before today, then load areas, history and indices.

    All days are processed in one batch, and days without records produce no messages or rows. A
    rerun on the same day does not republish, and a run on a later day replaces overlapping dates.
    """
    records = filter_previous_days(feed, today, lookback_days)

    def build_messages(pending_dates: list[date], version: int) -> DataFrame:
        return encode_messages(
            records.filter(is_in_dates(pending_dates)), version=version
        )

    _publish_unsent_days(build_messages, today, lookback_days, topic)
    warehouse.load_areas(areas)
    warehouse.create()
    with cached(rollup(records)) as state_daily:
        warehouse.load_days(state_daily, collect_dates(state_daily))


def backfill_from_feed(
    feed: Feed,
    areas: DataFrame,
    today: date,
    topic: Topic,
    warehouse: Warehouse,
    work_dir: str,
    lookback_days: int = BACKFILL_DAYS,
) -> None:
    """Fetch and publish the days before today, then update history and indices from the topic.

    A ready response replaces earlier records for the same request. If a request fails or returns no
    data, the latest ready response in ``<work_dir>/responses`` is republished to avoid data loss.
    """
    response_log = response_log_table(topic.spark, f"{work_dir}/responses")

    def fetch_messages(pending_dates: list[date], version: int) -> DataFrame:
        fetch_into_log(
            feed, feed.requests(min(pending_dates), max(pending_dates)), response_log
        )
        return responses_to_messages(
            get_latest_ready_responses(response_log.read(pending_dates)), version
        )

    _publish_unsent_days(fetch_messages, today, lookback_days, topic)
    warehouse.load_areas(areas)
    index_messages(topic.stream(), warehouse, work_dir).awaitTermination()


def _publish_unsent_days(
    build_messages: Callable[[list[date], int], DataFrame],
    today: date,
    lookback_days: int,
    topic: Topic,
) -> None:
    """Publish the dates in the lookback period that no backfill has published today.

    The version is today's date as a YYYYMMDD integer, so it supersedes polled responses (version 0)
    and all earlier backfills. No date is published twice under the same version.
    """
    backfill_matches = (
        re.fullmatch(rf"backfill-{today}-(\d+)d", name) for name in topic.publications()
    )
    num_published_days = max(
        (int(match[1]) for match in backfill_matches if match), default=0
    )
    if pending_dates := [
        today - timedelta(offset)
        for offset in range(num_published_days + 1, lookback_days + 1)
    ]:
        topic.publish(
            build_messages(pending_dates, int(f"{today:%Y%m%d}")),
            f"backfill-{today}-{lookback_days}d",
        )
