"""Concurrent HTTP client for fetching daily state data from the web feed."""

import string
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    explode,
    lit,
    replace,
    sequence,
    url_encode,
    xxhash64,
)

from epitally.functions.values import feed_date_text
from epitally.operators.rows import all_not_null
from epitally.schemas import DATE, STRING, schema
from epitally.sources.feed import READY, REQUEST_KEY, with_outcome

FETCH_RESULT_SCHEMA = schema(feed_date=DATE, state=STRING, body=STRING, error=STRING)
# Placeholder state logged for a request that covers all states on a date.
ALL_STATES = "*"
# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
# A task yields a batch after this many responses per connection, which bounds its memory use.
RESPONSES_PER_CONNECTION = 8


@dataclass(frozen=True)
class FetchSettings:
    """Concurrency and retry settings. At most ``tasks * connections`` requests run at a time.

    Attributes:
        timeout: Seconds to wait for a response.
        attempts: Maximum attempts per request on network errors and transient HTTP statuses.
        pause: Initial retry backoff in seconds. Doubles with each retry.
        opener: A ``urlopen``-compatible callable. Override it to add a proxy or credentials.
    """

    tasks: int = 8
    connections: int = 8
    timeout: float = 60.0
    attempts: int = 3
    pause: float = 1.0
    opener: Callable = urlopen


DEFAULT_FETCH_SETTINGS = FetchSettings()


@dataclass(frozen=True)
class Feed:
    """A web feed, defined by a :func:`build_request_url` template and the states to request."""

    url_template: str
    states: DataFrame
    settings: FetchSettings = DEFAULT_FETCH_SETTINGS

    @classmethod
    def by_whole_days(
        cls,
        spark: SparkSession,
        url_template: str,
        settings: FetchSettings = DEFAULT_FETCH_SETTINGS,
    ) -> "Feed":
        """Configure a feed that is small enough to return all states in one response per date."""
        return cls(
            url_template,
            spark.range(1).select(lit(ALL_STATES).alias("state")),
            settings,
        )

    def requests(self, min_date: date, max_date: date) -> DataFrame:
        """Build one request per state and date in an inclusive date range."""
        return build_feed_requests(self.states, min_date, max_date)

    def ask(
        self, requests_df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Run :func:`fetch` and return response log rows timestamped ``run_time`` (default now)."""
        responses_df = fetch(
            requests_df.withColumn("url", build_request_url(self.url_template)),
            self.settings,
        )
        timestamped_df = responses_df.withColumn(
            "requested_at", lit(run_time or datetime.now(UTC))
        )
        return with_outcome(
            timestamped_df.withColumn(
                "response_id", xxhash64(*REQUEST_KEY, "requested_at")
            )
        )


def build_request_url(template: str) -> Column:
    """Build each request's URL from a template using ``{state}``, ``{date}`` or ``{timestamp}``.

    ``{date}`` is the feed date and ``{timestamp}`` is midnight UTC on that date.
    """
    placeholders = {
        "state": replace(url_encode("state"), lit("+"), lit("%20")),
        "date": col("feed_date").cast("string"),
        "timestamp": feed_date_text(col("feed_date")),
    }
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name in placeholders:
            parts.append(placeholders[name])
        elif name is not None:
            raise ValueError(
                f"The URL template may use {sorted(placeholders)}, but not {name!r}."
            )
    return concat(*parts)


def build_feed_requests(
    states_df: DataFrame, min_date: date, max_date: date
) -> DataFrame:
    """Build one request per distinct state and date in an inclusive date range."""
    if min_date > max_date:
        raise ValueError(
            f"The range of days ends on {max_date}, before it starts on {min_date}."
        )
    date_range = sequence(lit(min_date), lit(max_date))
    distinct_states_df = (
        states_df.filter(all_not_null("state")).select("state").distinct()
    )
    return distinct_states_df.select(explode(date_range).alias("feed_date"), "state")


def get_pending_requests(
    requests_df: DataFrame, polls_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return new and previously polled requests, except those ready or polled at ``run_time``."""
    should_skip = (col("outcome") == READY) | (col("requested_at") == run_time)
    polled_requests_df = polls_df.select(*REQUEST_KEY, should_skip.alias("settled"))
    return (
        polled_requests_df.unionByName(
            requests_df.select(*REQUEST_KEY, lit(False).alias("settled"))
        )
        .groupBy(*REQUEST_KEY)
        .agg(bool_or("settled").alias("settled"))
        .filter(~col("settled"))
        .select(*REQUEST_KEY)
    )


def fetch(
    requests_df: DataFrame, settings: FetchSettings = DEFAULT_FETCH_SETTINGS
) -> DataFrame:
    """Fetch each request's ``url`` and return its ``body`` or ``error``.

    A failed request still produces a row, so it does not block the others. Every action on the
    result resends the requests, so write it once and read it back from storage.
    """
    repartitioned_df = requests_df.select(*REQUEST_KEY, "url").repartition(
        settings.tasks, "url"
    )
    return repartitioned_df.mapInArrow(
        _make_partition_fetcher(**vars(settings)), FETCH_RESULT_SCHEMA
    )


def _make_partition_fetcher(
    connections: int, timeout: float, attempts: int, pause: float, opener: Callable, **_
) -> Callable:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def fetch_once(url: str) -> tuple[bytes | None, str | None, bool]:
        try:
            with opener(url, timeout=timeout) as response:
                return response.read(), None, False
        except HTTPError as exc:
            return None, str(exc), exc.code in TRANSIENT_STATUSES
        except (OSError, HTTPException) as exc:
            return None, str(exc), True

    def fetch_with_retries(url: str) -> tuple[str | None, str | None]:
        body, error, is_transient = fetch_once(url)
        for retry in range(attempts - 1):
            if not is_transient:
                break
            sleep(pause * 2**retry)
            body, error, is_transient = fetch_once(url)
        try:
            return None if body is None else body.decode("utf-8"), error
        except UnicodeDecodeError as exc:
            return None, str(exc)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = connections * RESPONSES_PER_CONNECTION
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(offset, chunk_size)
                    responses = pool.map(fetch_with_retries, chunk["url"].to_pylist())
                    bodies, errors = zip(*responses, strict=True)
                    yield (
                        chunk.drop_columns("url")
                        .append_column("body", pa.array(bodies, pa.string()))
                        .append_column("error", pa.array(errors, pa.string()))
                    )

    return fetch_partition
