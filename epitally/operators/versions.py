"""Select the latest version of each daily batch. A higher version supersedes the entire day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from epitally.operators.rows import get_max_row_per_key

CHUNK_KEY = ["batch_date", "version", "chunk"]
PUBLISH_ORDER = ["publish_time", "message_id"]


def filter_latest_version(df: DataFrame) -> DataFrame:
    """Keep only the rows with the highest version for each batch date.

    The broadcast side has one row per day, so the input rows are not shuffled.
    """
    latest_versions = df.groupBy("batch_date").agg(F.max("version").alias("version"))
    return df.join(broadcast(latest_versions), ["batch_date", "version"], "left_semi")


def get_latest_per_chunk(messages: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the most recently published message for each batch date, version and chunk.

    Pass any columns that differ between redeliveries as ``tie_breakers`` to keep the result
    deterministic across task retries.
    """
    return get_max_row_per_key(messages, CHUNK_KEY, [*PUBLISH_ORDER, *tie_breakers])


def get_current_messages(messages: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest message per chunk of each day's latest version, regardless of arrival order."""
    return get_latest_per_chunk(filter_latest_version(messages), *tie_breakers)
