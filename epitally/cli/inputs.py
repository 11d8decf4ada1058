"""Input readers. For inputs with two formats, a path ending in ``.parquet`` is read as a table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.schemas import (
    COUNTY_DAILY,
    FEED_RESPONSES,
    MESSAGES,
    RAW_FILES,
    STAGED_FILES,
    STATE_GEO,
)
from epitally.sinks.topic import Topic
from epitally.sources.areas import read_area_csv
from epitally.sources.csv_folders import raw_files_in, staged_files_in
from epitally.sources.live_feed import Feed, FetchSettings
from epitally.sources.tables import read_parquet, stream_parquet


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read the area list from Parquet or CSV."""
    return (
        read_parquet(spark, path, STATE_GEO)
        if _is_parquet_path(path)
        else read_area_csv(spark, path)
    )


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw county files, one row per file."""
    if _is_parquet_path(path):
        return read_parquet(spark, path, RAW_FILES)
    return raw_files_in(spark, path)


def read_staged_files(
    spark: SparkSession, path: str, run_date: date | None = None
) -> DataFrame:
    """Read staged files, one row per file. Files with no date in their path use ``run_date``."""
    if _is_parquet_path(path):
        return read_parquet(spark, path, STAGED_FILES)
    return staged_files_in(spark.read, path, run_date)


def open_feed(
    spark: SparkSession, url: str, areas_path: str | None, settings: FetchSettings
) -> Feed:
    """Create a feed client that fetches by state if given an area list, or else by whole day."""
    if ("{state}" in url) != bool(areas_path):
        raise SystemExit(
            "Give --areas and {state} in the URL to ask by state, or neither."
        )
    if areas_path:
        return Feed(url, read_areas(spark, areas_path), settings)
    return Feed.by_whole_days(spark, url, settings)


def stream_staged_files(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Read staged files as a stream."""
    if _is_parquet_path(path):
        return stream_parquet(spark, path, STAGED_FILES, files_per_batch)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return staged_files_in(spark.readStream.options(**options), path)


def stream_messages(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Read messages as a stream."""
    if _is_parquet_path(path):
        return stream_parquet(spark, path, MESSAGES, files_per_batch)
    return Topic(spark, path).stream(files_per_batch)


def stream_records(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Read county records as a stream."""
    return stream_parquet(spark, path, COUNTY_DAILY, files_per_batch)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Read the feed response log as a stream."""
    return stream_parquet(spark, path, FEED_RESPONSES, files_per_batch)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
