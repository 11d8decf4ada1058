"""Readers that load CSV directories into the raw and staged file table schemas."""

from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    get,
    greatest,
    lit,
    ltrim,
    monotonically_increasing_id,
    rank,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from epitally.functions.values import valid_date, whole_number
from epitally.schemas import RAW_FILES, STAGED_FILES
from epitally.session import checkpoint_dataframe

Reader = DataFrameReader | DataStreamReader
LINES_PER_CHUNK = 10_000


def raw_files_in(
    spark: SparkSession, path: str, piece_lines: int = LINES_PER_CHUNK
) -> DataFrame:
    """Recursively read ``*.csv`` files as chunks that each start with their file's header.

    A file may hold a whole day of county records, so it is read by line across many tasks. Each
    chunk has at most ``piece_lines`` lines, and ``lines_before`` is its line offset in the file.
    """
    lines_df = (
        _read_text_files(spark.read, path, lineSep="\n")
        .withColumn("row", monotonically_increasing_id())
        .filter(~col("content").isin("", "\r"))
    )
    chunk_key = struct("block", call_function("div", "row", lit(piece_lines))).alias(
        "place"
    )
    sorted_lines = sort_array(collect_list(struct("row", "content")))["content"].alias(
        "lines"
    )
    chunks_df = checkpoint_dataframe(
        lines_df.groupBy("file_id", "created_at", "file_name", chunk_key).agg(
            sorted_lines
        )
    )

    file_window = Window.partitionBy("file_id").orderBy("place")
    line_count = size("lines")
    first_line = get("lines", 0)
    chunk_metadata_df = chunks_df.select(
        "file_id",
        "place",
        when(rank().over(file_window) > 1, first(first_line).over(file_window)).alias(
            "header"
        ),
        greatest(F.sum(line_count).over(file_window) - line_count - 1, lit(0)).alias(
            "lines_before"
        ),
    )
    content = concat(concat_ws("\n", "header", "lines"), lit("\n"))
    with_header_df = chunks_df.join(chunk_metadata_df, ["file_id", "place"]).withColumn(
        "content", content
    )
    return with_header_df.select(*RAW_FILES.names, "lines_before")


def staged_files_in(
    reader: Reader, path: str, default_date: date | None = None
) -> DataFrame:
    """Read ``*.csv`` files from ``batch_date=<day>`` partition directories.

    The version comes from a ``version=<n>`` directory at any level and defaults to 0. Files
    outside a date partition are assigned ``default_date``, or skipped if it is not set.
    """
    partition_columns = {
        "batch_date": coalesce(
            valid_date(_extract_partition_value("batch_date")), lit(default_date)
        ),
        "version": coalesce(whole_number(_extract_partition_value("version")), lit(0)),
    }
    files_df = _read_text_files(reader, path, wholetext=True).withColumns(
        partition_columns
    )
    return files_df.filter(col("batch_date").isNotNull()).select(*STAGED_FILES.names)


def _read_text_files(reader: Reader, path: str, **options: str | bool) -> DataFrame:
    text_df = reader.text(
        path, pathGlobFilter="*.csv", recursiveFileLookup=True, **options
    )
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("created_at"),
        ltrim("value", lit("\N{BYTE ORDER MARK}")).alias("content"),
    )


def _extract_partition_value(column_name: str) -> Column:
    return regexp_extract("file_path", f".*/{column_name}=([^/]*)/", 1)
