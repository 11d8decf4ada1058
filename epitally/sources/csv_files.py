"""Parsers for CSV files with per-file headers: raw county files and staged daily state files.

The input has one row per file, with its text in ``content``. Fields are matched by header name,
and empty or missing fields are null. An unnamed column is a row index and is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    concat,
    get,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from epitally.functions.csv_text import non_empty_lines, split_fields
from epitally.operators.rows import with_column_evaluated_once
from epitally.operators.validation import (
    first_failed_check,
    has_invalid_measure,
    has_date_mismatch,
)
from epitally.schemas import COUNTY_DAILY, STATE_DAILY

# Columns needed to locate a rejected line and explain why it was rejected.
LINE_REPORT_COLUMNS = ["file_id", "line_no", "line", "status"]


def parse_csv_lines(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse files into one row per non-empty data line, keeping all columns except ``content``.

    Adds a 1-based ``line_no``, the raw ``line``, the file's ``header``, the line's ``fields``, and
    a ``record`` with the fields of ``schema``. Names are resolved once per file, not per line.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    split_df = with_column_evaluated_once(
        files_df, "lines", non_empty_lines(col("content"))
    )
    positions = array(
        *[array_position("header", name).cast("int") - 1 for name in schema.names]
    )
    lines_df = (
        split_df.withColumn("header", split_fields(get("lines", 0)))
        .withColumn("places", positions)
        .select(
            *passthrough_columns,
            "header",
            "places",
            posexplode("lines").alias("line_no", "line")
        )
        .filter(col("line_no") > 0)
    )
    values = [
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(schema.names)
    ]
    fields_df = with_column_evaluated_once(
        lines_df, "fields", split_fields(col("line"))
    )
    return with_column_evaluated_once(fields_df, "record", struct(*values)).drop(
        "places"
    )


def has_wrong_field_count() -> Column:
    """Check whether a line's field count differs from its file's header."""
    return array_size("fields") != array_size("header")


def extract_extra_fields(schema: StructType) -> Column:
    """Return ``name=value`` for each non-empty field not in ``schema``, in header order."""

    def format_extra_field(name: Column, value: Column) -> Column:
        return when(~name.isin(schema.names), concat(name, lit("="), value))

    return array_compact(zip_with("header", "fields", format_extra_field))


def scan_raw_files(files_df: DataFrame) -> DataFrame:
    """Parse raw county files, offsetting line numbers by ``lines_before`` for chunked input."""
    line_offset = col("lines_before") if "lines_before" in files_df.columns else lit(0)
    chunks_df = files_df.select(
        "file_id", "file_name", "content", line_offset.alias("lines_before")
    )
    lines_df = parse_csv_lines(chunks_df, COUNTY_DAILY)
    return lines_df.withColumn(
        "line_no", lines_df.line_no + lines_df.lines_before
    ).drop("lines_before")


def scan_staged_files(files_df: DataFrame) -> DataFrame:
    """Parse staged files and add a validation ``status`` to each line.

    The rejection reasons are ``field_count``, ``wrong_date`` (the line's date does not match its
    file's batch date) and ``bad_number``.
    """
    lines_df = parse_csv_lines(
        files_df.select("file_id", "batch_date", "version", "content"), STATE_DAILY
    )
    status = first_failed_check(
        field_count=has_wrong_field_count(),
        wrong_date=has_date_mismatch("batch_date"),
        bad_number=has_invalid_measure(),
    )
    return lines_df.withColumn("status", status).drop("header", "fields")
