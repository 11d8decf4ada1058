"""Jobs that stage and compact the archive of raw county CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from epitally.operators.rollup import rollup
from epitally.operators.validation import (
    STATUS_OK,
    get_valid_records,
    validate_for_rollup,
    first_failed_check,
    get_rejected_records,
    cast_fields,
)
from epitally.schemas import COUNTY_DAILY, STATE_DAILY
from epitally.session import cached
from epitally.sinks.csv_folders import RawArchive, StagingArea
from epitally.sinks.tables import PartitionedTable, write_rejects
from epitally.sources.csv_files import (
    LINE_REPORT_COLUMNS,
    extract_extra_fields,
    has_wrong_field_count,
    scan_raw_files,
)


def stage_state_days(
    raw_files: DataFrame, staging: StagingArea, rejects_path: str
) -> None:
    """Aggregate raw files by each record's date and state, and stage the totals for the daily load.

    Measures are validated before aggregation. Invalid lines are written to ``rejects_path`` with
    their file name and rejection reason.
    """
    validated_lines = validate_for_rollup(
        scan_raw_files(raw_files), field_count=has_wrong_field_count()
    )
    with cached(validated_lines.drop("header", "fields")) as lines:
        write_rejects(
            get_rejected_records(lines).select("file_name", *LINE_REPORT_COLUMNS),
            f"{rejects_path}/unstaged_lines",
        )
        staging.stage(rollup(get_valid_records(lines, STATE_DAILY)))


def stage_archive(archive: RawArchive, staging: StagingArea, rejects_path: str) -> None:
    """Like :func:`stage_state_days`, but for the subscriber's archive, whose files share one header."""
    with cached(validate_for_rollup(archive.records())) as records:
        write_rejects(get_rejected_records(records), f"{rejects_path}/unstaged_records")
        staging.stage(rollup(get_valid_records(records, STATE_DAILY)))


def compact_archive(
    raw_files: DataFrame, path: str, rejects_path: str
) -> PartitionedTable:
    """Compact raw files into a single typed county table, partitioned by date, and return it.

    Every line with the expected field count is kept. Undeclared fields are stored in ``extras``.
    """
    status = first_failed_check(field_count=has_wrong_field_count())
    typed_lines = scan_raw_files(raw_files).select(
        "file_name",
        "file_id",
        "line_no",
        when(status != STATUS_OK, col("line")).alias("line"),
        status.alias("status"),
        *cast_fields(COUNTY_DAILY),
        extract_extra_fields(COUNTY_DAILY).alias("extras"),
    )
    with cached(typed_lines) as lines:
        write_rejects(
            get_rejected_records(lines).select("file_name", *LINE_REPORT_COLUMNS),
            f"{rejects_path}/uncompacted_lines",
        )
        valid_records = lines.filter(col("status") == STATUS_OK).drop(
            "file_name", "line", "status"
        )
        table = PartitionedTable.for_rows(valid_records, path)
        table.overwrite(valid_records)
    return table
