"""Daily load for append-only tables, whose existing rows must never be rewritten."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_micros
from pyspark.sql.types import StructType

from epitally.functions.measures import sum_columns
from epitally.functions.values import is_in_dates
from epitally.operators.calendar import ReportingCalendar
from epitally.operators.indices import compute_indices_per_window
from epitally.operators.validation import get_valid_records, get_rejected_records
from epitally.schemas import (
    BIGINT,
    DAILY_COUNTS,
    DATE,
    STATE_DAILY,
    STATE_INDICES,
    schema,
)
from epitally.session import cached
from epitally.sinks.journal import AppendJournal
from epitally.sinks.tables import PartitionedTable
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import LINE_REPORT_COLUMNS, scan_staged_files
from epitally.storage import Folder

logger = logging.getLogger(__name__)

Upload = tuple[date, int]
UPLOAD_KEY = ["batch_date", "version"]
# An upload's window includes the rows for `date` from upload version `origin` (history if null).
WINDOW_PARTS_SCHEMA = schema(batch_date=DATE, version=BIGINT, date=DATE, origin=BIGINT)


def versioned_indices_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the indices table with a ``version`` column, null for rows not appended by an upload."""
    table_schema = StructType([*STATE_INDICES, *schema(version=BIGINT)])
    return PartitionedTable(warehouse.spark, warehouse.indices.path, table_schema)


def append_daily_runs(
    staged_files: DataFrame, warehouse: Warehouse, rejects_path: str
) -> None:
    """Append each new upload's rows to history and its computed indices to the indices table.

    An upload is the set of files for one batch date and version, and must be complete before this
    runs. Uploads are applied in arrival order, and each sees all earlier rows, including superseded
    versions. All pending uploads are processed in a single pass, and none is appended twice.
    """
    warehouse.create()
    report_cols = [*UPLOAD_KEY, *LINE_REPORT_COLUMNS]
    rejects_table = PartitionedTable.for_rows(
        scan_staged_files(staged_files).select(*report_cols),
        f"{rejects_path}/upload_lines",
        "batch_date",
    )
    tables = {
        "state_daily": warehouse.history,
        "state_indices": versioned_indices_table(warehouse),
        "rejected": rejects_table,
    }
    journal = AppendJournal(
        Folder(warehouse.spark, f"{warehouse.root}/_uploads"), tables
    )
    processed = journal.sources()
    uploads = [
        upload
        for upload in _list_uploads_by_arrival(staged_files)
        if _format_upload_name(upload) not in processed
    ]
    if not uploads:
        logger.info("All staged uploads are in %s already.", warehouse.root)
        return

    upload_keys = broadcast(
        warehouse.spark.createDataFrame(uploads, "batch_date date, version long")
    )
    files = staged_files.filter(is_in_dates({day for day, _ in uploads}, "batch_date"))
    with cached(
        scan_staged_files(files.join(upload_keys, UPLOAD_KEY, "left_semi"))
    ) as validated_lines:
        valid_records = get_valid_records(validated_lines, STATE_DAILY, "version")
        rows_by_table = {
            "state_daily": valid_records,
            "state_indices": _compute_upload_indices(uploads, valid_records, warehouse),
            "rejected": get_rejected_records(validated_lines).select(*report_cols),
        }
        journal.append(rows_by_table, map(_format_upload_name, uploads))


def _list_uploads_by_arrival(staged_files: DataFrame) -> list[Upload]:
    arrival_times = staged_files.groupBy(*UPLOAD_KEY).agg(
        F.max(unix_micros("created_at")).alias("at")
    )
    return [
        (day, version)
        for _, day, version in sorted(arrival_times.select("at", *UPLOAD_KEY).collect())
    ]


def _format_upload_name(upload: Upload) -> str:
    return "{}-v{}".format(*upload)


def _compute_upload_indices(
    uploads: list[Upload], records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    non_empty_uploads = set(
        map(tuple, records.select("date", "version").distinct().collect())
    )
    origins_by_date = {day: [None] for day in warehouse.history.dates()}
    window_parts = []
    for day, version in uploads:
        lookback_dates = ReportingCalendar(origins_by_date).before(
            day, warehouse.settings.history_dates
        )
        window_parts += [
            (day, version, window_date, origin)
            for window_date in lookback_dates
            for origin in origins_by_date[window_date]
        ]
        if (day, version) in non_empty_uploads:
            window_parts.append((day, version, day, version))
            origins_by_date.setdefault(day, []).append(version)

    history = warehouse.history.read(
        {window_date for _, _, window_date, origin in window_parts if origin is None}
    )
    daily_totals = (
        history.unionByName(records, allowMissingColumns=True)
        .groupBy(
            col("date").alias("day"), col("version").alias("by"), "state", "population"
        )
        .agg(*sum_columns(DAILY_COUNTS))
    )
    windows = broadcast(
        warehouse.spark.createDataFrame(window_parts, WINDOW_PARTS_SCHEMA)
    )
    join_condition = (col("day") == col("date")) & col("by").eqNullSafe(col("origin"))
    indices = compute_indices_per_window(
        daily_totals.join(windows, join_condition),
        warehouse.areas(),
        UPLOAD_KEY,
        warehouse.settings,
    )
    return indices.withColumnRenamed("batch_date", "date")
