"""Daily job that loads one day of staged data and computes its indices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators.indices import state_indices
from epitally.operators.validation import get_valid_records, get_rejected_records
from epitally.operators.versions import filter_latest_version
from epitally.schemas import STATE_DAILY
from epitally.session import cached
from epitally.sinks.tables import write_rejects
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import LINE_REPORT_COLUMNS, scan_staged_files


def get_staged_lines(staged_files: DataFrame, run_date: date) -> DataFrame:
    """Return the lines of the latest staged version for ``run_date``, with validation status."""
    return scan_staged_files(
        filter_latest_version(staged_files.filter(col("batch_date") == run_date))
    )


def run_daily_load(
    staged_files: DataFrame, run_date: date, warehouse: Warehouse, rejects_path: str
) -> None:
    """Overwrite the ``run_date`` partition of history and indices from the latest staged version.

    Only that day's files are parsed and only its history window is read. The load is idempotent,
    and a rerun recovers from a failure between the two writes. If nothing is staged, the batch is
    empty and history is left unchanged.
    """
    warehouse.create()
    settings = warehouse.settings
    history = warehouse.history.read(
        warehouse.calendar().before(run_date, settings.history_dates)
    )
    with cached(get_staged_lines(staged_files, run_date)) as lines:
        rejected_lines = get_rejected_records(lines).select(*LINE_REPORT_COLUMNS)
        write_rejects(
            rejected_lines, f"{rejects_path}/staged_lines/run_date={run_date}"
        )
        batch = get_valid_records(lines, STATE_DAILY)
        if not staged_files.filter(col("batch_date") == run_date).isEmpty():
            warehouse.history.replace(batch, [run_date])
        indices = state_indices(batch, history, warehouse.areas(), run_date, settings)
        warehouse.indices.replace(indices, [run_date])
