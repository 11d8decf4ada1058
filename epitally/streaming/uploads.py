"""Streaming job that loads staged files into history and indices as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epitally.operators.validation import get_valid_records, get_rejected_records
from epitally.operators.versions import filter_latest_version
from epitally.schemas import STAGED_FILES, STATE_DAILY
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import LINE_REPORT_COLUMNS, scan_staged_files
from epitally.streaming.inbox import Inbox
from epitally.streaming.runner import write_batch_rejects, start


def load_uploads(
    staged_files: DataFrame,
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite each uploaded day in history and recompute the indices whose windows include it.

    A day consists of all files of its highest version, so late and corrected days are loaded like
    new ones, and a version older than the loaded one is ignored.
    """
    inbox = Inbox(staged_files.sparkSession, f"{folder}/inbox", STAGED_FILES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_lines = get_rejected_records(scan_staged_files(batch_df)).select(
            *LINE_REPORT_COLUMNS
        )
        write_batch_rejects(rejected_lines, folder, "staged_lines", batch_id)
        changed_dates = inbox.receive(batch_df, batch_id)
        if changed_dates:
            current_files = filter_latest_version(
                inbox.read(changed_dates)
            ).dropDuplicates(["file_id"])
            warehouse.load_days(
                get_valid_records(scan_staged_files(current_files), STATE_DAILY),
                changed_dates,
            )

    warehouse.create()
    return start(staged_files, process_batch, folder, interval)
