"""Targeted backfill that fetches only the (state, date) pairs missing from history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators.rollup import rollup
from epitally.operators.validation import (
    get_valid_records,
    validate_for_rollup,
    record_field,
    has_date_mismatch,
    get_rejected_records,
)
from epitally.schemas import STATE_DAILY
from epitally.session import cached, checkpoint_dataframe
from epitally.sinks.journal import AppendJournal
from epitally.sinks.tables import write_rejects
from epitally.sinks.warehouse import Warehouse
from epitally.sources.feed import REQUEST_KEY, parse_response_records
from epitally.sources.live_feed import Feed
from epitally.storage import Folder


def backfill_gaps(
    feed: Feed, min_date: date, max_date: date, warehouse: Warehouse, rejects_path: str
) -> None:
    """Append a history row for each missing (state, date) pair in the range that the feed provides.

    Dates after the latest date in history are not treated as gaps. Existing rows are unchanged, and
    only indices whose windows changed are rewritten. Records with a mismatched state or date, and
    any unfilled gaps, are written to ``rejects_path``. If a run fails between updating history and
    indices, the next run completes it.
    """
    history = warehouse.history
    journal = AppendJournal(
        Folder(warehouse.spark, f"{warehouse.root}/_refills"),
        {"state_daily": history},
        lambda appended_dates: warehouse.refresh_indices(appended_dates["state_daily"]),
    )
    existing_dates = history.dates()
    if not existing_dates or existing_dates[-1] < min_date:
        return
    existing_rows = history.read(
        [day for day in existing_dates if min_date <= day <= max_date]
    )
    gaps = _find_missing_state_days(
        feed.requests(min_date, min(max_date, existing_dates[-1])), existing_rows
    )
    responses = checkpoint_dataframe(feed.ask(gaps))
    records = validate_for_rollup(
        parse_response_records(responses),
        wrong_date=has_date_mismatch("feed_date"),
        wrong_state=~record_field("state").eqNullSafe(col("requested_state")),
    )
    write_rejects(get_rejected_records(records), f"{rejects_path}/feed_records")
    with cached(rollup(get_valid_records(records, STATE_DAILY))) as backfill_rows:
        unfilled_gaps = _find_missing_state_days(
            responses.select(*REQUEST_KEY, "outcome", "error"), backfill_rows
        )
        write_rejects(unfilled_gaps, f"{rejects_path}/open_gaps")
        if not backfill_rows.isEmpty():
            journal.append({"state_daily": backfill_rows})


def _find_missing_state_days(requests: DataFrame, state_daily: DataFrame) -> DataFrame:
    existing_keys = state_daily.select(
        col("date").alias("feed_date"), "state"
    ).distinct()
    return requests.join(existing_keys, REQUEST_KEY, "left_anti")
