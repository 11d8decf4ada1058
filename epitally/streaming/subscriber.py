"""Subscribers that load topic messages into the raw archive or directly into history and indices.

For each day, only the latest message per chunk of the highest version is used.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from epitally.operators.calendar import collect_dates
from epitally.operators.json_records import DECLARED_FIELDS_SCHEMA, explode_records
from epitally.operators.messages import (
    to_archive_rows,
    is_malformed,
    deduplicate_messages,
    parse_messages,
    filter_valid_messages,
)
from epitally.operators.rollup import rollup
from epitally.operators.validation import (
    STATUS_OK,
    validate_for_rollup,
    get_rejected_records,
    cast_fields,
)
from epitally.operators.versions import CHUNK_KEY, PUBLISH_ORDER, get_current_messages
from epitally.schemas import (
    BIGINT,
    DATE,
    MEASURE_TYPES,
    MESSAGES,
    STATE_DAILY,
    STRING,
    TIMESTAMP,
    schema,
)
from epitally.session import cached
from epitally.sinks.csv_folders import RawArchive
from epitally.sinks.tables import BatchLog
from epitally.sinks.warehouse import Warehouse
from epitally.storage import Folder
from epitally.streaming.inbox import Inbox
from epitally.streaming.runner import write_batch_rejects, start

logger = logging.getLogger(__name__)

# Columns that determine whether a message is current.
HEADER = {
    "batch_date": DATE,
    "version": BIGINT,
    "chunk": BIGINT,
    "publish_time": TIMESTAMP,
    "message_id": BIGINT,
}
MESSAGE_SUMS = schema(
    batch_date=DATE, message_id=BIGINT, date=DATE, state=STRING, **MEASURE_TYPES
)


def archive_messages(
    messages: DataFrame, archive: RawArchive, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Archive each day's current records, preserving all fields and values as received.

    Empty payloads are skipped and malformed messages are quarantined. New chunks of a day's current
    version are appended. A day is rewritten only if a batch supersedes one of its archived messages.
    """
    inbox_schema = schema(**HEADER, data=STRING)
    inbox = Inbox(messages.sparkSession, f"{folder}/inbox", inbox_schema)
    append_markers = Folder(messages.sparkSession, f"{folder}/appending")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_messages(batch_df).drop("objects")) as parsed_df:
            _quarantine_malformed_messages(parsed_df, folder, batch_id)
            changed_dates = inbox.receive(filter_valid_messages(parsed_df), batch_id)
        # A replayed batch may already have appended some rows, so rewrite all of its dates.
        existing_dates = (
            []
            if append_markers.has(str(batch_id))
            else inbox.known_before(batch_id, changed_dates)
        )
        append_dates = (
            _get_append_only_days(inbox.read(existing_dates), batch_id)
            if existing_dates
            else []
        )
        if append_dates:
            append_markers.mark(str(batch_id))
            incoming_messages = get_current_messages(
                inbox.read(append_dates).filter(col("batch_id") == batch_id)
            )
            new_chunks = incoming_messages.join(
                inbox.before(batch_id, append_dates), CHUNK_KEY, "left_anti"
            )
            archive.append(to_archive_rows(new_chunks))
        if rewrite_dates := set(changed_dates) - set(append_dates):
            archive.land(get_current_messages(inbox.read(rewrite_dates)))

    return start(_select_message_columns(messages), process_batch, folder, interval)


def index_messages(
    messages: DataFrame, warehouse: Warehouse, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Keep history and indices in sync with the per-state sums of each day's current messages.

    Each message is parsed once on arrival, and only its sums per date and state are stored. Records
    are aggregated by their own date, which may differ from the batch date, so revising one day can
    also change others. A date loaded by another job is overwritten once its own messages contain a
    valid record. Until then, records for it from other batch dates are logged but not loaded.
    """
    spark = messages.sparkSession
    inbox_schema = schema(**HEADER, dates=ArrayType(DATE))
    inbox = Inbox(spark, f"{folder}/inbox", inbox_schema)
    sums_log = BatchLog(spark, f"{folder}/sums", MESSAGE_SUMS, "date")
    ownership_markers = Folder(spark, f"{folder}/own_dates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _validate_message_records(deduplicate_messages(batch_df))
        ) as validated_df:
            _quarantine_malformed_messages(validated_df, folder, batch_id)
            lineage_columns = ["batch_date", "message_id"]
            records = filter_valid_messages(validated_df).withColumn(
                "status", col("record_status")
            )
            rejected_records = get_rejected_records(records).select(
                *lineage_columns, "position", "record", "status"
            )
            write_batch_rejects(rejected_records, folder, "records", batch_id)
            valid_records = records.filter(col("status") == STATUS_OK)
            sums_log.record(
                rollup(valid_records, [*lineage_columns, "date", "state"]), batch_id
            )
            dates_per_message = records.groupBy(*HEADER).agg(
                collect_set("date").alias("dates")
            )
            changed_dates = inbox.receive(dates_per_message, batch_id)

        # Include superseded messages, because their contributions to each date must be retracted.
        affected_dates = collect_dates(
            inbox.read(changed_dates).select(explode("dates").alias("date"))
        )
        source_batch_dates = dict(
            sums_log.read(affected_dates)
            .groupBy("date")
            .agg(collect_set("batch_date"))
            .collect()
        )
        if claimed_dates := _claim_replaceable_dates(
            source_batch_dates, warehouse, ownership_markers
        ):
            batch_dates = {
                batch_date
                for day in claimed_dates
                for batch_date in source_batch_dates[day]
            }
            current_messages = get_current_messages(inbox.read(batch_dates), "batch_id")
            current_sums = sums_log.read(claimed_dates).join(
                current_messages, ["message_id", "batch_id"], "left_semi"
            )
            warehouse.load_days(rollup(current_sums), claimed_dates)

    warehouse.create()
    return start(_select_message_columns(messages), process_batch, folder, interval)


def _select_message_columns(messages: DataFrame) -> DataFrame:
    """Select the message columns, plus the publisher's ``feed_date`` if the source provides it."""
    return messages.select(
        *MESSAGES.names, *{"feed_date"}.intersection(messages.columns)
    )


def _validate_message_records(messages: DataFrame) -> DataFrame:
    """Return one typed row per record of each valid message, and one row for any other message.

    The result gets cached, so raw text is retained only where it will be quarantined: the ``data``
    of a malformed message, and any ``record`` whose ``record_status`` is not ok.
    """
    objects = when(col("status") == STATUS_OK, col("objects")).otherwise(
        array(lit(None))
    )
    parsed_df = parse_messages(messages, DECLARED_FIELDS_SCHEMA).withColumns(
        {
            "objects": objects,
            "data": when(is_malformed(), col("data")),
            "message_status": col("status"),
        }
    )
    return validate_for_rollup(
        explode_records(parsed_df, *HEADER, "data", "message_status")
    ).select(
        *HEADER,
        "data",
        col("message_status").alias("status"),
        "position",
        when(col("status") != STATUS_OK, col("record")).alias("record"),
        col("status").alias("record_status"),
        *cast_fields(STATE_DAILY),
    )


def _get_append_only_days(inbox_df: DataFrame, batch_id: int) -> list[date]:
    """Return the dates for which a batch has neither a higher version nor a newer copy of a chunk."""
    is_earlier_batch = col("batch_id") < batch_id
    publish_order = struct(*PUBLISH_ORDER)
    chunk_flags = inbox_df.groupBy(*CHUNK_KEY).agg(
        (F.max(publish_order) == F.max(when(is_earlier_batch, publish_order))).alias(
            "stands"
        )
    )
    version_flags = chunk_flags.groupBy("batch_date", "version").agg(
        bool_and("stands").alias("stands")
    )
    date_flags = version_flags.groupBy("batch_date").agg(
        max_by("stands", "version").alias("stands")
    )
    return collect_dates(date_flags.filter("stands"), "batch_date")


def _claim_replaceable_dates(
    source_batch_dates: dict[date, list[date]],
    warehouse: Warehouse,
    ownership_markers: Folder,
) -> list[date]:
    """Mark and return the dates this job may overwrite, given all source batch dates for each."""
    stored_dates = set(warehouse.history.dates())
    claimed_dates = []
    for day, batch_dates in sorted(source_batch_dates.items()):
        if (
            day in batch_dates
            or day not in stored_dates
            or ownership_markers.has(str(day))
        ):
            ownership_markers.mark(str(day))
            claimed_dates.append(day)
        else:
            logger.warning(
                "%s was loaded by another job; stray records do not replace it.", day
            )
    return claimed_dates


def _quarantine_malformed_messages(
    parsed_df: DataFrame, folder: str, batch_id: int
) -> None:
    malformed_df = parsed_df.filter(is_malformed()).select(*MESSAGES.names, "status")
    write_batch_rejects(malformed_df, folder, "messages", batch_id)
