"""End-to-end pipeline in one job: feed responses, topic, archive, staging, history and indices."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from epitally.operators.messages import to_archive_rows
from epitally.operators.rollup import rollup
from epitally.operators.validation import (
    get_valid_records,
    validate_for_rollup,
    get_rejected_records,
)
from epitally.schemas import STATE_DAILY, STATE_GEO
from epitally.session import cached
from epitally.sinks.csv_folders import RawArchive, StagingArea, lines_to_records
from epitally.sinks.journal import AppendJournal
from epitally.sinks.tables import PartitionedTable
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.storage import Folder
from epitally.streaming.publisher import publish_ready_days

logger = logging.getLogger(__name__)


def run_pipeline(responses: DataFrame, areas: DataFrame, root: str) -> Warehouse:
    """Incrementally process a stream of feed responses through every stage, writing under ``root``.

    Each publication is parsed once. Its records are appended to the archive, and their state totals
    to an intermediate table from which only the affected dates are staged and loaded. If a run is
    interrupted, the next run completes the pending work first.
    """
    spark = responses.sparkSession
    topic = Topic(spark, f"{root}/topic")
    archive = RawArchive(spark, f"{root}/archive")
    totals_table = PartitionedTable(spark, f"{root}/sums", STATE_DAILY)
    rejects_table = PartitionedTable.for_rows(
        validate_for_rollup(archive.records([])),
        f"{root}/rejects/unstaged_records",
        "batch_date",
    )
    staging = StagingArea(spark, f"{root}/staged")
    warehouse = Warehouse(spark, f"{root}/warehouse")

    def stage_and_load(appended_dates: dict[str, list[date]]) -> None:
        if dates := appended_dates["sums"]:
            staging.stage(rollup(totals_table.read(dates)))
            warehouse.load_days(staging.days(dates), dates)

    publish_ready_days(responses, topic, f"{root}/publisher").awaitTermination()
    warehouse.create()
    _reload_areas_if_changed(areas, warehouse, Folder(spark, f"{root}/area_lists"))
    tables = {"archive": archive, "sums": totals_table, "dropped": rejects_table}
    journal = AppendJournal(Folder(spark, f"{root}/journal"), tables, stage_and_load)
    new_publications = sorted(set(topic.publications()) - journal.sources())
    if not new_publications:
        logger.info("All messages in %s are loaded already.", topic.folder.path)
        return warehouse
    messages = topic.read(new_publications).withColumnRenamed("feed_date", "batch_date")
    with cached(to_archive_rows(messages)) as archive_rows:
        records = validate_for_rollup(lines_to_records(archive_rows))
        state_totals = rollup(get_valid_records(records, STATE_DAILY))
        journal.append(
            {
                "archive": archive_rows,
                "sums": state_totals,
                "dropped": get_rejected_records(records),
            },
            new_publications,
        )
    return warehouse


def _reload_areas_if_changed(
    areas: DataFrame, warehouse: Warehouse, marker_folder: Folder
) -> None:
    """Reload the areas and rebuild the indices if the area checksum changed since the last load."""
    checksum = (
        areas.to(STATE_GEO)
        .distinct()
        .agg(bit_xor(xxhash64("state", "area")))
        .first()[0]
    )
    load_count = len(marker_folder.names("load-*"))
    if not marker_folder.has(f"load-{load_count}-of-{checksum}"):
        warehouse.load_areas(areas)
        if warehouse.history.dates():
            warehouse.rebuild_indices()
        marker_folder.mark(f"load-{load_count + 1}-of-{checksum}")
