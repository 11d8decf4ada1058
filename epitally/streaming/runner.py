"""Helpers for running streaming queries with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.payloads import allow_duplicate_json_keys
from epitally.sinks.tables import PartitionedTable


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints in ``folder``.

    With an ``interval`` such as ``"1 hour"``, the query runs until stopped. Without one, it
    processes the available data and terminates. A failed batch is replayed with the same ID, so
    the handler must be idempotent.
    """
    # Micro-batches run in a cloned session, and their plans mix DataFrames from both sessions.
    allow_duplicate_json_keys(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def write_batch_rejects(
    rejected_df: DataFrame, folder: str, kind: str, batch_id: int
) -> None:
    """Write a batch's rejected rows to ``<folder>/rejects/<kind>``. Idempotent on replay."""
    output_df = rejected_df.withColumn("batch_id", lit(batch_id))
    PartitionedTable.for_rows(
        output_df, f"{folder}/rejects/{kind}", "batch_id"
    ).replace(output_df)
