"""A merge-on-read table for streaming upserts, with write cost proportional to batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from epitally.schemas import BIGINT
from epitally.sinks.tables import DATA_FILE_GLOB, PartitionedTable

COMPACTED_MARKER = ".compacted"
MIN_DELTAS_TO_COMPACT = 8


class MergeOnReadTable:
    """A table with one row per key, stored as a base plus per-batch deltas and merged on read.

    ``merge`` reduces its input to one row per key. A batch compacts the table into a new base once
    the deltas reach the size of the current one, so compaction cost is bounded by write cost. No
    file is modified or deleted; a retention policy may remove the ``batch_id`` partitions that
    precede the latest base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        schema_with_batch_id = StructType([*schema, StructField("batch_id", BIGINT)])
        self._parts = PartitionedTable(spark, path, schema_with_batch_id, "batch_id")
        self._merge = merge

    def read(self) -> DataFrame:
        """Read the current snapshot by merging the base and its deltas."""
        return self._merge(self._parts.read(self._current_parts()).drop("batch_id"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows into the table. Replaying a batch is idempotent."""
        folder = self._parts.folder
        marker = f"{COMPACTED_MARKER}={batch_id}"
        prior_batch_ids = self._current_parts(before=batch_id)
        sizes = [
            folder.size(f"batch_id={prior_id}/{DATA_FILE_GLOB}")
            for prior_id in prior_batch_ids
        ]
        if len(sizes) > MIN_DELTAS_TO_COMPACT and sum(sizes[1:]) >= sizes[0]:
            df = df.unionByName(self._parts.read(prior_batch_ids).drop("batch_id"))
            # The marker only applies once its partition exists, so readers never see duplicates.
            folder.mark(marker)
        self._parts.replace(self._merge(df).withColumn("batch_id", lit(batch_id)))

    def _current_parts(self, before: float = float("inf")) -> list[int]:
        """Return the batch IDs of the latest base and its subsequent deltas."""
        batch_ids = sorted(
            batch_id for batch_id in self._numbers("batch_id") if batch_id < before
        )
        base_id = max(
            self._numbers(COMPACTED_MARKER).intersection(batch_ids), default=0
        )
        return [batch_id for batch_id in batch_ids if batch_id >= base_id]

    def _numbers(self, prefix: str) -> set[int]:
        return {
            int(name.partition("=")[2])
            for name in self._parts.folder.names(f"{prefix}=*")
        }
