"""Partitioned file-based tables, written with Spark's native writer and overwritten by partition."""

import logging
from collections.abc import Collection, Iterable, Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from epitally.formats import PARQUET, FileFormat
from epitally.schemas import BIGINT
from epitally.storage import Folder

logger = logging.getLogger(__name__)

Partition = date | int | str | None

# Spark's directory name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark treats every file as data unless its name starts with an underscore or a dot.
DATA_FILE_GLOB = "[^_.]*"
STARTED_MARKER = ".started"
LOADED_MARKER = ".loaded"
EMPTIED_MARKER = ".emptied"


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class PartitionedTable:
    """A table partitioned by a single column, usually the date.

    Writes shuffle rows by the partition column unless ``rebalance`` is disabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "date",
        file_format: FileFormat = PARQUET,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.layout = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.rebalance = rebalance

    @staticmethod
    def for_rows(
        rows: DataFrame, path: str, partition_by: str = "date"
    ) -> "PartitionedTable":
        """Define a Parquet table with the schema of ``rows``, without writing anything."""
        return PartitionedTable(
            rows.sparkSession, path, rows.schema.toNullable(), partition_by
        )

    def empty_copy(self, path: str) -> "PartitionedTable":
        """Define a table with the same schema and format at ``path``, without writing anything."""
        return PartitionedTable(
            self.spark, path, self.layout, self.partition_by, self.file_format
        )

    def without_rebalancing(self) -> "PartitionedTable":
        """Return a handle to the same table that writes without a rebalance shuffle."""
        table = copy(self)
        table.rebalance = False
        return table

    def create(self) -> None:
        """Create the table if it does not exist. Existing data is preserved."""
        self.folder.create()

    def create_from(self, rows: DataFrame) -> None:
        """Run the initial load from ``rows``, unless a load has already completed."""
        if not self.is_loaded():
            self.overwrite(rows)

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed. A partial write does not count."""
        if self.folder.has(STARTED_MARKER):
            return self.folder.has(LOADED_MARKER)
        return bool(self._partitions())

    def register(self, name: str) -> None:
        """Register the table in the catalog. Call again to make later writes visible there."""
        self.create()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.layout.toDDL()}) "
            f"USING {self.file_format.name} PARTITIONED BY ({self.partition_by}) LOCATION :path",
            {"name": name, "path": self.folder.absolute_path()},
        )
        self.spark.catalog.recoverPartitions(name)

    def dates(self) -> list[date]:
        """Return the sorted dates of non-empty partitions, using only directory listings."""
        truncated_partitions = _parse_partition_values(
            self.folder.names(f"{EMPTIED_MARKER}=*")
        )
        empty = {value for value in truncated_partitions if not self._data_file(value)}
        return sorted(
            map(date.fromisoformat, self._partitions() - empty - {NULL_PARTITION})
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        existing = self._partitions()
        selected = (
            existing
            if partitions is None
            else existing & set(map(_format_partition_value, partitions))
        )
        if not selected:
            return create_empty_dataframe(self.spark, self.layout)
        paths = (
            [self.path]
            if selected == existing
            else [self._path_of(value) for value in selected]
        )
        reader = self.file_format.reader(self.spark, self.layout).option(
            "basePath", self.path
        )
        return reader.load(sorted(paths)).select(*self.layout.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(self._writer(rows).mode("append"))

    def take_files_of(self, source: "PartitionedTable") -> None:
        """Move the data files of an :meth:`empty_copy` into this table. The move is resumable."""
        for relative_path in source.folder.relative_paths(
            f"{self.partition_by}=*/{DATA_FILE_GLOB}"
        ):
            source.folder.move_to(self.folder, relative_path)
        self.folder.mark(LOADED_MARKER)

    def replace(self, rows: DataFrame, partitions: Collection[Partition] = ()) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others untouched.

        Any partition listed in ``partitions`` that has no new rows is truncated.
        """
        old_files = {
            value: self._data_file(value)
            for value in map(_format_partition_value, partitions)
        }
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        self._write(writer)
        for value, old_file in old_files.items():
            # A dynamic overwrite skips partitions without new rows, so their files remain.
            if old_file and self.folder.has(old_file):
                self._replace_with_no_rows(value)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Old rows stay readable until the new ones are computed."""
        self.replace(rows, self._partitions())

    def _partition_columns(self) -> Sequence[str]:
        return [self.partition_by]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        typed_df = rows.to(self.layout)
        output_df = (
            typed_df.hint("rebalance", self.partition_by)
            if self.rebalance
            else typed_df
        )
        return self.file_format.writer(output_df).partitionBy(
            *self._partition_columns()
        )

    def _write(self, writer: DataFrameWriter) -> None:
        self.folder.mark(STARTED_MARKER)
        writer.save(self.path)
        self.folder.mark(LOADED_MARKER)
        logger.info("Wrote to %s.", self.path)

    def _replace_with_no_rows(self, value: str) -> None:
        logger.warning("%s is replaced by no rows.", self._path_of(value))
        # The directory remains, so the marker tells `dates` which partitions to check for data.
        self.folder.mark(f"{EMPTIED_MARKER}={value}")
        writer = self._writer(create_empty_dataframe(self.spark, self.layout)).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").save(self._path_of(value))

    def _partitions(self) -> set[str]:
        return _parse_partition_values(self.folder.names(f"{self.partition_by}=*"))

    def _path_of(self, value: str) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _data_file(self, value: str) -> str | None:
        partition_dir = f"{self.partition_by}={value}"
        file_name = self.folder.first_name(f"{partition_dir}/{DATA_FILE_GLOB}")
        return file_name and f"{partition_dir}/{file_name}"


class BatchLog(PartitionedTable):
    """A log of each micro-batch's rows, partitioned by date and ``batch_id``.

    A stream that accepts arbitrarily late data can never evict its state. Keeping that state here
    instead of in the state store means old dates cost nothing until a late row needs them. A
    replayed batch overwrites only its own rows, so each batch is counted exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        file_format: FileFormat = PARQUET,
        rebalance: bool = True,
    ) -> None:
        schema_with_batch_id = StructType([*schema, StructField("batch_id", BIGINT)])
        super().__init__(
            spark, path, schema_with_batch_id, partition_by, file_format, rebalance
        )

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` under the given batch ID."""
        self.replace(rows.withColumn("batch_id", lit(batch_id)))

    def days_of(self, batch_id: int) -> list[date]:
        """Return the sorted dates for which a batch wrote rows."""
        partition_dirs = self.folder.parent_names(
            f"{self.partition_by}=*/batch_id={batch_id}"
        )
        return sorted(map(date.fromisoformat, _parse_partition_values(partition_dirs)))

    def known_before(self, batch_id: int, days: Collection[date]) -> list[date]:
        """Return the subset of ``days`` that have rows from an earlier batch."""
        batch_dirs = {
            day: self.folder.names(f"{self.partition_by}={day}/batch_id=*")
            for day in days
        }
        return [
            day
            for day in days
            if any(
                int(value) < batch_id
                for value in _parse_partition_values(batch_dirs[day])
            )
        ]

    def of_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch."""
        df = self.read(self.days_of(batch_id))
        return df.filter(col("batch_id") == batch_id).drop("batch_id")

    def before(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read the rows that earlier batches wrote for ``days``."""
        return self.read(days).filter(col("batch_id") < batch_id).drop("batch_id")

    def _partition_columns(self) -> Sequence[str]:
        return [self.partition_by, "batch_id"]


def write_rejects(rows: DataFrame, path: str) -> None:
    """Write rejected rows for inspection, overwriting those from any previous run."""
    PARQUET.writer(rows.hint("rebalance")).mode("overwrite").save(path)


def _parse_partition_values(names: Iterable[str]) -> set[str]:
    return {name.partition("=")[2] for name in names}


def _format_partition_value(partition: Partition) -> str:
    return NULL_PARTITION if partition is None else str(partition)
