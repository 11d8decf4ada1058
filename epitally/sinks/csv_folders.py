"""CSV sinks: the raw record archive and the staging area for daily state totals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

from epitally.formats import CSV
from epitally.operators.messages import to_archive_rows
from epitally.schemas import COUNTY_DAILY, DATE, RAW_ARCHIVE, STATE_DAILY
from epitally.sinks.tables import PartitionedTable


class RawArchive(PartitionedTable):
    """Raw county records, partitioned by batch date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RAW_ARCHIVE, "batch_date", CSV)

    def land(self, messages: DataFrame) -> None:
        """Write the records of validated messages, overwriting their ``batch_date`` partitions."""
        self.replace(to_archive_rows(messages))

    def records(self, days: Collection[date] | None = None) -> DataFrame:
        """Read archived records, optionally by batch date. See :func:`lines_to_records`."""
        return lines_to_records(self.read(days))


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Reshape archive lines into ``batch_date``, a ``record`` struct of strings and ``extras``."""
    return lines.select(
        "batch_date", struct(*COUNTY_DAILY.names).alias("record"), "extras"
    )


class StagingArea(PartitionedTable):
    """Daily state totals, partitioned by date. Each file has all columns of the history table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*STATE_DAILY, StructField("batch_date", DATE)])
        super().__init__(spark, path, schema, "batch_date", CSV)

    def stage(self, days: DataFrame) -> None:
        """Stage daily state totals, overwriting the partitions for their dates."""
        self.replace(days.withColumn("batch_date", col("date")))

    def days(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the staged rows, optionally filtered by date."""
        return self.read(days).drop("batch_date")
