"""Persist the inputs received for each day so that results do not depend on arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from epitally.operators.calendar import collect_dates
from epitally.sinks.tables import BatchLog


class Inbox(BatchLog):
    """Log of all messages or files received for each batch date, across all versions.

    A day's inputs span multiple micro-batches, so a day is always rebuilt from this log and never
    from a single batch.
    """

    def __init__(self, spark: SparkSession, path: str, log_schema: StructType) -> None:
        super().__init__(spark, path, log_schema, "batch_date")

    def receive(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Store a batch and return the dates whose latest version it added rows to.

        Dates that received only superseded versions need no reprocessing.
        """
        self.record(batch_df, batch_id)
        latest_batch_id = F.max(struct("version", "batch_id"))["batch_id"].alias(
            "batch_id"
        )
        latest_batches = (
            self.read(self.days_of(batch_id)).groupBy("batch_date").agg(latest_batch_id)
        )
        return collect_dates(
            latest_batches.filter(col("batch_id") == batch_id), "batch_date"
        )
