"""Limit rows per partition for steps that hold an entire partition in memory.

Spark sizes partitions by compressed bytes and never splits a Parquet row group. At a few bytes per
row, either behavior can assign tens of millions of rows to a single task.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

ROWS_PER_TASK = 500_000
# Partitions up to this multiple of the target row count do not justify a shuffle.
TOLERATED_EXCESS = 3


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Count rows eagerly and return the number of partitions needed, or None if none is oversized."""
    partition_sizes = (
        rows.select(spark_partition_id().alias("origin")).groupBy("origin").count()
    )
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_rows <= TOLERATED_EXCESS * ROWS_PER_TASK:
        return None
    return ceil(total_rows / ROWS_PER_TASK)


def repartition_if_oversized(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition if any partition has too many rows. Triggers a Spark job to count them.

    Rows with the same key and source partition stay together, so partial aggregation by ``keys``
    remains effective. The source partition ID acts as a salt, so hot keys stay distributed.
    """
    num_partitions = estimate_partition_count(rows)
    return (
        rows.repartition(num_partitions, *keys, spark_partition_id())
        if num_partitions
        else rows
    )
