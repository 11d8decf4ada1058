"""Spark helpers for the corpus operators: batched Arrow UDFs and intermediate tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from epitally.llm.arrays import slice_by_bytes
from epitally.session import scratch_folder

Kernel = Callable[[pa.Array], dict]
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker each hold two batches, which by default are 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(column: str) -> Column:
    """Return the column as ``text``, converting nulls to empty strings and replacing invalid UTF-8."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` after making this package importable on the workers."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_by_bucket(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each ``bucket`` group. Buckets are partitioned round-robin, not by hash."""
    bucketed_df = df.withColumn("bucket", col("bucket").cast("int"))
    partitioned_df = bucketed_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(func, schema)


def apply_text_kernel(
    spark: SparkSession, text_col: str, kernel: Kernel, schema: str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, returning a struct matching ``schema``.

    The kernel receives whole texts in chunks of about 1 MB. Only the text column is sent to Python.
    """
    ship_package_to_workers(spark)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for chunk_slice in slice_by_bytes(texts):
            values = kernel(texts[chunk_slice])
            columns = [pa.array(values[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(compute, return_type)(sanitize_text(text_col))


def with_kernel_columns(
    df: DataFrame, text_col: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Add the fields returned by ``apply_text_kernel`` as columns, replacing any of the same name."""
    result = apply_text_kernel(df.sparkSession, text_col, kernel, schema)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    Downstream steps can then tolerate executor loss. Upstream shuffle files are released
    immediately, so a job only needs disk space for its largest step rather than all steps combined.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with _override_spark_conf(spark, STEP_SPARK_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by content hash."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(limit)


@contextmanager
def _override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in values.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield
