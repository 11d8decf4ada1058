"""Batch and streaming readers for Parquet inputs with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.schemas import COUNTY_DAILY, DATE, INPUT_TABLES
from epitally.session import session_for_dense_table
from epitally.storage import Folder


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory. An explicit schema avoids inference from the footers."""
    reader = _get_session_for_table(spark, path, schema).read.schema(schema)
    return reader.parquet(path).select(*schema.names)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a stream."""
    # Spark puts partition columns last, but can only discover them from existing files.
    # Declaring the date last keeps the columns aligned even if the directory is still empty.
    date_last_schema = StructType(
        sorted(schema, key=lambda field: field.dataType == DATE)
    )
    reader = _get_session_for_table(spark, path, schema).readStream.schema(
        date_last_schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def _get_session_for_table(
    spark: SparkSession, path: str, schema: StructType
) -> SparkSession:
    """Use a tuned session for county data, whose repeated names and codes compress heavily."""
    if schema != COUNTY_DAILY:
        return spark
    return session_for_dense_table(spark, Folder(spark, path).total_size())
