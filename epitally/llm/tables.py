"""Reads corpus tables and defines the held-out split: a third of documents, never trained on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is excluded from training, based on the CRC32 of its id string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
