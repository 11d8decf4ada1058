"""File formats configured for lossless write/read round trips."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source together with the options that its readers and writers must share."""

    name: str
    options: dict[str, str | int | bool] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader for this format with an explicit schema."""
        return spark.read.format(self.name).options(**self.options).schema(schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` in this format."""
        return df.write.format(self.name).options(**self.options)


PARQUET = FileFormat("parquet")
COMPACT_PARQUET = FileFormat("parquet", {"compression": "zstd"})

# Tuned for rows with large payloads that repeat their field names in every record.
PAYLOAD_PARQUET = FileFormat(
    "parquet",
    {
        "compression": "zstd",
        "parquet.enable.dictionary": False,
        # A row group fills before its first page is compressed. This bounds its uncompressed
        # size, and therefore reader memory, regardless of the compression ratio.
        "parquet.block.size": 16 * 2**20,
        "parquet.page.size": 32 * 2**20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
        "parquet.statistics.truncate.length": 64,
    },
)

CSV = FileFormat(
    "csv",
    {
        # Validate the header against the schema and fail on malformed rows.
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Escape quotes by doubling them, and preserve leading and trailing whitespace.
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Values may contain line breaks. Multiline files are not splittable, so cap their size.
        "multiLine": True,
        "maxRecordsPerFile": 1_000_000,
    },
)

JSON_LINES = FileFormat(
    "json",
    {
        "mode": "FAILFAST",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        # By default, payloads longer than 20 million characters are treated as corrupt.
        "maxStringLen": 2**31 - 1,
    },
)
