"""Reader for the manually maintained list of state areas."""

from pyspark.sql import DataFrame, SparkSession

from epitally.formats import CSV
from epitally.schemas import STATE_GEO


def read_area_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with the header ``state,area``, preserving names verbatim.

    A mismatched header or a non-integer area fails the read instead of loading incorrect values.
    """
    return CSV.reader(spark, STATE_GEO).load(path).fillna({"state": ""})
