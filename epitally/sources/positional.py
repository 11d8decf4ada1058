"""Reader for history rows given as positional string arrays, as fetched from a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, get, struct

from epitally.functions.values import valid_date
from epitally.operators.validation import (
    record_field,
    first_failed_check,
    has_invalid_measure,
)
from epitally.schemas import STATE_DAILY


def map_cells_to_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add a ``record`` mapping ``cells`` to ``field_names`` by position. Missing cells are null."""
    fields = [get("cells", index).alias(name) for index, name in enumerate(field_names)]
    return df.withColumn("record", struct(*fields))


def scan_positional_rows(df: DataFrame) -> DataFrame:
    """Map cells to the history table's columns and add a validation ``status`` to each row."""
    status = first_failed_check(
        cell_count=array_size("cells") != len(STATE_DAILY),
        bad_date=valid_date(record_field("date")).isNull(),
        bad_number=has_invalid_measure(),
    )
    return map_cells_to_fields(df, STATE_DAILY.names).withColumn("status", status)
