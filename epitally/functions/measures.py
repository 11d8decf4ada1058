"""Sums and ratios of case counts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# Both indices are expressed as cases per this many residents or units of area.
INDEX_SCALE = 1000


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so that an all-null group returns 0."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def case_index(cases_col: str, divisor_col: str, scale: float = INDEX_SCALE) -> Column:
    """Compute cases per ``scale`` units of the divisor, or null if the divisor is null or 0.

    Multiplying first keeps integer results exact, and casting to double avoids overflow.
    """
    return try_divide(col(cases_col).cast("double") * scale, col(divisor_col))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))
