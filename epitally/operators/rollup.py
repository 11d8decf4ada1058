"""Aggregate county reports into daily state totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, trim

from epitally.functions.measures import sum_columns
from epitally.operators.rows import all_not_null
from epitally.schemas import IDENTIFIERS, MEASURES

# Reports have no timestamp. Cumulative counts increase, so the highest is treated as the latest.
REPORT_PRECEDENCE = (
    "confirmed",
    "confirmed_daily",
    "deaths",
    "deaths_daily",
    "population",
)
COUNTY_PRECEDENCE = (*REPORT_PRECEDENCE, "state")


def drop_identifiers(records: DataFrame) -> DataFrame:
    """Drop the numeric identifier columns, which are not meaningful to sum."""
    return records.drop(*IDENTIFIERS)


def rollup(records: DataFrame, keys: Sequence[str] = ("date", "state")) -> DataFrame:
    """Sum the five measures, including population, per key.

    Rows with a null key are dropped and null measures count as 0. Duplicate rows and negative
    corrections are included in the sums.
    """
    keyed_records = drop_identifiers(records).filter(all_not_null(*keys))
    return keyed_records.groupBy(*keys).agg(*sum_columns(MEASURES))


def deduplicate_daily_reports(
    records: DataFrame, columns: Sequence[str] = COUNTY_PRECEDENCE
) -> DataFrame:
    """Return ``columns`` from the highest-precedence report for each non-null uid and date.

    Tie-breakers after the last requested column cannot affect the result, so they are not read.
    """
    order_cols = COUNTY_PRECEDENCE[: 1 + max(map(COUNTY_PRECEDENCE.index, columns))]
    return (
        records.filter(all_not_null("uid", "date"))
        .groupBy("uid", "date")
        .agg(F.max(struct(*order_cols)).alias("report"))
        .select("uid", "date", *[f"report.{name}" for name in columns])
    )


def trim_state_names(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from ``state``, preserving case and inner spaces."""
    return df.withColumn("state", trim("state"))
