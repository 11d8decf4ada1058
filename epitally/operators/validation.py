"""Validate raw records and cast their string fields to the target types.

Every reader produces a ``record`` struct of string fields, so the same rules apply to JSON, CSV
and positional rows. The ``status`` column holds ``ok`` or the first rejection reason.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, when
from pyspark.sql.types import StructType

from epitally.functions.values import is_non_whole, valid_date, whole_number
from epitally.schemas import BIGINT, DATE, MEASURES, STRING

STATUS_OK = "ok"
TYPE_CONVERTERS = {BIGINT: whole_number, DATE: valid_date, STRING: lambda text: text}


def record_field(name: str) -> Column:
    """Return the raw string value of a field in the ``record`` struct."""
    return col("record")[name]


def cast_fields(schema: StructType) -> list[Column]:
    """Cast the record's fields to the types in ``schema``. Invalid values become null."""
    return [
        TYPE_CONVERTERS[field.dataType](record_field(field.name)).alias(field.name)
        for field in schema
    ]


def has_invalid_measure() -> Column:
    """Check whether any of the record's measures is present but not an integer."""
    return reduce(or_, (is_non_whole(record_field(name)) for name in MEASURES))


def has_date_mismatch(date_col: str) -> Column:
    """Check whether the record's date is missing or differs from ``date_col``."""
    return ~valid_date(record_field("date")).eqNullSafe(col(date_col))


def bad_measures() -> Column:
    """Return the names of the record's non-integer measures in alphabetical order."""
    flagged_names = [
        when(is_non_whole(record_field(name)), name).otherwise("")
        for name in sorted(MEASURES)
    ]
    return array_remove(array(*flagged_names), "")


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or ``ok`` if there is none."""
    reasons = [when(failed, lit(reason)) for reason, failed in checks.items()]
    return coalesce(*reasons, lit(STATUS_OK))


def validate_for_rollup(records: DataFrame, **priority_checks: Column) -> DataFrame:
    """Add a ``status`` column indicating whether each county record is valid for the state rollup."""
    status = first_failed_check(
        **priority_checks,
        bad_number=has_invalid_measure(),
        no_state=coalesce(record_field("state"), lit("")) == "",
        bad_date=valid_date(record_field("date")).isNull(),
    )
    return records.withColumn("status", status)


def get_valid_records(
    validated_records: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Return valid records as ``passthrough_cols`` followed by their fields cast to ``schema``."""
    return validated_records.filter(col("status") == STATUS_OK).select(
        *passthrough_cols, *cast_fields(schema)
    )


def get_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw values and status."""
    return validated_records.filter(col("status") != STATUS_OK)
