"""Strict conversions between text and counts or dates.

These functions never raise on invalid input and do not depend on session time zone or ANSI mode.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring,
    substring_index,
    unix_seconds,
    when,
)

# Up to 18 digits always fit in a BIGINT. Exporters write 600.0 in columns with missing values.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}(\.0+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The feed represents dates as midnight UTC, in both records and request bounds.
MIDNIGHT_UTC_SUFFIX = "T00:00:00.000Z"
SECONDS_PER_DAY = 86_400


def whole_number(text: Column) -> Column:
    """Parse text like ``12`` or ``12.0`` as a BIGINT, else null. Fractions are never truncated."""
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def is_non_whole(text: Column) -> Column:
    """Check whether a value is present but not an integer. Null and empty text count as missing."""
    return coalesce((text != "") & ~text.rlike(INTEGER_PATTERN), lit(False))


def valid_date(text: Column) -> Column:
    """Parse the ISO date at the start of the text, or return null.

    Parsing the feed's dates as timestamps would give the previous day in time zones west of UTC.
    """
    return when(text.rlike(ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def date_literal(day: date | None) -> Column:
    """Build a literal column from a date collected from the data.

    ``lit`` fails on placeholders such as 0001-01-01, so one bad record could block a stream.
    """
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(dates: Iterable[date], column: str = "date") -> Column:
    """Check whether a date column is in ``dates``. The predicate is pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def feed_date_text(day: Column) -> Column:
    """A date as the feed writes it, such as ``2021-12-01T00:00:00.000Z``."""
    return concat(day.cast("string"), lit(MIDNIGHT_UTC_SUFFIX))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
