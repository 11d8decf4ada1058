"""Utilities for reporting dates, the dates on which a table has at least one row.

Windows are measured in reporting dates rather than calendar days, so a day missing from the entire
feed does not shorten them. There is at most one reporting date per day regardless of table size,
so the list is safe to collect and broadcast.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    desc,
    get,
    lit,
    posexplode,
    split,
)

# A window covers the current date plus this many preceding reporting dates.
HISTORY_DATES = 13
WINDOW_DATES = HISTORY_DATES + 1


def get_distinct_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Return the distinct non-null values of a date column."""
    return df.select(column).filter(col(column).isNotNull()).distinct()


def get_latest_dates(df: DataFrame, n_dates: int) -> DataFrame:
    """Return the latest ``n_dates`` reporting dates, or all of them if there are fewer."""
    return get_distinct_dates(df).orderBy(desc("date")).limit(n_dates)


def filter_to_latest_dates(df: DataFrame, n_dates: int) -> DataFrame:
    """Filter rows to the latest ``n_dates`` reporting dates."""
    return df.join(broadcast(get_latest_dates(df, n_dates)), "date", "left_semi")


def collect_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Collect a column's distinct dates in ascending order, for use in partition filters."""
    return sorted(row[0] for row in get_distinct_dates(df, column).collect())


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest dates, or ``(None, None)`` if there are no non-null dates."""
    earliest, latest = df.agg(F.min("date"), F.max("date")).first()
    return earliest, latest


class ReportingCalendar:
    """A table's sorted reporting dates. A date's ``position`` is its zero-based index."""

    def __init__(self, dates: Iterable[date]) -> None:
        self.dates = sorted(set(dates))

    @classmethod
    def of(cls, df: DataFrame) -> "ReportingCalendar":
        """Build a calendar from a DataFrame, scanning only its ``date`` column."""
        return cls(collect_dates(df))

    @property
    def last_position(self) -> int:
        """The position of the latest date, or -1 if the calendar is empty."""
        return len(self.dates) - 1

    def before(self, day: date, n_dates: int) -> list[date]:
        """Return up to ``n_dates`` reporting dates immediately before ``day``."""
        end = bisect_left(self.dates, day)
        return self.dates[max(0, end - n_dates) : end]

    def after(self, day: date, n_dates: int) -> list[date]:
        """Return up to ``n_dates`` reporting dates immediately after ``day``."""
        start = bisect_right(self.dates, day)
        return self.dates[start : start + n_dates]

    def affected_by(
        self, changed_dates: Iterable[date], length: int = WINDOW_DATES
    ) -> list[date]:
        """Return dates whose windows change when the given dates are added, updated or deleted."""
        return sorted(
            {d for day in changed_dates for d in (day, *self.after(day, length - 1))}
        )

    def needed_for(
        self, target_dates: Iterable[date], length: int = WINDOW_DATES
    ) -> list[date]:
        """Return all dates covered by the windows ending on ``target_dates``."""
        return sorted(
            {d for day in target_dates for d in (day, *self.before(day, length - 1))}
        )

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add a ``position`` column, dropping rows whose date is not in the calendar."""
        positions_df = df.sparkSession.range(1, numPartitions=1).select(
            posexplode(self._array()).alias("position", "date")
        )
        return df.join(broadcast(positions_df), "date")

    def date_at(self, position: Column) -> Column:
        """Return the reporting date at ``position``, or null if it is out of bounds."""
        return get(self._array(), position)

    def dates_before(self, day: Column) -> Column:
        """Return an array of all reporting dates before ``day``."""
        return F.filter(self._array(), lambda d: d < day)

    def _array(self) -> Column:
        dates_csv = ",".join(day.isoformat() for day in self.dates)
        return array_remove(split(lit(dates_csv), ","), "").cast("array<date>")
