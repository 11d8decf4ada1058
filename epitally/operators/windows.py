"""Sliding windows over reporting dates for both state and county data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from epitally.functions.measures import sum_columns
from epitally.operators.calendar import WINDOW_DATES, ReportingCalendar
from epitally.operators.rows import all_not_null
from epitally.schemas import DAILY_COUNTS


@dataclass(frozen=True)
class TrailingWindow:
    """A per-key window covering a reporting date and the preceding ``length - 1`` reporting dates.

    :meth:`panel` builds one row per window, and the other methods compute columns over that panel.
    The input has one row per key and date, so a task's rows per key are bounded by the number of
    calendar dates, regardless of skew in the raw records.
    """

    calendar: ReportingCalendar
    keys: Sequence[str]
    length: int = WINDOW_DATES

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"A window needs at least one date, not {self.length}.")

    def panel(self, daily_df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
        """Build one row per key and reporting date whose window contains data for that key.

        Missing dates have ``reported`` set to false and are forward-filled from the key's latest
        row, identified by ``report_date``. Filling stops at the window length, so sparse keys stay
        sparse. Only columns listed in ``sum_cols`` can be passed to :meth:`total`.
        """
        cumulative_window = self._in_order().rowsBetween(Window.unboundedPreceding, 0)
        running_totals = {
            f"running_{name}": F.sum(coalesce(name, lit(0))).over(cumulative_window)
            for name in sum_cols
        }
        reports = self.calendar.with_position(daily_df).withColumnRenamed(
            "date", "report_date"
        )
        next_position = lead("position").over(self._in_order())
        last_window_position = col("position") + (self.length - 1)
        fill_end = least(
            next_position - 1, last_window_position, lit(self.calendar.last_position)
        )
        return (
            reports.withColumns({**running_totals, "reach": fill_end})
            .withColumn("position", explode(sequence("position", "reach")))
            .withColumn("date", self.calendar.date_at(col("position")))
            .withColumn("reported", col("date") == col("report_date"))
            .drop("reach")
        )

    def with_values(
        self, panel: DataFrame, records: DataFrame, column: str
    ) -> DataFrame:
        """Expand each panel row to one row per distinct ``column`` value in its window of ``records``.

        The calendar is split into buckets of ``length`` dates. A record belongs to the windows from
        its own date to the end of its bucket, plus the first few of the next bucket. Two bounds per
        value and bucket therefore identify the windows containing it, without ordering the records.
        """
        position = col("position")
        bucket = floor(col("position") / self.length)
        is_same_bucket = col("stretch") == bucket
        value_bounds = (
            self.calendar.with_position(records)
            .withColumn("stretch", explode(array(bucket, bucket + 1)))
            .groupBy(*self.keys, "stretch", column)
            .agg(
                F.min(when(is_same_bucket, position)).alias("held_from"),
                F.max(when(~is_same_bucket, position + self.length)).alias(
                    "held_before"
                ),
            )
        )
        # Force a sort-merge join because Spark underestimates the size of the exploded panel.
        return (
            value_bounds.hint("merge")
            .join(panel.withColumn("stretch", bucket), [*self.keys, "stretch"])
            .filter((position >= col("held_from")) | (position < col("held_before")))
            .select(*panel.columns, column)
        )

    def total(self, column: str) -> Column:
        """Sum ``column`` over the window, treating nulls as 0.

        Subtracting two running totals avoids a sliding frame, which would recompute every window.
        A key's total over all dates must therefore fit in 64 bits, or the job fails in ANSI mode.
        """
        running_total = col(f"running_{column}")
        return running_total - lag(running_total, self.length, 0).over(self._in_order())

    def aggregate(self, agg_func: Callable[[Column], Column], column: str) -> Column:
        """Apply an aggregate function over the window, ignoring forward-filled values."""
        frame = self._in_order().rowsBetween(1 - self.length, 0)
        return agg_func(when(col("reported"), col(column))).over(frame)

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("position")


def compute_daily_metrics(records: DataFrame, key: str) -> DataFrame:
    """Sum the daily counts and take the maximum population per key and date."""
    return records.groupBy(key, "date").agg(
        *sum_columns(DAILY_COUNTS), F.max("population").alias("population")
    )


def compute_window_metrics(
    records: DataFrame,
    key: str,
    calendar: ReportingCalendar | None = None,
    length: int = WINDOW_DATES,
) -> DataFrame:
    """Compute trailing-window totals and maximum population per non-null key and reporting date.

    By default, the calendar is derived from all of ``records``, including rows with a null key.
    """
    window = TrailingWindow(calendar or ReportingCalendar.of(records), [key], length)
    daily_metrics = compute_daily_metrics(
        records.filter(all_not_null(key, "date")), key
    )
    return window.panel(daily_metrics, DAILY_COUNTS).select(
        key,
        "date",
        "position",
        "reported",
        *[window.total(name).alias(name) for name in DAILY_COUNTS],
        window.aggregate(F.max, "population").alias("population"),
    )
