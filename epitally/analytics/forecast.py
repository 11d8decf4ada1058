"""Forecasts of each county's cases over the next window, backtested on the latest window.

A single linear model, pooled over all counties, predicts the log of a county's total over the next
two weeks from the logs of its recent weekly levels. It is trained on all weeks before the holdout
window. A week is 7 reporting dates, and weeks are numbered backward from the last training week, 0.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from epitally.functions.measures import total
from epitally.operators.calendar import WINDOW_DATES, ReportingCalendar
from epitally.operators.rows import all_not_null
from epitally.session import checkpoint_dataframe

logger = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
LABEL_WEEKS = WINDOW_DATES // DAYS_PER_WEEK
FEATURE_WEEKS = 4
# At least two weeks are needed to estimate a trend.
MIN_FEATURE_WEEKS = 2
# Small counts are noisy on a log scale. An example with this many cases gets a weight of 0.5.
HALF_WEIGHT_CASES = 50
RIDGE_PENALTY = 1e-4
# Floating-point summation order varies between runs, so round coefficients for reproducibility.
COEFFICIENT_DECIMALS = 5
# Cap on the log forecast: roughly the natural log of the largest BIGINT.
MAX_LOG_CASES = 43.0


@dataclass(frozen=True)
class WeekLayout:
    """Splits the training dates into weeks, shortened if there are too few dates for one example."""

    known_dates: int

    @property
    def length(self) -> int:
        """Number of reporting dates per week."""
        return max(
            1, min(DAYS_PER_WEEK, self.known_dates // (MIN_FEATURE_WEEKS + LABEL_WEEKS))
        )

    @property
    def count(self) -> int:
        """Number of training weeks. The oldest may be incomplete."""
        return math.ceil(self.known_dates / self.length)

    @property
    def ahead(self) -> int:
        """Number of weeks covered by an example's label."""
        return max(1, min(LABEL_WEEKS, self.count - 1))

    @property
    def back(self) -> int:
        """Number of weeks covered by an example's features."""
        return max(1, min(FEATURE_WEEKS, self.count - self.ahead))


def forecast_cases(records: DataFrame) -> DataFrame:
    """Return each county's ``forecast`` and ``actual`` case totals for the latest window.

    ``baseline`` is the previous window's total. If no county has enough history for a training
    example, a warning is logged and the last week's level is carried forward.
    """
    calendar = ReportingCalendar.of(records)
    weeks = WeekLayout(max(0, len(calendar.dates) - WINDOW_DATES))
    weekly = checkpoint_dataframe(_aggregate_weekly(records, calendar, weeks))
    intercept, coefficients = _fit_regression(
        _build_training_examples(weekly, weeks), weeks
    )

    def lag_feature(lag: int) -> Column:
        return _log_count(total(when(col("week") == lag, col("level"))))

    log_forecast = sum(
        (coef * lag_feature(lag) for lag, coef in enumerate(coefficients)),
        lit(intercept),
    )
    clipped = least(greatest(log_forecast, lit(0.0)), lit(MAX_LOG_CASES))
    return (
        weekly.groupBy("uid")
        .agg(
            F.sum("baseline").alias("baseline"),
            total(when(col("week") < 0, col("cases"))).alias("actual"),
            expm1(clipped).alias("forecast"),
        )
        .filter(all_not_null("baseline"))
    )


def _aggregate_weekly(
    records: DataFrame, calendar: ReportingCalendar, weeks: WeekLayout
) -> DataFrame:
    """Aggregate ``cases``, ``level`` and any ``baseline`` contribution per county and week.

    The level is the week's mean daily count scaled to a full window. With multiple reports, the
    largest is trimmed as a possible backlog dump. Negative corrections are clipped to 0 and missing
    days are ignored, so neither distorts the level.
    """
    age = weeks.known_dates - 1 - col("position")
    new_cases = greatest("confirmed_daily", lit(0))
    num_reports = F.count("confirmed_daily")
    trimmed_mean = when(
        num_reports > 1, (F.sum(new_cases) - F.max(new_cases)) / (num_reports - 1)
    )
    baseline_cases = when(
        age.between(0, WINDOW_DATES - 1), coalesce("confirmed_daily", lit(0))
    )
    return (
        calendar.with_position(records.filter(all_not_null("uid")))
        .groupBy("uid", floor(age / weeks.length).alias("week"))
        .agg(
            total("confirmed_daily").alias("cases"),
            (coalesce(trimmed_mean, F.max(new_cases)) * WINDOW_DATES).alias("level"),
            F.sum(baseline_cases).alias("baseline"),
        )
    )


def _build_training_examples(weekly: DataFrame, weeks: WeekLayout) -> DataFrame:
    """Build lag features per county and forecast origin, labelled with the following weeks' cases."""
    week_window = Window.partitionBy("uid").orderBy("week")

    def sum_over_weeks(name: str, start: int, end: int) -> Column:
        return F.sum(name).over(week_window.rangeBetween(start, end))

    features = [
        _log_count(sum_over_weeks("level", lag, lag)) for lag in range(weeks.back)
    ]
    window_scale = WINDOW_DATES / (weeks.ahead * weeks.length)
    recent_cases = greatest(sum_over_weeks("cases", 0, LABEL_WEEKS - 1), lit(1))
    return (
        weekly.filter(col("week") >= 0)
        .select(
            "week",
            array_to_vector(array(features)).alias("features"),
            _log_count(sum_over_weeks("cases", -weeks.ahead, -1) * window_scale).alias(
                "label"
            ),
            (recent_cases / (recent_cases + HALF_WEIGHT_CASES)).alias("weight"),
        )
        .filter(col("week").between(weeks.ahead, weeks.count - weeks.back))
    )


def _fit_regression(
    examples: DataFrame, weeks: WeekLayout
) -> tuple[float, list[float]]:
    """Fit a weighted ridge regression and return the intercept and one coefficient per lag."""
    if examples.isEmpty():
        logger.warning(
            "%d known dates give no example to learn from.", weeks.known_dates
        )
        return 0.0, [1.0]
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(examples)
    coefficients = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    return round(model.intercept, COEFFICIENT_DECIMALS), coefficients


def _log_count(cases: Column) -> Column:
    return log1p(greatest(cases, lit(0)))
