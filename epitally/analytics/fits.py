"""Least-squares fits computed with aggregate functions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    date_sub,
    datediff,
    exp,
    inline,
    log,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from epitally.analytics.series import aggregate_daily_cases
from epitally.functions.values import date_literal
from epitally.operators.calendar import get_date_range
from epitally.operators.rows import all_not_null

# Slopes at or below this threshold are treated as flat and have no doubling time.
MIN_GROWTH = 0.001
# Round correlations to this many decimals when ranking, so floating-point noise cannot break ties.
TIE_DECIMALS = 12


def growth_rates(
    records: DataFrame, lookback_days: int = 28, min_points: int = 7
) -> DataFrame:
    """Fit a log-linear trend to each county's positive daily cases in the last ``lookback_days``.

    ``growth_factor`` is the daily multiplier, and ``fitted_cases`` is the fit for the latest date.
    """
    latest_date = date_literal(get_date_range(records)[1])
    recent_records = records.filter(col("date") > date_sub(latest_date, lookback_days))
    x = datediff("date", latest_date)
    y = log("cases")
    slope = col("slope")
    return (
        aggregate_daily_cases(recent_records)
        .filter(col("cases") > 0)
        .groupBy("uid")
        .agg(
            count("*").alias("points"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )
        .filter(col("points") >= min_points)
        .select(
            "uid",
            "points",
            exp(slope).alias("growth_factor"),
            exp("intercept").alias("fitted_cases"),
            when(slope > MIN_GROWTH, math.log(2) / slope).alias("doubling_days"),
        )
    )


def estimate_death_lag(history: DataFrame, max_lag: int = 28) -> DataFrame:
    """Regress deaths on lagged cases for each lag in days, pooled over all states.

    ``rate`` is the slope through the origin, and ``best`` flags the highest correlation. Pairs are
    built and partially aggregated within each state's partition, so they are never shuffled.
    """
    daily = (
        history.filter(all_not_null("date", "state"))
        .groupBy("state", unix_date("date").alias("day"))
        .agg(
            F.sum("confirmed_daily").cast("double").alias("x"),
            F.sum("deaths_daily").cast("double").alias("y"),
        )
    )
    x, y = col("x"), col("y")
    lookahead_window = (
        Window.partitionBy("state").orderBy("day").rangeBetween(0, max_lag)
    )
    later_deaths = collect_list(
        when(y.isNotNull(), struct(col("day").alias("later"), y))
    )
    pairs = (
        daily.select("day", x, later_deaths.over(lookahead_window).alias("deaths"))
        .filter(x.isNotNull())
        .select("day", x, inline("deaths"))
        .select((col("later") - col("day")).alias("lag_days"), x, y)
    )
    all_lags = history.sparkSession.range(max_lag + 1, numPartitions=1).select(
        col("id").cast("int").alias("lag_days")
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    fits = (
        pairs.unionByName(all_lags, allowMissingColumns=True)
        .groupBy("lag_days")
        .agg(
            count(x).alias("pairs"),
            try_divide(F.sum(x * y), F.sum(x * x)).alias("rate"),
            when(has_variance, correlation).alias("correlation"),
        )
    )
    # The window input is small: one row per lag.
    has_fit = all_not_null("correlation")
    rank_window = Window.partitionBy(has_fit).orderBy(
        F.round("correlation", TIE_DECIMALS).desc(), "lag_days"
    )
    return fits.withColumn("best", has_fit & (row_number().over(rank_window) == 1))
