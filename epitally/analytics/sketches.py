"""Approximate aggregates that use mergeable sketches to avoid materializing entire groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from epitally.operators.calendar import ReportingCalendar
from epitally.operators.indices import with_active_index
from epitally.operators.rows import all_not_null
from epitally.operators.windows import TrailingWindow, compute_window_metrics

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches are small and exact.
LOG2_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_affected_counties(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct counties with new cases per window, by state and overall.

    The overall row has a null state. Records are reduced to one HyperLogLog sketch per state and
    date before the shuffle, and those sketches are merged for each window.
    """
    records_with_cases = records.filter(
        all_not_null("uid", "state", "date") & (col("confirmed_daily") > 0)
    )
    # With many sketches Spark uses sort-based aggregation, which is much faster with the
    # higher-cardinality key first.
    daily_sketches = records_with_cases.groupingSets(
        [["state", "date"], ["date"]], "state", "date"
    ).agg(hll_sketch_agg("uid", LOG2_REGISTERS).alias("sketch"))
    window = TrailingWindow(ReportingCalendar.of(records), ["state"])
    num_counties = hll_sketch_estimate(window.aggregate(hll_union_agg, "sketch"))
    return window.panel(daily_sketches).select(
        "date", "state", num_counties.alias("counties")
    )


def estimate_county_index_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the county-level active index for each reporting date."""
    county_indices = with_active_index(
        compute_window_metrics(records, "uid").filter(col("population") > 0)
    )
    fractions = [percent / 100 for percent in percentiles]
    return (
        county_indices.groupBy("date")
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("counties"),
            percentile_approx("active_idx", fractions, QUANTILE_ACCURACY).alias(
                "active_idx"
            ),
        )
        .select("date", "counties", inline(arrays_zip("pct", "active_idx")))
        .select("date", "pct", "counties", "active_idx")
    )
