"""Checks and corrections for each county's time series of daily counts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    datediff,
    desc,
    element_at,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from epitally.functions.measures import total
from epitally.operators.calendar import WINDOW_DATES
from epitally.operators.rollup import deduplicate_daily_reports
from epitally.operators.rows import all_not_null
from epitally.operators.tasks import estimate_partition_count
from epitally.schemas import DAILY_COUNTS

CUMULATIVE_COUNTS = ("confirmed", "deaths")
EWMA_BLOCK_SIZE = 32


def aggregate_daily_cases(records: DataFrame) -> DataFrame:
    """Sum new ``cases`` per non-null uid and date.

    There are nearly as many groups as records, so oversized input partitions are split up before
    any aggregation. To avoid hot keys, rows are first salted with ``origin``, their input partition
    id, and partially aggregated. They are then shuffled by county into as many small partitions.
    """
    valid_records = records.filter(all_not_null("uid", "date"))
    county_cases = valid_records.select(
        "uid", "date", col("confirmed_daily").alias("cases")
    )
    total_cases = total("cases").alias("cases")
    if num_partitions := estimate_partition_count(county_cases):
        county_cases = (
            county_cases.withColumn("origin", spark_partition_id())
            .repartition(num_partitions, "uid", "origin")
            .groupBy("uid", "origin", "date")
            .agg(total_cases)
            .repartition(num_partitions, "uid")
        )
    return county_cases.groupBy("uid", "date").agg(total_cases)


def find_cumulative_mismatches(records: DataFrame) -> DataFrame:
    """Find daily counts that differ from the day-over-day change in the cumulative count."""
    has_previous_day = datediff("date", lag("date").over(_county_date_window())) == 1
    checks = [
        struct(
            lit(name).alias("measure"),
            col(f"{name}_daily").alias("stated"),
            (col(name) - lag(name).over(_county_date_window())).alias("implied"),
        )
        for name in CUMULATIVE_COUNTS
    ]
    return (
        deduplicate_daily_reports(records, CUMULATIVE_COUNTS + DAILY_COUNTS)
        .select("uid", "date", when(has_previous_day, array(checks)).alias("checks"))
        .select("uid", "date", inline("checks"))
        .withColumn("difference", col("stated") - col("implied"))
        .filter(col("difference") != 0)
    )


def detect_spikes(
    records: DataFrame, min_cases: int = 20, factor: float = 5
) -> DataFrame:
    """Find reports of at least ``min_cases`` that exceed ``factor`` times the rolling median.

    The median covers up to 14 of the county's prior reports. With fewer than 7, nothing is flagged.
    """
    cases = col("confirmed_daily")
    prior_cases = col("earlier")
    preceding_window = _county_date_window().rowsBetween(-WINDOW_DATES, -1)
    num_prior = array_size(prior_cases)
    middle_values = [
        get(prior_cases, floor(n / 2).cast("int")) for n in (num_prior - 1, num_prior)
    ]
    return (
        deduplicate_daily_reports(records, ["confirmed_daily"])
        .filter(cases.isNotNull())
        .withColumn("earlier", collect_list(cases).over(preceding_window))
        .filter((cases >= min_cases) & (num_prior >= WINDOW_DATES // 2))
        .withColumn("earlier", sort_array(prior_cases))
        .select(
            "uid",
            "date",
            cases,
            (middle_values[0] / 2 + middle_values[1] / 2).alias("typical"),
        )
        .filter(cases > factor * col("typical"))
    )


def apply_negative_corrections(records: DataFrame) -> DataFrame:
    """Deduct each negative count from the county's most recent earlier days that still have cases.

    ``uncovered`` is the part of a correction that exceeds all remaining earlier cases.

    This is a LIFO allocation that needs only running sums and minima. The balance (``height``) is
    the running total, offset by its largest deficit so far. Each day's count is reduced by the drop
    from its balance to the minimum balance on or after that day, then clipped at 0.
    """
    running_window = _county_date_window().rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = _county_date_window().rowsBetween(Window.unboundedPreceding, -1)
    lookahead_window = (
        Window.partitionBy("uid")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    zero = lit(0)
    reported = col("reported")
    balance = col("height")
    unclipped = col("running") - least(zero, F.min("running").over(preceding_window))
    later_deductions = balance - F.min(balance).over(lookahead_window)
    return (
        aggregate_daily_cases(records)
        .withColumnRenamed("cases", "reported")
        .withColumn("running", F.sum(reported).over(running_window))
        .withColumn("unclipped", unclipped)
        .withColumn("height", greatest(zero, col("unclipped")))
        .select(
            "uid",
            "date",
            reported,
            greatest(zero, reported - later_deductions).alias("adjusted"),
            (balance - col("unclipped")).alias("uncovered"),
        )
    )


def smooth_cases(records: DataFrame, span: int = WINDOW_DATES) -> DataFrame:
    """Return each county's daily cases with their exponentially weighted moving average (EWMA).

    Negative counts are treated as 0 in the average. The EWMA depends on the full history, so it is
    computed by folding over an array with one entry per date.
    """
    daily_series = sort_array(collect_list(struct("date", "cases")))
    values = transform("days.cases", lambda cases: greatest(cases, lit(0.0)))
    return (
        aggregate_daily_cases(records)
        .groupBy("uid")
        .agg(daily_series.alias("days"))
        .withColumn("values", values)
        .withColumn("smoothed", _compute_ewma(col("values"), weight=2 / (span + 1)))
        .select("uid", inline(arrays_zip("days", "smoothed")))
        .select("uid", "days.date", "days.cases", "smoothed")
    )


def _compute_ewma(values: Column, weight: float) -> Column:
    """Compute the exponentially weighted moving average at each position of an array.

    Appending to an array copies it, so results are built in small blocks and appended per block.
    """

    def append_value(acc: Column, value: Column) -> Column:
        previous = element_at(acc, -1)
        return concat(acc, array(previous + weight * (value - previous)))

    def append_block(acc: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(values, start, EWMA_BLOCK_SIZE), F.slice(acc, -1, 1), append_value
        )
        return concat(acc, F.slice(block, 2, EWMA_BLOCK_SIZE))

    # Seed the accumulator with the first value, then drop the seed from the result.
    block_starts = sequence(lit(1), array_size(values), lit(EWMA_BLOCK_SIZE))
    return F.slice(
        aggregate(block_starts, F.slice(values, 1, 1), append_block),
        2,
        array_size(values),
    )


def _county_date_window() -> WindowSpec:
    return Window.partitionBy("uid").orderBy("date")
