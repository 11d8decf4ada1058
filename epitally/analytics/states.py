"""Reports on state-level history: national indices, trends, rankings and population changes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from epitally.functions.measures import case_index, safe_ratio, total, sum_columns
from epitally.operators.calendar import WINDOW_DATES, ReportingCalendar
from epitally.operators.indices import join_area
from epitally.operators.rows import all_not_null
from epitally.operators.windows import (
    TrailingWindow,
    compute_daily_metrics,
    compute_window_metrics,
)
from epitally.schemas import DAILY_COUNTS

INDEX_DENOMINATORS = {"active": "population", "density": "area"}


def national_indices(history: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the national active and density indices for each reporting date.

    Each state is counted once, using its maximum population in the window. Each index excludes
    cases from states without a positive denominator, such as ships.
    """

    def sum_where_positive(denominator: str, column: str) -> Column:
        return total(when(col(denominator) > 0, col(column)))

    state_totals = join_area(compute_window_metrics(history, "state"), areas)
    national_totals = state_totals.groupBy("date").agg(
        count("*").alias("states"),
        *sum_columns(DAILY_COUNTS),
        *[
            sum_where_positive(name, name).alias(name)
            for name in INDEX_DENOMINATORS.values()
        ],
        *[
            sum_where_positive(name, "confirmed_daily").alias(metric)
            for metric, name in INDEX_DENOMINATORS.items()
        ],
    )
    indices = {
        f"{metric}_idx": case_index(metric, name)
        for metric, name in INDEX_DENOMINATORS.items()
    }
    return national_totals.withColumns(indices).drop(*INDEX_DENOMINATORS)


def compute_window_trends(history: DataFrame) -> DataFrame:
    """Compute each state's rolling totals over 7 and 14 reporting dates, and over the prior 14.

    ``growth`` is the relative change in cases. ``fatality`` is current deaths divided by the
    previous window's cases, since deaths lag cases. Both require two complete windows and a
    positive previous total.
    """
    double_window = TrailingWindow(
        ReportingCalendar.of(history), ["state"], 2 * WINDOW_DATES
    )
    window = replace(double_window, length=WINDOW_DATES)
    half_window = replace(double_window, length=WINDOW_DATES // 2)
    cases_col = "confirmed_daily"
    daily = compute_daily_metrics(history.filter(all_not_null("state")), "state")
    window_totals = double_window.panel(daily, DAILY_COUNTS).select(
        "date",
        "state",
        "position",
        half_window.total(cases_col).alias("cases_7"),
        window.total(cases_col).alias("cases_14"),
        (double_window.total(cases_col) - window.total(cases_col)).alias("previous_14"),
        window.total("deaths_daily").alias("deaths_14"),
    )
    previous_cases = when(
        col("position") >= double_window.length - 1, col("previous_14")
    )
    return window_totals.withColumns(
        {
            "growth": safe_ratio(col("cases_14") - previous_cases, previous_cases),
            "fatality": safe_ratio(col("deaths_14"), previous_cases),
        }
    ).drop("position")


def get_top_states(history: DataFrame, areas: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top states by each index per reporting date, breaking ties by state name.

    Spark applies the rank limit in each task before the shuffle, so no task sorts a whole date.
    """
    metrics = [
        struct(
            lit(metric).alias("metric"),
            when(col(name) > 0, case_index("confirmed_daily", name)).alias(
                "index_value"
            ),
        )
        for metric, name in INDEX_DENOMINATORS.items()
    ]
    rank_window = Window.partitionBy("date", "metric").orderBy(
        desc("index_value"), "state"
    )
    return (
        join_area(compute_window_metrics(history, "state"), areas)
        .select("date", "state", "confirmed_daily", inline(array(metrics)))
        .withColumnRenamed("confirmed_daily", "cases")
        .filter(all_not_null("index_value"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "metric", "place", "state", "cases", "index_value")
    )


def population_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 population periods per state, from ``valid_from`` to exclusive ``valid_to``.

    Dates with a null population do not end a period. A window that spans two periods produces two
    index rows for the state.
    """
    date_window = Window.partitionBy("state").orderBy("date")
    period_window = Window.partitionBy("state").orderBy("period")
    return (
        history.filter(all_not_null("date", "state", "population"))
        .groupBy("state", "date")
        .agg(F.max("population").alias("population"))
        .withColumn("changed", col("population") != lag("population").over(date_window))
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy("state", "period", "population")
        .agg(F.min("date").alias("valid_from"), count("*").alias("dates"))
        .select(
            "state",
            "valid_from",
            lead("valid_from").over(period_window).alias("valid_to"),
            "population",
            lag("population").over(period_window).alias("previous_population"),
            "dates",
        )
    )
