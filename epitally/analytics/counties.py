"""County-level reports.

Each report aggregates to one row per county and date, or coarser, before any date-ordered
operation, so counties with many records do not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    grouping,
    last,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from epitally.functions.measures import safe_ratio, total, sum_columns
from epitally.operators.calendar import (
    WINDOW_DATES,
    ReportingCalendar,
    filter_to_latest_dates,
)
from epitally.operators.indices import HIGH_INDEX_THRESHOLD, with_active_index
from epitally.operators.rollup import deduplicate_daily_reports
from epitally.operators.rows import all_not_null
from epitally.operators.windows import TrailingWindow
from epitally.schemas import DAILY_COUNTS, LEVELS, MEASURES


def county_indices(records: DataFrame) -> DataFrame:
    """Compute window totals and the active index for each county and reporting date.

    State and population come from the county's latest report in the window.
    """
    window = TrailingWindow(_build_reporting_calendar(records), ["uid"])
    reports = deduplicate_daily_reports(records).withColumn("reports", lit(1))
    count_cols = ["reports", *DAILY_COUNTS]
    window_totals = window.panel(reports, count_cols).select(
        "date",
        "uid",
        "state",
        "population",
        *[window.total(name).alias(name) for name in count_cols],
    )
    return with_active_index(window_totals)


def find_outbreak_episodes(
    records: DataFrame, threshold: float = HIGH_INDEX_THRESHOLD
) -> DataFrame:
    """Find each county's runs of consecutive reporting dates with an active index >= ``threshold``.

    The index denominator is the county's maximum population in the window.
    """
    window = TrailingWindow(_build_reporting_calendar(records), ["uid"])
    reports = deduplicate_daily_reports(records, ["confirmed_daily", "population"])
    window_totals = window.panel(reports, ["confirmed_daily"]).select(
        "uid",
        "date",
        "position",
        window.total("confirmed_daily").alias("confirmed_daily"),
        window.aggregate(F.max, "population").alias("population"),
    )
    outbreak_rows = with_active_index(window_totals).filter(
        (col("population") > 0) & (col("active_idx") >= threshold)
    )
    # Gaps and islands: position minus row number is constant within an episode.
    episode_id = col("position") - row_number().over(
        Window.partitionBy("uid").orderBy("position")
    )
    return (
        outbreak_rows.withColumn("run", episode_id)
        .groupBy("uid", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("dates"),
            F.max("active_idx").alias("peak_idx"),
            min_by("date", struct(-col("active_idx"), "date")).alias("peak_date"),
            (F.max("position") == window.calendar.last_position).alias("ongoing"),
        )
        .drop("run")
    )


def fill_gaps(records: DataFrame) -> DataFrame:
    """Return a row for each county on every reporting date since its first report.

    ``LEVELS`` columns are forward-filled, and missing daily counts are filled with 0.
    """
    calendar = _build_reporting_calendar(records)
    full_window = TrailingWindow(calendar, ["uid"], max(1, len(calendar.dates)))
    running_window = (
        Window.partitionBy("uid")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_reported = col("reported")
    return full_window.panel(deduplicate_daily_reports(records, MEASURES)).select(
        "uid",
        "date",
        is_reported,
        *[
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in LEVELS
        ],
        *[
            coalesce(when(is_reported, col(name)), lit(0)).alias(name)
            for name in DAILY_COUNTS
        ],
        datediff("date", "report_date").alias("stale_days"),
    )


def get_top_counties(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each state's top counties by cases in the current window, with their case shares.

    Ties go to the lower uid. Rows with a null uid count toward the state total but are not returned.
    """
    county_cases = (
        filter_to_latest_dates(records, WINDOW_DATES)
        .filter(all_not_null("state"))
        .groupBy("state", "uid")
        .agg(total("confirmed_daily").alias("cases"))
    )
    state_cases = county_cases.groupBy("state").agg(F.sum("cases").alias("state_cases"))
    # Rank null uids last instead of filtering them out first, so both branches share one shuffle.
    rank_window = Window.partitionBy("state").orderBy(
        col("uid").isNull(), desc("cases"), "uid"
    )
    return (
        county_cases.withColumn("place", row_number().over(rank_window))
        .filter((col("place") <= top_n) & all_not_null("uid"))
        .join(state_cases, "state")
        .select("state", "place", "uid", "cases", "state_cases")
        .withColumn("case_share", safe_ratio(col("cases"), col("state_cases")))
    )


def weekly_subtotals(records: DataFrame) -> DataFrame:
    """Roll up weekly new cases and deaths at county, state and national level.

    Weeks start on Monday. ``grain`` distinguishes subtotals from rows with a null state or uid.
    """
    # A weekday bitmask makes the distinct date count as cheap to roll up as the sums.
    weekday_bit = expr("shiftleft(1, weekday(date))")
    county_totals = (
        records.filter(all_not_null("date"))
        .groupBy(trunc("date", "week").alias("week_start"), "state", "uid")
        .agg(
            F.sum("confirmed_daily").alias("cases"),
            F.sum("deaths_daily").alias("deaths"),
            bit_or(weekday_bit).alias("weekdays"),
        )
    )
    keys = ["week_start", "state", "uid"]
    grain = when(grouping("state") == 1, "total").when(grouping("uid") == 1, "state")
    return (
        county_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            grain.otherwise("county").alias("grain"),
            *sum_columns(["cases", "deaths"]),
            bit_count(bit_or("weekdays")).cast("bigint").alias("dates"),
        )
        .select("week_start", "grain", "state", "uid", "cases", "deaths", "dates")
    )


def _build_reporting_calendar(records: DataFrame) -> ReportingCalendar:
    return ReportingCalendar.of(records.filter(all_not_null("uid")))
