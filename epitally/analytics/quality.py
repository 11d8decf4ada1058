"""Data quality checks for missing, duplicate, misspelt or inconsistent data in the typed tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    shiftright,
    trim,
    when,
)

from epitally.functions.measures import total, sum_columns
from epitally.functions.values import date_literal
from epitally.operators.calendar import ReportingCalendar, get_date_range
from epitally.operators.rows import all_not_null
from epitally.operators.tasks import repartition_if_oversized


def validate_feed(records: DataFrame) -> DataFrame:
    """Return failure counts for each check and the change in volume per date, including null dates.

    Distinct uids are counted exactly, using one bitmask per block of 64 consecutive uids.
    """
    count_cols = ["confirmed", "deaths", "confirmed_daily", "deaths_daily"]
    checks = {
        "no_uid": col("uid").isNull(),
        "no_state": col("state").isNull(),
        "no_population": coalesce("population", lit(0)) <= 0,
        "null_counts": ~all_not_null(*count_cols),
        "negative_counts": least(*count_cols) < 0,
    }
    flagged = records.withColumns({"block": shiftright("uid", 6), **checks})
    projected = repartition_if_oversized(
        flagged.select("date", "block", "uid", *checks), "date", "block"
    )
    per_block = projected.groupBy("date", "block").agg(
        count("*").alias("records"),
        *[count_if(name).alias(name) for name in checks],
        bit_count(bit_or(expr("shiftleft(1L, int(uid & 63))"))).alias("uids"),
    )
    surplus_rows = total(col("records") - col("uids"))
    per_date = per_block.groupBy("date").agg(
        *sum_columns(["records", *checks]), surplus_rows.alias("surplus_rows")
    )
    # The window input is small: one row per date.
    previous_count = lag("records").over(
        Window.partitionBy(all_not_null("date")).orderBy("date")
    )
    return per_date.withColumn("records_change", col("records") - previous_count)


def audit_area_matches(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Report whether each state name in either input gets a density and, if not, why.

    The status is ``unused``, ``ok``, ``no_area``, ``spaces``, ``case`` or ``missing``.
    ``geo_state`` is the name in ``areas`` that matches exactly, or after trimming or lowercasing.
    """
    state_totals = (
        records.filter(all_not_null("state"))
        .groupBy("state")
        .agg(count("*").alias("records"), total("confirmed_daily").alias("cases"))
    )
    area_lookup = areas.groupBy("state").agg(F.max("area").alias("area"))
    joined = state_totals.join(
        area_lookup.withColumn("exact", col("state")), "state", "full"
    )
    for match_type, join_key in {
        "spaces": trim("state"),
        "case": lower(trim("state")),
    }.items():
        normalized_lookup = area_lookup.groupBy(join_key.alias("key")).agg(
            F.min("state").alias(match_type)
        )
        joined = joined.withColumn("key", join_key).join(
            normalized_lookup, "key", "left"
        )
    status = (
        when(col("records").isNull(), "unused")
        .when(col("area") != 0, "ok")
        .when(all_not_null("exact"), "no_area")
        .when(all_not_null("spaces"), "spaces")
        .when(all_not_null("case"), "case")
        .otherwise("missing")
    )
    return joined.select(
        "state",
        status.alias("status"),
        when(all_not_null("records"), coalesce("exact", "spaces", "case")).alias(
            "geo_state"
        ),
        _coalesce_zero("records").alias("records"),
        _coalesce_zero("cases").alias("cases"),
    )


def reconcile(history: DataFrame, records: DataFrame) -> DataFrame:
    """Compare stored history with a fresh rollup of the feed over their overlapping date range."""
    in_overlap = _within_date_range(history) & _within_date_range(records)

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.filter(in_overlap & all_not_null("state"))
            .groupBy("date", "state")
            .agg(
                total("confirmed_daily").alias(f"{prefix}_cases"),
                total("deaths_daily").alias(f"{prefix}_deaths"),
            )
        )

    case_diff = _coalesce_zero("feed_cases") - _coalesce_zero("stored_cases")
    status = (
        when(col("feed_cases").isNull(), "only_stored")
        .when(col("stored_cases").isNull(), "only_feed")
        .when((case_diff == 0) & (col("stored_deaths") == col("feed_deaths")), "equal")
        .otherwise("differs")
    )
    joined = aggregate_totals(history, "stored").join(
        aggregate_totals(records, "feed"), ["date", "state"], "full"
    )
    count_cols = ["stored_cases", "feed_cases", "stored_deaths", "feed_deaths"]
    return joined.select(
        "date",
        "state",
        status.alias("status"),
        *count_cols,
        case_diff.alias("case_gap"),
    )


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of missing calendar days between each state's first date and the table's last."""
    valid_rows = history.filter(all_not_null("date", "state"))
    calendar = ReportingCalendar.of(valid_rows)
    # Use the day after the table ends as each state's final report, so trailing gaps are detected.
    sentinel_date = date_add(calendar.date_at(lit(calendar.last_position)), 1)
    state_window = Window.partitionBy("state").orderBy("position")
    next_date = col("resumes")
    gap_days = datediff("resumes", "date") - 1
    next_position = lead("position", default=len(calendar.dates)).over(state_window)
    return (
        calendar.with_position(valid_rows.select("state", "date").distinct())
        .withColumn("resumes", coalesce(lead("date").over(state_window), sentinel_date))
        .withColumn("reported_by_others", next_position - col("position") - 1)
        .filter(gap_days > 0)
        .select(
            "state",
            date_add("date", 1).alias("min_date"),
            date_sub(next_date, 1).alias("max_date"),
            gap_days.alias("days"),
            (gap_days - col("reported_by_others")).alias("days_missing_everywhere"),
            (next_date == sentinel_date).alias("still_open"),
        )
    )


def _within_date_range(df: DataFrame) -> Column:
    return col("date").between(*map(date_literal, get_date_range(df)))


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0))
