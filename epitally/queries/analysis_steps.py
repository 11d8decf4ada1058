"""Intermediate analysis results for one run date, for tracing an index back to its source rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators import calendar, indices, rollup
from epitally.operators.calendar import HISTORY_DATES
from epitally.plans.history import sort_by_date_and_state
from epitally.queries import common_sql as sql
from epitally.queries.indices import ANALYSIS_DATE, STATE_INDICES_SQL
from epitally.schemas import STATE_INDICES
from epitally.sources.tables import read_table

_WINDOW = sql.single_window(f"({sql.rollup('county_daily')})", ANALYSIS_DATE)


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the numeric identifier columns from county records before the rollup."""
    return rollup.drop_identifiers(read_table(spark, data_dir, "county_daily"))


DROP_IDENTIFIERS_SQL = f"SELECT {', '.join(sql.COUNTY_FIELDS[3:])} FROM county_daily"


def sort_by_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all county records to state level, sorted by date and state."""
    return sort_by_date_and_state(
        rollup.rollup(read_table(spark, data_dir, "county_daily"))
    )


SORT_BY_GROUP_KEYS_SQL = f"{sql.rollup('county_daily')} ORDER BY date, state"


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reporting dates in stored history."""
    return calendar.get_distinct_dates(read_table(spark, data_dir, "state_daily"))


DISTINCT_DATES_SQL = "SELECT DISTINCT date FROM state_daily WHERE date IS NOT NULL"


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dates that fall within the next reporting date's window."""
    return calendar.get_latest_dates(
        read_table(spark, data_dir, "state_daily"), HISTORY_DATES
    )


LATEST_DATES_SQL = f"{DISTINCT_DATES_SQL} ORDER BY date DESC LIMIT 13"


def semi_join_recent_dates(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the history rows within the run date's window."""
    history = read_table(spark, data_dir, "state_daily")
    return indices.get_recent_history(history, run_date, HISTORY_DATES)


SEMI_JOIN_RECENT_DATES_SQL = sql.recent_history(ANALYSIS_DATE)


def union_history_batch(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Union recent history with the run date's state totals to form the full window."""
    records = read_table(spark, data_dir, "county_daily").filter(
        col("date") == run_date
    )
    history = read_table(spark, data_dir, "state_daily")
    return indices.union_with_recent_history(
        rollup.rollup(records), history, run_date, HISTORY_DATES
    )


UNION_HISTORY_BATCH_SQL = f"""{SEMI_JOIN_RECENT_DATES_SQL}
UNION ALL SELECT * FROM ({sql.rollup("county_daily")}) WHERE date = DATE '{ANALYSIS_DATE}'"""


def project_population(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Select the state and population of every row in the window."""
    return indices.reported_populations(union_history_batch(spark, data_dir, run_date))


PROJECT_POPULATION_SQL = f"SELECT state, population FROM {_WINDOW}"


def distinct_population(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the distinct (state, population) pairs in the window."""
    populations = indices.get_distinct_populations(
        union_history_batch(spark, data_dir, run_date)
    )
    return indices.reported_populations(populations)


DISTINCT_POPULATION_SQL = f"""
SELECT DISTINCT state, population FROM {_WINDOW} WHERE state IS NOT NULL"""


def drop_non_additive(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Select each window row's state and the measures that are additive over time."""
    return indices.select_additive_columns(
        union_history_batch(spark, data_dir, run_date)
    )


DROP_NON_ADDITIVE_SQL = f"SELECT state, confirmed_daily, deaths_daily FROM {_WINDOW}"


def window_totals(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Sum each state's new cases and deaths over the window."""
    return indices.compute_window_totals(union_history_batch(spark, data_dir, run_date))


WINDOW_TOTALS_SQL = f"""
SELECT state, {sql.DAILY_SUMS} FROM {_WINDOW} WHERE state IS NOT NULL GROUP BY state"""


def stamp_batch_date(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Add the run date to the window totals."""
    return indices.with_run_date(window_totals(spark, data_dir, run_date), run_date)


STAMP_BATCH_DATE_SQL = (
    f"SELECT *, DATE '{ANALYSIS_DATE}' AS date FROM ({WINDOW_TOTALS_SQL})"
)


def join_population(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Join the window totals to populations, producing one row per (state, population) pair."""
    populations = distinct_population(spark, data_dir, run_date)
    return indices.join_population(
        window_totals(spark, data_dir, run_date), populations
    )


JOIN_POPULATION_SQL = f"""
SELECT * FROM ({WINDOW_TOTALS_SQL}) LEFT JOIN ({DISTINCT_POPULATION_SQL}) USING (state)"""


def join_area(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Join the window totals to each state's area."""
    areas = read_table(spark, data_dir, "state_geo")
    return indices.join_area(window_totals(spark, data_dir, run_date), areas)


JOIN_AREA_SQL = (
    f"SELECT * FROM ({WINDOW_TOTALS_SQL}) LEFT JOIN {sql.AREAS} USING (state)"
)


def active_index(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the active index: cases in the window per 1,000 residents."""
    return indices.with_active_index(join_population(spark, data_dir, run_date))


ACTIVE_INDEX_SQL = f"""
SELECT *, {sql.index("confirmed_daily", "population")} AS active_idx FROM ({JOIN_POPULATION_SQL})"""


def density_index(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the density index: cases in the window per 1,000 units of area."""
    return indices.with_density_index(join_area(spark, data_dir, run_date))


DENSITY_INDEX_SQL = f"""
SELECT *, {sql.index("confirmed_daily", "area")} AS density_idx FROM ({JOIN_AREA_SQL})"""


def dedup_results(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Join the index rows to the raw area lookup table and drop the resulting duplicates.

    Deduplication uses all columns, so two states with identical metrics are both retained.
    """
    index_rows = indices.with_run_date(
        active_index(spark, data_dir, run_date), run_date
    )
    joined = index_rows.join(read_table(spark, data_dir, "state_geo"), "state", "left")
    return indices.with_density_index(joined).select(*STATE_INDICES.names).distinct()


DEDUP_RESULTS_SQL = STATE_INDICES_SQL
