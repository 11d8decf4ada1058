"""Compute per-state totals over a window of reporting dates and derive two indices from them.

    active_idx  = new cases in the window * 1000 / population
    density_idx = new cases in the window * 1000 / area

States are joined on exact name. States missing from the area lookup are kept with a null density.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from epitally.functions.measures import INDEX_SCALE, case_index, sum_columns
from epitally.operators.calendar import (
    HISTORY_DATES,
    ReportingCalendar,
    filter_to_latest_dates,
)
from epitally.operators.rollup import trim_state_names
from epitally.operators.rows import (
    all_not_null,
    get_max_row_per_key,
    left_join_skewed,
    enable_shuffle_reuse,
)
from epitally.operators.windows import TrailingWindow, compute_daily_metrics
from epitally.schemas import DAILY_COUNTS, LEVELS, STATE_INDICES

# An active index at or above this threshold indicates an outbreak.
HIGH_INDEX_THRESHOLD = 5.0


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for computing the indices.

    Attributes:
        history_dates: Number of preceding reporting dates included in each window.
        per: Multiplier applied to both indices.
        latest_population: Emit one row per state, using its latest population. By default, a state
            gets one row per distinct population in the window, each with the state's full totals.
        trim_names: Ignore leading and trailing spaces in state names.
    """

    history_dates: int = HISTORY_DATES
    per: float = INDEX_SCALE
    latest_population: bool = False
    trim_names: bool = False

    def __post_init__(self) -> None:
        if self.history_dates < 0:
            raise ValueError(f"history_dates cannot be negative: {self.history_dates}")

    @property
    def window_dates(self) -> int:
        """The window length in reporting dates, including the current date."""
        return self.history_dates + 1


DEFAULT_SETTINGS = IndexSettings()


def get_recent_history(
    history_df: DataFrame, run_date: date, n_dates: int
) -> DataFrame:
    """Return rows for the last ``n_dates`` reporting dates before ``run_date``, across all states.

    Excluding the run date and later dates makes reruns and backfills safe.
    """
    return filter_to_latest_dates(history_df.filter(col("date") < run_date), n_dates)


def union_with_recent_history(
    batch_df: DataFrame, history_df: DataFrame, run_date: date, n_dates: int
) -> DataFrame:
    """Union the daily batch with recent history, filling missing columns with nulls."""
    return get_recent_history(history_df, run_date, n_dates).unionByName(
        batch_df, allowMissingColumns=True
    )


def select_additive_columns(window: DataFrame) -> DataFrame:
    """Drop the columns that must not be summed over time."""
    return window.drop("date", *LEVELS)


def compute_window_totals(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum new cases and deaths over the window for each non-null state.

    Throughout this module, ``by`` lists the grouping columns that identify each window when a
    DataFrame contains several.
    """
    valid_df = select_additive_columns(window).filter(all_not_null("state"))
    return valid_df.groupBy(*by, "state").agg(*sum_columns(DAILY_COUNTS))


def reported_populations(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the state and population of each row in the window."""
    return window.select(*by, "state", "population")


def get_distinct_populations(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate totals and the latest date per state and population, keeping null populations."""
    valid_df = window.filter(all_not_null("state"))
    last_date = F.max("date").alias("date")
    return valid_df.groupBy(*by, "state", "population").agg(
        last_date, *sum_columns(DAILY_COUNTS)
    )


def latest_populations(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each state's latest population in the window, breaking ties by the largest value."""
    return reported_populations(
        get_max_row_per_key(window, [*by, "state"], ["date", "population"]), by
    )


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Set ``date`` to the run date on every row, even if the state did not report that day."""
    return df.withColumn("date", lit(run_date))


def join_population(
    totals_df: DataFrame, populations_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each state's totals to every population it has in the same window."""
    joined_df = left_join_skewed(populations_df, totals_df, [*by, "state"])
    return joined_df.select(*totals_df.columns, "population")


def join_area(df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Left join each state's area, using the largest if the lookup table has duplicates.

    The lookup grows with the number of states, so Spark decides by size whether to broadcast it.
    """
    return left_join_skewed(
        df, areas_df.groupBy("state").agg(F.max("area").alias("area")), ["state"]
    )


def with_active_index(df: DataFrame, scale: float = INDEX_SCALE) -> DataFrame:
    """Add ``active_idx``: cases in the window per ``scale`` residents."""
    return df.withColumn(
        "active_idx", case_index("confirmed_daily", "population", scale)
    )


def with_density_index(df: DataFrame, scale: float = INDEX_SCALE) -> DataFrame:
    """Add ``density_idx``: cases in the window per ``scale`` units of area."""
    return df.withColumn("density_idx", case_index("confirmed_daily", "area", scale))


def state_indices(
    batch_df: DataFrame,
    history_df: DataFrame,
    areas_df: DataFrame,
    run_date: date,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the indices for one run date from its state-level batch and the stored history."""
    window_df = union_with_recent_history(
        batch_df, history_df, run_date, settings.history_dates
    )
    indices_df = compute_indices_per_window(window_df, areas_df, (), settings)
    return with_run_date(indices_df, run_date).select(*STATE_INDICES.names)


def compute_indices_per_window(
    windows_df: DataFrame,
    areas_df: DataFrame,
    by: Sequence[str],
    settings: IndexSettings,
) -> DataFrame:
    """Compute the indices for each window identified by ``by``, without assigning a date."""
    if settings.trim_names:
        windows_df = trim_state_names(windows_df)
        areas_df = trim_state_names(areas_df)
    agg_df = enable_shuffle_reuse(get_distinct_populations(windows_df, by))
    get_populations = (
        latest_populations if settings.latest_population else reported_populations
    )
    joined_df = join_population(
        join_area(compute_window_totals(agg_df, by), areas_df),
        get_populations(agg_df, by),
        by,
    )
    return _with_indices(joined_df, settings)


def compute_rolling_indices(
    history_df: DataFrame,
    areas_df: DataFrame,
    settings: IndexSettings = DEFAULT_SETTINGS,
    calendar: ReportingCalendar | None = None,
) -> DataFrame:
    """Compute indices for every reporting date, matching daily :func:`state_indices` runs.

    Pass the full table's ``calendar`` when ``history_df`` contains only a subset of its dates.
    """
    calendar = calendar or ReportingCalendar.of(history_df)
    if settings.trim_names:
        history_df = trim_state_names(history_df)
        areas_df = trim_state_names(areas_df)
    valid_df = history_df.filter(all_not_null("state", "date"))

    state_window = TrailingWindow(calendar, ["state"], settings.window_dates)
    totals_df = state_window.panel(
        compute_daily_metrics(valid_df, "state"), DAILY_COUNTS
    ).select(
        "state",
        "date",
        "position",
        "population",
        *[state_window.total(name).alias(name) for name in DAILY_COUNTS],
    )
    latest_population_df = join_area(totals_df, areas_df)
    if settings.latest_population:
        return _with_indices(latest_population_df, settings).select(
            *STATE_INDICES.names
        )

    # The number of populations per state is unbounded, so join them rather than collect them.
    joined_df = state_window.with_values(
        latest_population_df.drop("population"), valid_df, "population"
    )
    return _with_indices(joined_df, settings).select(*STATE_INDICES.names)


def _with_indices(df: DataFrame, settings: IndexSettings) -> DataFrame:
    return with_density_index(with_active_index(df, settings.per), settings.per)
