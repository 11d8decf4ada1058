"""Impact of late-arriving and corrected data on previously published totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    try_element_at,
)

from epitally.functions.measures import sum_columns
from epitally.functions.values import is_in_dates
from epitally.operators.calendar import HISTORY_DATES, ReportingCalendar, collect_dates
from epitally.operators.rows import all_not_null
from epitally.operators.validation import get_valid_records
from epitally.operators.versions import filter_latest_version
from epitally.operators.windows import compute_window_metrics
from epitally.schemas import DAILY_COUNTS, STATE_DAILY
from epitally.session import checkpoint_dataframe
from epitally.sources.csv_files import scan_staged_files

UPLOAD_KEY = ["batch_date", "version"]
# Each version adds at most 14 narrow rows to the broadcast mapping of runs to versions.
MAX_BROADCAST_VERSIONS = 20_000


def compute_restated_totals(history: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Return the window totals changed by loading staged dates up to the latest stored date.

    Only affected windows are computed. A backfilled date also pushes an older one out of later
    windows, so the old and new histories use separate calendars.
    """
    old_calendar = ReportingCalendar.of(history)
    stored_dates = old_calendar.dates
    staged_dates = collect_dates(staged_files, "batch_date")
    revised_dates = {
        day for day in staged_dates if stored_dates and day <= stored_dates[-1]
    }
    uploads = filter_latest_version(
        staged_files.filter(is_in_dates(revised_dates, "batch_date"))
    )
    staged_records = checkpoint_dataframe(
        get_valid_records(scan_staged_files(uploads), STATE_DAILY)
    )
    revised_history = history.filter(~is_in_dates(revised_dates)).unionByName(
        staged_records
    )
    new_calendar = ReportingCalendar(
        [*(set(stored_dates) - revised_dates), *collect_dates(staged_records)]
    )
    affected_dates = new_calendar.affected_by(revised_dates)

    def compute_totals(
        df: DataFrame, calendar: ReportingCalendar, output_col: str
    ) -> DataFrame:
        input_rows = df.filter(is_in_dates(calendar.needed_for(affected_dates)))
        window_totals = compute_window_metrics(input_rows, "state", calendar).filter(
            is_in_dates(affected_dates)
        )
        return window_totals.select(
            "date", "state", struct(*DAILY_COUNTS).alias(output_col)
        )

    return (
        compute_totals(history, old_calendar, "old")
        .join(
            compute_totals(revised_history, new_calendar, "new"),
            ["date", "state"],
            "full",
        )
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "date",
            "state",
            col("old.confirmed_daily").alias("old_cases"),
            col("new.confirmed_daily").alias("new_cases"),
            col("old.deaths_daily").alias("old_deaths"),
            col("new.deaths_daily").alias("new_deaths"),
        )
    )


def replay_runs(history: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Reconstruct the point-in-time window totals for each upload's run, as of its arrival.

    ``edition`` is a (date, version) key; stored history has a null version. The versions visible to
    each run are resolved from version metadata alone. Counts are pre-aggregated by ``edition`` and
    state before being joined to the runs.
    """
    staged_records = checkpoint_dataframe(
        get_valid_records(scan_staged_files(staged_files), STATE_DAILY, "version")
    )
    all_records = (
        staged_records.unionByName(history, allowMissingColumns=True)
        .filter(all_not_null("date"))
        .withColumn("edition", struct("date", "version"))
    )
    uploads = staged_files.groupBy(*UPLOAD_KEY).agg(
        struct(col("batch_date").alias("date"), "version").alias("edition"),
        struct(F.max("created_at"), *UPLOAD_KEY).alias("arrival"),
    )
    nonempty_versions = all_records.select(
        "edition", lit(True).alias("has_rows")
    ).distinct()
    versions = checkpoint_dataframe(
        uploads.join(nonempty_versions, "edition", "full").fillna({"has_rows": False})
    )
    join_strategy = (
        "broadcast" if versions.count() <= MAX_BROADCAST_VERSIONS else "merge"
    )
    return (
        all_records.filter(all_not_null("state"))
        .groupBy("edition", "state")
        .agg(*sum_columns(DAILY_COUNTS))
        .join(_get_versions_in_window(versions).hint(join_strategy), "edition")
        .groupBy(*UPLOAD_KEY, "state")
        .agg(*sum_columns(DAILY_COUNTS), count("*").alias("dates"))
    )


def _get_versions_in_window(versions: DataFrame) -> DataFrame:
    """Map each upload to its own version and the as-of versions of the 13 prior non-empty dates."""
    runs = versions.filter(all_not_null("arrival")).select(
        *UPLOAD_KEY, "arrival", "edition"
    )
    available_since = col("arrival").alias("since")
    availability = versions.select(
        "edition.date", "edition", "has_rows", available_since
    )
    full_calendar = ReportingCalendar.of(availability)
    always_available = _get_always_available_dates(availability)

    # The lookback spans at most 13 always-available dates, plus any other dates in between.
    earliest = try_element_at(
        always_available.dates_before(col("batch_date")), lit(-HISTORY_DATES)
    )
    candidate_dates = F.filter(
        full_calendar.dates_before(col("batch_date")),
        lambda day: day >= coalesce("earliest", day),
    )
    recency_window = Window.partitionBy(*UPLOAD_KEY).orderBy(desc("date"))
    visible_versions = (
        runs.withColumn("earliest", earliest)
        .select(*UPLOAD_KEY, "arrival", explode(candidate_dates).alias("date"))
        .join(availability, "date")
        .filter(col("since").isNull() | (col("since") < col("arrival")))
        .groupBy(*UPLOAD_KEY, "date")
        .agg(F.max(struct("edition", "has_rows")).alias("highest"))
        .filter(col("highest.has_rows"))
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= HISTORY_DATES)
    )
    return visible_versions.select(*UPLOAD_KEY, "highest.edition").unionByName(
        runs.drop("arrival")
    )


def _get_always_available_dates(availability: DataFrame) -> ReportingCalendar:
    """Return the dates that were never empty or late, and so had rows for every later date's run."""
    per_date = availability.groupBy("date").agg(
        bool_and("has_rows").alias("never_empty"),
        bool_or(col("since").isNull()).alias("stored"),
        F.min("since").alias("since"),
    )
    # An unpartitioned window is safe here: the input has one row per date.
    lookahead_window = Window.orderBy(desc("date"))
    is_on_time = col("since") == F.min("since").over(lookahead_window)
    flagged = per_date.withColumn("never_late", col("stored") | is_on_time)
    return ReportingCalendar.of(flagged.filter(col("never_empty") & col("never_late")))
