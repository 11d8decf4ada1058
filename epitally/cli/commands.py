"""CLI subcommands. Each reads its inputs and runs one job; its docstring is its help text."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.cli import inputs
from epitally.cli.options import MONITORS, PREVIEW_ROWS
from epitally.operators.indices import (
    HIGH_INDEX_THRESHOLD,
    IndexSettings,
    state_indices,
)
from epitally.operators.rollup import rollup
from epitally.operators.validation import STATUS_OK
from epitally.plans import backfill as backfill_jobs
from epitally.plans import history as history_jobs
from epitally.plans.append_runs import append_daily_runs
from epitally.plans.archive import compact_archive, stage_archive, stage_state_days
from epitally.plans.chain import run_pipeline
from epitally.plans.daily_run import run_daily_load, get_staged_lines
from epitally.plans.feed import (
    analyse_feed_day,
    extract_days,
    poll_and_publish,
    poll_feed,
    response_log_table,
)
from epitally.plans.gaps import backfill_gaps
from epitally.queries import all_queries
from epitally.schemas import COUNTY_DAILY, FEED_RESPONSES, FETCHED_ROWS, STATE_DAILY
from epitally.sinks.csv_folders import RawArchive, StagingArea
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.sources.feed import BACKFILL_DAYS
from epitally.sources.live_feed import FetchSettings
from epitally.sources.tables import read_parquet, stream_parquet
from epitally.streaming.alerts import maintain_alerts
from epitally.streaming.publisher import publish_ready_days
from epitally.streaming.subscriber import archive_messages, index_messages
from epitally.streaming.uploads import load_uploads


def indices(
    spark: SparkSession,
    records: str,
    history: str,
    areas: str,
    run_date: date,
    settings: IndexSettings,
    output: str | None = None,
) -> None:
    """Compute one day's indices from county records and history without modifying any table."""
    county_df = read_parquet(spark, records, COUNTY_DAILY).filter(
        col("date") == run_date
    )
    history_df = read_parquet(spark, history, STATE_DAILY)
    areas_df = inputs.read_areas(spark, areas)
    _write_or_show(
        state_indices(rollup(county_df), history_df, areas_df, run_date, settings),
        output,
    )


def load_areas(spark: SparkSession, areas: str, warehouse: str) -> None:
    """Overwrite the area dimension table with the given area list."""
    Warehouse(spark, warehouse).load_areas(inputs.read_areas(spark, areas))


def adopt(
    spark: SparkSession, history: str, warehouse: str, settings: IndexSettings
) -> None:
    """Create the history and index tables from existing history if they do not exist."""
    Warehouse(spark, warehouse, settings).adopt(
        read_parquet(spark, history, STATE_DAILY)
    )


def backfill(
    spark: SparkSession,
    records: str,
    areas: str,
    today: date,
    topic: str,
    warehouse: str,
    settings: IndexSettings,
    days: int = BACKFILL_DAYS,
) -> None:
    """Publish recent days, load the areas, and backfill the history and index tables."""
    county_df = read_parquet(spark, records, COUNTY_DAILY)
    areas_df = inputs.read_areas(spark, areas)
    tables = Warehouse(spark, warehouse, settings)
    backfill_jobs.bootstrap_pipeline(
        county_df, areas_df, today, Topic(spark, topic), tables, days
    )


def daily(
    spark: SparkSession,
    staged: str,
    run_date: date,
    warehouse: str,
    rejects: str,
    settings: IndexSettings,
    restate: bool = False,
) -> None:
    """Load one day of staged data into history and store its indices."""
    files_df = inputs.read_staged_files(spark, staged, run_date)
    if (
        get_staged_lines(files_df, run_date)
        .filter(col("status") == STATUS_OK)
        .isEmpty()
    ):
        raise SystemExit(
            f"Nothing usable is staged for {run_date}; no table was changed."
        )
    tables = Warehouse(spark, warehouse, settings)
    run_daily_load(files_df, run_date, tables, rejects)
    if restate:
        tables.refresh_indices([run_date])


def append(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    rejects: str,
    settings: IndexSettings,
) -> None:
    """Append each new upload's rows and indices to the tables without rewriting existing data."""
    files_df = inputs.read_staged_files(spark, staged)
    append_daily_runs(files_df, Warehouse(spark, warehouse, settings), rejects)


def rebuild(
    spark: SparkSession,
    warehouse: str,
    settings: IndexSettings,
    records: str | None = None,
) -> None:
    """Rebuild the index table, and also the history table if county records are provided."""
    tables = Warehouse(spark, warehouse, settings)
    if records:
        history_jobs.rebuild_from_feed(
            read_parquet(spark, records, COUNTY_DAILY), tables
        )
    else:
        tables.rebuild_indices()


def repair(spark: SparkSession, history: str, output: str, rejects: str) -> None:
    """Write a deduplicated copy of history with one row per date and state."""
    history_jobs.repair_history(
        read_parquet(spark, history, STATE_DAILY), output, rejects
    )


def import_rows(spark: SparkSession, rows: str, output: str, rejects: str) -> None:
    """Convert positional history rows to named, typed columns."""
    history_jobs.import_rows(read_parquet(spark, rows, FETCHED_ROWS), output, rejects)


def fetch(
    spark: SparkSession,
    url: str,
    responses: str,
    fetching: FetchSettings,
    areas: str | None = None,
    min_date: date | None = None,
    max_date: date | None = None,
) -> None:
    """Fetch a date range (default: yesterday) from the web feed and retry pending requests."""
    max_date = max_date or date.today() - timedelta(1)
    feed = inputs.open_feed(spark, url, areas, fetching)
    poll_feed(
        feed, min_date or max_date, max_date, response_log_table(spark, responses)
    )


def poll(
    spark: SparkSession,
    url: str,
    responses: str,
    topic: str,
    fetching: FetchSettings,
    areas: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Poll the web feed for yesterday, retry pending requests, and publish days that are ready."""
    feed = inputs.open_feed(spark, url, areas, fetching)
    response_log = response_log_table(spark, responses)
    poll_and_publish(
        feed, run_time or datetime.now(UTC), response_log, Topic(spark, topic)
    )


def indices_from_feed(
    spark: SparkSession,
    url: str,
    history: str,
    areas: str,
    run_date: date,
    rejects: str,
    settings: IndexSettings,
    fetching: FetchSettings,
    output: str | None = None,
) -> None:
    """Fetch one day from the web feed and compute its indices without modifying any table."""
    feed = inputs.open_feed(spark, url, areas if "{state}" in url else None, fetching)
    history_df = read_parquet(spark, history, STATE_DAILY)
    areas_df = inputs.read_areas(spark, areas)
    _write_or_show(
        analyse_feed_day(feed, run_date, history_df, areas_df, rejects, settings),
        output,
    )


def backfill_from_feed(
    spark: SparkSession,
    url: str,
    areas: str,
    today: date,
    topic: str,
    warehouse: str,
    folder: str,
    settings: IndexSettings,
    fetching: FetchSettings,
    days: int = BACKFILL_DAYS,
) -> None:
    """Fetch, publish and load recent days. Run daily to pick up upstream revisions."""
    feed = inputs.open_feed(spark, url, areas if "{state}" in url else None, fetching)
    areas_df = inputs.read_areas(spark, areas)
    tables = Warehouse(spark, warehouse, settings)
    backfill_jobs.backfill_from_feed(
        feed, areas_df, today, Topic(spark, topic), tables, folder, days
    )


def refill(
    spark: SparkSession,
    url: str,
    areas: str,
    min_date: date,
    max_date: date,
    warehouse: str,
    rejects: str,
    settings: IndexSettings,
    fetching: FetchSettings,
) -> None:
    """Backfill missing daily state records from the feed and recompute the affected indices."""
    feed = inputs.open_feed(spark, url, areas, fetching)
    backfill_gaps(
        feed, min_date, max_date, Warehouse(spark, warehouse, settings), rejects
    )


def extract(
    spark: SparkSession,
    responses: str,
    min_date: date,
    max_date: date,
    output: str,
    rejects: str,
    state: str | None = None,
) -> None:
    """Parse the feed responses for a date range and write typed county records."""
    responses_df = read_parquet(spark, responses, FEED_RESPONSES)
    extract_days(responses_df, min_date, max_date, output, rejects, state)


def stage(
    spark: SparkSession, archive: str, staged: str, rejects: str, version: int = 0
) -> None:
    """Aggregate the subscriber's archive into daily state records and stage them."""
    staging = StagingArea(spark, f"{staged}/version={version}")
    stage_archive(RawArchive(spark, archive), staging, rejects)


def stage_files(
    spark: SparkSession, raw_files: str, staged: str, rejects: str, version: int = 0
) -> None:
    """Aggregate county CSV files with varying headers into daily state records and stage them."""
    staging = StagingArea(spark, f"{staged}/version={version}")
    stage_state_days(inputs.read_raw_files(spark, raw_files), staging, rejects)


def compact(spark: SparkSession, raw_files: str, output: str, rejects: str) -> None:
    """Compact county CSV files with varying headers into one typed table."""
    compact_archive(inputs.read_raw_files(spark, raw_files), output, rejects)


def chain(
    spark: SparkSession,
    responses: str,
    areas: str,
    root: str,
    files_per_batch: int | None = None,
) -> None:
    """Run the pipeline end to end, from feed responses to the index table."""
    responses_df = inputs.stream_responses(spark, responses, files_per_batch)
    run_pipeline(responses_df, inputs.read_areas(spark, areas), root)


def publish(
    spark: SparkSession,
    responses: str,
    topic: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream feed responses and publish each requested day once it is ready."""
    responses_df = inputs.stream_responses(spark, responses, files_per_batch)
    publish_ready_days(
        responses_df, Topic(spark, topic), folder, interval
    ).awaitTermination()


def land(
    spark: SparkSession,
    messages: str,
    archive: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Consume the topic and archive each day's latest records as CSV."""
    messages_df = inputs.stream_messages(spark, messages, files_per_batch)
    archive_messages(
        messages_df, RawArchive(spark, archive), folder, interval
    ).awaitTermination()


def follow_staged(
    spark: SparkSession,
    staged: str,
    warehouse: str,
    folder: str,
    settings: IndexSettings,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Update the history and index tables as staged files arrive."""
    files_df = inputs.stream_staged_files(spark, staged, files_per_batch)
    tables = Warehouse(spark, warehouse, settings)
    load_uploads(files_df, tables, folder, interval).awaitTermination()


def follow_topic(
    spark: SparkSession,
    messages: str,
    warehouse: str,
    folder: str,
    settings: IndexSettings,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Consume the topic and update the history and index tables directly."""
    messages_df = inputs.stream_messages(spark, messages, files_per_batch)
    tables = Warehouse(spark, warehouse, settings)
    index_messages(messages_df, tables, folder, interval).awaitTermination()


def alerts(
    spark: SparkSession,
    history: str,
    folder: str,
    threshold: float = HIGH_INDEX_THRESHOLD,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream daily state records from an append-only folder, raising and clearing alerts."""
    history_df = stream_parquet(spark, history, STATE_DAILY, files_per_batch)
    maintain_alerts(history_df, folder, interval, threshold).awaitTermination()


def monitor(
    spark: SparkSession,
    table: str,
    source: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Maintain a summary table from a stream of records, messages or feed responses."""
    read_stream, start_query = MONITORS[table]
    start_query(
        read_stream(spark, source, files_per_batch), folder, interval
    ).awaitTermination()


def register(spark: SparkSession, warehouse: str, database: str = "default") -> None:
    """Register the history and index tables and their current date partitions in the catalog."""
    tables = Warehouse(spark, warehouse)
    tables.history.register(f"{database}.state_daily")
    tables.indices.register(f"{database}.state_indices")


def query(
    spark: SparkSession,
    name: str | None = None,
    data: str = ".",
    output: str | None = None,
) -> None:
    """Run a predefined query on a folder of input tables."""
    queries = all_queries()
    if name is None:
        for query_name, query_fn in queries.items():
            print(f"{query_name}: {query_fn.__doc__.splitlines()[0]}")
    elif name in queries:
        _write_or_show(queries[name](spark, data), output)
    else:
        raise SystemExit(f"There is no query {name!r}. Leave out --name to list them.")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


COMMANDS = (
    indices,
    load_areas,
    adopt,
    backfill,
    daily,
    append,
    rebuild,
    repair,
    import_rows,
    fetch,
    poll,
    indices_from_feed,
    backfill_from_feed,
    refill,
    extract,
    stage,
    stage_files,
    compact,
    chain,
    publish,
    land,
    follow_staged,
    follow_topic,
    alerts,
    monitor,
    register,
    query,
)
