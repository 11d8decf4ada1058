"""Individual read and write steps, for checking each pipeline stage in isolation."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    json_object_keys,
    sort_array,
)

from epitally.functions.values import feed_date_text
from epitally.operators.calendar import get_date_range
from epitally.operators.messages import (
    decode_messages,
    parse_messages,
    filter_valid_messages,
)
from epitally.operators.rollup import rollup
from epitally.operators.validation import bad_measures, cast_fields
from epitally.plans.publishing import publish_records, rebuild_archive
from epitally.queries import common_sql as sql
from epitally.queries.indices import ANALYSIS_DATE, STATE_INDICES_SQL, state_indices
from epitally.schemas import COUNTY_DAILY, MEASURE_TYPES, MESSAGES, STATE_DAILY, schema
from epitally.session import scratch_folder
from epitally.sinks.csv_folders import RawArchive
from epitally.sinks.topic import Topic
from epitally.sinks.warehouse import Warehouse
from epitally.sources.feed import filter_previous_days
from epitally.sources.positional import map_cells_to_fields
from epitally.sources.tables import read_parquet, read_table, stream_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history table with no row limit."""
    return read_table(spark, data_dir, "state_daily")


SCAN_TABLE_SQL = f"SELECT {sql.STATE_COLUMNS} FROM state_daily"


def source_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county records in the backfill window preceding the feed's latest date."""
    feed = read_table(spark, data_dir, "county_daily")
    return filter_previous_days(feed, get_date_range(feed)[1] or date.today())


SOURCE_BACKFILL_RANGE_SQL = f"""
SELECT {sql.COUNTY_COLUMNS} FROM county_daily
WHERE (SELECT max(date) FROM county_daily) - date BETWEEN 1 AND 18"""


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map positional cells to the history table's column names, leaving values as strings."""
    rows = map_cells_to_fields(
        read_table(spark, data_dir, "fetched_rows"), STATE_DAILY.names
    )
    return rows.select("row_id", "record.*")


NAME_COLUMNS_SQL = (
    f"SELECT row_id, {sql.NAMED_CELLS.replace('_text', '')} FROM fetched_rows"
)


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each positional row's measures to integers and list the names of invalid ones."""
    rows = map_cells_to_fields(
        read_table(spark, data_dir, "fetched_rows"), STATE_DAILY.names
    )
    measures = cast_fields(schema(**MEASURE_TYPES))
    return rows.select("row_id", *measures, bad_measures().alias("bad_measures"))


CAST_NUMERIC_SQL = f"""
SELECT row_id, {sql.cast_fields_sql(sql.MEASURES)}, {sql.INVALID_MEASURE_NAMES} AS bad_measures
FROM (SELECT row_id, {sql.NAMED_CELLS} FROM fetched_rows)"""


def format_feed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county record's date alongside its string form in the feed's format."""
    records = read_table(spark, data_dir, "county_daily")
    return records.select("uid", "date", feed_date_text(col("date")).alias("feed_date"))


FORMAT_FEED_DATE_SQL = """
SELECT uid, date, strftime(date, '%Y-%m-%dT00:00:00.000Z') AS feed_date FROM county_daily"""


def filter_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message deliveries that contain at least one record."""
    parsed = parse_messages(read_table(spark, data_dir, "messages"))
    return parsed.filter(col("records") > 0).select(*MESSAGES.names, "records")


FILTER_EMPTY_BATCHES_SQL = f"""
WITH {sql.MESSAGE_CTES}
SELECT message_id, publish_time, data, version, chunk, len(objects) AS records
FROM opened WHERE records > 0"""


def extract_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each valid delivery's batch date (its archive partition) from its first record."""
    valid_messages = filter_valid_messages(
        parse_messages(read_table(spark, data_dir, "messages"))
    )
    return valid_messages.select("message_id", "batch_date", "version", "chunk")


EXTRACT_BATCH_DATE_SQL = f"""
WITH {sql.MESSAGE_CTES} SELECT message_id, batch_date, version, chunk FROM deliveries"""


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message stream and return one receipt row per delivery."""
    scratch_dir = scratch_folder(spark, "receipts")
    parsed = parse_messages(stream_table(spark, data_dir, "messages"))
    receipts = parsed.select("message_id", "publish_time", "batch_date", "records")
    writer = receipts.writeStream.option(
        "checkpointLocation", f"{scratch_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start(
        f"{scratch_dir}/receipts", "parquet"
    ).awaitTermination()
    return read_parquet(spark, f"{scratch_dir}/receipts", receipts.schema)


STREAM_MESSAGES_SQL = f"""
WITH {sql.MESSAGE_CTES}
SELECT message_id, publish_time, batch_date, len(objects) AS records FROM opened"""


def sink_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish county records to a topic, then read them back and decode them."""
    scratch_dir = scratch_folder(spark, "topic")
    records = read_table(spark, data_dir, "county_daily")
    topic = Topic(records.sparkSession, f"{scratch_dir}/topic")
    publish_records(records, topic, "records", f"{scratch_dir}/rejects")
    return decode_messages(topic.read()).select(*COUNTY_DAILY.names)


SINK_MESSAGES_SQL = (
    f"SELECT {sql.COUNTY_COLUMNS} FROM county_daily WHERE date IS NOT NULL"
)


def sink_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archive from the message log and return record keys and extra field names."""
    archive = RawArchive(spark, scratch_folder(spark, "archive"))
    rebuild_archive(read_table(spark, data_dir, "messages"), archive)
    extra_fields = sort_array(coalesce(json_object_keys("extras"), array()))
    typed_records = archive.records().select(
        "batch_date", "extras", *cast_fields(COUNTY_DAILY)
    )
    return typed_records.select(
        "batch_date", "uid", "date", extra_fields.alias("extra_fields")
    )


SINK_RAW_CSV_SQL = f"""
WITH {sql.MESSAGE_CTES}
SELECT batch_date, {sql.cast_fields_sql(("uid", "date"))},
       list_sort([name FOR name IN json_keys(item) IF name NOT IN {sql.COUNTY_FIELDS}])
           AS extra_fields
FROM {sql.json_records("current_chunks")}"""


def sink_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, load and re-register a history table, then count its rows per date."""
    history = Warehouse(spark, scratch_folder(spark, "create")).history
    table_name = f"state_daily_{uuid.uuid4().hex}"
    history.register(table_name)
    history.append(read_table(spark, data_dir, "state_daily"))
    history.register(table_name)
    return spark.table(table_name).groupBy("date").agg(count("*").alias("records"))


SINK_CREATE_TABLE_SQL = (
    "SELECT date, count(*) AS records FROM state_daily GROUP BY date"
)


def sink_state_daily(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Overwrite the ``run_date`` partition with its state totals and return the history table."""
    history = Warehouse(spark, scratch_folder(spark, "history")).history
    history.create_from(read_table(spark, data_dir, "state_daily"))
    records = read_table(spark, data_dir, "county_daily").filter(
        col("date") == run_date
    )
    history.replace(rollup(records), [run_date])
    return history.read()


SINK_STATE_DAILY_SQL = f"""
{SCAN_TABLE_SQL} WHERE date IS DISTINCT FROM DATE '{ANALYSIS_DATE}'
UNION ALL SELECT * FROM ({sql.rollup("county_daily")}) WHERE date = DATE '{ANALYSIS_DATE}'"""


def sink_state_indices(
    spark: SparkSession, data_dir: str, run_date: date = ANALYSIS_DATE
) -> DataFrame:
    """Write the state indices for ``run_date`` and return the index table."""
    table = Warehouse(spark, scratch_folder(spark, "indices")).indices
    table.replace(state_indices(spark, data_dir, run_date), [run_date])
    return table.read()


SINK_STATE_INDICES_SQL = STATE_INDICES_SQL


def sink_state_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``state_geo`` into the area dimension table and return it."""
    warehouse = Warehouse(spark, scratch_folder(spark, "areas"))
    warehouse.load_areas(read_table(spark, data_dir, "state_geo"))
    return warehouse.areas()


SINK_STATE_GEO_SQL = f"SELECT * FROM {sql.AREAS}"
