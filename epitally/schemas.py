"""Dataset schemas, from the feed to the index table. Columns are always resolved by name."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

IDENTIFIERS = ("uid", "country_code", "fips")
# Levels are semi-additive daily snapshots: they can be summed across locations, but not over time.
LEVELS = ("population", "confirmed", "deaths")
DAILY_COUNTS = ("confirmed_daily", "deaths_daily")
MEASURES = LEVELS + DAILY_COUNTS
MEASURE_TYPES = dict.fromkeys(MEASURES, BIGINT)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNTY_DAILY = schema(
    uid=BIGINT,
    country_code=BIGINT,
    fips=BIGINT,
    county=STRING,
    state=STRING,
    combined_name=STRING,
    population=BIGINT,
    date=DATE,
    confirmed=BIGINT,
    deaths=BIGINT,
    confirmed_daily=BIGINT,
    deaths_daily=BIGINT,
)

STATE_DAILY = schema(date=DATE, state=STRING, **MEASURE_TYPES)

STATE_GEO = schema(state=STRING, area=BIGINT)

# Here confirmed_daily and deaths_daily hold the totals of the window that ends on `date`.
STATE_INDICES = schema(
    state=STRING,
    confirmed_daily=BIGINT,
    deaths_daily=BIGINT,
    date=DATE,
    population=BIGINT,
    area=BIGINT,
    active_idx=DOUBLE,
    density_idx=DOUBLE,
)

FEED_RESPONSES = schema(
    response_id=BIGINT,
    requested_at=TIMESTAMP,
    feed_date=DATE,
    state=STRING,
    body=STRING,
)

# Recorded feed responses: each file is served for its request from `served_from` until superseded.
FEED_FILES = schema(
    file_id=BIGINT, served_from=TIMESTAMP, feed_date=DATE, state=STRING, body=STRING
)

MESSAGES = schema(
    message_id=BIGINT, publish_time=TIMESTAMP, data=STRING, version=BIGINT, chunk=INT
)

# A message in a topic directory. The last three columns are payload metadata set by the publisher.
TOPIC = schema(
    message_id=BIGINT,
    publish_time=TIMESTAMP,
    data=STRING,
    version=BIGINT,
    chunk=BIGINT,
    feed_date=DATE,
    state=STRING,
    records=BIGINT,
)

RAW_FILES = schema(
    file_id=BIGINT, created_at=TIMESTAMP, file_name=STRING, content=STRING
)

# Raw records: every field is a string, and `extras` is a JSON object of undeclared fields.
RAW_ARCHIVE = schema(
    batch_date=DATE, **dict.fromkeys(COUNTY_DAILY.names, STRING), extras=STRING
)

STAGED_FILES = schema(
    file_id=BIGINT,
    created_at=TIMESTAMP,
    batch_date=DATE,
    version=BIGINT,
    content=STRING,
)

FETCHED_ROWS = schema(row_id=BIGINT, cells=ArrayType(STRING))

INPUT_TABLES = {
    "county_daily": COUNTY_DAILY,
    "state_daily": STATE_DAILY,
    "state_geo": STATE_GEO,
    "feed_responses": FEED_RESPONSES,
    "messages": MESSAGES,
    "raw_files": RAW_FILES,
    "staged_files": STAGED_FILES,
    "fetched_rows": FETCHED_ROWS,
    "feed_files": FEED_FILES,
}
