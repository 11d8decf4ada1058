"""Encode county records as messages and decode messages back into records.

A message's ``data`` is a base64-encoded UTF-8 JSON array of records. Its batch date is the
``feed_date`` set by the publisher, falling back to the date of its first record. Each day is
published as a numbered ``version``, split into any number of ``chunk``s.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    current_timestamp,
    explode,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DataType

from epitally.functions.payloads import from_base64, to_base64
from epitally.functions.values import feed_date_text, valid_date
from epitally.operators.json_records import (
    ALL_FIELDS_SCHEMA,
    DATE_ONLY_SCHEMA,
    DECLARED_FIELDS_SCHEMA,
    explode_objects,
    explode_records,
    get_field_as_string,
    extract_undeclared_fields,
    with_parsed_objects,
    with_record,
    deduplicate_fields,
)
from epitally.operators.rows import all_not_null, with_column_evaluated_once
from epitally.operators.validation import (
    STATUS_OK,
    bad_measures,
    first_failed_check,
    cast_fields,
)
from epitally.schemas import COUNTY_DAILY, STRING, TOPIC

EMPTY = "empty"
MAX_RECORDS = 1000
# Hash buckets vary in size, so target less than a full message to leave headroom.
PLANNED_FILL = 0.85
MAX_BROADCAST_IDS = 1_000_000


def encode_messages(
    records: DataFrame, max_records: int = MAX_RECORDS, version: int = 0
) -> DataFrame:
    """Encode records as single-date messages of at most ``max_records`` records each.

    Records with a null date are dropped. The bucket count scales with each day's row count, so a
    large day is never processed by a single task. A bucket that overflows produces an extra message.
    """
    if max_records < 1:
        raise ValueError(
            f"A message must hold a record, but the limit is {max_records}."
        )
    dated_records = records.filter(all_not_null("date")).select(*COUNTY_DAILY.names)
    buckets_per_day = dated_records.groupBy("date").agg(
        ceil(count("*") / (max_records * PLANNED_FILL)).alias("buckets")
    )
    # Hash the row ID rather than the content so that identical rows are also spread evenly. A local
    # radix sort by content hash keeps the row IDs deterministic across task retries.
    record = struct(*COUNTY_DAILY.names).withField("date", feed_date_text(col("date")))
    null_flags = [col(name).isNull() for name in dated_records.columns]
    hashed_records = (
        dated_records.withColumn("hash", xxhash64(*dated_records.columns, *null_flags))
        .sortWithinPartitions("hash")
        .withColumn("hash", xxhash64(monotonically_increasing_id()))
    )
    json_strings = collect_list(to_json(record, {"ignoreNullFields": "false"}))
    # Sorting by uid improves compression because adjacent records share most of their codes.
    objects = sort_array(json_strings).alias("objects")
    part_numbers = sequence(
        lit(0), ((array_size("objects") - 1) / max_records).cast("int")
    )
    chunks = (
        hashed_records.join(broadcast(buckets_per_day), "date")
        .select(
            *dated_records.columns, "buckets", pmod("hash", "buckets").alias("bucket")
        )
        .repartition("date", "bucket")
        .groupBy("date", "bucket", "buckets")
        .agg(objects)
        .withColumn("part", explode(part_numbers))
        .withColumn(
            "objects", F.slice("objects", col("part") * max_records + 1, max_records)
        )
        .withColumn("chunk", col("bucket") + col("buckets") * col("part"))
    )
    return chunks.withColumns(
        {
            "message_id": xxhash64("date", lit(version), "chunk", current_timestamp()),
            "publish_time": current_timestamp(),
            "data": to_base64(concat(lit("["), concat_ws(",", "objects"), lit("]"))),
            "version": lit(version).cast("bigint"),
            "feed_date": col("date"),
            "state": lit(None).cast(STRING),
            "records": array_size("objects").cast("bigint"),
        }
    ).select(*TOPIC.names)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries, which duplicate an entire message under the same ID.

    IDs are counted eagerly so that only the payloads of duplicated messages are shuffled. Input with
    too few partitions to use most cores is fully shuffled, which also parallelizes parsing.
    """
    deduplicated = messages.dropDuplicates(["message_id"])
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if messages.isStreaming or 2 * messages.rdd.getNumPartitions() < parallelism:
        return deduplicated
    delivery_counts = messages.groupBy(col("message_id").alias("repeated_id")).count()
    duplicate_ids = delivery_counts.filter(col("count") > 1).select("repeated_id")
    num_duplicate_ids = duplicate_ids.count()
    if not num_duplicate_ids:
        return messages
    if num_duplicate_ids > MAX_BROADCAST_IDS:
        return deduplicated
    join_condition = col("message_id").eqNullSafe(col("repeated_id"))
    unique, duplicates = (
        messages.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(["message_id"]))


def parse_messages(
    messages: DataFrame, schema: DataType = DATE_ONLY_SCHEMA
) -> DataFrame:
    """Parse each payload and add ``objects``, ``records`` (a count), ``batch_date`` and ``status``.

    The status is ``undecodable``, ``not_records``, ``empty``, ``undated`` or ``ok``. Malformed
    payloads never raise an error.
    """
    decoded = with_column_evaluated_once(messages, "text", from_base64(col("data")))
    first_record = (
        deduplicate_fields(get("objects", 0))
        if schema == ALL_FIELDS_SCHEMA
        else get("objects", 0)
    )
    feed_date_cols = ["feed_date"] if "feed_date" in messages.columns else []
    return (
        with_parsed_objects(decoded, col("text"), schema)
        .withColumn("records", array_size("objects").cast("bigint"))
        .withColumn(
            "batch_date",
            coalesce(
                *feed_date_cols, valid_date(get_field_as_string(first_record, "date"))
            ),
        )
        .withColumn(
            "status",
            first_failed_check(
                undecodable=col("text").isNull(),
                not_records=col("records").isNull(),
                empty=col("records") == 0,
                undated=col("batch_date").isNull(),
            ),
        )
        .drop("text")
    )


def filter_valid_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the parsed messages with status ``ok``, defaulting a null version or chunk to 0."""
    defaults = {name: coalesce(name, lit(0)) for name in ("version", "chunk")}
    return parsed_messages.filter(col("status") == STATUS_OK).withColumns(defaults)


def is_malformed() -> Column:
    """Flag malformed messages by status. An empty payload only means the day is not ready yet."""
    return ~col("status").isin(STATUS_OK, EMPTY)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode valid messages, including superseded ones, into typed records with message metadata."""
    valid_messages = filter_valid_messages(
        parse_messages(deduplicate_messages(messages), DECLARED_FIELDS_SCHEMA)
    )
    return explode_records(
        valid_messages, "message_id", "batch_date", "version", "chunk"
    ).select(
        "message_id",
        "position",
        "batch_date",
        "version",
        "chunk",
        *cast_fields(COUNTY_DAILY),
        bad_measures().alias("bad_measures"),
    )


def to_archive_rows(messages: DataFrame) -> DataFrame:
    """Explode valid messages into archive rows, preserving every record field as a string.

    A message that cannot be fully parsed fails the job to prevent silent data loss.
    """
    parsed_messages = with_parsed_objects(
        messages, from_base64(col("data")), ALL_FIELDS_SCHEMA
    )
    error_message = format_string(
        "The fields of message %d cannot all be read.", "message_id"
    )
    validated_messages = parsed_messages.withColumn(
        "objects", coalesce("objects", raise_error(error_message))
    )
    records = with_record(
        explode_objects(validated_messages, "batch_date"), COUNTY_DAILY.names
    )
    extras = extract_undeclared_fields(col("object")).alias("extras")
    return records.select("batch_date", "record.*", extras)
