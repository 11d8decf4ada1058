"""Wire format of feed responses and messages: JSON arrays of objects, optionally base64-encoded."""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_from_arrays,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from epitally.schemas import BOOLEAN, STRING, schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Spark keeps parsing after some syntax errors. This field is the only way to detect them.
    "columnNameOfCorruptRecord": "damaged",
}
# Randomly generated so that a payload cannot spoof the envelope it is parsed in.
SENTINEL_TOKEN = secrets.token_hex(8)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects parsed as variants. The last value wins.

    Otherwise a payload's validity would depend on which of its fields are read. Spark has no
    per-expression option for this, so the setting stays enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def to_base64(text: Column) -> Column:
    """Encode UTF-8 text as base64 without line breaks."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def from_base64(data: Column) -> Column:
    """Decode base64 to text, ignoring whitespace. Return null for invalid base64 or UTF-8."""

    def decode(text: Column) -> Column:
        return when(octet_length(text) % 4 == 0, try_to_binary(text, lit("base64")))

    # Scanning for whitespace costs more than decoding, so only strip it as a fallback.
    decoded = coalesce(decode(data), decode(regexp_replace(data, r"\s+", "")))
    return try_validate_utf8(decoded.cast("string"))


def parse_json_array(text: Column, element_type: DataType) -> Column:
    """Parse a JSON array for :func:`get_parsed_objects`. ``element_type`` needs a ``date`` field.

    On its own, ``from_json`` treats a single object as a one-element array and ignores trailing
    content. Wrapping the text in an envelope between two sentinels enforces exactly one array.
    """
    sentinel = f'[{{"date":"{SENTINEL_TOKEN}"}}]'
    envelope = concat(
        lit(f'{{"values":[{sentinel},'), text, lit(f',{sentinel}],"closed":true}}')
    )
    envelope_schema = schema(
        values=ArrayType(ArrayType(element_type)), closed=BOOLEAN, damaged=STRING
    )
    return from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS)


def get_parsed_objects(parsed: Column) -> Column:
    """Return the parsed objects, or null unless the text was exactly one JSON array of objects."""
    prefix, objects, suffix = (get(parsed["values"], i) for i in range(3))
    has_prefix, has_suffix = (
        get(x, 0)["date"].try_cast("string") == SENTINEL_TOKEN for x in (prefix, suffix)
    )
    is_valid = parsed["closed"] & parsed["damaged"].isNull()
    is_single_value = is_valid & has_prefix & has_suffix
    return when(
        is_single_value & forall(objects, lambda item: item.isNotNull()), objects
    )


def json_type(value: Column) -> Column:
    """Return the standard JSON type name of a variant value."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return coalesce(try_element_at(lookup, spark_type), lit("number"))
