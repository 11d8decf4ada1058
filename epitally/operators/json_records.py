"""Parse a column of JSON arrays and explode it into one row per county record.

The caller chooses which fields to parse. Numbers are read as variants to preserve every digit. If
read as a string, ``12000000.0`` would be converted through a double and become ``1.2E7``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from epitally.functions.payloads import (
    allow_duplicate_json_keys,
    get_parsed_objects,
    parse_json_array,
)
from epitally.operators.rows import with_column_evaluated_once
from epitally.schemas import BIGINT, COUNTY_DAILY, STRING, schema

NUMBER_FIELDS = frozenset(
    field.name for field in COUNTY_DAILY if field.dataType == BIGINT
)


def build_json_schema(*names: str) -> StructType:
    """Build a schema that parses only the named fields of each JSON object."""
    return schema(
        **{name: VariantType() if name in NUMBER_FIELDS else STRING for name in names}
    )


DATE_ONLY_SCHEMA = build_json_schema("date")
DECLARED_FIELDS_SCHEMA = build_json_schema(*COUNTY_DAILY.names)
ALL_FIELDS_SCHEMA = MapType(STRING, VariantType())


def with_parsed_objects(
    df: DataFrame, json_col: Column, object_schema: DataType = DATE_ONLY_SCHEMA
) -> DataFrame:
    """Add ``objects``, which is null unless ``json_col`` is a JSON array of only objects."""
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = with_column_evaluated_once(
        df, "objects", parse_json_array(json_col, object_schema)
    )
    return parsed_df.withColumn("objects", get_parsed_objects(col("objects")))


def explode_records(
    df: DataFrame,
    *passthrough_cols: str,
    fields: Sequence[str] = tuple(COUNTY_DAILY.names)
) -> DataFrame:
    """Explode ``objects`` into rows with a one-based ``position`` and a ``record`` struct."""
    exploded_df = df.select(
        *passthrough_cols, posexplode("objects").alias("index", "object")
    )
    records_df = with_record(exploded_df, fields)
    return records_df.select(
        *passthrough_cols, (col("index") + 1).alias("position"), "record"
    )


def get_field_as_string(obj: Column, name: str) -> Column:
    """Return a parsed object's field as a string, or null if it is missing or a JSON null."""
    return obj[name].try_cast("string").alias(name)


def with_record(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``record``, a struct of the given fields of ``object`` cast to strings.

    Numbers in scientific notation are parsed as doubles, so 1e3 would become 1000.0 and look like a
    whole number. The exponent is added back in a second step to avoid casting any value twice.
    """
    obj, record = col("object"), col("record")

    def restore_exponent(name: str) -> Column:
        value = record[name]
        if name in NUMBER_FIELDS:
            lost_exponent = value.endswith(".0") & (
                schema_of_variant(obj[name]) == "DOUBLE"
            )
            value = when(lost_exponent, concat(value, lit("E0"))).otherwise(value)
        return value.alias(name)

    strings_df = with_column_evaluated_once(
        df, "record", struct([get_field_as_string(obj, n) for n in fields])
    )
    return with_column_evaluated_once(
        strings_df, "record", struct([restore_exponent(name) for name in fields])
    )


def explode_objects(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``ALL_FIELDS_SCHEMA`` objects into ``object`` and apply :func:`deduplicate_fields`."""
    exploded_df = df.select(*passthrough_cols, explode("objects").alias("object"))
    return exploded_df.withColumn("object", deduplicate_fields(col("object")))


def deduplicate_fields(obj: Column) -> Column:
    """Keep the last value per key of an ``ALL_FIELDS_SCHEMA`` object, as struct parsing does."""
    keys = map_keys(obj)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    has_duplicates = size(array_distinct(keys)) < size(keys)
    deduplicated = map_from_entries(F.filter(map_entries(obj), is_last_occurrence))
    return when(has_duplicates, deduplicated).otherwise(obj)


def extract_undeclared_fields(obj: Column) -> Column:
    """Return an ``ALL_FIELDS_SCHEMA`` object's undeclared fields as JSON, or null if it has none."""
    undeclared = map_filter(obj, lambda name, _: ~name.isin(COUNTY_DAILY.names))
    return when(size(undeclared) > 0, to_json(undeclared))
