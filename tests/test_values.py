"""Tests for parsing and converting scalar values, payloads and CSV lines."""

import csv
import io
import json
from datetime import UTC, date, datetime
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from epitally.functions.csv_text import non_empty_lines, split_fields
from epitally.functions.payloads import from_base64, to_base64
from epitally.functions.values import is_non_whole, utc_day, valid_date, whole_number
from epitally.operators.json_records import (
    ALL_FIELDS_SCHEMA,
    DATE_ONLY_SCHEMA,
    DECLARED_FIELDS_SCHEMA,
    with_parsed_objects,
)
from epitally.schemas import STRING, TIMESTAMP, schema
from tests.awkward_tables import MALFORMED_JSON, JSON_INJECTION_PAYLOADS
from tests.building import encode, make_df


def apply_column_function(spark, column_fn, values, data_type=STRING) -> list:
    df = make_df(spark, schema(value=data_type), [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_whole_numbers_are_parsed_without_precision_loss(spark):
    expected = {
        "12": 12,
        "-3": -3,
        "12.0": 12,
        "600.000": 600,
        "007": 7,
        "9" * 18: 10**18 - 1,
    }
    assert apply_column_function(spark, whole_number, expected) == list(
        expected.values()
    )
    assert not any(apply_column_function(spark, is_non_whole, expected))


def test_invalid_whole_numbers_are_flagged_and_not_truncated(spark):
    invalid_values = [
        "12.7",
        "1,204",
        "<5",
        "pending",
        " 4",
        "4\n",
        "+4",
        "4.",
        "1e3",
        "٤",
        "9" * 19,
    ]
    assert set(apply_column_function(spark, whole_number, invalid_values)) == {None}
    assert all(apply_column_function(spark, is_non_whole, invalid_values))


def test_missing_numbers_are_null_but_not_flagged_as_invalid(spark):
    assert apply_column_function(spark, whole_number, [None, ""]) == [None, None]
    assert apply_column_function(spark, is_non_whole, [None, ""]) == [False, False]


def test_date_is_parsed_from_first_ten_characters_regardless_of_time_zone(spark):
    date_strings = ["2021-12-01T00:00:00.000Z", "2021-12-01", "2021-12-01 or so"]
    assert set(apply_column_function(spark, valid_date, date_strings)) == {
        date(2021, 12, 1)
    }


def test_invalid_dates_parse_to_null(spark):
    invalid_dates = [
        None,
        "",
        "2021",
        "2021-02-29",
        "2021-1-5",
        " 2021-12-01",
        "0000-01-01",
        "today",
    ]
    assert set(apply_column_function(spark, valid_date, invalid_dates)) == {None}


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2021, 11, 2, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_day, timestamps, TIMESTAMP) == [
        date(2021, 11, 2),
        date(1969, 12, 31),
    ]


def test_base64_encodes_to_single_line_and_decodes_ignoring_whitespace(spark):
    text = "Côte 𝔉ir " * 30
    encoded = encode(text)
    assert apply_column_function(spark, to_base64, [text]) == [encoded]
    assert apply_column_function(
        spark, from_base64, [encoded, f" {encoded[:5]}\r\n{encoded[5:]}\n"]
    ) == [text, text]


def test_malformed_base64_decodes_to_null(spark):
    # These payloads are corrupted on purpose.
    malformed_payloads = [None, "[1]", "W", "W10", "W10=W10=", encode(b"\xff\xfe")]
    assert set(apply_column_function(spark, from_base64, malformed_payloads)) == {None}


def test_json_parser_accepts_only_a_single_complete_array_of_objects(spark):
    expected = {"[]": 0, " [ ]\n": 0, "[{}]": 1, '[{"a": [1], "a": 2}, {"date": 3}]': 2}
    expected |= dict.fromkeys(
        [
            None,
            '[{"a": NaN}]',
            "[{}]}",
            '[""]',
            *MALFORMED_JSON,
            *JSON_INJECTION_PAYLOADS,
        ]
    )
    df = make_df(spark, schema(text=STRING), [(text,) for text in expected])
    sizes_df = with_parsed_objects(df, col("text")).select(
        "text", array_size("objects")
    )
    assert dict(sizes_df.collect()) == expected


def test_fuzzed_json_is_accepted_if_and_only_if_valid(spark):
    # Fuzz a valid payload by replacing or deleting one or two random characters.
    valid_payload = '[{"date": "a\\n", "uid": {"x": [1.5, "y"]}, "n": [true]}, {"date": [{}], "uid": -2}]'
    rng, fuzzed_payloads = Random(0), set()
    for _ in range(6000):
        characters = list(valid_payload)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(valid_payload))] = rng.choice(
                [*'[]{}",:\\ 0\n', ""]
            )
        fuzzed_payloads.add("".join(characters))

    def count_objects(text: str) -> int | None:
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        is_object_array = isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )
        return len(parsed) if is_object_array else None

    df = make_df(spark, schema(text=STRING), [(text,) for text in fuzzed_payloads])
    for json_schema in (DATE_ONLY_SCHEMA, DECLARED_FIELDS_SCHEMA, ALL_FIELDS_SCHEMA):
        sizes_df = with_parsed_objects(df, col("text"), json_schema).select(
            "text", array_size("objects")
        )
        assert [
            row for row in sizes_df.collect() if row[1] != count_objects(row[0])
        ] == []


def test_non_empty_lines_splits_on_lf_or_crlf_and_skips_empty_lines(spark):
    assert apply_column_function(spark, non_empty_lines, ["a\r\n\r\nb\n \nc"]) == [
        ["a", "b", " ", "c"]
    ]


def test_unterminated_quoted_field_is_not_split(spark):
    assert apply_column_function(spark, split_fields, ['1,"a, b, c']) == [
        ["1", "a, b, c"]
    ]


def test_long_quoted_field_is_not_truncated(spark):
    assert apply_column_function(
        spark, split_fields, ['"' + 'a,""' * 50_000 + '",b']
    ) == [['a,"' * 50_000, "b"]]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=5), min_size=20
    )
)
def test_split_fields_round_trips_csv_quoting(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    expected = [[value or None for value in row] for row in rows]
    assert (
        apply_column_function(spark, split_fields, buffer.getvalue().splitlines())
        == expected
    )
