"""Tests for message encoding, decoding and validation."""

import base64
import json
from collections import Counter

import pytest
from epitally.operators.messages import decode_messages, encode_messages
from epitally.schemas import COUNTY_DAILY, MESSAGES
from epitally.sinks.csv_folders import RawArchive
from epitally.sources.tables import read_table
from epitally.streaming.runner import start
from tests.building import at, multiset, day, encode, make_df, record, collect_rows


def decode_payloads(messages) -> list[list[dict]]:
    return [json.loads(base64.b64decode(row.data, validate=True)) for row in messages]


def test_messages_respect_max_records_and_contain_each_record_once(
    spark, awkward_tables
):
    records_df = read_table(spark, awkward_tables, "county_daily")
    messages = encode_messages(records_df, max_records=3).collect()

    assert {len(payload) for payload in decode_payloads(messages)} == {1, 2, 3}
    assert all(
        len({item["date"] for item in payload}) == 1
        for payload in decode_payloads(messages)
    )
    assert len({(row.feed_date, row.chunk) for row in messages}) == len(messages)
    assert len({row.message_id for row in messages}) == len(messages)
    dated_rows = [row for row in records_df.collect() if row.date]
    expected = [
        row.asDict() | {"date": f"{row.date}T00:00:00.000Z"} for row in dated_rows
    ]
    actual = [item for payload in decode_payloads(messages) for item in payload]
    assert Counter(map(str, actual)) == Counter(map(str, expected))


def test_identical_records_are_distributed_across_tasks(spark):
    records_df = make_df(spark, COUNTY_DAILY, [{"uid": 1, "date": day(1)}] * 8500)
    record_counts = [row.records for row in encode_messages(records_df).collect()]
    assert sum(record_counts) == 8500
    assert len(record_counts) == 10
    assert max(record_counts) < 1000


def test_chunk_assignment_is_deterministic_when_retry_reorders_input(spark):
    rows = [{"uid": n % 40, "date": day(1)} for n in range(100)]

    def get_uids_by_chunk(input_rows: list[dict]) -> dict[int, list[int]]:
        messages = encode_messages(
            make_df(spark, COUNTY_DAILY, input_rows).coalesce(1), 10
        ).collect()
        uids = [
            sorted(item["uid"] for item in payload)
            for payload in decode_payloads(messages)
        ]
        return dict(zip([row.chunk for row in messages], uids, strict=True))

    assert get_uids_by_chunk(rows) == get_uids_by_chunk(rows[::-1])


def test_rejects_zero_max_records(spark):
    with pytest.raises(ValueError, match="limit is 0"):
        encode_messages(make_df(spark, COUNTY_DAILY, []), max_records=0)


def test_large_integers_in_float_notation_keep_full_precision(spark):
    payload = '[{"date": "2021-10-01", "uid": 123456789012345678.0, "population": 12000000.0}]'
    decoded_df = decode_messages(
        make_df(spark, MESSAGES, [(1, at(0), encode(payload))])
    )
    expected = multiset((123456789012345678, 12_000_000, ()))
    assert collect_rows(decoded_df, "uid", "population", "bad_measures") == expected


def test_archiving_malformed_message_fails_job(spark, tmp_path):
    # The payload is intentionally truncated.
    malformed_df = make_df(spark, MESSAGES, [(7, at(0), encode("[{"))])
    with pytest.raises(Exception, match="message 7 cannot all be read"):
        RawArchive(spark, str(tmp_path)).land(
            malformed_df.selectExpr("*", "current_date() batch_date")
        )


def test_first_record_sets_batch_date_and_record_dates_are_preserved(spark):
    payload = [record(2), record(1, cases=12.7, deaths="pending")]
    decoded_df = decode_messages(
        make_df(spark, MESSAGES, [(1, at(0), encode(payload))] * 2)
    )
    assert collect_rows(
        decoded_df, "position", "batch_date", "date", "version", "bad_measures"
    ) == multiset(
        (1, day(2), day(2), 0, ()),
        (2, day(2), day(1), 0, ("confirmed_daily", "deaths")),
    )
