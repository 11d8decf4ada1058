"""Tests for the data that the indexing subscriber caches during a micro-batch."""

from epitally.schemas import MESSAGES
from epitally.session import cached
from epitally.sinks.warehouse import Warehouse
from epitally.sources.tables import stream_parquet
from epitally.streaming import subscriber
from tests.building import (
    at,
    multiset,
    day,
    append_parquet_file,
    encode,
    record,
    collect_rows,
)


def test_raw_text_is_cached_only_for_rejected_data(spark, tmp_path, monkeypatch):
    cached_rows = []

    def capture_cached_rows(df):
        cached_rows.extend(df.collect())
        return cached(df)

    monkeypatch.setattr(subscriber, "cached", capture_cached_rows)
    # The records and the malformed payload are synthetic.
    payload = encode(
        [record(1, cases=5, county="Sound"), record(1, cases="x", county="Faulty")]
    )
    log_path = append_parquet_file(
        tmp_path / "log", MESSAGES, [(1, at(0), payload), (2, at(1), "broken!")]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    messages_df = stream_parquet(spark, log_path, MESSAGES)
    subscriber.index_messages(
        messages_df, warehouse, f"{tmp_path}/job"
    ).awaitTermination()

    assert "Faulty" in str(cached_rows)
    assert payload not in str(cached_rows)
    assert "Sound" not in str(cached_rows)
    assert collect_rows(
        warehouse.history.read(), "date", "confirmed_daily"
    ) == multiset((day(1), 5))
    rejected_records_df = spark.read.parquet(f"{tmp_path}/job/rejects/records")
    rejected_rows = collect_rows(
        rejected_records_df, "position", "record.county", "status"
    )
    assert rejected_rows == multiset((2, "Faulty", "bad_number"))
    rejected_messages_df = spark.read.parquet(f"{tmp_path}/job/rejects/messages")
    assert collect_rows(
        rejected_messages_df, "message_id", "data", "status"
    ) == multiset((2, "broken!", "undecodable"))
