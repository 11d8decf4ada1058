"""Tests for deduplicating redelivered messages without shuffling the payloads of unique ones."""

import pytest

from epitally.operators import messages
from epitally.schemas import MESSAGES
from epitally.sources.tables import read_parquet
from tests.building import at, multiset, append_parquet_file, encode, collect_rows


@pytest.fixture
def ids(spark) -> list[int]:
    return list(range(spark.sparkContext.defaultParallelism))


def write_delivery_log(spark, log_dir, message_ids):
    """Write and read back a log with one file per delivery, enough to keep all cores busy."""
    for message_id in message_ids:
        append_parquet_file(log_dir, MESSAGES, [(message_id, at(0), encode([]))])
    return read_parquet(spark, str(log_dir), MESSAGES)


def test_log_without_redeliveries_is_not_shuffled(spark, tmp_path, ids, capsys):
    deduplicated_df = messages.deduplicate_messages(
        write_delivery_log(spark, tmp_path, ids)
    )
    deduplicated_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_rows(deduplicated_df, "message_id") == multiset(*zip(ids))


@pytest.mark.parametrize("broadcast_ids", [1, 2])
def test_removes_duplicates_regardless_of_broadcast_limit(
    spark, tmp_path, ids, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(messages, "MAX_BROADCAST_IDS", broadcast_ids)
    deduplicated_df = messages.deduplicate_messages(
        write_delivery_log(spark, tmp_path, [*ids, 0, 0, None, None])
    )
    assert deduplicated_df.columns == MESSAGES.names
    assert collect_rows(deduplicated_df, "message_id") == multiset(*zip(ids), (None,))
