"""Large county tables are processed with more tasks rather than larger tasks."""

from random import Random

import pytest

from epitally.queries import all_queries, get_query_sql
from epitally.schemas import COUNTY_DAILY
from epitally.session import (
    DENSE_PARTITION_BYTES,
    SHUFFLE_PARTITIONS_CONF,
    session_for_dense_table,
)
from epitally.sinks.upsert import MergeOnReadTable
from epitally.sources.tables import read_table
from tests.building import day, append_parquet_file
from tests.comparing import assert_matches_sql

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NUM_FILES = 3


@pytest.fixture(scope="module")
def large_tables(tmp_path_factory) -> str:
    """Return a data directory of Parquet files padded to at least 5 MB with random hex county names."""
    data_dir = tmp_path_factory.mktemp("large")
    rng = Random(1)
    for file_index in range(NUM_FILES):
        rows = [
            {
                "uid": n % 40,
                "county": rng.randbytes(100_000).hex(),
                "date": day(file_index),
                "confirmed_daily": rng.randint(-5, 9),
            }
            for n in range(50)
        ]
        append_parquet_file(data_dir / "county_daily.parquet", COUNTY_DAILY, rows)
    return str(data_dir)


@pytest.fixture
def session(spark):
    """Return a session that does not create extra input partitions just to use idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def test_large_county_table_is_partitioned_without_changing_caller_conf(
    session, large_tables
):
    original_conf = session.conf.getAll
    assert (
        read_table(session, large_tables, "county_daily").rdd.getNumPartitions()
        >= NUM_FILES
    )
    assert session.conf.getAll == original_conf


def test_dense_table_session_scales_shuffle_partitions_and_preserves_caller_conf(
    session,
):
    caller_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "fs.example.region": "north",
    }
    for key, value in (caller_conf | {MAX_PARTITION_BYTES_KEY: "2k"}).items():
        session.conf.set(key, value)
    small_session, large_session = (
        session_for_dense_table(session, size_bytes) for size_bytes in (2**30, 2**33)
    )

    assert int(large_session.conf.get(SHUFFLE_PARTITIONS_CONF)) == 8 * int(
        small_session.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    assert (
        int(large_session.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        == DENSE_PARTITION_BYTES
    )
    assert int(large_session.conf.get(MAX_PARTITION_BYTES_KEY)) == 2048
    assert caller_conf.items() <= large_session.conf.getAll.items()
    assert session_for_dense_table(session, DENSE_PARTITION_BYTES) is session


def assert_runs_in_small_tasks(session, query_name: str, data_dir: str) -> None:
    query = all_queries()[query_name]
    sc = session.sparkContext
    result = query(session, data_dir)
    sc.setLocalProperty("spark.jobGroup.id", query_name)
    try:
        assert_matches_sql(result, get_query_sql(query), data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scan_stage_id = min(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(query_name))).stageIds
    )
    assert tracker.getStageInfo(scan_stage_id).numTasks >= NUM_FILES
    assert (
        int(result.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        <= DENSE_PARTITION_BYTES
    )


def test_absorb_negative_corrections_runs_in_small_tasks(session, large_tables):
    assert_runs_in_small_tasks(session, "absorb_negative_corrections", large_tables)


def test_report_backlog_is_upserted_in_small_tasks(session, large_tables, monkeypatch):
    partition_counts = []
    original_upsert = MergeOnReadTable.upsert

    def upsert_spy(table, df, batch_id):
        partition_counts.append(df.rdd.getNumPartitions())
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(MergeOnReadTable, "upsert", upsert_spy)
    query = all_queries()["stream_latest_county_report"]
    assert_matches_sql(query(session, large_tables), get_query_sql(query), large_tables)
    assert min(partition_counts) >= NUM_FILES


def test_feed_validation_runs_in_small_tasks(session, large_tables):
    assert_runs_in_small_tasks(session, "validate_county_feed", large_tables)
