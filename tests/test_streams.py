"""Tests for streaming jobs across multiple micro-batches, out-of-order input and restarts."""

import csv
import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random

import pytest
from epitally.queries import get_query_sql, streams
from epitally.schemas import (
    COUNTY_DAILY,
    FEED_RESPONSES,
    INPUT_TABLES,
    MESSAGES,
    STAGED_FILES,
    STATE_DAILY,
)
from epitally.sinks.csv_folders import RawArchive
from epitally.sinks.warehouse import Warehouse
from epitally.sources.tables import stream_parquet
from epitally.streaming import alerts, counties, monitors
from epitally.streaming.subscriber import archive_messages, index_messages
from epitally.streaming.uploads import load_uploads
from tests.awkward_tables import EdgeCaseRowGenerator
from tests.building import (
    make_response,
    at,
    multiset,
    list_data_files,
    day,
    append_parquet_file,
    encode,
    make_df,
    record,
    collect_rows,
)
from tests.comparing import assert_matches_sql
from tests.failing import stopped_at_write

STREAMED_TABLES = {
    "stream_feed_poll": "feed_responses",
    "stream_land_raw": "messages",
    "stream_state_indices": "staged_files",
    "stream_messages_to_indices": "messages",
    "stream_state_rollup": "county_daily",
    "stream_calendar_window_totals": "county_daily",
    "stream_latest_county_report": "county_daily",
    "stream_index_alerts": "state_daily",
    "stream_delivery_audit": "messages",
    "stream_poll_sessions": "feed_responses",
}


class FileStreamSource:
    """A directory-backed streaming source that tests append Parquet files to."""

    def __init__(self, spark, folder: Path, schema) -> None:
        self.spark = spark
        self.folder = folder / "source"
        self.layout = schema

    def send(self, *rows):
        """Append any rows as one file and return a stream of all files, one per micro-batch."""
        if rows:
            append_parquet_file(self.folder, self.layout, rows)
        return stream_parquet(
            self.spark, str(self.folder), self.layout, files_per_batch=1
        )


def run_in_three_parts(spark, name: str, data_dir: Path) -> None:
    tables = EdgeCaseRowGenerator(seed=2).tables()
    streamed_table = STREAMED_TABLES[name]
    rows = tables.pop(streamed_table)
    for table, static_rows in tables.items():
        append_parquet_file(
            data_dir / f"{table}.parquet", INPUT_TABLES[table], static_rows
        )
    if name == "stream_feed_poll":
        rows.sort(key=lambda row: (row[1], row[0]))
    else:
        Random(3).shuffle(rows)

    query = getattr(streams, name)
    first_split = len(rows) // 2
    second_split = len(rows) - 4
    for batch in (
        rows[:first_split],
        rows[first_split:second_split],
        rows[second_split:],
    ):
        append_parquet_file(
            data_dir / f"{streamed_table}.parquet", INPUT_TABLES[streamed_table], batch
        )
        result_df = query(spark, str(data_dir))
    assert_matches_sql(result_df, get_query_sql(query), str(data_dir))


@pytest.fixture(scope="class")
def restarted_runs(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run all jobs concurrently, reusing scratch folders so reruns resume from checkpoints."""
    root = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(streams, "scratch_folder", lambda _, label: f"{root}/{label}")
        yield {
            name: pool.submit(run_in_three_parts, spark, name, root / name)
            for name in STREAMED_TABLES
        }


class TestRestarts:
    @pytest.mark.parametrize("name", STREAMED_TABLES)
    def test_batches_and_restarts_do_not_change_the_result(self, restarted_runs, name):
        restarted_runs[name].result()


def test_archive_preserves_all_fields_and_rewrites_only_revised_partitions(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, MESSAGES)
    archive = RawArchive(spark, f"{tmp_path}/archive")

    def send_and_archive(*messages) -> None:
        archive_messages(
            source.send(*messages), archive, f"{tmp_path}/job"
        ).awaitTermination()

    # The second payload is intentionally malformed.
    send_and_archive((1, at(0), encode([])), (2, at(0), "%"))
    assert not list_data_files(archive.path)
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/job/rejects/messages"), "data"
    ) == multiset(("%",))

    record_with_extras = record(1, cases=12.7, loc={"at": [1.5, None]})
    send_and_archive(
        (3, at(0), encode([record_with_extras]), 1),
        (4, at(0), encode([record(2, "Old")]), 0, 7),
    )
    (first_day_file,) = list_data_files(f"{archive.path}/batch_date={day(1)}")
    with stopped_at_write("archive"):
        send_and_archive(
            (5, at(9), encode([record(1, "Stale")]), 0),
            (6, at(0), encode([record(2, "New")]), 1),
        )
    send_and_archive()

    assert collect_rows(archive.read(), "batch_date", "state") == multiset(
        (day(1), "A"), (day(2), "New")
    )
    (csv_row,) = csv.DictReader(first_day_file.read_text().splitlines())
    assert list(csv_row) == [*COUNTY_DAILY.names, "extras"]
    assert (csv_row["confirmed_daily"], json.loads(csv_row["extras"])) == (
        "12.7",
        {"loc": record_with_extras["loc"]},
    )


def test_revision_retracts_records_outside_batch_date(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, MESSAGES)
    warehouse = Warehouse(spark, str(tmp_path))

    def send_and_index(*messages) -> None:
        index_messages(
            source.send(*messages), warehouse, f"{tmp_path}/job"
        ).awaitTermination()

    mixed_date_records = [record(2, cases=20), record(1, cases=1)]
    send_and_index(
        (1, at(0), encode(mixed_date_records)), (2, at(0), encode([record(3)]))
    )
    with stopped_at_write("state_indices"):
        send_and_index((3, at(0), encode([record(2, cases="pending")]), 1))
    send_and_index()

    assert warehouse.history.dates() == [day(3)]
    assert collect_rows(
        warehouse.indices.read(), "date", "confirmed_daily"
    ) == multiset((day(3), 1))
    rejected_df = spark.read.parquet(f"{tmp_path}/job/rejects/records")
    assert collect_rows(rejected_df, "message_id", "status") == multiset(
        (3, "bad_number")
    )


def test_records_outside_batch_date_do_not_overwrite_partition_loaded_by_another_job(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, MESSAGES)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        make_df(spark, STATE_DAILY, [(day(1), state, 0, 0, 0, 7, 0) for state in "ABC"])
    )

    def send_and_index(message_id: int, *records: dict):
        messages_df = source.send(
            (message_id, at(0), encode(list(records)), 0, message_id)
        )
        index_messages(messages_df, warehouse, f"{tmp_path}/job").awaitTermination()
        return collect_rows(
            warehouse.history.read([day(1)]), "state", "confirmed_daily"
        )

    existing_rows = multiset(("A", 7), ("B", 7), ("C", 7))
    assert send_and_index(1, record(2), record(1, cases="pending")) == existing_rows
    assert send_and_index(2, record(2), record(1, cases=1)) == existing_rows
    assert send_and_index(3, record(1, cases="pending")) == existing_rows
    assert send_and_index(4, record(1, cases=2)) == multiset(("A", 3))


def test_new_chunks_are_appended_once_and_updated_chunk_rewrites_partition(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, MESSAGES)
    archive = RawArchive(spark, f"{tmp_path}/archive")
    first_message, second_message = [
        (n, at(n), encode([record(1, cases=n)]), 0, n) for n in (1, 2)
    ]
    original_append = RawArchive.append

    def send_and_archive(*messages):
        archive_messages(
            source.send(*messages), archive, f"{tmp_path}/job"
        ).awaitTermination()
        return collect_rows(archive.read(), "confirmed_daily")

    def append_then_fail(*args) -> None:
        original_append(*args)
        raise OSError("stopped by the test")

    send_and_archive(first_message)
    files_before = list_data_files(archive.path)
    stale_message = (0, at(0), encode([record(1, cases=0)]), 0, 1)
    assert send_and_archive(first_message, second_message, stale_message) == multiset(
        ("1",), ("2",)
    )
    assert files_before < list_data_files(archive.path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(RawArchive, "append", append_then_fail)
        send_and_archive((3, at(3), encode([record(1, cases=3)]), 0, 3))
    assert send_and_archive() == multiset(("1",), ("2",), ("3",))
    assert send_and_archive((4, at(4), encode([record(1, cases=4)]), 0, 2)) == multiset(
        ("1",), ("4",), ("3",)
    )


def test_new_batch_does_not_rewrite_files_from_earlier_batches(spark, tmp_path):
    base_row = {"date": day(1), "state": "A"}
    rows = [base_row | {"uid": n % 9, "confirmed_daily": n % 18} for n in range(20)]
    source = FileStreamSource(spark, tmp_path, COUNTY_DAILY)
    jobs = [counties.keep_state_sums, counties.keep_latest_reports]
    sums_dir, latest_dir = job_dirs = [f"{tmp_path}/sums", f"{tmp_path}/latest"]

    def run_jobs_and_list_files() -> set:
        for query in [
            job(source.send(), job_dir) for job, job_dir in zip(jobs, job_dirs)
        ]:
            query.awaitTermination()
        return list_data_files(f"{sums_dir}/records") | list_data_files(latest_dir)

    for row in rows[:-1]:
        source.send(row)
    files_before = run_jobs_and_list_files()
    source.send(rows[-1])

    assert files_before < run_jobs_and_list_files()
    assert not list(tmp_path.glob("*/checkpoint/state"))
    assert collect_rows(
        counties.state_sums_table(spark, sums_dir).read(), "confirmed_daily"
    ) == multiset((153,))
    expected = [(uid, uid + 9, 3 if uid < 2 else 2) for uid in range(9)]
    reports_df = counties.latest_reports_table(spark, latest_dir).read()
    assert collect_rows(reports_df, "uid", "confirmed_daily", "records") == multiset(
        *expected
    )


def test_streams_handle_min_and_max_sentinel_dates(spark, tmp_path):
    sentinel_dates = [date.min, date.max]
    payload = encode([record(1, date=d.isoformat()) for d in sentinel_dates])
    messages_df = FileStreamSource(spark, tmp_path / "topic", MESSAGES).send(
        (1, at(0), payload)
    )
    records_df = FileStreamSource(spark, tmp_path, COUNTY_DAILY).send(
        *[{"date": d, "state": "A"} for d in sentinel_dates]
    )
    warehouse = Warehouse(spark, str(tmp_path))

    index_messages(messages_df, warehouse, f"{tmp_path}/job").awaitTermination()
    counties.keep_calendar_totals(records_df, str(tmp_path), days=2).awaitTermination()

    assert warehouse.indices.dates() == sentinel_dates
    assert counties.calendar_totals_table(spark, str(tmp_path)).read().count() == 4


def test_upload_recovers_from_failure_between_writes_and_ignores_older_version(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, STAGED_FILES)
    warehouse = Warehouse(spark, f"{tmp_path}/tables")

    def send_and_load(*files) -> None:
        load_uploads(
            source.send(*files), warehouse, f"{tmp_path}/job"
        ).awaitTermination()

    with stopped_at_write("state_indices"):
        send_and_load(
            (
                1,
                at(0),
                day(1),
                2,
                "date,state,confirmed_daily\n2021-10-01,A,2\n2021-10-01\n",
            )
        )
    send_and_load()
    files_before = list_data_files(tmp_path / "tables")
    send_and_load((2, at(9), day(1), 1, "date,state,confirmed_daily\n2021-10-01,A,1\n"))

    assert list_data_files(tmp_path / "tables") == files_before
    assert collect_rows(warehouse.indices.read(), "confirmed_daily") == multiset((2,))
    rejected_df = spark.read.parquet(f"{tmp_path}/job/rejects/staged_lines")
    assert collect_rows(rejected_df, "status") == multiset(("field_count",))


def test_records_are_deduplicated_across_batches_and_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, COUNTY_DAILY)
    original_row = {"date": day(1), "state": "A", "confirmed_daily": 2}
    with stopped_at_write("state_sums"):
        counties.keep_state_sums(
            source.send(original_row, original_row), str(tmp_path)
        ).awaitTermination()
    revised_row = original_row | {"county": "North"}
    counties.keep_state_sums(
        source.send(original_row, revised_row), str(tmp_path)
    ).awaitTermination()
    sums_df = counties.state_sums_table(spark, str(tmp_path)).read()
    assert collect_rows(sums_df, "records", "confirmed_daily") == multiset((2, 4))


def test_late_record_does_not_overwrite_latest_report_after_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, COUNTY_DAILY)
    latest_row = {"uid": 1, "date": day(5), "confirmed": 7}
    late_arriving_row = {"uid": 1, "date": day(1), "confirmed": 9}
    with stopped_at_write("latest_reports"):
        counties.keep_latest_reports(
            source.send(latest_row), str(tmp_path)
        ).awaitTermination()
    counties.keep_latest_reports(
        source.send(late_arriving_row), str(tmp_path)
    ).awaitTermination()
    reports_df = counties.latest_reports_table(spark, str(tmp_path)).read()
    columns = ("date", "confirmed", "first_date", "records")
    assert collect_rows(reports_df, *columns) == multiset((day(5), 7, day(1), 2))


def test_alert_is_retracted_when_late_data_arrives_for_its_date(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, STATE_DAILY)
    table = alerts.alerts_table(spark, str(tmp_path))

    def send_and_update_alerts(*cases_by_day: tuple[int, int]) -> None:
        rows = [
            (day(day_number), "A", 1000, 0, 0, cases, 0)
            for day_number, cases in cases_by_day
        ]
        alerts.maintain_alerts(
            source.send(*rows), str(tmp_path), threshold=10
        ).awaitTermination()

    send_and_update_alerts((1, 10), (2, -1))
    assert collect_rows(table.read(), "date", "kind") == multiset(
        (day(1), "raised"), (day(2), "cleared")
    )
    with stopped_at_write("alerts"):
        send_and_update_alerts((2, 3), (3, -5))
    send_and_update_alerts()
    assert collect_rows(table.read()) == multiset(
        ("A", day(1), "raised", 10), ("A", day(3), "cleared", 7)
    )


def test_late_poll_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FEED_RESPONSES)
    job_dir = str(tmp_path)
    sessions_table = monitors.poll_sessions_table(spark, job_dir)
    initial_responses = [make_response(0, 1, []), make_response(180, 1, [record(1)])]
    monitors.keep_poll_sessions(
        source.send(*initial_responses), job_dir
    ).awaitTermination()
    assert collect_rows(sessions_table.read(), "polls", "wait_seconds") == multiset(
        (1, None), (1, 0)
    )

    with stopped_at_write("poll_sessions"):
        monitors.keep_poll_sessions(
            source.send(make_response(90, 1, None)), job_dir
        ).awaitTermination()
    monitors.keep_poll_sessions(source.send(), job_dir).awaitTermination()
    metric_columns = ("polls", "empty_polls", "failed_polls", "wait_seconds")
    assert collect_rows(sessions_table.read(), *metric_columns) == multiset(
        (3, 1, 1, 10_800)
    )
