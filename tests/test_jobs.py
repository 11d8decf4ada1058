"""Tests for batch job output, rejected records and recovery after failure."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from epitally.plans.append_runs import append_daily_runs, versioned_indices_table
from epitally.plans.archive import compact_archive, stage_state_days
from epitally.plans.backfill import bootstrap_pipeline
from epitally.plans.chain import run_pipeline
from epitally.plans.daily_run import run_daily_load
from epitally.plans.feed import extract_days
from epitally.plans.history import (
    append_uploads,
    export_rollup,
    import_rows,
    repair_history,
)
from epitally.queries.loading import rollup_state_daily
from epitally.schemas import (
    FEED_RESPONSES,
    FETCHED_ROWS,
    RAW_FILES,
    STAGED_FILES,
    STATE_DAILY,
    STATE_GEO,
)
from epitally.sinks.csv_folders import RawArchive, StagingArea
from epitally.sinks.warehouse import Warehouse
from epitally.sources.csv_files import scan_raw_files
from epitally.sources.csv_folders import raw_files_in
from epitally.sources.tables import read_table, stream_parquet
from tests.building import (
    make_response,
    at,
    multiset,
    list_data_files,
    day,
    append_parquet_file,
    make_df,
    record,
    collect_rows,
)
from tests.failing import stopped_at_move, stopped_at_write

# The malformed lines and response bodies in this file are synthetic.
UPLOADS = [
    (1, at(5), day(3), 1, "date,state,confirmed_daily\n2021-10-03,Superseded,1\n"),
    (
        2,
        at(0),
        day(3),
        2,
        ",state,date,confirmed_daily\n0,A,2021-10-03,4.0\n1,A,2021-10-02,1\n",
    ),
    (
        3,
        at(0),
        day(3),
        2,
        "date,state,confirmed_daily\r\n2021-10-03,B\r\n\r\n2021-10-03,B,<5\r\n",
    ),
]
REJECTED_LINES = multiset(
    (2, 2, "wrong_date"), (3, 1, "field_count"), (3, 2, "bad_number")
)
STORED = [(day(2), "A", None, 0, 0, 10, 1), (day(3), "Replaced", None, 0, 0, 1, 0)]
RAW_CSV = """,state,date,confirmed_daily,note
0,"A, B",2021-10-01,2,"x, y"
1,"A, B",2021-10-01T00:00:00.000Z,3.0,
2,"A, B",2021-10-01,3.5,
3,,2021-10-01,1,
4,C,unknown,1,
5,C,2021-10"""
RAW_FILE = (7, at(0), "a.csv", RAW_CSV)


@pytest.mark.parametrize("stop_at", ["state_daily", "state_indices"])
def test_failed_daily_load_completes_on_rerun(spark, tmp_path, stop_at):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.history.create_from(make_df(spark, STATE_DAILY, STORED))
    args = (
        make_df(spark, STAGED_FILES, UPLOADS),
        day(3),
        warehouse,
        f"{tmp_path}/rejects",
    )

    with stopped_at_write(stop_at):
        run_daily_load(*args)
    for _ in range(2):
        run_daily_load(*args)

    columns = ("date", "state", "confirmed_daily")
    assert collect_rows(warehouse.history.read(), *columns) == multiset(
        (day(2), "A", 10), (day(3), "A", 4)
    )
    assert collect_rows(warehouse.indices.read(), *columns) == multiset(
        (day(3), "A", 14)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects/staged_lines")
    assert collect_rows(rejects_df, "file_id", "line_no", "status") == REJECTED_LINES


def test_daily_load_without_staged_file_leaves_history_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.history.create_from(make_df(spark, STATE_DAILY, STORED))
    run_daily_load(
        make_df(spark, STAGED_FILES, UPLOADS), day(2), warehouse, f"{tmp_path}/rejects"
    )
    assert collect_rows(warehouse.history.read()) == multiset(*STORED)


def test_append_keeps_all_versions_and_rejects_invalid_lines(spark, tmp_path):
    history = Warehouse(spark, str(tmp_path)).history
    append_uploads(
        make_df(spark, STAGED_FILES, UPLOADS), history, f"{tmp_path}/rejects"
    )
    assert collect_rows(history.read(), "state", "deaths") == multiset(
        ("Superseded", None), ("A", None)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects/unappended_lines")
    assert collect_rows(rejects_df, "file_id", "line_no", "status") == REJECTED_LINES


@pytest.mark.parametrize("stop_at", ["tables/state_daily/", "tables/state_indices/"])
def test_append_runs_keep_existing_files_and_are_idempotent_after_failure(
    spark, tmp_path, stop_at
):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    warehouse.history.create_from(make_df(spark, STATE_DAILY, STORED[:1]))
    existing_files = list_data_files(warehouse.history.path)
    late_upload = (
        4,
        at(9),
        day(2),
        1,
        "date,state,confirmed_daily\n2021-10-02,A,100\n",
    )
    empty_upload = (5, at(10), day(4), 1, "date,state,confirmed_daily\n")

    def run_append(*uploads) -> None:
        append_daily_runs(
            make_df(spark, STAGED_FILES, uploads), warehouse, f"{tmp_path}/rejects"
        )

    with stopped_at_move(stop_at):
        run_append(*UPLOADS[1:])
    for _ in range(2):
        run_append(*UPLOADS[1:], late_upload, empty_upload)

    assert existing_files < list_data_files(warehouse.history.path)
    assert collect_rows(warehouse.history.read(), "confirmed_daily") == multiset(
        (10,), (4,), (100,)
    )
    indices_df = versioned_indices_table(warehouse).read()
    assert collect_rows(indices_df, "date", "version", "confirmed_daily") == multiset(
        (day(3), 2, 14), (day(2), 1, 100), (day(4), 1, 114)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects/upload_lines")
    assert collect_rows(rejects_df, "file_id", "line_no", "status") == REJECTED_LINES


def test_pipeline_resumes_from_any_stage_and_processes_new_responses(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    root = tmp_path / "root"
    undated_first_body = [
        record(1, date="unknown"),
        record(1, cases=5),
        record(1, cases="pending"),
    ]
    append_parquet_file(
        feed_dir,
        FEED_RESPONSES,
        [make_response(1, 1, "<html>"), make_response(2, 1, undated_first_body)],
    )

    def run() -> Warehouse:
        responses_df = stream_parquet(spark, str(feed_dir), FEED_RESPONSES)
        return run_pipeline(
            responses_df, make_df(spark, STATE_GEO, [("A", 10)]), str(root)
        )

    for stage in ("archive", "staged"):
        with stopped_at_write(stage):
            run()
    archived_files = list_data_files(root / "archive")
    with stopped_at_write("state_indices"):
        run()
    assert list_data_files(root / "archive") == archived_files

    append_parquet_file(
        feed_dir,
        FEED_RESPONSES,
        [make_response(3, 1, [record(1, cases=99)]), make_response(4, 2, [record(2)])],
    )
    indices_df = run().indices.read()

    assert collect_rows(indices_df, "date", "confirmed_daily") == multiset(
        (day(1), 5), (day(2), 6)
    )
    assert RawArchive(spark, f"{root}/archive").read().count() == 4
    rejects_df = spark.read.parquet(f"{root}/rejects/unstaged_records")
    assert collect_rows(rejects_df, "status") == multiset(
        ("bad_date",), ("bad_number",)
    )
    malformed_df = spark.read.parquet(f"{root}/publisher/rejects/responses")
    assert collect_rows(malformed_df, "body") == multiset(("<html>",))


def test_pipeline_rewrites_only_partitions_affected_by_new_responses_or_areas(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    root = tmp_path / "root"

    def run(*new_responses, area: int = 10) -> set:
        append_parquet_file(feed_dir, FEED_RESPONSES, new_responses)
        responses_df = stream_parquet(spark, str(feed_dir), FEED_RESPONSES)
        run_pipeline(responses_df, make_df(spark, STATE_GEO, [("A", area)]), str(root))
        return list_data_files(root)

    files_before = run(
        make_response(1, 1, [record(1)]), make_response(2, 2, [record(2)])
    )
    assert run(make_response(3, 3, [])) == files_before
    files_after = run(make_response(4, 3, [record(3), record(2)]))
    assert {
        file.parent.name.partition("=")[2] for file in files_before - files_after
    } == {str(day(2))}
    assert list_data_files(root / "archive") - files_before == list_data_files(
        root / f"archive/batch_date={day(3)}"
    )

    run(area=20)
    indices_df = Warehouse(spark, f"{root}/warehouse").indices.read()
    assert collect_rows(indices_df, "confirmed_daily", "area") == multiset(
        (1, 20), (3, 20), (4, 20)
    )


def test_extracting_one_state_preserves_other_states(spark, tmp_path):
    def extract(cases: int, state: str | None):
        responses = [
            make_response(n, 1, [record(1, name, cases)], name)
            for n, name in enumerate("AB")
        ]
        responses_df = make_df(spark, FEED_RESPONSES, responses)
        return extract_days(
            responses_df, day(1), day(1), f"{tmp_path}/records", str(tmp_path), state
        )

    extract(1, None)
    assert collect_rows(extract(2, "A").read(), "state", "confirmed_daily") == multiset(
        ("A", 2), ("B", 1)
    )


def test_chunked_csv_read_preserves_header_and_line_numbers(spark, tmp_path):
    lines = "".join(f"A,{n}\r\n" + "\r\n" * (n % 7 == 0) for n in range(1, 501))
    (tmp_path / "day.csv").write_bytes(f"\n\nstate,uid\r\n{lines}".encode("utf-8-sig"))
    (tmp_path / "other.csv").write_text("uid,state\n1,B")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    chunks_df = raw_files_in(session, str(tmp_path), piece_lines=50)

    assert max(row.content.count("\n") for row in chunks_df.collect()) <= 51
    expected = [(n, "A", str(n)) for n in range(1, 501)] + [(1, "B", "1")]
    columns = ("line_no", "record.state", "record.uid")
    assert collect_rows(scan_raw_files(chunks_df), *columns) == multiset(*expected)


def test_extract_filters_by_date_range_and_state(spark, tmp_path):
    responses = [
        make_response(1, 2, [record(2, cases=1)]),
        make_response(2, 2, [record(1, cases=2), record(2, cases=2.5)]),
        make_response(3, 2, []),
        make_response(4, 2, [record(2, "B")], state="B"),
        make_response(5, 4, [record(4)]),
    ]
    responses_df = make_df(spark, FEED_RESPONSES, responses)
    table = extract_days(
        responses_df, day(2), day(3), f"{tmp_path}/records", f"{tmp_path}/rejects", "A"
    )
    assert collect_rows(
        table.read(), "feed_date", "date", "confirmed_daily"
    ) == multiset((day(2), day(1), 2))
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects/feed_records")
    assert collect_rows(rejects_df, "response_id", "position") == multiset((2, 2))
    assert rejects_df.first().record.confirmed_daily == "2.5"


def test_staging_overwrites_matching_dates_and_records_reject_reasons(spark, tmp_path):
    staging = StagingArea(spark, f"{tmp_path}/staged")
    staging.stage(make_df(spark, STATE_DAILY, [(day(1), "Replaced"), (day(2), "Kept")]))

    stage_state_days(make_df(spark, RAW_FILES, [RAW_FILE]), staging, str(tmp_path))

    assert collect_rows(staging.days(), "state", "confirmed_daily") == multiset(
        ("A, B", 5), ("Kept", None)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/unstaged_lines").filter(
        "file_name = 'a.csv'"
    )
    assert collect_rows(rejects_df, "line_no", "status") == multiset(
        (3, "bad_number"), (4, "no_state"), (5, "bad_date"), (6, "field_count")
    )


def test_compaction_is_idempotent_and_keeps_undated_rows_and_extra_fields(
    spark, tmp_path
):
    files_df = make_df(spark, RAW_FILES, [RAW_FILE])
    for _ in range(2):
        table = compact_archive(files_df, f"{tmp_path}/records", str(tmp_path))
    assert collect_rows(
        table.read(), "line_no", "date", "confirmed_daily", "extras"
    ) == multiset(
        (1, day(1), 2, ("note=x, y",)),
        (2, day(1), 3, ()),
        (3, day(1), None, ()),
        (4, day(1), 1, ()),
        (5, None, 1, ()),
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/uncompacted_lines")
    assert collect_rows(rejects_df, "line") == multiset(("5,C,2021-10",))


def test_every_positional_row_is_loaded_or_rejected(spark, tmp_path):
    valid_cells = ["2021-10-01", None, "1", "", None, "4.0", "-5"]
    rows = [
        (1, valid_cells),
        (2, valid_cells[:6]),
        (3, ["soon", *valid_cells[1:]]),
        (4, [*valid_cells[:6], "1,204"]),
    ]
    table = import_rows(
        make_df(spark, FETCHED_ROWS, rows), f"{tmp_path}/table", str(tmp_path)
    )
    assert collect_rows(table.read()) == multiset(
        (1, day(1), None, 1, None, None, 4, -5)
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/positional_rows")
    assert collect_rows(rejects_df, "row_id", "status") == multiset(
        (2, "cell_count"), (3, "bad_date"), (4, "bad_number")
    )


def test_repair_accounts_for_every_row_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    history_df = read_table(spark, awkward_tables, "state_daily")
    repaired_df = repair_history(history_df, f"{tmp_path}/once", str(tmp_path)).read()
    retained_rows = collect_rows(repaired_df, *STATE_DAILY.names)

    removed_rows = spark.read.parquet(f"{tmp_path}/removed_history").collect()
    assert {row.status for row in removed_rows} == {"repeated", "superseded", "no_key"}
    assert retained_rows + Counter(
        {tuple(row[:7]): row.copies for row in removed_rows}
    ) == collect_rows(history_df)

    rerun_df = repair_history(repaired_df, f"{tmp_path}/twice", str(tmp_path)).read()
    assert collect_rows(rerun_df, *STATE_DAILY.names) == retained_rows


def test_rollup_export_is_sorted_by_key_across_files(spark, awkward_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_rollup(
        read_table(session, awkward_tables, "county_daily"), f"{tmp_path}/export"
    )

    files = sorted(list_data_files(tmp_path))
    exported_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [(row["date"], row["state"]) for row in exported_rows]
    assert len(files) > 1
    assert keys == sorted(keys)
    assert [
        row.asDict() for row in rollup_state_daily(spark, awkward_tables).collect()
    ] == exported_rows
