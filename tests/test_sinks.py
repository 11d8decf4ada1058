"""Tests for the table, CSV and warehouse sinks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from epitally.schemas import (
    BIGINT,
    DATE,
    RAW_ARCHIVE,
    STATE_DAILY,
    STATE_GEO,
    STRING,
    schema,
)
from epitally.sinks.csv_folders import RawArchive, StagingArea
from epitally.sinks.tables import STARTED_MARKER, BatchLog, PartitionedTable
from epitally.sinks.upsert import MergeOnReadTable
from epitally.sinks.warehouse import Warehouse
from epitally.sources.areas import read_area_csv
from tests.building import multiset, list_data_files, day, make_df, collect_rows

SCHEMA = schema(date=DATE, name=STRING, value=BIGINT)
ROWS = [(day(1), "a", 1), (day(1), None, 2), (day(2), "a", 3), (None, "a", 4)]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    populated_table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA)
    populated_table.create_from(make_df(spark, SCHEMA, ROWS))
    return populated_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = PartitionedTable(spark, f"{tmp_path}/absent", SCHEMA)
    assert missing_table.read().dtypes == [
        ("date", "date"),
        ("name", "string"),
        ("value", "bigint"),
    ]
    assert missing_table.read().isEmpty()
    assert missing_table.dates() == []


def test_create_preserves_existing_rows(spark, table):
    table.create()
    table.create_from(make_df(spark, SCHEMA, [(day(9), "b", 9)]))
    assert collect_rows(table.read()) == multiset(*ROWS)


def test_create_preserves_externally_written_table(spark, tmp_path):
    make_df(spark, SCHEMA, ROWS).write.partitionBy("date").parquet(
        f"{tmp_path}/foreign"
    )
    existing_table = PartitionedTable(spark, f"{tmp_path}/foreign", SCHEMA)
    existing_table.create_from(make_df(spark, SCHEMA, []))
    assert collect_rows(existing_table.read()) == multiset(*ROWS)


def test_interrupted_initial_load_is_rerun(spark, tmp_path):
    partial_table = PartitionedTable(spark, f"{tmp_path}/half", SCHEMA)
    make_df(spark, SCHEMA, ROWS[:2]).write.partitionBy("date").parquet(
        partial_table.path
    )
    partial_table.folder.mark(STARTED_MARKER)
    partial_table.create_from(make_df(spark, SCHEMA, ROWS))
    assert collect_rows(partial_table.read()) == multiset(*ROWS)


def test_read_scans_only_requested_partitions(table):
    df = table.read([day(2), day(7)])
    assert all("date=2021-10-02" in path for path in df.inputFiles())
    assert collect_rows(df) == multiset(ROWS[2])


def test_replace_leaves_other_partitions_untouched(spark, table):
    other_partition_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/date=2021-10-01"
    )
    table.replace(make_df(spark, SCHEMA, [(day(1), "b", 5)]), [day(1)])
    assert collect_rows(table.read()) == multiset((day(1), "b", 5), *ROWS[2:])
    assert other_partition_files < list_data_files(table.path)


def test_partition_can_be_emptied_and_repopulated(spark, table):
    table.replace(make_df(spark, SCHEMA, []), [day(1)])
    assert table.dates() == [day(2)]
    assert table.read([day(1)]).isEmpty()
    assert collect_rows(table.read()) == multiset(*ROWS[2:])
    table.replace(make_df(spark, SCHEMA, ROWS[:2]))
    assert collect_rows(table.read()) == multiset(*ROWS)


def test_overwrite_replaces_all_rows_and_preserves_unrelated_files(
    spark, table, tmp_path
):
    notes_file = tmp_path / "table" / "_notes.txt"
    notes_file.write_text("kept")
    table.overwrite(make_df(spark, SCHEMA, [(day(3), "c", 6)]))
    assert collect_rows(table.read()) == multiset((day(3), "c", 6))
    assert notes_file.exists()


def test_append_does_not_rewrite_existing_files(spark, table):
    files_before = list_data_files(table.path)
    table.append(make_df(spark, SCHEMA, ROWS))
    assert collect_rows(table.read()) == multiset(*ROWS, *ROWS)
    assert files_before < list_data_files(table.path)


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    failing_col = when(col("value") == 3, raise_error("stopped by the test")).otherwise(
        "b"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        table.overwrite(
            make_df(spark, SCHEMA, ROWS).repartition(2).withColumn("name", failing_col)
        )
    assert collect_rows(table.read()) == multiset(*ROWS)


def test_registered_table_is_readable_by_name(spark, table):
    table.register("registered_rows")
    table.replace(
        make_df(spark, SCHEMA, [(day(2), "b", 7), (day(3), "c", 6)]), [day(1)]
    )
    table.register("registered_rows")
    expected = multiset((day(2), "b", 7), (day(3), "c", 6), ROWS[3])
    assert collect_rows(spark.table("registered_rows"), *SCHEMA.names) == expected


def test_replayed_batch_is_logged_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA, "date")
    log.record(make_df(spark, SCHEMA, ROWS[:3]), 0)
    for _ in range(2):
        log.record(make_df(spark, SCHEMA, ROWS[:1]), 1)
    assert collect_rows(log.read([day(1)]), "value", "batch_id") == multiset(
        (1, 0), (2, 0), (1, 1)
    )
    assert collect_rows(log.before(1, [day(1)])) == multiset(*ROWS[:2])
    assert log.days_of(1) == [day(1)]


def test_upserts_are_append_only_and_idempotent_across_replays_and_compactions(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("date", "name").agg(F.sum("value").alias("value"))

    upsert_table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, sum_by_key)
    for batch_id in range(12):
        files_before = list_data_files(tmp_path)
        for _ in range(2 if batch_id in (1, 9) else 1):
            upsert_table.upsert(make_df(spark, SCHEMA, ROWS[:2]), batch_id)
        assert files_before < list_data_files(tmp_path)

    assert collect_rows(upsert_table.read(), "name", "value") == multiset(
        ("a", 12), (None, 24)
    )
    assert len(upsert_table.read().inputFiles()) == 3


def test_csv_archive_round_trips_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
        '\\"',
        "#1",
        "𝔉é",
        "null",
        " ",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\0a", "\t"]
    rows = [
        {"batch_date": day(1), "uid": text, "extras": text} for text in [*texts, None]
    ]
    archive = RawArchive(spark, str(tmp_path))
    archive.replace(make_df(spark, RAW_ARCHIVE, rows))
    assert collect_rows(archive.read()) == collect_rows(
        make_df(spark, RAW_ARCHIVE, rows)
    )


def test_staged_file_has_header_and_all_columns_without_row_index(spark, tmp_path):
    state_daily_df = make_df(spark, STATE_DAILY, [(day(1), "A, B", 1, 2, 3, 4, 5)])
    StagingArea(spark, str(tmp_path)).stage(state_daily_df)
    (file,) = list_data_files(tmp_path / "batch_date=2021-10-01")
    header, line = file.read_text().splitlines()
    assert header.split(",") == STATE_DAILY.names
    assert line == '2021-10-01,"A, B",1,2,3,4,5'


def test_reloading_areas_does_not_create_duplicates(spark, tmp_path):
    csv_path = tmp_path / "areas.csv"
    csv_path.write_bytes(
        'state,area\r\nA,5\r\nA,5\r\nA  ,0\r\n"Côte, Isle of",\r\n'.encode()
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        warehouse.load_areas(read_area_csv(spark, str(csv_path)))
    assert collect_rows(warehouse.areas()) == multiset(
        ("A", 5), ("A  ", 0), ("Côte, Isle of", None)
    )


@pytest.mark.parametrize(
    "text", ["area,state\n5,6", "state,area\nA,large", "state,area\nA,1,2"]
)
def test_malformed_area_csv_raises_and_preserves_existing_areas(spark, tmp_path, text):
    csv_path = tmp_path / "areas.csv"
    csv_path.write_text(text)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_areas(make_df(spark, STATE_GEO, [("Old", 1)]))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.load_areas(read_area_csv(spark, str(csv_path)))
    assert collect_rows(warehouse.areas()) == multiset(("Old", 1))


def test_late_data_rewrites_indices_for_its_date_and_next_thirteen_dates(
    spark, tmp_path
):
    def make_state_daily_df(*day_numbers: int):
        return make_df(
            spark, STATE_DAILY, [(day(n), "A", 10, 0, 0, n, 0) for n in day_numbers]
        )

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(make_state_daily_df(1, 2, *range(4, 20)))
    files_before = list_data_files(warehouse.indices.path)

    warehouse.load_days(make_state_daily_df(3), [day(3)])

    rewritten_partitions = {
        file.parent.name
        for file in list_data_files(warehouse.indices.path) - files_before
    }
    assert rewritten_partitions == {f"date={day(n)}" for n in range(3, 17)}
    expected = [(day(n), sum(range(max(1, n - 13), n + 1))) for n in range(1, 20)]
    assert collect_rows(
        warehouse.indices.read(), "date", "confirmed_daily"
    ) == multiset(*expected)
