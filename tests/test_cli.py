"""End-to-end CLI tests that chain jobs through real directories, as in a deployment."""

import json
from datetime import date, timedelta

import pytest

from epitally.cli import main
from epitally.schemas import COUNTY_DAILY, FETCHED_ROWS, STATE_DAILY
from epitally.sinks.warehouse import Warehouse
from tests.building import multiset, day, append_parquet_file, record, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write ``areas.csv`` to ``tmp_path`` and return a CLI runner that expands ``~`` to that path."""
    (tmp_path / "areas.csv").write_text("state,area\nA,10\n")
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def read_index_totals(spark, root) -> dict:
    return collect_rows(
        Warehouse(spark, str(root)).indices.read(), "date", "confirmed_daily", "area"
    )


def test_all_ingestion_paths_produce_same_indices(spark, tmp_path, run):
    for day_number in (1, 2):
        (tmp_path / f"A-{day(day_number)}").write_text(
            json.dumps([record(day_number, cases=day_number)] * 2)
        )
    date_args = "--min-date 2021-10-01 --max-date 2021-10-02"

    run(
        f"fetch --url file://~/{{state}}-{{date}} --areas ~/areas.csv {date_args} --responses ~/log"
    )
    run(
        "publish --responses ~/log --topic ~/topic --folder ~/publish --files-per-batch 1"
    )
    run("land --messages ~/topic --archive ~/archive --folder ~/land")
    run("stage --archive ~/archive --staged ~/staged --rejects ~/rejects")
    for warehouse in ("daily", "on_arrival", "direct"):
        run(f"load-areas --areas ~/areas.csv --warehouse ~/{warehouse}")
    run(
        "daily --staged ~/staged --run-date 2021-10-02 --warehouse ~/daily --rejects ~/r"
    )
    run(
        "daily --staged ~/staged --run-date 2021-10-01 --warehouse ~/daily --rejects ~/r --restate"
    )
    run(
        "follow-staged --staged ~/staged --warehouse ~/on_arrival --folder ~/follow-staged"
    )
    run("follow-topic --messages ~/topic --warehouse ~/direct --folder ~/follow-topic")
    run("chain --responses ~/log --areas ~/areas.csv --root ~/chain")
    run(f"extract --responses ~/log {date_args} --output ~/records --rejects ~/rejects")

    for warehouse in ("daily", "on_arrival", "direct", "chain/warehouse"):
        assert read_index_totals(spark, tmp_path / warehouse) == multiset(
            (day(1), 2, 10), (day(2), 6, 10)
        )
    assert spark.read.parquet(f"{tmp_path}/records").count() == 4
    assert len(list(tmp_path.glob("topic/poll-*"))) == 2


def test_direct_feed_commands_produce_expected_indices(spark, tmp_path, run):
    for day_number in (1, 2):
        (tmp_path / f"A-{day(day_number)}").write_text(
            json.dumps([record(day_number, cases=day_number)])
        )
    partition_dir = tmp_path / "staged" / "batch_date=2021-10-03"
    partition_dir.mkdir(parents=True)
    (partition_dir / "day.csv").write_text(
        "date,state,confirmed_daily,population\n2021-10-03,A,4,0\n"
    )
    feed_args = "--url file://~/{state}-{date} --areas ~/areas.csv --attempts 1"
    warehouse_args = "--warehouse ~/tables"

    run(
        f"poll {feed_args} --run-time 2021-10-03T01:00 --responses ~/log --topic ~/topic"
    )
    yesterday_args = "--today 2021-10-03 --days 1"
    run(
        f"backfill-from-feed {feed_args} {warehouse_args} {yesterday_args} --topic ~/topic --folder ~/job"
    )
    run(
        f"refill {feed_args} {warehouse_args} --min-date 2021-09-30 --max-date 2021-10-09 --rejects ~/r"
    )
    run(f"append --staged ~/staged {warehouse_args} --rejects ~/r")
    history_args = "--history ~/tables/state_daily"
    run(
        f"indices-from-feed {feed_args} {history_args} --run-date 2021-10-02 --rejects ~/r --output ~/result"
    )

    expected = multiset((day(1), 1, 10), (day(2), 3, 10), (day(3), 7, 10))
    assert read_index_totals(spark, tmp_path / "tables") == expected
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/result"), "confirmed_daily"
    ) == multiset((3,))


def test_compacts_csv_files_and_loads_highest_staged_version(spark, tmp_path, run):
    (tmp_path / "raw").mkdir()
    for version, cases in ((10, 7), (9, 3)):
        text = f"state,date,confirmed_daily\nA,2021-10-01,{cases}\n"
        (tmp_path / "raw" / "cases.csv").write_text(text, encoding="utf-8-sig")
        run(
            f"stage-files --raw-files ~/raw --staged ~/staged --rejects ~/r --version {version}"
        )
    run(
        "daily --staged ~/staged --run-date 2021-10-01 --warehouse ~/tables --rejects ~/r"
    )
    run("compact --raw-files ~/raw --output ~/compacted --rejects ~/r")

    assert read_index_totals(spark, tmp_path / "tables") == multiset((day(1), 7, None))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/compacted"), "state"
    ) == multiset(("A",))
    with pytest.raises(SystemExit, match="Nothing usable is staged for 2021-10-02"):
        run(
            "daily --staged ~/staged --run-date 2021-10-02 --warehouse ~/tables --rejects ~/r"
        )


def test_single_staged_file_loads_only_for_matching_run_date(spark, tmp_path, run):
    (tmp_path / "day.csv").write_text(
        "date,state,confirmed_daily\n2021-10-01T00:00:00.000Z,A,4\n"
    )
    run(
        "daily --staged ~/day.csv --run-date 2021-10-01 --warehouse ~/tables --rejects ~/r"
    )
    with pytest.raises(SystemExit, match="Nothing usable"):
        run(
            "daily --staged ~/day.csv --run-date 2021-10-02 --warehouse ~/tables --rejects ~/r"
        )
    run("register --warehouse ~/tables")
    assert collect_rows(
        spark.table("state_indices"), "date", "confirmed_daily"
    ) == multiset((day(1), 4))


def test_fetch_defaults_to_yesterday_for_all_states_and_monitor_reports_it(
    spark, tmp_path, run
):
    yesterday = date.today() - timedelta(1)
    (tmp_path / str(yesterday)).write_text("[{}]")
    with pytest.raises(SystemExit, match="or neither"):
        run("fetch --url file://~/{date} --areas ~/areas.csv --responses ~/log")
    run("fetch --url file://~/{date} --responses ~/log --tasks 1")
    run("monitor --table poll_sessions --source ~/log --folder ~/watch")
    sessions_df = spark.read.parquet(f"{tmp_path}/watch/poll_sessions")
    assert collect_rows(sessions_df, "feed_date", "state", "wait_seconds") == multiset(
        (yesterday, "*", 0)
    )


def test_indices_command_accepts_window_length_and_multiplier(spark, tmp_path, run):
    new_record = {"date": day(3), "state": "A", "confirmed_daily": 4}
    append_parquet_file(tmp_path / "records", COUNTY_DAILY, [new_record])
    append_parquet_file(
        tmp_path / "history",
        STATE_DAILY,
        [(day(n), "A", 0, 0, 0, n, 0) for n in (1, 2)],
    )
    run(
        "indices --records ~/records --history ~/history --areas ~/areas.csv "
        "--run-date 2021-10-03 --history-dates 1 --per 100 --output ~/result"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/result"), "density_idx"
    ) == multiset((60.0,))


def test_backfill_loads_requested_days_and_rebuild_loads_all(spark, tmp_path, run):
    rows = [
        {"uid": 1, "date": day(n), "state": "A", "confirmed_daily": n} for n in (1, 2)
    ]
    append_parquet_file(tmp_path / "records", COUNTY_DAILY, rows)
    run(
        "backfill --records ~/records --areas ~/areas.csv --today 2021-10-03 --days 1 "
        "--topic ~/topic --warehouse ~/tables"
    )
    assert read_index_totals(spark, tmp_path / "tables") == multiset((day(2), 2, 10))
    run("rebuild --warehouse ~/tables --records ~/records")
    assert read_index_totals(spark, tmp_path / "tables") == multiset(
        (day(1), 1, 10), (day(2), 3, 10)
    )


def test_legacy_history_is_imported_repaired_adopted_and_monitored(
    spark, tmp_path, run
):
    cells = ["2021-10-01", "A", "100", "0", "0", "5", "0"]
    append_parquet_file(tmp_path / "rows", FETCHED_ROWS, [(1, cells), (2, cells)])
    run("import-rows --rows ~/rows --output ~/imported --rejects ~/r")
    run("repair --history ~/imported --output ~/repaired --rejects ~/r")
    run("adopt --history ~/repaired --warehouse ~/tables")
    run("alerts --history ~/repaired --folder ~/watch --threshold 50")
    assert read_index_totals(spark, tmp_path / "tables") == multiset((day(1), 5, None))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/watch/alerts"), "kind"
    ) == multiset(("raised",))


def test_queries_are_listed_and_run_by_name(run, awkward_tables, capsys):
    run("query")
    assert "top_states_by_index: The ten worst-hit states" in capsys.readouterr().out
    run(f"query --name latest_dates --data {awkward_tables}")
    assert "2021-10-09" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        run("query --name nothing")
