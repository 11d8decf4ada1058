"""Test report and audit queries on small synthetic inputs against hand-computed results."""

import pytest

from epitally.queries import all_queries
from epitally.schemas import INPUT_TABLES
from tests.building import (
    at,
    multiset,
    day,
    append_parquet_file,
    encode,
    record,
    collect_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list):
        for table_name, rows in tables.items():
            append_parquet_file(
                tmp_path / f"{table_name}.parquet", INPUT_TABLES[table_name], rows
            )
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_report_row(
    day_number: int | None,
    state: str | None = "A",
    cases: int | None = 0,
    **extra_fields,
) -> dict:
    """Build a row for the county_daily or state_daily table."""
    date = None if day_number is None else day(day_number)
    return {"date": date, "state": state, "confirmed_daily": cases, **extra_fields}


def make_staged_file(file_id: int, day_number: int, version: int, cases: int) -> tuple:
    """Build a staged CSV file with one data row. Arrival time increases with file_id."""
    content = f"date,state,confirmed_daily\n{day(day_number)},A,{cases}\n"
    return file_id, at(file_id), day(day_number), version, content


def test_national_indices_count_cases_only_where_denominator_is_known(run):
    history = [
        make_report_row(1, "A", 4, population=100),
        make_report_row(3, "A", 6, population=200),
    ]
    history += [
        make_report_row(3, "B", 5),
        make_report_row(3, None, 99),
        make_report_row(3, "C", None, population=300),
    ]
    areas = [("B", 50), ("B", 50), ("A", 0)]
    assert collect_rows(
        run("national_indices", state_daily=history, state_geo=areas)
    ) == multiset(
        (day(1), 1, 4, 0, 100, 0, 40.0, None), (day(3), 3, 15, 0, 500, 50, 20.0, 100.0)
    )


def test_trends_compare_two_full_windows_of_reporting_dates(run):
    history = [
        make_report_row(2 * n, "A", 1 if n <= 14 else 3, deaths_daily=n % 2)
        for n in range(1, 29)
    ]
    result = run(
        "state_window_trends", state_daily=[*history, make_report_row(2, "B", None)]
    )
    assert collect_rows(result.filter(result.date >= day(54))) == multiset(
        (day(54), "A", 21, 40, 13, 7, None, None),
        (day(56), "A", 21, 42, 14, 7, 2.0, 0.5),
        (day(54), "B", 0, 0, 0, 0, None, None),
        (day(56), "B", 0, 0, 0, 0, None, None),
    )


def test_state_ranking_breaks_ties_by_name_and_keeps_top_ten(run):
    history = [make_report_row(1, state, 1, population=1000) for state in "aBCDEFGHIJ"]
    history += [
        make_report_row(1, "Z", 2, population=1000),
        make_report_row(1, "Ship", 9, population=0),
    ]
    result = run(
        "top_states_by_index", state_daily=history, state_geo=[("Ship", 3), ("Z", None)]
    )
    expected_active = [
        ("active", rank, state) for rank, state in enumerate("ZBCDEFGHIJ", 1)
    ]
    assert collect_rows(result, "metric", "place", "state") == multiset(
        *expected_active, ("density", 1, "Ship")
    )


def test_population_reverting_to_earlier_value_starts_new_period(run):
    populations = [(1, 5), (2, None), (4, 5), (4, 3), (5, 0), (9, 5)]
    history = [
        make_report_row(day_number, population=population)
        for day_number, population in populations
    ]
    assert collect_rows(run("population_periods", state_daily=history)) == multiset(
        ("A", day(1), day(5), 5, None, 2),
        ("A", day(5), day(9), 0, 5, 1),
        ("A", day(9), None, 5, 0, 1),
    )


def test_county_indices_deduplicate_daily_reports_and_use_latest_population(run):
    records = [
        make_report_row(1, cases=9, uid=1),
        make_report_row(1, cases=2, uid=1, confirmed=5, population=100),
    ]
    records += [
        make_report_row(5, "B", None, uid=2),
        make_report_row(6, "C", -1, uid=1),
        make_report_row(7, cases=9),
    ]
    assert collect_rows(run("county_indices", county_daily=records)) == multiset(
        (day(1), 1, "A", 100, 1, 2, 0, 20.0),
        (day(5), 1, "A", 100, 1, 2, 0, 20.0),
        (day(6), 1, "C", None, 2, 1, 0, None),
        (day(5), 2, "B", None, 1, 0, 0, None),
        (day(6), 2, "B", None, 1, 0, 0, None),
    )


def test_reporting_gaps_are_only_forward_filled(run):
    records = [
        make_report_row(1, cases=2, uid=1, confirmed=7),
        make_report_row(6, cases=None, uid=1, deaths=1),
    ]
    records += [make_report_row(4, cases=3, uid=2, population=9)]
    assert collect_rows(run("fill_reporting_gaps", county_daily=records)) == multiset(
        (1, day(1), True, None, 7, None, 2, 0, 0),
        (1, day(4), False, None, 7, None, 0, 0, 3),
        (1, day(6), True, None, 7, 1, 0, 0, 0),
        (2, day(4), True, 9, None, None, 3, 0, 0),
        (2, day(6), False, 9, None, None, 0, 0, 2),
    )


def test_county_ranking_breaks_ties_by_uid_and_includes_null_uids_in_state_total(run):
    records = [
        make_report_row(1, cases=cases, uid=uid)
        for uid, cases in ((4, 2), (3, 2), (2, 2), (9, 4), (None, 10))
    ]
    result = run(
        "top_counties_per_state",
        county_daily=[*records, make_report_row(8, "B", -1, uid=9)],
    )
    assert collect_rows(result) == multiset(
        ("A", 1, 9, 4, 20, 0.2),
        ("A", 2, 2, 2, 20, 0.1),
        ("A", 3, 3, 2, 20, 0.1),
        ("B", 1, 9, -1, -1, None),
    )


def test_weekly_subtotals_distinguish_null_keys_from_rollup_totals(run):
    # Day 3 is a Sunday.
    records = [
        make_report_row(3, cases=1, uid=1),
        make_report_row(4, None, 2),
        make_report_row(6, None, None),
        make_report_row(None),
    ]
    assert collect_rows(run("weekly_subtotals", county_daily=records)) == multiset(
        (day(-3), "county", "A", 1, 1, 0, 1),
        (day(-3), "state", "A", None, 1, 0, 1),
        (day(-3), "total", None, None, 1, 0, 1),
        *[
            (day(4), grain, None, None, 2, 0, 2)
            for grain in ("county", "state", "total")
        ],
    )


def test_cumulative_daily_mismatch_compares_only_consecutive_calendar_days(run):
    case_counts = [(1, 0, 10), (2, 5, 13), (3, -1, 12), (4, None, 20), (6, 1, 99)]
    records = [
        make_report_row(n, cases=daily, uid=1, confirmed=cumulative)
        for n, daily, cumulative in case_counts
    ]
    result = run("cumulative_daily_mismatch", county_daily=records)
    assert collect_rows(result) == multiset((1, day(2), "confirmed", 5, 3, 2))


def test_feed_validation_counts_row_under_every_failed_check(run):
    valid_row = make_report_row(
        1, uid=1, population=5, confirmed=0, deaths=0, deaths_daily=0
    )
    records = [
        valid_row,
        valid_row,
        make_report_row(4, None, -1, population=0),
        valid_row | {"date": None},
    ]
    assert collect_rows(run("validate_county_feed", county_daily=records)) == multiset(
        (day(1), 2, 0, 0, 0, 0, 0, 1, None),
        (day(4), 1, 1, 1, 1, 1, 1, 0, -1),
        (None, 1, 0, 0, 0, 0, 0, 0, None),
    )


def test_geo_match_audit_classifies_states_by_closest_match(run):
    states = ["A", "A", "Ship", "B", "CÔTE", "Nowhere", None]
    areas = [("A", 1), ("A", 1), ("Ship", 0), ("B ", 2), (" B", 3), ("côte ", 4)]
    records = [
        make_report_row(1, state, None if state == "B" else 2) for state in states
    ]
    assert collect_rows(
        run("geo_match_audit", county_daily=records, state_geo=areas)
    ) == multiset(
        ("A", "ok", "A", 2, 4),
        ("Ship", "no_area", "Ship", 1, 2),
        ("B", "spaces", " B", 1, 0),
        ("CÔTE", "case", "côte ", 1, 2),
        ("Nowhere", "missing", None, 1, 2),
        *[(state, "unused", None, 0, 0) for state in ("B ", " B", "côte ")],
    )


def test_history_and_feed_are_reconciled_within_overlapping_date_range(run):
    history = [
        make_report_row(1, cases=9),
        make_report_row(2, cases=4),
        make_report_row(3, cases=None),
        make_report_row(5, cases=1),
    ]
    records = [
        *[make_report_row(2, cases=2)] * 2,
        make_report_row(4, cases=3),
        make_report_row(5, cases=7),
        make_report_row(6),
    ]
    result = run(
        "reconcile_history_with_feed", state_daily=history, county_daily=records
    )
    assert collect_rows(
        result, "date", "status", "stored_cases", "feed_cases", "case_gap"
    ) == multiset(
        (day(2), "equal", 4, 4, 0),
        (day(3), "only_stored", 0, None, 0),
        (day(4), "only_feed", None, 3, 3),
        (day(5), "differs", 1, 7, 6),
    )


def test_gap_plan_distinguishes_closed_and_open_gaps(run):
    history = [
        make_report_row(1),
        make_report_row(1),
        make_report_row(5),
        make_report_row(2, "B"),
        make_report_row(3, None),
        make_report_row(9, None),
    ]
    assert collect_rows(run("history_gap_plan", state_daily=history)) == multiset(
        ("A", day(2), day(4), 3, 2, False), ("B", day(3), day(5), 3, 2, True)
    )


def test_backfilled_date_restates_later_windows_and_evicts_oldest_date(run):
    history = [
        make_report_row(n, cases=5 if n == 1 else 1) for n in (*range(1, 14), 15)
    ]
    staged_files = [
        make_staged_file(1, 14, 2, 10),
        make_staged_file(2, 14, 1, 99),
        make_staged_file(3, 16, 1, 99),
    ]
    result = run(
        "restate_window_totals", state_daily=history, staged_files=staged_files
    )
    assert collect_rows(result) == multiset(
        (day(14), "A", None, 27, None, 0), (day(15), "A", 18, 23, 0, 0)
    )


def test_replayed_run_uses_only_highest_previously_received_version(run):
    staged_files = [
        make_staged_file(1, 3, 1, 10),
        make_staged_file(2, 1, 2, 200),
        make_staged_file(3, 1, 1, 300),
        make_staged_file(4, 4, 1, 5),
    ]
    result = run(
        "replay_daily_runs",
        state_daily=[make_report_row(1, cases=1)],
        staged_files=staged_files,
    )
    assert collect_rows(
        result, "batch_date", "version", "confirmed_daily", "dates"
    ) == multiset(
        (day(3), 1, 11, 2),
        (day(1), 2, 200, 1),
        (day(1), 1, 300, 1),
        (day(4), 1, 215, 3),
    )


def test_delivery_audit_counts_redeliveries_without_double_counting_records(run):
    duplicate_message = (1, at(0), encode([record(30)] * 3), None, None)
    messages = [
        duplicate_message,
        duplicate_message,
        (2, at(5), encode([record(30)]), 0, 0),
        (3, at(9), encode([]), 7),
    ]
    messages.append((4, at(-1), encode([record(30)]), 1))
    result = run("stream_delivery_audit", messages=messages)
    assert collect_rows(result.drop("first_published", "last_published")) == multiset(
        (day(30), 0, 3, 2, 1, 4, 2, False), (day(30), 1, 1, 1, 1, 1, 1, True)
    )


def test_clean_rebuild_groups_by_trimmed_state_name_and_deduplicates_counties(run):
    duplicate_row = make_report_row(1, " A", 2, uid=1, population=100)
    records = [
        duplicate_row,
        duplicate_row,
        make_report_row(1, "A ", 3, uid=2, population=400),
        make_report_row(1, "A", 50),
    ]
    records += [
        make_report_row(4, "A", None, uid=1, population=50),
        make_report_row(4, "a", 1, uid=3),
    ]
    result = run(
        "rebuild_clean_indices", county_daily=records, state_geo=[("A", 5), ("A  ", 10)]
    )
    assert collect_rows(result) == multiset(
        ("A", 5, 0, day(1), 500, 10, 10.0, 500.0),
        ("A", 5, 0, day(4), 50, 10, 100.0, 500.0),
        ("a", 1, 0, day(4), 0, None, None, None),
    )
