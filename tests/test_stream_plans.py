"""Tests for the physical plans that the county streaming jobs use to write their tables."""

import re

import pytest

from epitally.formats import FileFormat
from epitally.queries import streams
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_that_wrote(monkeypatch, capsys) -> dict[str, str]:
    """Map each column name to the physical plan of the latest write that included it."""
    plans_by_column = {}
    original_writer = FileFormat.writer

    def capture_write_plan(file_format, df):
        df.explain()
        plans_by_column.update(dict.fromkeys(df.columns, capsys.readouterr().out))
        return original_writer(file_format, df)

    monkeypatch.setattr(FileFormat, "writer", capture_write_plan)
    return plans_by_column


def test_calendar_totals_repartition_by_state_before_explode(
    spark, awkward_tables, plan_that_wrote
):
    result_df = streams.stream_calendar_window_totals(spark, awkward_tables)
    post_explode_plan, _, pre_explode_plan = plan_that_wrote["last_day"].partition(
        "Generate explode"
    )
    assert re.search(r"Exchange hashpartitioning\(state#\d+, \d+\)", pre_explode_plan)
    assert "ENSURE_REQUIREMENTS" not in post_explode_plan
    assert_matches_sql(
        result_df, streams.STREAM_CALENDAR_WINDOW_TOTALS_SQL, awkward_tables
    )


def test_deduplication_log_write_shuffles_full_records_once(
    spark, awkward_tables, plan_that_wrote
):
    result_df = streams.stream_state_rollup(spark, awkward_tables)
    assert plan_that_wrote["row_hash"].count("Exchange") == 1
    assert "Sort [uid" in plan_that_wrote["row_hash"].partition("Exchange")[2]
    assert_matches_sql(result_df, streams.STREAM_STATE_ROLLUP_SQL, awkward_tables)
