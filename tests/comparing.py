"""Test helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from epitally.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    non_double_indices = [
        index
        for index, data_type in enumerate(table.schema.types)
        if data_type != pa.float64()
    ]
    rows = zip(*columns, strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in non_double_indices
        ],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
