"""Test helpers for building small inputs and inspecting results."""

import base64
import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2021-10-01."""
    return date(2021, 9, 30) + timedelta(number)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on 2021-11-01."""
    return datetime(2021, 11, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling omitted columns with nulls."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(
    folder: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> str:
    """Add one Parquet file to a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )
    return str(folder)


def record(number: int, state: str = "A", cases: object = 1, **fields: object) -> dict:
    """Build a county record in the feed's format for the given day number."""
    date_string = f"{day(number)}T00:00:00.000Z"
    return {
        "uid": 1,
        "state": state,
        "date": date_string,
        "confirmed_daily": cases,
        **fields,
    }


def make_response(
    poll_id: int, number: int, body: str | list | None, state: str = "A"
) -> tuple:
    """Build a response log row. The request timestamp increases with ``poll_id``."""
    return (
        poll_id,
        at(poll_id),
        day(number),
        state,
        json.dumps(body) if isinstance(body, list) else body,
    )


def encode(payload: bytes | str | list) -> str:
    """Base64-encode bytes, text or a list of records as message data."""
    if isinstance(payload, list):
        payload = json.dumps(payload)
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a multiset of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the data files under a folder. Spark generates new file names on every write."""
    return set(Path(folder).rglob("part-*"))
