"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "a\u00a0b c\u2003d \x00 e\x1ff",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト 😀😀",
    "12 345 !!! ...",
    "x" * 5000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu re sa ti vo be da fe gu"
) -> str:
    """Generate text from random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence starting at 0."""
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("clash") for name in column_names})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
