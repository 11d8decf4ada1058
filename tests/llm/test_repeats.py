"""Tests for repeated substring removal against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import repeats
from epitally.llm.queries import repeated_passages
from epitally.llm.repeats import remove_repeats
from epitally.llm.suffixes import TextBuffer, multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_repeats(texts: list, window: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window] for t in encoded for i in range(len(t) - window + 1)
    )
    results = []
    for text in encoded:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes))
    return results


def assert_matches_brute_force(spark, texts: list, window: int, **options) -> None:
    rows_by_id = collect_by_id(
        remove_repeats(make_documents(spark, texts), window, **options)
    )
    actual = [
        ([tuple(span) for span in rows_by_id[i].removed], bytes(rows_by_id[i].kept))
        for i in sorted(rows_by_id)
    ]
    assert actual == brute_force_repeats(texts, window)


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts with overlapping excerpts of a few passages, some just under the window size."""
    rng = random.Random(seed)
    passages = [generate_text(seed + n, 90) for n in range(3)]

    def sample_excerpt() -> str:
        start = rng.randrange(200)
        length = rng.choice([150, 199, 200, 201, 260, 500])
        return rng.choice(passages)[start : start + length]

    return [
        f"{generate_text(1000 + n, n % 7)}#{sample_excerpt()}#{generate_text(2000 + n, n % 40)}"
        for n in range(300)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1), min_size=30, max_size=200).map(bytes),
    st.integers(1, 30),
)
def test_multikey_quicksort_orders_and_groups_suffixes(data, length):
    offsets = np.arange(len(data) - length + 1)
    sorted_offsets, is_group_start = multikey_quicksort(
        TextBuffer(data).forward, offsets, length
    )
    keys = [data[offset : offset + length] for offset in sorted_offsets]
    assert keys == sorted(data[offset : offset + length] for offset in offsets)
    assert is_group_start.tolist() == [
        i == 0 or keys[i] != keys[i - 1] for i in range(len(keys))
    ]


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 4000}, {"bucket_bytes": 2000, "max_sample": 200}]
)
def test_finds_overlapping_repeats_regardless_of_suffix_partitioning(spark, options):
    assert_matches_brute_force(spark, generate_overlapping_texts(1), 200, **options)


@pytest.mark.parametrize("window", [1, 7, 25, 33])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window, bucket_bytes=3000)


def test_finds_duplicate_windows_across_bucket_boundaries(spark):
    # Each text is one window long and is a bucket split point. Its two copies start in different tasks.
    texts = [f"{n % 20:010d}" for n in range(40)]
    assert_matches_brute_force(spark, texts, 10, bucket_bytes=10)


def test_edge_case_and_heavily_duplicated_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 101,
        "ab" * 100,
        *[generate_text(1, 80)] * 30,
        *generate_overlapping_texts(2)[:48],
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_finds_repeat_at_end_of_multi_megabyte_text(spark):
    filler = generate_text(3, 400_000)
    passage = generate_text(4, 60).upper()
    insert_offset = repeats.SLICE_BYTES - 100
    text = f"{filler[:insert_offset]}<{passage}>{filler[insert_offset:]}[{passage}"
    (row,) = remove_repeats(make_documents(spark, [text])).collect()
    assert row.kept.decode() == text.replace(passage, "")


def test_treats_rows_with_null_or_duplicate_ids_as_separate_documents(spark):
    duplicate_text = generate_text(5, 50)
    unique_text = generate_text(6, 50)
    null_id_text = generate_text(7, 50)
    df = make_documents(
        spark,
        [duplicate_text, duplicate_text, unique_text, null_id_text],
        ids=[1, 1, 1, None],
    )
    rows = remove_repeats(
        with_conflicting_columns(df, "kept", "spans", "checksum", "doc_key")
    ).collect()
    expected = [(1, ""), (1, ""), (1, unique_text), (None, null_id_text)]
    assert Counter((row.doc_id, row.kept.decode()) for row in rows) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    rows_by_id = collect_by_id(repeated_passages(spark, small_tables))
    expected = brute_force_repeats(table["text"], 200)
    for doc_id, text, (spans, remaining_bytes) in zip(
        table["doc_id"], table["text"], expected
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert rows_by_id[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            digest,
        )
