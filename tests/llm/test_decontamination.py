"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from epitally.llm.decontamination import find_contamination
from epitally.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_ngram_index(items: list[tuple]) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    return ngram_index


def brute_force_contamination(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[int, int, list[str]]:
    words, hit_positions, matched_ids = split_words(text), set(), set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_short_duplicate_and_overlapping_items_match_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_repetitive_text(n_words: int) -> str:
        return "".join(rng.choice(["a ", "B, ", "a-", "é\n"]) for _ in range(n_words))

    items = [(n, generate_repetitive_text(n)) for n in range(4, 30)]
    items += [
        (30, "One"),
        (31, "two three"),
        (32, None),
        (33, "?!"),
        (None, "école"),
        (2, "ONE"),
    ]
    items += [items[20], (4, items[21][1])]
    texts = [
        generate_repetitive_text(20)
        + rng.choice(items[:26])[1][4:]
        + generate_repetitive_text(n % 3)
        for n in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(1, 200_000)} {items[25][1]}"]
    df = with_conflicting_columns(
        make_documents(spark, texts), "n_hit", "item_ids", "hit_spans", "item_id"
    )
    rows_by_id = collect_by_id(
        find_contamination(df, make_benchmark(spark, items), block_bytes=block_bytes)
    )
    ngram_index = build_ngram_index(items)
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            text, ngram_index
        )
        assert row.contaminated == (row.n_hit > 0)


def test_multi_block_scan_materializes_only_hits_and_preserves_all_rows(spark):
    items = [(n, generate_text(n, 12)) for n in range(8)]
    texts = [" ".join(text for _, text in items)] * 3 + [
        None,
        *(generate_text(n, 30) for n in (20, 21)),
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts, ids=[None] * 6), "row", "digest", "found"
    )
    result_df = find_contamination(df, make_benchmark(spark, items), block_bytes=400)
    assert sorted(row.n_hit for row in result_df.collect()) == [0, 0, 0, 96, 96, 96]
    assert result_df.select("row", "digest", "found").distinct().collect() == [
        ("clash",) * 3
    ]
    materialized_df = spark.read.parquet(*result_df.inputFiles())
    assert materialized_df.count() == 1 and "text" not in materialized_df.columns


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 10).split()
    df = make_documents(spark, [" ".join(words[:5]), " ".join(words[5:])])
    single_batch_df = df.coalesce(1).sortWithinPartitions("doc_id")
    result_df = find_contamination(
        single_batch_df, make_benchmark(spark, [(1, " ".join(words))])
    )
    assert result_df.filter("contaminated").count() == 0


@pytest.mark.parametrize("containment", [1.0, 0.75, 0.6])
def test_lower_containment_threshold_matches_despite_word_substitution(
    spark, containment
):
    words = generate_text(2, 10).split()
    texts = [
        " ".join(["before", *words[:n], "changed", *words[n + 1 :]]) for n in range(10)
    ]
    documents_df = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, [(1, " ".join(words))])
    rows_by_id = collect_by_id(
        find_contamination(documents_df, benchmark_df, min_containment=containment)
    )
    for n in range(10):
        n_intact_trigrams = 8 - min(n + 1, 3, 10 - n)
        expected = [(1, 11)] if n_intact_trigrams >= math.ceil(8 * containment) else []
        assert rows_by_id[n].hit_spans == expected


def test_handles_empty_inputs_and_duplicate_rows_with_null_ids(spark):
    documents_df = make_documents(spark, ["a b"] * 2, ids=[None] * 2)
    benchmark_df = make_benchmark(spark, [(1, "b")])
    assert [
        row.n_hit for row in find_contamination(documents_df, benchmark_df).collect()
    ] == [1, 1]
    assert [
        row.n_hit
        for row in find_contamination(documents_df, benchmark_df.limit(0)).collect()
    ] == [0, 0]
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_tables):
    items = pq.read_table(f"{medium_tables}/benchmark.parquet").to_pylist()
    ngram_index = build_ngram_index([(item["item_id"], item["text"]) for item in items])
    rows_by_id = collect_by_id(benchmark_contamination(spark, medium_tables))
    assert any(row.contaminated for row in rows_by_id.values())
    for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist():
        n_words, n_hit, item_ids = brute_force_contamination(row["text"], ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows_by_id[row["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
