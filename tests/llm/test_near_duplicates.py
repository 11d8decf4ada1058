"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import near_duplicates
from epitally.llm.components import connected_components
from epitally.llm.near_duplicates import (
    drop_near_duplicates,
    count_links,
    find_near_duplicate_groups,
)
from epitally.llm.pigeonhole import leader_clusters
from epitally.llm.queries import near_duplicate_components
from epitally.llm.sketches import JaccardSimilarity, build_bit_sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

THRESHOLDS = st.sampled_from([0.5, 0.75, 0.9])
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def find_similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    for a, b in combinations(range(len(shingle_sets)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            yield a, b


def brute_force_clusters(
    texts: list, similarity: JaccardSimilarity = JaccardSimilarity()
) -> list[tuple[int, int, int]]:
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    cluster_ids = np.arange(len(texts))
    for a, b in find_similar_pairs(shingle_sets, similarity.threshold):
        cluster_ids[np.isin(cluster_ids, cluster_ids[[a, b]])] = min(
            cluster_ids[a], cluster_ids[b]
        )
    return [(i, len(shingle_sets[i]), int(cluster_ids[i])) for i in range(len(texts))]


def make_borderline_corpus() -> list[str]:
    """Generate edited and truncated copies that straddle the similarity threshold and size bands."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([8, 12, 20, 36, 70, 70, 135, 135, 270, 600]):
        for _ in range(12):
            words = generate_text(seed, length).split()[
                : length - rng.randrange(length // 4)
            ]
            for _ in range(rng.randrange(1 + length // 35)):
                words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    texts += [
        f"{generate_text(99, 60)} {generate_text(100 + n, n % 30)}" for n in range(70)
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(st.integers(1, 300), st.integers(0, 60), st.integers(0, 60), THRESHOLDS)
def test_sketches_and_blocking_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, threshold
):
    similarity = JaccardSimilarity(1, threshold)
    token_ranges = range(-n_left_only, n_shared), range(n_shared + n_right_only)
    texts = [" ".join(map(str, tokens)) for tokens in token_ranges]
    left, right = similarity.shingle_sets(pa.array(texts))
    sketches = build_bit_sketches([left, right])
    assert (
        np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= n_left_only + n_right_only
    )
    is_similar = (
        Fraction(n_shared, n_shared + n_left_only + n_right_only)
        >= similarity.threshold
    )
    assert similarity.links(left, right) == is_similar
    assert not is_similar or any(
        len(np.intersect1d(left_keys, right_keys))
        >= max(left_min_overlap, right_min_overlap)
        for left_keys, left_min_overlap in similarity.blocks(left)
        for right_keys, right_min_overlap in similarity.blocks(right)
    )


def test_borderline_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(7, 200_000)
    texts = [
        *make_borderline_corpus(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        long_text,
        long_text[100_000:],
    ]
    assert sorted(
        find_near_duplicate_groups(make_documents(spark, texts)).collect()
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("similarity", [JaccardSimilarity(), JaccardSimilarity(2, 0.5)])
def test_small_tiles_match_brute_force_without_leader_clustering(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(
        near_duplicates,
        "leader_clusters",
        lambda *args: leader_clusters(*args).limit(0),
    )
    monkeypatch.setattr(near_duplicates, "COMPLETE_TILE_TEXTS", 16)
    texts = make_borderline_corpus()
    result_df = find_near_duplicate_groups(make_documents(spark, texts), similarity)
    assert sorted(result_df.collect()) == brute_force_clusters(texts, similarity)


def test_links_are_counted_once_despite_duplicate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPLETE_TILE_TEXTS", 16)
    texts = [
        *make_borderline_corpus(),
        *make_borderline_corpus()[:40] * 2,
        *EDGE_CASE_TEXTS * 2,
    ]
    edges = find_similar_pairs(
        [get_shingles(text, 5) for text in texts], Fraction(3, 4)
    )
    degrees = Counter(node for edge in edges for node in edge)
    df = make_documents(spark, [*texts, *texts[:2]], ids=[*range(len(texts)), 0, None])
    assert dict(count_links(df).collect()) == {n: degrees[n] for n in range(len(texts))}


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    df = make_documents(
        spark,
        [text_a, text_a, text_b, f"{text_b} x", text_a, None],
        ids=[5, 5, 5, -3, None, 9],
    )
    rows = find_near_duplicate_groups(
        with_conflicting_columns(df, "label", "component", "n_shingles")
    ).collect()
    expected = [(5, 36, -3)] * 3 + [(-3, 37, -3), (None, 36, None), (9, 0, 9)]
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (50, 51), (52, 52)], "a long, b long"
    )
    expected = {node: 0 for node in range(1, 40)} | {51: 50}
    assert dict(connected_components(edges_df).collect()) == expected


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted(
        near_duplicate_components(spark, small_tables).collect()
    ) == brute_force_clusters(texts)
