"""Tests for source mixing that check every prefix's deviation from the target proportions."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm.mixing import (
    sort_by_mix_position,
    mix_sources,
    pfair_order,
    get_stored_positions,
    compute_tempered_weights,
    to_integer_shares,
)
from epitally.llm.queries import source_mix
from tests.llm.corpora import make_documents, with_conflicting_columns

SHARES = st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any)


def max_deviation(source_order: list, weights: dict) -> Fraction:
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    counts = Counter()
    total_weight = sum(exact_weights.values())
    max_error = Fraction(0)
    for prefix_length, selected_source in enumerate(source_order, 1):
        counts[selected_source] += 1
        max_error = max(
            max_error,
            *(
                abs(counts[s] - prefix_length * w / total_weight)
                for s, w in exact_weights.items()
            ),
        )
    return max_error


def make_corpus(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents(spark, [None] * len(sources), source=sources)


def earliest_deadline_first(shares: list[int], n_slots: int) -> list[tuple]:
    weights = {
        n: Fraction(share, sum(shares)) for n, share in enumerate(shares) if share
    }
    counts, schedule = Counter(), []
    for slot in range(n_slots):
        eligible_sources = [
            n for n, weight in weights.items() if math.floor(counts[n] / weight) <= slot
        ]
        source = min(
            eligible_sources, key=lambda n: math.ceil((counts[n] + 1) / weights[n])
        )
        schedule.append((slot, source, counts[source]))
        counts[source] += 1
    return schedule


@given(SHARES)
def test_every_prefix_deviates_by_less_than_one_block(shares):
    slots, sources, _ = zip(*pfair_order(shares, 0, 2 * sum(shares)))
    assert list(slots) == list(range(2 * sum(shares)))
    assert max_deviation(sources, dict(enumerate(shares))) < 1


@given(SHARES)
def test_segment_matches_full_schedule_from_any_start_slot(shares):
    full_schedule = earliest_deadline_first(shares, 130)
    for start in range(120):
        assert (
            list(pfair_order(shares, start, start + 10))
            == full_schedule[start : start + 10]
        )


def test_weights_convert_to_integer_shares_without_rounding():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1000, 333, 1e-9]) == [10**12, 333 * 10**9, 1]


def test_large_mix_does_not_drift_or_drop_rarest_source(spark):
    source_sizes = {"a": 150_001, "b": 69_997, "c": 1}
    source_expr = "CASE WHEN id < 150001 THEN 'a' WHEN id < 219998 THEN 'b' ELSE 'c' END AS source"
    df = spark.range(219_999).selectExpr("id AS doc_id", source_expr)
    mix = mix_sources(df, source_sizes).toArrow().sort_by("position")
    assert mix["position"].to_pylist() == list(range(219_999))
    for source, size in source_sizes.items():
        cumulative_counts = np.cumsum(mix["source"].to_numpy() == source)
        assert np.abs(
            cumulative_counts * len(mix) - np.arange(1, len(mix) + 1) * size
        ).max() < len(mix)


@pytest.mark.parametrize("block", [1, 4])
def test_mix_follows_weights_until_a_source_is_exhausted(spark, block):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    df = make_corpus(spark, {"web": 700, "books": 120, None: 150, "spam": 30})
    plan = mix_sources(df, weights | {"absent": 9}, block_documents=block).collect()
    assert sorted(row.doc_id for row in plan) == list(range(1000))
    mix = sorted((row for row in plan if row.selected), key=lambda row: row.position)
    assert [row.position for row in mix] == list(range(len(mix)))
    assert max_deviation([row.source for row in mix[::block]], weights) < 1
    assert max_deviation([row.source for row in mix], weights) < block
    counts = Counter(row.source for row in mix)
    assert (counts["books"], counts["spam"]) == (120, 0)


def test_small_source_is_oversampled_up_to_max_epochs(spark):
    df = make_corpus(spark, {"large": 100, "small": 10})
    mix = sort_by_mix_position(
        df, mix_sources(df, {"large": 1, "small": 1}, max_epochs=3)
    ).collect()
    occurrences = Counter((row.source, row.doc_id) for row in mix)
    assert {(source, n) for (source, _), n in occurrences.items()} == {
        ("large", 1),
        ("small", 3),
    }
    assert [row.position for row in mix] == list(range(61))


def test_positions_are_recoverable_from_stored_mix(spark, tmp_path, many_partitions):
    df = make_corpus(spark, {"a": 300, "b": 100})
    mix_df = sort_by_mix_position(df, mix_sources(df, {"a": 2, "b": 1}))
    mix_df.drop("position").write.parquet(f"{tmp_path}/mix")
    stored_df = spark.read.parquet(f"{tmp_path}/mix")
    assert len(stored_df.inputFiles()) > 1
    expected = dict(mix_df.select("doc_id", "position").collect())
    assert dict(get_stored_positions(stored_df).collect()) == expected


def test_order_depends_on_seed_but_not_partitioning(spark):
    df = make_corpus(spark, {"a": 50, "b": 50})
    weights = {"a": 1, "b": 1}
    plan = sorted(mix_sources(df, weights).collect())
    assert sorted(mix_sources(df.repartition(7), weights).collect()) == plan
    assert sorted(mix_sources(df, weights, segment_slots=13).collect()) == plan
    assert sorted(mix_sources(df, weights, seed=1).collect()) != plan


def test_tempering_downweights_only_sources_above_mean_size(spark):
    df = make_corpus(spark, {"hot": 400, "a": 49, "b": 49, "c": 1, None: 1})
    assert compute_tempered_weights(df) == {
        "hot": 200,
        "a": 49,
        "b": 49,
        "c": 1,
        None: 1,
    }


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    df = make_documents(
        spark, [""] * 4, ids=[1, 1, None, 2], source=["a", "a", "a", "b"]
    )
    df = with_conflicting_columns(df, "slot", "number", "name", "position")
    plan_df = mix_sources(df, compute_tempered_weights(df))
    assert sorted(plan_df.select("doc_id", "position").collect()) == [(1, 0), (2, 1)]
    assert (
        mix_sources(df.limit(0), compute_tempered_weights(df.limit(0))).collect() == []
    )
    assert mix_sources(df, {}).filter("selected").count() == 0


def test_query_interleaves_sources_evenly(spark, small_tables):
    source_order = [
        row.source
        for row in source_mix(spark, small_tables).orderBy("position").collect()
    ]
    assert max_deviation(source_order, Counter(source_order)) < 1
