"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot learn that an insult combined with a group name is more toxic than either
alone. A factorization machine can, because it also models pairwise term interactions. Terms are
lowercased words and their byte prefixes (stems), which generalize across inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from epitally.llm.arrays import (
    lengths_to_offsets,
    run_lengths,
    mark_run_starts,
    mix64,
    iter_text_chunks,
)
from epitally.llm.factorization import FactorizationMachine, CsrMatrix
from epitally.llm.jobs import (
    bounded_sample,
    map_batches,
    materialize,
    sanitize_text,
    with_kernel_columns,
)
from epitally.llm.words import LOWER_ALPHANUMERIC_TABLE, Vocabulary, Words

STEM_BYTES = (4, 6)
# Term strength grows with relative term frequency and saturates at this frequency.
SATURATION_DENSITY = 0.01
PASSAGE_WORDS = 300
# Critical value of the G statistic at p = 0.005.
G_TEST_THRESHOLD = 7.88
N_FREQUENT_TERMS = 100
MIN_FEATURE_SCALE = 0.3
FIXED_POINT_SCALE = 1_000_000
COUNTING_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Terms:
    """The model's vocabulary and the feature scale of each term."""

    vocabulary: Vocabulary
    scales: np.ndarray

    def features(self, words: Words) -> CsrMatrix:
        """Build a sparse document-term matrix of scaled term strengths."""
        text_indices, hashes = _extract_terms(words)
        term_indices = self.vocabulary.numbers(hashes)
        vocab_size = max(1, len(self.vocabulary))
        keys, counts = np.unique(
            (text_indices * vocab_size + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        rows, columns = np.divmod(keys, vocab_size)
        values = _term_strength(counts, words.counts[rows]) * self.scales[columns]
        return CsrMatrix(
            np.searchsorted(rows, np.arange(len(words.bounds))), columns, values
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted term features and classifier used by ``score_toxicity``."""

    terms: Terms
    machine: FactorizationMachine


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 1500,
    rank: int = 8,
    n_steps: int = 800,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labeled documents.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Term counts are aggregated in Spark. Up to
    ``max_terms`` informative terms and the 100 most frequent are selected as features, and only
    those are collected to the driver.

    Labels with nulls or no matching document are ignored. Duplicate documents are deduplicated by
    id, keeping the lexicographically greatest text. With fewer than two classes, the model
    predicts a constant score.
    """
    valid_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels_df = valid_labels_df.distinct().join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    texts_df = documents_df.select("doc_id", sanitize_text("text"))
    train_df = texts_df.join(
        broadcast(bounded_sample(valid_labels_df, max_examples)), "doc_id"
    )
    train_df = train_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    train_df = materialize(train_df, "toxicity-examples")
    terms = _select_informative_terms(train_df, max_terms)

    def extract_features(texts: pa.Array) -> dict:
        features = terms.features(Words.of(texts, LOWER_ALPHANUMERIC_TABLE))
        return {
            "columns": pa.ListArray.from_arrays(
                features.bounds, features.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                features.bounds, features.values.astype(np.float32)
            ),
        }

    features_df = with_kernel_columns(
        train_df, "text", extract_features, "columns array<int>, values array<float>"
    )
    table = features_df.drop("text").toArrow().sort_by("toxic").sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    features = CsrMatrix(
        lengths_to_offsets(columns.value_lengths().to_numpy()),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    labels = table["toxic"].to_numpy()
    n_features = len(terms.scales)
    return ToxicityModel(
        terms, FactorizationMachine.fit(features, labels, n_features, rank, n_steps)
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full text.

    Long texts are split into passages of 300 to 600 words and take the maximum passage score, so
    toxic content is not diluted by length. Null or empty texts score the same as texts with no
    in-vocabulary terms. All rows and columns are preserved; an existing ``score`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        passages, passage_offsets = _split_into_passages(
            Words.of(texts, LOWER_ALPHANUMERIC_TABLE)
        )
        scores = model.machine.probabilities(model.terms.features(passages))
        return {"score": np.maximum.reduceat(scores, passage_offsets)}

    return with_kernel_columns(documents_df, "text", score_batch, "score double")


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for all words and the stems of sufficiently long words."""
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_bytes in STEM_BYTES:
        has_stem = words.lengths >= stem_bytes
        text_indices.append(text_indices[0][has_stem])
        hashes.append(~words.hashes(stem_bytes)[has_stem])
    return np.concatenate(text_indices), np.concatenate(hashes)


def _term_strength(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.minimum(1, counts / n_words / SATURATION_DENSITY)


def _split_into_passages(words: Words) -> tuple[Words, np.ndarray]:
    """Split each text evenly and return the passages and each text's first passage index."""
    counts = np.maximum(1, words.counts // PASSAGE_WORDS)
    offsets = lengths_to_offsets(counts)[:-1]
    text_idx = np.repeat(np.arange(len(counts)), counts)
    word_offsets = (
        (np.arange(len(text_idx)) - offsets[text_idx])
        * words.counts[text_idx]
        // counts[text_idx]
    )
    return (
        replace(
            words,
            bounds=np.append(words.bounds[text_idx] + word_offsets, words.bounds[-1]),
        ),
        offsets,
    )


def _sum_term_strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk partial sums of each term's strength in toxic and clean examples."""
    for chunk in iter_text_chunks(batches, COUNTING_CHUNK_BYTES):
        words = Words.of(chunk["text"], LOWER_ALPHANUMERIC_TABLE)
        text_indices, hashes = _extract_terms(words)
        keys = hashes + mix64(text_indices.astype(np.uint64))
        order = np.argsort(keys)
        run_starts = mark_run_starts(keys[order])
        rows, (terms, term_indices) = text_indices[
            order[run_starts]
        ], np.unique_inverse(hashes[order[run_starts]])
        # Use fixed-point values so the sums do not depend on aggregation order.
        strengths = np.round(
            FIXED_POINT_SCALE
            * _term_strength(run_lengths(run_starts)[run_starts], words.counts[rows])
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic_sums = np.bincount(term_indices, strengths * is_toxic).astype(np.int64)
        clean_sums = np.bincount(term_indices, strengths * ~is_toxic).astype(np.int64)
        yield pa.record_batch(
            {"term": terms.view(np.int64), "toxic": toxic_sums, "clean": clean_sums}
        )


def _select_informative_terms(train_df: DataFrame, max_terms: int) -> Terms:
    """Select terms by G-test and scale them by their absolute log frequency ratio between classes.

    The most frequent terms are also included at a small scale, since they may matter only through
    pairwise interactions.
    """
    class_counts = dict(train_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return Terms(Vocabulary.of(np.empty(0, np.uint64)), np.empty(0))
    toxic_prior = class_counts[True] / sum(class_counts.values())
    toxic_sum = F.sum("toxic") / FIXED_POINT_SCALE
    clean_sum = F.sum("clean") / FIXED_POINT_SCALE

    def g_contribution(observed: Column, class_prior: float) -> Column:
        ratio = try_divide(observed, (toxic_sum + clean_sum) * class_prior)
        return coalesce(2 * observed * log(ratio), lit(0))

    g_statistic = g_contribution(toxic_sum, toxic_prior) + g_contribution(
        clean_sum, 1 - toxic_prior
    )
    log_ratio = F.abs(
        log((toxic_sum / toxic_prior + 2) / (clean_sum / (1 - toxic_prior) + 2))
    )
    scale = greatest(
        when(g_statistic >= G_TEST_THRESHOLD, log_ratio), lit(MIN_FEATURE_SCALE)
    )
    stats_df = (
        map_batches(train_df, _sum_term_strengths, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(
            g_statistic.alias("g"),
            (toxic_sum + clean_sum).alias("total"),
            scale.alias("scale"),
        )
    )
    informative_df = (
        stats_df.filter(col("g") >= G_TEST_THRESHOLD)
        .orderBy(desc("g"), "term")
        .limit(max_terms)
    )
    frequent_df = stats_df.orderBy(desc("total"), "term").limit(N_FREQUENT_TERMS)
    selected = informative_df.union(frequent_df).toArrow()
    hashes, indices = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    return Terms(Vocabulary.of(hashes), selected["scale"].to_numpy()[indices])
