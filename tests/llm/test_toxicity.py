"""Tests for toxicity scoring, including held-out accuracy. The insults and groups are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import when

from epitally.llm.factorization import FactorizationMachine, CsrMatrix
from epitally.llm.queries import document_toxicity
from epitally.llm.tables import held_out, read_corpus_table
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Each word is equally frequent in both classes, so a linear unigram model cannot separate them.
BIGRAM_LABELS = {
    "rotten elves": 1,
    "rotten apples": 0,
    "wooden elves": 0,
    "wooden apples": 1,
}


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    phrases = [*BIGRAM_LABELS] * 150
    texts = [
        f"{generate_text(n, 10)} {phrase} {generate_text(-n, 10)}"
        for n, phrase in enumerate(phrases, 1)
    ]
    labels = [(n, BIGRAM_LABELS[phrase]) for n, phrase in enumerate(phrases)]
    edge_case_labels = [labels[0], (None, 1), (1, None), (10**9, 1), (len(texts), 0)]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*texts, None]), "toxic", "columns"
    )
    return fit_toxicity_model(
        documents_df,
        with_conflicting_columns(make_labels(spark, labels + edge_case_labels), "text"),
    )


def test_factorization_machine_includes_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    vectors = rng.normal(size=(5, 2))
    fm = FactorizationMachine(np.array([0.3]), weights, vectors)
    features = CsrMatrix(
        np.array([0, 0, 3]), np.array([0, 2, 4]), np.array([1.0, 0.5, 0.2])
    )
    x = features.dense(np.arange(2), 5)
    interactions = np.triu(fm.vectors @ fm.vectors.T, 1)
    log_odds = 0.3 + x @ fm.weights + np.einsum("ni,ij,nj->n", x, interactions, x)
    assert fm.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_toxic_word_combinations(spark, model):
    texts = [
        f"{generate_text(9000 + n, 20)} {phrase.upper()}!"
        for n, phrase in enumerate(BIGRAM_LABELS)
    ]
    rows_by_id = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    assert [rows_by_id[n].score for n in range(4)] == pytest.approx(
        list(BIGRAM_LABELS.values()), abs=0.3
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = f"{generate_text(1, 100_000)} {'rotten elves ' * 6}"
    assert score_toxicity(make_documents(spark, [text]), model).first().score > 0.7


def test_scores_all_edge_case_rows(spark, model):
    documents_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, ids=[None] * len(EDGE_CASE_TEXTS)),
        "score",
    )
    scores = {
        row.text: row.score for row in score_toxicity(documents_df, model).collect()
    }
    assert set(scores) == set(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[""]


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, expected):
    documents_df = make_documents(spark, ["a b", "c d"])
    model = fit_toxicity_model(documents_df, make_labels(spark, marks))
    scores = [row.score for row in score_toxicity(documents_df, model).collect()]
    assert scores == pytest.approx([expected] * 2)
    assert score_toxicity(documents_df.limit(0), model).collect() == []


def test_query_meets_held_out_recall_and_precision_without_label_leakage(
    spark, large_tables, tmp_path
):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    flipped_label = when(held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic)
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    scored_df = document_toxicity(spark, str(tmp_path))
    rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
