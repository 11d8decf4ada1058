"""Tests for quality metrics against brute-force counts and the label model against known accuracies."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from epitally.llm.quality import score_quality
from epitally.llm.queries import document_quality
from epitally.llm.tables import read_corpus_table
from epitally.llm.weak_supervision import LabelModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text: str | None) -> list:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def test_metrics_match_brute_force_on_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a\n \n \na\r\na\n\n<b> #1",
        generate_text(1, 200_000),
    ]
    texts += [generate_text(2, 30)] * 2 + [
        f"{generate_text(3, 5)} {generate_text(4, 40)} {generate_text(3, 5)}"
    ]
    df = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "kept", "quality"
    )
    scored_df, _ = score_quality(df)
    for doc_id, row in collect_by_id(scored_df).items():
        assert [row[name] for name in BASE_COLUMNS] == brute_force_quality_metrics(
            texts[doc_id]
        )
        assert 0 <= row.quality <= 1 and not (row.base_failed and row.kept)


def test_handles_empty_input_and_all_null_rows(spark):
    assert score_quality(make_documents(spark, []))[0].collect() == []
    scored_df, _ = score_quality(make_documents(spark, [None] * 2, ids=[None] * 2))
    assert [(row.n_words, row.kept) for row in scored_df.collect()] == [(0, False)] * 2


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    true_labels = np.where(rng.random(30_000) < 0.7, 1, -1)
    votes = {
        rule: np.where(
            rng.random(len(true_labels)) < accuracy, true_labels, -true_labels
        )
        * (rng.random(len(true_labels)) < 0.8)
        for rule, accuracy in accuracies.items()
    }
    model = LabelModel.fit(spark.createDataFrame(pd.DataFrame(votes)))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_query_agrees_with_unseen_ground_truth_labels(spark, medium_tables):
    documents_df = read_corpus_table(spark, medium_tables, "documents")
    labels_df = read_corpus_table(spark, medium_tables, "labels")
    scored_df = (
        document_quality(spark, medium_tables)
        .drop("quality")
        .join(documents_df, "doc_id")
    )
    rows = scored_df.join(labels_df, "doc_id", "left").collect()
    assert all(
        [row[name] for name in BASE_COLUMNS] == brute_force_quality_metrics(row.text)
        for row in rows
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.1
