"""Tests for language identification on held-out documents and mixtures with known proportions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from epitally.llm.language import (
    fit_language_model,
    identify_languages,
    fit_mixture_proportions,
)
from epitally.llm.queries import document_languages
from epitally.llm.tables import held_out, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu re sa",
    "bb": "sch ung ö ter ein ka",
    "cc": "да не по ст ра ко",
}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10
    texts = [generate_language_text(lang, seed, 100) for seed, lang in enumerate(langs)]
    train_df = make_documents(
        spark, [*texts, None, "12", "mi nu"], lang=[*langs, "aa", "dd", None]
    )
    return fit_language_model(train_df)


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(0).random((300, 2)) ** [1, 1.3]
    grid = np.linspace(0, 1, 1001)
    max_log_likelihood = max(
        np.log(likelihoods @ [share, 1 - share]).sum() for share in grid
    )
    assert fit_mixture_proportions(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=0.01
    )


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_language_text('aa', 1, 70)} {generate_language_text('cc', 2, 30)}",
        f"{generate_language_text('aa', 3, 40)} {generate_language_text('bb', 4, 100)} {generate_language_text('cc', 5, 60)}",
        f"{generate_language_text('bb', 6, 200).upper()} {generate_language_text('cc', 7, 1)}",
        f"{generate_language_text('aa', 8, 50_000)} {generate_language_text('bb', 9, 150_000)}",
    ]
    rows_by_id = collect_by_id(identify_languages(make_documents(spark, texts), model))
    expected = [{"aa": 0.7, "cc": 0.3}, {"aa": 0.2, "bb": 0.5, "cc": 0.3}, {"bb": 1.0}]
    for doc_id, shares in enumerate([*expected, {"aa": 0.25, "bb": 0.75}]):
        assert rows_by_id[doc_id].lang_shares == pytest.approx(shares, abs=0.03)
        assert rows_by_id[doc_id].lang_pred == max(shares, key=shares.get)
        assert rows_by_id[doc_id].score == pytest.approx(max(shares.values()), abs=0.03)


def test_preserves_edge_case_rows_and_marks_only_letterless_texts_undetermined(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "😀 — €", "one"]
    df = with_conflicting_columns(
        make_documents(spark, texts, ids=[None] * len(texts)), "score", "lang_pred"
    )
    rows = identify_languages(df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_untrained_model_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], lang=[])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert (
        identify_languages(make_documents(spark, ["words"]), model).first().lang_pred
        == "und"
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            make_documents(spark, ["a", "b"], lang=["a", "b"]), max_languages=1
        )


def test_query_is_accurate_on_held_out_documents_with_masked_labels(
    spark, medium_tables, tmp_path
):
    documents_df = read_corpus_table(spark, medium_tables, "documents")
    masked_df = documents_df.withColumn(
        "lang", when(held_out(), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = (
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions_df.collect()]) >= 0.97
    )
