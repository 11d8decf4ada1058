"""Tests for secret scanning. All credentials are fake; keys and tokens are hashes of integers."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit

from epitally.llm.secrets import (
    classify_candidates,
    build_corpus_dictionary,
    find_candidates,
    fit_secret_classifier,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# (line template, path, is_secret). Each negative example differs from a positive in only one respect.
CANDIDATE_TEMPLATES = [
    ('api_key = "{random}"', "deploy/settings.py", True),
    ("Authorization: Bearer {random}", "app/client.py", True),
    ('commit = "{random}"', "deploy/settings.py", False),
    ('api_key = "insert_your_key_here_{number}"', "deploy/settings.py", False),
    ('api_key = "{random}"', "tests/fixtures.py", False),
]


def make_fake_secret(seed: int, length: int = 32) -> str:
    return hashlib.sha256(str(seed).encode()).hexdigest()[:length]


def make_labelled_candidates(spark, doc_ids: range):
    templates = [CANDIDATE_TEMPLATES[n % len(CANDIDATE_TEMPLATES)] for n in doc_ids]
    texts = [
        f"{generate_text(n, 5)} {template[0]} {generate_text(-n, 3)}".format(
            random=make_fake_secret(n, 20 + n % 9), number=n
        )
        for n, template in zip(doc_ids, templates)
    ]
    df = make_documents(
        spark, texts, ids=list(doc_ids), source=[template[1] for template in templates]
    )
    is_secret = lit([template[2] for template in CANDIDATE_TEMPLATES])[
        (col("doc_id") % len(CANDIDATE_TEMPLATES)).cast("int")
    ]
    return find_candidates(df).withColumns({"is_secret": is_secret, "truth": is_secret})


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = make_labelled_candidates(spark, range(500))
    null_rows_df = spark.createDataFrame([(False,), (None,)], "is_secret boolean")
    return fit_secret_classifier(
        labelled_df.unionByName(null_rows_df, allowMissingColumns=True)
    )


def test_finds_candidates_with_offsets_and_context(spark):
    values = [
        "hunter2hunter2",
        make_fake_secret(1),
        "s3cr3t!pw",
        f"{make_fake_secret(2)}.{make_fake_secret(3)}",
        "abcdefgh",
    ]
    text = (
        "é😀 password: '{}' {} db://me:{}@host internationalization {} KEY={}".format(
            *values
        )
    )
    text = f"{generate_text(1, 100_000)} {text}"
    rows = (
        find_candidates(make_documents(spark, [text], source=["a"]))
        .orderBy("start")
        .collect()
    )
    assert (
        [row.value for row in rows]
        == [text[row.start : row.end] for row in rows]
        == values
    )
    assert rows[0].before.endswith("password: '") and rows[2].after.startswith("@host")


def test_classifier_filters_false_positives_on_unseen_candidates(spark, classifier):
    rows = classify_candidates(
        make_labelled_candidates(spark, range(1000, 1300)), classifier
    ).collect()
    assert len(rows) == 300
    assert sum(row.is_secret == row.truth for row in rows) >= 297


def test_scan_plan_contains_no_python_udfs(spark, classifier):
    result_df = classify_candidates(
        make_labelled_candidates(spark, range(5)), classifier
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "UDF"))


def test_handles_edge_case_texts_and_duplicate_rows(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f'api_key = "{make_fake_secret(n)}"' for n in (1, 1, 2)],
        "7" * 100_000,
    ]
    df = make_documents(
        spark, texts, ids=[None] * len(texts), source=[None] * len(texts)
    )
    candidates_df = find_candidates(
        with_conflicting_columns(df, "value", "path", "gaps", "score")
    )
    rows = classify_candidates(candidates_df, classifier).collect()
    assert sorted(row.value for row in rows) == sorted(
        [make_fake_secret(1), make_fake_secret(2), "7" * 100_000]
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_untrained_classifier_flags_all_candidates(spark):
    untrained_classifier = fit_secret_classifier(
        make_labelled_candidates(spark, range(0))
    )
    rows = classify_candidates(
        make_labelled_candidates(spark, range(5)), untrained_classifier
    ).collect()
    assert [row.score for row in rows] == [1.0] * 5


def test_dictionary_contains_most_frequent_words(spark):
    df = make_documents(spark, ["The cat and the dog.", None, "THE dog, an ox"])
    assert build_corpus_dictionary(df, size=3) == {"the", "dog", "and"}
