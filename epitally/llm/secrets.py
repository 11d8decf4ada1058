"""Finds credentials in text, and tells them from look-alikes with a random forest.

Patterns propose every string that could be a secret, and so also checksums, ids and placeholders.
A forest, trained on findings that someone has labelled, removes these false positives. It sees a
candidate's length, its changes between kinds of characters, how much of it is dictionary words,
the path of its document and the words around it. All of this is SQL; no Python runs on executors.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from epitally.llm.forest import Forest
from epitally.llm.jobs import bounded_sample, materialize, sanitize_text

TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = "|".join(
    [
        # A quoted value of an assignment, and an unquoted one.
        r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
        r"""(?<==)(?<=\w=)[^\s"'=&;,]{8,}+={0,2}""",
        # The password in a URL.
        r"(?<=:)[^\s:@/]{6,}+(?=@)",
        # A long token with a digit or an inner capital, with its further parts if it is signed.
        rf"(?<!{TOKEN_CHAR_CLASS})(?={TOKEN_CHAR_CLASS}{{16}})(?={TOKEN_CHAR_CLASS}*?(?:[0-9]|[a-z][A-Z]))"
        rf"{TOKEN_CHAR_CLASS}++(?:\.{TOKEN_CHAR_CLASS}{{16,}}+){{0,4}}={{0,2}}",
    ]
)
CHARS_BEFORE, CHARS_AFTER = 48, 24
# Words that announce a secret, and words that announce a harmless value of the same look.
SECRET_WORDS = (
    "access|api_?key|auth|bearer|credential|key|pass|private|pwd|secret|token"
)
HARMLESS_WORDS = (
    r"build|checksum|commit|digest|dummy|etag|example|hash|(?<![a-z])id\b|integrity|md5|order|"
    r"placeholder|revision|sample|sha-?\d|trace|uuid|version"
)
# Parts of the paths where settings are kept, and of those that hold examples or checksums.
SETTINGS_PATHS = r"conf|credential|deploy|\.env|prod|secret|settings"
EXAMPLE_PATHS = r"docs?\b|example|fixture|lock|mock|readme|sample|test"
# What placeholders are made of, whether or not a corpus's dictionary has it.
PLACEHOLDER_WORDS = frozenset(
    "access api change changeme default dummy enter example here insert key password placeholder "
    "redacted replace sample secret test this token value your".split()
)
FINDING_COLUMNS = ["path", "value", "before", "after"]


@dataclass(frozen=True)
class SecretClassifier:
    """A forest, and the dictionary that its features were computed with."""

    forest: Forest
    dictionary: frozenset[str]


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Every possible secret: ``doc_id``, ``path``, ``start``, ``end``, ``value`` and its context.

    ``start`` and ``end`` count code points from 0, and ``before`` and ``after`` hold the nearest
    text, up to the next candidate. The column named by ``path`` says where a document came from.

    A null text has no candidates, and a null path is empty. Repeated rows give theirs once. Other
    columns are ignored, and no rows give no rows.
    """
    texts = documents.select(
        "doc_id", col(path).cast("string").alias("path"), sanitize_text("text")
    )
    # Generating the matches, and not projecting them, keeps the search from being run twice.
    values = explode(
        array(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0))
    ).alias("values")
    gaps = col("gaps")

    def in_context(value: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            (F.length(gaps[number]) + F.length(value)).alias("advance"),
            value.alias("value"),
            right(gaps[number], lit(CHARS_BEFORE)).alias("before"),
            left(gaps[number + 1], lit(CHARS_AFTER)).alias("after"),
        )

    so_far = Window.partitionBy("doc_id", "path", "edition").orderBy("number")
    return (
        texts.select("*", values)
        .filter(F.size("values") > 0)
        .withColumns(
            {"gaps": split("text", CANDIDATE_PATTERN), "edition": xxhash64("text")}
        )
        .select("doc_id", "path", "edition", inline(transform("values", in_context)))
        .distinct()
        .withColumn("end", F.sum("advance").over(so_far))
        .select(
            "doc_id",
            (col("end") - F.length("value")).alias("start"),
            "end",
            *FINDING_COLUMNS,
        )
    )


def build_corpus_dictionary(documents: DataFrame, size: int = 5000) -> frozenset[str]:
    """The ``size`` most frequent words of three or more ASCII letters in all the documents."""
    words = regexp_extract_all(lower("text"), lit("[a-z]{3,}+"), 0)
    counts = documents.select(explode(words).alias("word")).groupBy("word").count()
    return frozenset(
        row.word for row in counts.orderBy(desc("count"), "word").take(size)
    )


def fit_secret_classifier(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_examples: int = 50_000,
    n_trees: int = 25,
    max_depth: int = 8,
) -> SecretClassifier:
    """Learn from at most ``max_examples`` candidates that have been marked ``is_secret`` or not.

    Findings without a mark are ignored, and repeated ones count once. Without any, there is nothing
    to remove false positives by, and every candidate gets a score of 1.
    """
    words = PLACEHOLDER_WORDS | {
        w.lower() for w in dictionary if w.isascii() and w.isalpha()
    }
    features = _build_feature_columns(words)
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = (
        findings.select(*FINDING_COLUMNS, label)
        .filter(col("label").isNotNull())
        .distinct()
    )
    examples = bounded_sample(labelled, max_examples).withColumns(features)
    examples = materialize(examples.select("label", *features), "secret-examples")
    if examples.isEmpty():
        return SecretClassifier(Forest(("1D",)), words)
    return SecretClassifier(
        Forest.fit(examples, list(features), n_trees, max_depth), words
    )


def classify_candidates(
    candidates: DataFrame, classifier: SecretClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add each candidate's ``score`` from 0 to 1, and ``is_secret`` if it reaches the threshold."""
    features = _build_feature_columns(classifier.dictionary)
    scored = candidates.withColumns(features).withColumn(
        "score", classifier.forest.probability()
    )
    return scored.drop(*features).withColumn("is_secret", col("score") >= threshold)


def _build_feature_columns(dictionary: frozenset[str]) -> dict[str, Column]:
    path, value, before, after = (coalesce(name, lit("")) for name in FINDING_COLUMNS)
    path, before, after = lower(path), lower(before), lower(after)
    length = greatest(F.length(value), lit(1))
    kinds = translate(
        value, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
    )
    listed = ", ".join(f"'{word}'" for word in sorted(dictionary))
    parts = "regexp_extract_all(coalesce(value, ''), '[A-Z]?[a-z]{2,}|[A-Z]{3,}', 0)"
    known_parts = expr(f"filter({parts}, part -> lower(part) IN ({listed}))")

    def share(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    def nearness(words: str) -> Column:
        since = F.length(element_at(split(before, words), -1))
        return when(before.rlike(words), CHARS_BEFORE - since).otherwise(0)

    features = {
        "length": length,
        "transitions": share(kinds, "a++|A++|9++|[^aA9]++"),
        "doubled": share(value, r"(.)(?=\1)"),
        "digits": share(kinds, "9"),
        "capitals": share(kinds, "A"),
        "signs": share(kinds, "[^aA9]"),
        "hexadecimal": share(value, "[0-9a-fA-F]"),
        "dictionary_coverage": F.length(array_join(known_parts, "")) / length,
        "settings_path": path.rlike(SETTINGS_PATHS),
        "example_path": path.rlike(EXAMPLE_PATHS),
        "secret_word_before": nearness(SECRET_WORDS),
        "harmless_word_before": nearness(HARMLESS_WORDS),
        "nearer_word": nearness(SECRET_WORDS) - nearness(HARMLESS_WORDS),
        "harmless_word_after": after.rlike(HARMLESS_WORDS),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "in_url": after.startswith("@"),
    }
    return {
        f"feature_{name}": column.cast("double") for name, column in features.items()
    }
