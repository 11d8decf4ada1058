"""Scores text quality by combining rule votes, rather than requiring every rule to pass.

Text metrics are computed in a single pass. Each rule votes on a metric or abstains. A label model
learns each rule's reliability from the whole corpus (see ``weak_supervision``), and its posterior
decides which texts to keep, so a good text that fails one rule is retained. The default rules
assume languages with space-separated words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from epitally.llm.arrays import run_lengths, mark_run_starts, mix64
from epitally.llm.jobs import materialize, with_kernel_columns
from epitally.llm.weak_supervision import ABSTAIN, BAD, GOOD, LabelModel
from epitally.llm.words import WHITESPACE_TABLE, Words, hash_word_ngrams

REPEAT_WORDS = 5
SHORT_WORD_BYTES = 3
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?"
# ASCII letters, plus the lead bytes of UTF-8 ranges that mostly contain letters.
LETTERS = string.ascii_letters.encode() + bytes(
    [*range(0xC3, 0xE2), *range(0xE3, 0xEE)]
)
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_lettered_words",
    "n_short_words",
    "n_sentence_ends",
    "n_echoes",
]


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule with two SQL conditions on ``METRIC_COLUMNS``. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return a column expression for the rule's vote on each row of metrics."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule(
        "word_length",
        bad="word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        good="word_chars BETWEEN 3.5 * n_words AND 9 * n_words",
    ),
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    QualityRule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    QualityRule(
        "capitals",
        bad="n_capitals > 0.4 * n_letters",
        good="n_capitals < 0.15 * n_letters",
    ),
    QualityRule(
        "shouting",
        bad="n_exclamations > 0.2 * n_words",
        good="n_exclamations < 0.05 * n_words",
    ),
    QualityRule(
        "real_words",
        bad="n_lettered_words < 0.8 * n_words",
        good="n_lettered_words > 0.9 * n_words",
    ),
    QualityRule(
        "function_words",
        bad="n_words >= 30 AND n_short_words < 0.07 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "sentences",
        bad="n_sentence_ends + 1 < 0.01 * n_words OR n_sentence_ends > 0.6 * n_words",
        good="n_sentence_ends BETWEEN 0.02 * n_words AND 0.3 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule(
        "repetition",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "stuttering", bad="n_echoes > 0.2 * n_words", good="n_echoes < 0.05 * n_words"
    ),
)


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Return each row's ``doc_id``, metrics and quality results, plus the fitted label model.

    ``quality`` is the posterior probability that a text is good. ``base_failed`` flags texts with
    fewer than 10 words or more than 20% repeated words. Other texts are ``kept`` if their quality
    is at least ``min_probability``.

    A null text has no words. Every row is scored and used to fit the model, including rows with a
    null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    metrics = materialize(
        with_text_metrics(documents).select("doc_id", *METRIC_COLUMNS), "text-measures"
    )
    votes = {rule.name: rule.vote() for rule in rules}
    model = LabelModel.fit(
        metrics.select(*(vote.alias(name) for name, vote in votes.items()))
    )
    scored = metrics.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "quality": model.probability(votes),
        }
    )
    passes_filter = ~col("base_failed") & (col("quality") >= min_probability)
    return scored.withColumn("kept", passes_filter), model


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over each full text. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    ``n_short_words`` counts words of up to three bytes that contain a letter, and ``n_echoes``
    counts words identical to the previous word.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    return with_kernel_columns(documents, "text", _compute_metrics, schema)


def _compute_metrics(texts: pa.Array) -> dict:
    words = Words.of(texts, WHITESPACE_TABLE)
    # Salt each word hash with its text index, so words only match within the same text.
    hashes = words.hashes() + mix64(words.owners.astype(np.uint64))

    def build_byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            words.data.translate(bytes(b in byte_set for b in range(256))), "u1"
        )

    def count_per_word(byte_set: bytes) -> np.ndarray:
        return np.add.reduceat(build_byte_mask(byte_set), words.starts, dtype=np.int32)

    letter_counts = count_per_word(LETTERS)
    last_byte_offsets = words.starts + words.lengths - 1
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    split_texts = (text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist())
    lines_per_text = [[line for line in lines if line.strip()] for lines in split_texts]
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.lengths) - continuation_bytes,
        "n_symbols": words.per_text(count_per_word(SYMBOLS)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.per_text(_in_repeated_window(hashes, words.room())),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_letters": words.per_text(letter_counts),
        "n_capitals": words.per_text(count_per_word(string.ascii_uppercase.encode())),
        "n_exclamations": words.per_text(count_per_word(b"!")),
        "n_lettered_words": words.per_text(letter_counts > 0),
        "n_short_words": words.per_text(
            (letter_counts > 0) & (words.lengths <= SHORT_WORD_BYTES)
        ),
        "n_sentence_ends": words.per_text(
            build_byte_mask(SENTENCE_ENDS)[last_byte_offsets] > 0
        ),
        "n_echoes": words.per_text(~mark_run_starts(hashes)),
    }


def _in_repeated_window(hashes: np.ndarray, words_remaining: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words_remaining >= REPEAT_WORDS)
    ngrams = hash_word_ngrams(hashes, REPEAT_WORDS)[starts]
    order = np.argsort(ngrams)
    repeated_starts = starts[order[run_lengths(mark_run_starts(ngrams[order])) > 1]]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_repeated
