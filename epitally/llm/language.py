"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over within-word byte n-grams, giving a per-language
likelihood for every word. A document is a mixture of languages, whose proportions are estimated by
expectation-maximization (EM). Languages are added greedily as long as each improves the log
likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.llm.arrays import lengths_to_offsets, iter_text_chunks
from epitally.llm.jobs import map_batches, sanitize_text, with_kernel_columns
from epitally.llm.words import LOWER_ALPHABETIC_TABLE, SPACE, Words

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"
HASH_BITS = 18
# Knuth's multiplier for hashing 32-bit values.
HASH_MULTIPLIER = np.uint32(2654435761)
# Interpolation weight of the cross-language mean, so unseen n-grams never get zero probability.
SMOOTHING_WEIGHT = 0.02
# Scale down log likelihoods: a word's n-grams overlap, so their product overstates the evidence.
EVIDENCE_PER_NGRAM = 0.4
# Floor on a word's likelihood relative to its best language, since it may be a name or loanword.
MIN_WORD_ODDS = 1e-3
MAX_ITERATIONS = 100
TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per language."""

    languages: list[str]
    log_likelihoods: np.ndarray

    def word_likelihoods(self, words: Words) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        scores = np.zeros((len(self.languages), len(words.starts)), np.float32)
        if scores.size:
            word_offsets = lengths_to_offsets(words.lengths)[:-1]
            for slots in _hash_ngrams(words):
                for lang_scores, log_probs in zip(scores, self.log_likelihoods):
                    lang_scores += np.add.reduceat(log_probs.take(slots), word_offsets)
            scores -= scores.max(axis=0)
        return np.maximum(
            np.exp(EVIDENCE_PER_NGRAM * scores.T, dtype=np.float64), MIN_WORD_ODDS
        )


def fit_language_model(documents: DataFrame, max_languages: int = 128) -> LanguageModel:
    """Fit a model from n-gram counts over the full text of documents with a non-null ``lang``.

    The model uses 1 MB per language; more than ``max_languages`` raises ``ValueError``. Texts
    without letters are ignored. If none remain, the model has no languages.
    """
    labelled_df = documents.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text("text")
    )
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages."
        )
    partial_counts = map_batches(
        labelled_df, _count_ngrams, "lang string, slot long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << HASH_BITS))
    if not languages:
        return LanguageModel(languages, counts)
    lang_indices = pc.index_in(totals["lang"], value_set=pa.array(languages)).to_numpy()
    counts[lang_indices, totals["slot"].to_numpy()] = totals["count"].to_numpy()
    ngram_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = ngram_probs.mean(axis=0) + 1 / counts.sum()
    smoothed = (
        1 - SMOOTHING_WEIGHT
    ) * ngram_probs + SMOOTHING_WEIGHT * background_probs
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares``, using the full text as the only input.

    ``lang_shares`` maps each selected language to its share of the words. ``lang_pred`` is the
    language with the largest share, with ties broken alphabetically. ``score`` is that share times
    the confidence that the best-fitting language is among those selected. Each additional language
    must improve the log likelihood by ``penalty`` plus half the log of the word count.

    Null text, text without letters, or a model without languages yields ``und`` and a score of 0.
    All rows and columns are preserved, except that existing output columns are replaced.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict:
        return _predict_languages(texts, model_bc.value, penalty)

    return with_kernel_columns(documents, "text", predict, PREDICTION_SCHEMA)


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray, float]:
    """Return a text's languages, their proportions, and the confidence they include the best fit."""
    lang_log_liks = np.log(likelihoods).sum(axis=0)
    selected, shares, log_lik = (
        [int(lang_log_liks.argmax())],
        np.ones(1),
        lang_log_liks.max(),
    )
    min_gain = penalty + math.log(len(likelihoods)) / 2
    # Word likelihoods are at most 1, so a mixture's log likelihood is bounded above by 0.
    while log_lik + min_gain < 0:
        # The log likelihood is concave, so a language with a gradient <= 1 cannot improve it.
        gradients = (
            (1 / (likelihoods[:, selected] @ shares)) @ likelihoods / len(likelihoods)
        )
        candidates = [
            [*selected, int(i)]
            for i in np.flatnonzero(gradients > 1)
            if i not in selected
        ]
        fits = [
            (*fit_mixture_proportions(likelihoods[:, candidate]), candidate)
            for candidate in candidates
        ]
        best = max(fits, key=lambda fit: fit[1], default=None)
        if best is None or best[1] < log_lik + min_gain:
            break
        shares, log_lik, selected = best
    odds = np.exp(lang_log_liks - lang_log_liks.max())
    return selected, shares, float(odds[selected].sum() / odds.sum())


def fit_mixture_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Estimate the columns' mixture proportions by EM and return them with the log likelihood."""
    n_words, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(MAX_ITERATIONS):
        prev_shares = shares
        shares = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / n_words
        if np.abs(shares - prev_shares).max() < TOLERANCE:
            break
    return shares, float(np.log(likelihoods @ shares).sum())


def _predict_languages(texts: pa.Array, model: LanguageModel, penalty: float) -> dict:
    words = _tokenize(texts)
    likelihoods = model.word_likelihoods(words)
    predictions = [UNDETERMINED] * len(texts)
    scores = [0.0] * len(texts)
    mixtures = [[]] * len(texts)
    for row in np.flatnonzero(words.counts) if model.languages else ():
        doc_likelihoods = likelihoods[words.bounds[row] : words.bounds[row + 1]]
        selected, shares, confidence = select_languages(doc_likelihoods, penalty)
        mixture = sorted(zip((model.languages[i] for i in selected), shares.tolist()))
        predictions[row], share = max(mixture, key=lambda entry: entry[1])
        scores[row], mixtures[row] = min(1.0, share * confidence), mixture
    return {"lang_pred": predictions, "score": scores, "lang_shares": mixtures}


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating texts without letters as empty."""
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return Words.of(
        pc.if_else(has_letter, pc.utf8_lower(texts), ""), LOWER_ALPHABETIC_TABLE
    )


def _hash_ngrams(words: Words) -> list[np.ndarray]:
    """For each byte in a word, return hash slots for the 2- and 4-grams starting one byte earlier.

    N-grams include the spaces around a word but never extend beyond them.
    """
    padded = b" " + words.data + b"  "
    is_word_byte = np.frombuffer(words.data, np.uint8) != SPACE
    ngrams = np.ndarray(len(is_word_byte), "<u4", padded, strides=(1,))[is_word_byte]
    ngrams = np.where((ngrams >> 16 & 0xFF) == SPACE, ngrams & 0xFFFFFF, ngrams)
    hashes = (ngram * HASH_MULTIPLIER for ngram in (ngrams & 0xFFFF, ngrams))
    return [(hash_values >> 32 - HASH_BITS).astype(np.intp) for hash_values in hashes]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << HASH_BITS, np.int64))
    for chunk in iter_text_chunks(batches):
        for lang in chunk["lang"].unique():
            for slots in _hash_ngrams(
                _tokenize(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            ):
                counts[lang.as_py()] += np.bincount(slots, minlength=1 << HASH_BITS)
    for lang, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "count": slot_counts[slots],
            }
        )
