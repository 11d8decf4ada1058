"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

Two distinct words or n-grams have a hash collision probability of 1 in 2^64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from epitally.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    sliding_uint64_view,
    find_sorted,
    mix64,
)

SPACE = ord(" ")
LONG_WORD_BYTES = 64
SLOTS_PER_HASH = 16
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if lower_case else ""
    replacements = " " * len(separators) + uppercase.lower()
    return bytes.maketrans((separators + uppercase).encode(), replacements.encode())


ASCII = [chr(code) for code in range(128)]
WHITESPACE_TABLE = make_translation_table(string.whitespace, lower_case=False)
LOWER_WHITESPACE_TABLE = make_translation_table(string.whitespace, lower_case=True)
LOWER_ALPHANUMERIC_TABLE = make_translation_table(
    "".join(c for c in ASCII if not c.isalnum()), lower_case=True
)
LOWER_ALPHABETIC_TABLE = make_translation_table(
    "".join(c for c in ASCII if not c.isalpha()), lower_case=True
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using a translation table. Texts must be non-null."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = data.translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``stem_bytes`` bytes if specified."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        view = sliding_uint64_view(self.data)
        first_block = view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[index]]
            )
        return hashes


def hash_word_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every word n-gram of length ``ngram_size``, including those crossing text boundaries."""
    count = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes ^= ngram_hashes >> 29
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class Vocabulary:
    """A sorted set of hashes with a Bloom-style prefilter that quickly rejects most misses."""

    hashes: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Vocabulary":
        """Build a vocabulary from the distinct hashes."""
        unique_hashes = np.unique(hashes)
        occupied = np.zeros(
            1 << (SLOTS_PER_HASH * len(unique_hashes)).bit_length(), bool
        )
        occupied[unique_hashes.view(np.int64) & len(occupied) - 1] = True
        return cls(unique_hashes, occupied)

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not in the vocabulary."""
        indices = np.full(len(hashes), -1, np.int32)
        candidates = np.flatnonzero(
            self.occupied[hashes.view(np.int64) & len(self.occupied) - 1]
        )
        indices[candidates] = find_sorted(self.hashes, hashes[candidates])
        return indices
