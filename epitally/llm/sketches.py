"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Sketches are built with XOR, so shingles common to both sets cancel out, and each shingle unique to
one set changes one position. The Hamming distance between two sketches is therefore at most the
size of the sets' symmetric difference. Two forms are used:

- *Blocks*: each shingle's hash is XORed into one of many 64-bit blocks. Similar sets differ in few
  blocks, so by the pigeonhole principle some blocks match, which an equi-join can find.
- *Bits*: each shingle flips one bit. This compact form prunes candidates before verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import mark_run_starts
from epitally.llm.words import LOWER_WHITESPACE_TABLE, Words, hash_word_ngrams

Counts = np.ndarray | int
MIN_BAND = 4
SPARE_BLOCKS = 64
BITS_PER_SHINGLE = 4
NO_SHINGLES = np.empty(0, np.uint64)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links texts whose sets of ``width``-word shingles meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is a single shingle, and a text without words has no shingles or links. Results stay exact for
    thresholds below about 0.6, but the sketches prune few candidates.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.of(texts, LOWER_WHITESPACE_TABLE)
        word_hashes = words.hashes()
        bounds = words.bounds.tolist()
        shingle_sets = []
        ngram_hashes = hash_word_ngrams(word_hashes, self.width)
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= self.width:
                sorted_hashes = np.sort(ngram_hashes[start : end - self.width + 1])
                shingle_sets.append(sorted_hashes[mark_run_starts(sorted_hashes)])
            elif end > start:
                shingle_sets.append(
                    hash_word_ngrams(word_hashes[start:end], end - start)
                )
            else:
                shingle_sets.append(NO_SHINGLES)
        return shingle_sets

    def blocks(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each size band, yield a set's non-empty blocks and how many a match must share.

        A pair is compared in the band of its smaller set, so a set is also emitted for lower bands
        that could hold a match. Bands double in size, and sketches within a band have equal length.
        """
        size = len(shingles)
        if not size:
            return
        min_match_size = math.ceil(size * self.threshold)
        for band in range(_size_band(min_match_size), _size_band(size) + 1):
            band_max_size = (1 << band) - 1
            n_blocks = 2 * self._tolerance(band_max_size) + SPARE_BLOCKS
            block_ids = (shingles >> 32) * np.uint64(n_blocks) >> 32
            block_hashes = np.bitwise_xor.reduceat(
                shingles, np.flatnonzero(mark_run_starts(block_ids))
            )
            min_overlap = len(block_hashes) - self._tolerance(min(size, band_max_size))
            if min_overlap < 1:
                # These sets may share only empty blocks, so add a sentinel block to represent them.
                block_hashes = np.append(block_hashes, np.uint64(0))
                min_overlap = 1
            yield block_hashes + np.uint64(band), min_overlap

    def may_link(
        self, left_sizes: Counts, right_sizes: Counts, distance: Counts
    ) -> np.ndarray | bool:
        """Return whether sets of these sizes can be linked when ``distance`` shingles differ."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return distance * (denominator + numerator) <= (left_sizes + right_sizes) * (
            denominator - numerator
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        difference = np.setxor1d(left, right, assume_unique=True)
        return len(left) > 0 and self.may_link(len(left), len(right), len(difference))

    def _tolerance(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference between two linked sets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator


def build_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one equal-length row of 64-bit words per set, with each shingle flipping one bit."""
    sizes = [len(shingles) for shingles in shingle_sets]
    n_words = 4 + BITS_PER_SHINGLE * sum(sizes) // (64 * len(shingle_sets))
    shingles = np.concatenate(shingle_sets)
    word_indices = (
        np.repeat(np.arange(len(shingle_sets)) * n_words, sizes)
        + (shingles >> 6).view("i8") % n_words
    )
    sketches = np.zeros(len(shingle_sets) * n_words, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(shingle_sets), n_words)


def _size_band(size: int) -> int:
    return max(MIN_BAND, size.bit_length())
