"""Detects benchmark contamination in documents with a prefix-filtered set similarity join.

A *window* is a span of a benchmark item's words, represented as a set of positional shingles.
Shingles are ordered by corpus frequency. A passage that meets the containment threshold must include
one of the window's rarest shingles (its *prefix*), so only these are joined with the documents.
Candidates that pass the length and position filters are verified against all the window's shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from epitally.llm.arrays import (
    merge_spans,
    concat_ranges,
    mark_run_starts,
    iter_text_chunks,
)
from epitally.llm.jobs import map_batches, materialize, sanitize_text, apply_text_kernel
from epitally.llm.words import (
    LOWER_ALPHANUMERIC_TABLE,
    Vocabulary,
    Words,
    hash_word_ngrams,
)
from epitally.operators.rows import left_join_skewed, with_column_evaluated_once

SHINGLE_WORDS = 3
SPANS_TYPE = "array<struct<start: long, end: long>>"
HIT_TYPES = {"hit_spans": SPANS_TYPE, "item_ids": "array<string>"}
MATCH_SCHEMA = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    yields sliding windows of ``window_words`` words; a shorter item is a single window. A passage
    matches if at least a ``min_containment`` fraction of a window's shingles occur at the same
    offsets, so the default requires an exact match.

    Adds or replaces ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges), ``item_ids``
    (distinct, sorted strings) and ``contaminated``. All rows are preserved. Null text has no words.
    Items without words match nothing, and null item IDs are omitted from ``item_ids``.

    The benchmark is sized first, then broadcast in blocks of about ``block_bytes``. Each block
    scans the corpus twice without shuffling it. With multiple blocks, only their hits are
    materialized, and these are joined back to the corpus once.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "A window needs a word, and the containment must lie in (0, 1]."
        )
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "item_id", "text")))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def match_block(block_id: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        )
        index = WindowIndex.of(block_items.toArrow(), window_words)
        index = index.with_prefixes(
            _count_corpus_shingles(documents, index), min_containment
        )
        index_bc = spark.sparkContext.broadcast(index)
        return apply_text_kernel(
            spark, "text", lambda texts: index_bc.value.match(texts), MATCH_SCHEMA
        )

    prior_hits = [
        _materialize_hits(documents, match_block(block_id))
        for block_id in range(n_blocks - 1)
    ]
    match_col = match_block(n_blocks - 1)
    annotated_df = _with_hits(documents, prior_hits).withColumns(
        {
            "n_words": match_col["n_words"],
            "hit_spans": sort_array(concat("hit_spans", match_col["hit_spans"])),
            "item_ids": sort_array(array_union("item_ids", match_col["item_ids"])),
        }
    )
    annotated_df = annotated_df.withColumn(
        "n_hit", _count_covered_words(col("hit_spans"))
    )
    return annotated_df.withColumn("contaminated", col("n_hit") > 0)


@dataclass(frozen=True)
class Windows:
    """Deduplicated benchmark windows of a single length.

    ``shingles`` has one row of shingle IDs per window. Window w occurs in the items
    ``items[bounds[w]:bounds[w + 1]]``. ``prefix`` holds the flat indices into ``shingles`` of all
    prefix entries, sorted by shingle ID; ``prefix_shingles`` holds the corresponding IDs.
    """

    length: int
    shingles: np.ndarray
    items: np.ndarray
    bounds: np.ndarray
    needed: int = 0
    prefix: np.ndarray | None = None
    prefix_shingles: np.ndarray | None = None

    @property
    def width(self) -> int:
        """Number of words per shingle."""
        return min(SHINGLE_WORDS, self.length)

    def with_prefixes(self, counts: np.ndarray, min_containment: float) -> "Windows":
        """Select each window's rarest shingles as its prefix: one more than the mismatches allowed."""
        n_windows, n_shingles = self.shingles.shape
        min_overlap = math.ceil(n_shingles * Fraction(str(min_containment)))
        rarest = np.argsort(counts[self.shingles], axis=1, kind="stable")[
            :, : n_shingles - min_overlap + 1
        ]
        prefix = (rarest + n_shingles * np.arange(n_windows)[:, None]).ravel()
        prefix = prefix[np.argsort(self.shingles.flat[prefix])]
        shingles = self.shingles.flat[prefix]
        return replace(
            self, needed=min_overlap, prefix=prefix, prefix_shingles=shingles
        )

    def matches(self, words: Words, shingle_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text, start word and window indices of each match, given per-word shingle IDs."""
        positions = np.flatnonzero(shingle_ids >= 0)
        prefix_starts = np.searchsorted(
            self.prefix_shingles, shingle_ids[positions], "left"
        )
        n_candidates = (
            np.searchsorted(self.prefix_shingles, shingle_ids[positions], "right")
            - prefix_starts
        )
        window_ids, offsets = np.divmod(
            self.prefix[concat_ranges(prefix_starts, n_candidates)],
            self.shingles.shape[1],
        )
        positions = np.repeat(positions, n_candidates)
        rows, starts = (
            np.searchsorted(words.bounds, positions, "right") - 1,
            positions - offsets,
        )

        long_enough = words.counts[rows] >= self.length
        in_bounds = (starts >= words.bounds[rows]) & (
            starts + self.length <= words.bounds[rows + 1]
        )
        rows, starts, window_ids = (
            arr[long_enough & in_bounds] for arr in (rows, starts, window_ids)
        )

        columns = enumerate(self.shingles.T)
        overlap = sum(
            shingle_ids[starts + offset] == column[window_ids]
            for offset, column in columns
        )
        return tuple(arr[overlap >= self.needed] for arr in (rows, starts, window_ids))


@dataclass(frozen=True)
class WindowIndex:
    """Index of one benchmark block: its shingle vocabulary and its windows grouped by length."""

    item_ids: list[str | None]
    vocabulary: Vocabulary
    by_length: list[Windows]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "WindowIndex":
        """Build an index from the ``text`` column, deduplicating windows across items."""
        words = Words.of(items["text"].combine_chunks(), LOWER_ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        item_indices = words.owners
        remaining_words = words.room()
        lengths = np.minimum(words.counts, window_words)[item_indices]
        widths = np.minimum(lengths, SHINGLE_WORDS)
        shingles = np.zeros(len(hashes), np.uint64)
        for width in np.unique(widths).tolist():
            positions = np.flatnonzero((widths == width) & (remaining_words >= width))
            shingles[positions] = hash_word_ngrams(hashes, width)[positions]
        vocabulary = Vocabulary.of(shingles[remaining_words >= widths])
        shingle_ids = vocabulary.numbers(shingles)
        by_length = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (remaining_words >= length))
            rows = shingle_ids[
                starts[:, None] + np.arange(length - min(length, SHINGLE_WORDS) + 1)
            ]
            order = np.lexsort(rows.T)
            is_run_start = mark_run_starts(*rows[order].T)
            bounds = np.append(np.flatnonzero(is_run_start), len(order))
            by_length.append(
                Windows(
                    length,
                    rows[order][is_run_start],
                    item_indices[starts[order]],
                    bounds,
                )
            )
        return cls(items["item_id"].to_pylist(), vocabulary, by_length)

    def with_prefixes(
        self, counts: np.ndarray, min_containment: float
    ) -> "WindowIndex":
        """Return a copy ready for matching, with prefixes selected by corpus shingle frequency."""
        by_length = [
            windows.with_prefixes(counts, min_containment) for windows in self.by_length
        ]
        return replace(self, by_length=by_length)

    def shingle_numbers(self, words: Words) -> dict[int, np.ndarray]:
        """Return, per shingle width, the ID of the shingle starting at each word, or -1 if none."""
        hashes = words.hashes()
        remaining_words = words.room()
        ids_by_width = {}
        for width in {windows.width for windows in self.by_length}:
            shingle_ids = self.vocabulary.numbers(hash_word_ngrams(hashes, width))
            ids_by_width[width] = np.where(
                remaining_words[: len(shingle_ids)] >= width, shingle_ids, -1
            )
        return ids_by_width

    def match(self, texts: pa.Array) -> dict:
        """Match the texts against the index and return the ``MATCH_SCHEMA`` columns."""
        words = Words.of(texts, LOWER_ALPHANUMERIC_TABLE)
        ids_by_width = self.shingle_numbers(words)
        hits = [[] for _ in texts]
        item_ids = [set() for _ in texts]
        for windows in self.by_length:
            rows, starts, window_ids = windows.matches(
                words, ids_by_width[windows.width]
            )
            for row, start in zip(
                rows.tolist(), (starts - words.bounds[rows]).tolist()
            ):
                hits[row].append((start, start + windows.length))
            for row, window_id in set(zip(rows.tolist(), window_ids.tolist())):
                item_indices = windows.items[
                    windows.bounds[window_id] : windows.bounds[window_id + 1]
                ]
                item_ids[row].update(self.item_ids[i] for i in item_indices)
        return {
            "n_words": words.counts,
            "hit_spans": [
                spans and list(zip(*merge_spans(*np.array(spans).T))) for spans in hits
            ],
            "item_ids": [list(ids - {None}) for ids in item_ids],
        }


def _count_corpus_shingles(documents: DataFrame, index: WindowIndex) -> np.ndarray:
    """Count the occurrences of each indexed shingle across all documents."""
    index_bc = documents.sparkSession.sparkContext.broadcast(index)
    vocab_size = len(index.vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"], LOWER_ALPHANUMERIC_TABLE)
            for shingle_ids in index_bc.value.shingle_numbers(words).values():
                np.add.at(counts, shingle_ids[shingle_ids >= 0], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        documents.select(sanitize_text("text")),
        count_partition,
        "shingle long, count long",
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    index_bc.unpersist()
    return np.bincount(
        totals["shingle"].to_numpy(), totals["count"].to_numpy(), minlength=vocab_size
    )


def _text_digest() -> Column:
    return sha2(sanitize_text("text"), 256).alias("digest")


def _materialize_hits(documents: DataFrame, match_col: Column) -> DataFrame:
    """Materialize one block's hits, with one row per distinct matching text."""
    matches_df = with_column_evaluated_once(
        documents.select("text"), "found", match_col
    )
    hits_df = matches_df.filter(size("found.hit_spans") > 0).select(
        _text_digest(), "found.*"
    )
    return materialize(hits_df.dropDuplicates(["digest"]), "contamination")


def _with_hits(documents: DataFrame, block_hits: list[DataFrame]) -> DataFrame:
    """Add the ``HIT_TYPES`` columns by joining the materialized hits on the text digest."""
    empty_hits = {
        name: array().cast(data_type) for name, data_type in HIT_TYPES.items()
    }
    if not block_hits:
        return documents.withColumns(empty_hits)
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in HIT_TYPES]
    hits_df = reduce(DataFrame.union, block_hits).groupBy("digest").agg(*agg_exprs)
    # Pack the document columns into a struct to avoid name collisions in the join.
    packed_df = documents.select(struct("*").alias("row"), _text_digest())
    row = col("row")
    for name, empty_array in empty_hits.items():
        row = row.withField(name, coalesce(name, empty_array))
    return (
        left_join_skewed(packed_df, hits_df, ["digest"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted spans. Spans from different blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("reach")), add_span)[
        "words"
    ]
