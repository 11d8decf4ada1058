"""Exact substring deduplication across a corpus, using a distributed suffix sort.

1. Sample the suffixes to choose range splitters and detect hot keys too frequent for one bucket.
2. Each task finds the repeats within its own rows, splits hot-key suffixes (see ``suffixes``),
   and range-partitions the rest into buckets by comparing their prefixes with the splitters.
3. Each bucket is sorted by multikey quicksort, and adjacent suffixes are compared byte for byte.
4. Identical windows that equal a splitter are spread over several buckets, so the first and last
   window of every bucket are compared across bucket boundaries.

The sample only affects load balancing. The result is exact for any sample.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    struct,
)

from epitally.llm.arrays import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    find_sorted,
    merge_spans,
    lengths_to_offsets,
    run_lengths,
    mark_run_starts,
    mix64,
    iter_text_chunks,
)
from epitally.llm.jobs import (
    apply_by_bucket,
    map_batches,
    materialize,
    get_shuffle_partitions,
    sanitize_text,
)
from epitally.llm.suffixes import (
    SPAN_DTYPE,
    SUFFIX_DTYPE,
    Suffixes,
    TextBuffer,
    max_windows_per_level,
)

BLOCK_SCHEMA = "bucket long, suffixes binary, contexts binary, spans binary"
FINDING_SCHEMA = "doc_key long, checksum long, start long, end long, edge binary"
CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
DOCUMENT_KEY = ["doc_key", "checksum"]
SAMPLES_PER_RANGE = 32
HOT_KEY_SAMPLES = 8
SHUFFLE_BUFFER_BYTES = 32 << 20


def remove_repeats(
    documents: DataFrame,
    window: int = 200,
    bucket_bytes: int = 16 << 20,
    max_sample: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never
    span documents. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as sorted half-open
    byte ranges) and ``kept`` (the remaining bytes; a span may split a character) for each row.

    A task holds one bucket of about ``bucket_bytes`` at a time. Up to roughly ``max_sample``
    suffixes are collected to choose the splitters.

    Null text is treated as empty, and texts shorter than the window are unchanged. Every row is a
    separate document, even with a null or duplicate id, so duplicate rows count as repeated text.
    Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one byte.")
    texts = (
        documents.select(col("doc_id").cast("long"), sanitize_text("text"))
        .withColumn("doc_key", coalesce("doc_id", lit(0)))
        .withColumn("checksum", crc32(col("text").cast("binary")))
    )
    splitters = _sample_splitters(texts, window, bucket_bytes, max_sample)
    findings = materialize(_find_bucket_repeats(texts, splitters), "repeats")
    spans = findings.filter(col("edge").isNull()).unionByName(
        _find_cross_bucket_repeats(findings)
    )
    # A document has fewer spans than windows times levels, so its length bounds the collected list.
    spans_by_document = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    with_spans = texts.join(spans_by_document, DOCUMENT_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    return map_batches(with_spans, _remove_spans, CLEANED_SCHEMA)


@dataclass(frozen=True)
class Splitters:
    """Range partitioner that maps a suffix to a key range, then to one of ``folds`` sub-buckets.

    A range has several sub-buckets only if the corpus needs more buckets than the sample supports.
    """

    window: int
    keys: np.ndarray
    crowded: list[np.ndarray]
    folds: int

    @classmethod
    def from_sample(
        cls, sample: Suffixes, n_ranges: int, buckets_per_range: int
    ) -> "Splitters":
        """Split the sample's hot keys as the corpus will be split, then pick evenly spaced keys."""
        hot_keys, final_keys = [], []
        while not sample.whole:
            sample = sample[np.argsort(sample.keys())]
            keys = sample.keys()
            is_run_start = mark_run_starts(keys)
            is_hot = run_lengths(is_run_start) >= HOT_KEY_SAMPLES
            hot_keys.append(keys[is_run_start & is_hot])
            final_keys += keys[~is_hot].tolist()
            sample = _cap_duplicate_suffixes(sample[is_hot]).halved()
        final_keys = sorted(final_keys + np.unique(sample.keys()).tolist())
        bounds = [
            final_keys[len(final_keys) * i // n_ranges]
            for i in range(1, n_ranges)
            if final_keys
        ]
        return cls(
            sample.window,
            np.array(bounds, f"S{sample.window}"),
            hot_keys,
            buckets_per_range,
        )

    @property
    def n_buckets(self) -> int:
        """The total number of buckets."""
        return (len(self.keys) + 1) * self.folds

    def buckets(self, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's bucket, or -1 if it has a hot key and must be split."""
        keys, rows = suffixes.keys(), suffixes.rows
        bounds = self.keys.astype(keys.dtype)
        range_ids = np.searchsorted(bounds, keys, "left")
        key_tails = suffixes.text.backward[rows["head"] + suffixes.key_bytes]
        sub_buckets = _hash_to_bucket(
            key_tails >> 8 * max(0, 8 - suffixes.key_bytes), self.folds
        )
        if not suffixes.whole:
            is_hot = find_sorted(self.crowded[suffixes.level], keys) >= 0
            return np.where(is_hot, -1, range_ids * self.folds + sub_buckets)
        n_ties = np.searchsorted(bounds, keys, "right") - range_ids
        salt = _hash_to_bucket(
            rows["doc_id"] + rows["position"], (n_ties + 1) * self.folds
        )
        return range_ids * self.folds + np.where(n_ties > 0, salt, sub_buckets)


def _cap_duplicate_suffixes(sample: Suffixes) -> Suffixes:
    """Cap identical suffixes at the hot-key threshold, since each split doubles the row count."""
    counts = Counter()
    keep_mask = np.ones(len(sample), bool)
    for i, suffix in enumerate(zip(sample.contexts(), sample.rows["farthest"])):
        counts[suffix] += 1
        keep_mask[i] = counts[suffix] <= HOT_KEY_SAMPLES
    return sample[keep_mask]


def _sample_splitters(
    texts: DataFrame, window: int, bucket_bytes: int, max_sample: int
) -> Splitters:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_suffixes = max(1, 2 * n_bytes / (max_windows_per_level(window)[0] + 1))
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil((n_bytes + n_suffixes * window) / bucket_bytes),
    )
    n_ranges = max(1, min(n_buckets, max_sample // SAMPLES_PER_RANGE))
    sample_interval = math.ceil(n_suffixes / (n_ranges * SAMPLES_PER_RANGE))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = Outbox()
        for suffixes in _iter_suffixes(batches, window):
            rows = suffixes.rows
            seeds = mix64(rows["doc_id"].astype(np.uint64)) + rows["position"].astype(
                np.uint64
            )
            # Periodic text has an anchor every few bytes, so weight each suffix by its window count.
            hashes = _hash_to_bucket(
                seeds + rows["checksum"],
                sample_interval * (max_windows_per_level(window)[0] + 1) // 2,
            )
            sampled = suffixes[hashes <= rows["farthest"] - rows["nearest"]]
            buffer.add_suffixes(sampled, np.zeros(len(sampled), np.int64))
        yield from buffer.drain()

    text, rows, _ = _unpack_blocks(
        map_batches(texts, sample_partition, BLOCK_SCHEMA).toArrow(), window
    )
    sample = Suffixes(text, rows, window)
    return Splitters.from_sample(sample, n_ranges, math.ceil(n_buckets / n_ranges))


def _find_bucket_repeats(texts: DataFrame, splitters: Splitters) -> DataFrame:
    """Return the repeated spans within each bucket, plus its first and last windows."""
    broadcast_splitters = texts.sparkSession.sparkContext.broadcast(splitters)
    window = splitters.window

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = Outbox()
        for suffixes in _iter_suffixes(batches, window):
            _partition_suffixes(suffixes, broadcast_splitters.value, buffer)
            if buffer.size >= SHUFFLE_BUFFER_BYTES:
                yield from buffer.drain()
        yield from buffer.drain()

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        return _sort_bucket(blocks, window)

    # A retried task must emit the same blocks, so its input order has to be deterministic.
    blocks = map_batches(
        texts.sortWithinPartitions(*DOCUMENT_KEY), build_blocks, BLOCK_SCHEMA
    )
    return apply_by_bucket(blocks, sort_bucket, FINDING_SCHEMA)


def _find_cross_bucket_repeats(findings: DataFrame) -> DataFrame:
    """Return the boundary windows that also occur at the boundary of another bucket."""
    boundaries = findings.filter(col("edge").isNotNull())
    duplicates = boundaries.groupBy("edge").count().filter(col("count") > 1)
    return boundaries.join(duplicates, "edge", "left_semi")


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    """Yield the suffixes of a task's texts, one megabyte of window start positions at a time."""
    for chunk in iter_text_chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        for start in range(0, len(data), SLICE_BYTES):
            data_slice = data[start : start + SLICE_BYTES + window - 1]
            bounds = np.clip(offsets - start, 0, len(data_slice))
            suffixes, doc_indices = Suffixes.anchored(data_slice, bounds, window)
            suffixes.rows["doc_id"] = chunk["doc_key"].to_numpy()[doc_indices]
            suffixes.rows["checksum"] = chunk["checksum"].to_numpy()[doc_indices]
            suffixes.rows["position"] = (
                start + suffixes.rows["head"] - offsets[doc_indices]
            )
            yield suffixes


def _partition_suffixes(
    suffixes: Suffixes, splitters: Splitters, buffer: "Outbox"
) -> None:
    span_arrays = []
    while True:
        spans, suffixes, _ = suffixes.compared()
        span_arrays.append(spans)
        buckets = splitters.buckets(suffixes)
        buffer.add_suffixes(suffixes[buckets >= 0], buckets[buckets >= 0])
        if (buckets >= 0).all():
            break
        suffixes = suffixes[buckets < 0].halved()
    spans = _merge_document_spans(np.concatenate(span_arrays))
    buffer.add_spans(spans, _hash_to_bucket(spans["doc_id"], splitters.n_buckets))


def _sort_bucket(blocks: pa.Table, window: int) -> pa.Table:
    text, rows, spans = _unpack_blocks(blocks, window)
    span_arrays, pending_rows = [spans], rows[:0]
    for level in range(len(max_windows_per_level(window))):
        level_rows = rows[rows["level"] == level]
        suffixes = Suffixes(
            text, np.concatenate([pending_rows, level_rows]), window, level
        )
        spans, suffixes, is_unresolved = suffixes.compared()
        span_arrays.append(spans)
        if not suffixes.whole:
            pending_rows = suffixes[is_unresolved].halved().rows
    _, windows, _ = Suffixes(text, level_rows, window, level).compared()
    boundaries = windows[np.array([0, -1])[: len(windows)]]
    spans = _merge_document_spans(np.concatenate(span_arrays))
    boundary_texts = [
        text.data[head : head + window] for head in boundaries.rows["head"]
    ]

    def build_column(
        span_values: np.ndarray, boundary_values: np.ndarray
    ) -> np.ndarray:
        return np.concatenate([span_values, boundary_values]).astype(np.int64)

    return pa.table(
        {
            "doc_key": build_column(spans["doc_id"], boundaries.rows["doc_id"]),
            "checksum": build_column(spans["checksum"], boundaries.rows["checksum"]),
            "start": build_column(spans["start"], boundaries.rows["position"]),
            "end": build_column(spans["end"], boundaries.rows["position"] + window),
            "edge": pa.array([None] * len(spans) + boundary_texts, pa.binary()),
        }
    )


class Outbox:
    """A task's shuffle buffer, flushed as one compressed row per bucket."""

    def __init__(self) -> None:
        self.size = 0
        self._blocks = defaultdict(
            lambda: {"suffixes": [], "contexts": [], "spans": []}
        )

    def add_suffixes(self, suffixes: Suffixes, buckets: np.ndarray) -> None:
        """Buffer each suffix and its context for its target bucket."""
        for bucket, rows in _group_by_bucket(suffixes.rows, buckets):
            contexts = b"".join(replace(suffixes, rows=rows).contexts())
            rows["head"] = 0
            self._add(bucket, "suffixes", rows.tobytes())
            self._add(bucket, "contexts", contexts)

    def add_spans(self, spans: np.ndarray, buckets: np.ndarray) -> None:
        """Buffer known repeated spans to be shuffled along with the suffixes."""
        for bucket, rows in _group_by_bucket(spans, buckets):
            self._add(bucket, "spans", rows.tobytes())

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Clear the buffer and yield its contents, if any, as a batch of compressed blocks."""
        compress = zstandard.ZstdCompressor().compress
        rows = [
            {"bucket": bucket}
            | {name: compress(b"".join(parts)) for name, parts in block.items()}
            for bucket, block in self._blocks.items()
        ]
        self.size = 0
        self._blocks.clear()
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def _add(self, bucket: int, column: str, payload: bytes) -> None:
        self._blocks[bucket][column].append(payload)
        self.size += len(payload)


def _unpack_blocks(
    blocks: pa.Table, window: int
) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    suffixes, contexts, spans = (
        b"".join(decompress(value.as_buffer()) for value in blocks[name])
        for name in ("suffixes", "contexts", "spans")
    )
    rows = np.frombuffer(suffixes, SUFFIX_DTYPE).copy()
    rows["head"] = (
        lengths_to_offsets(window + rows["farthest"] - rows["nearest"])[:-1]
        + rows["farthest"]
    )
    return TextBuffer(contexts), rows, np.frombuffer(spans, SPAN_DTYPE)


def _group_by_bucket(
    rows: np.ndarray, buckets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    rows, buckets = rows[order], buckets[order]
    for start, end in pairwise([*np.flatnonzero(mark_run_starts(buckets)), len(rows)]):
        yield int(buckets[start]), rows[start:end]


def _hash_to_bucket(values: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each value to an integer in ``[0, n_buckets)``."""
    return (mix64(values.astype(np.uint64)) >> 1).astype(np.int64) % n_buckets


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans[np.lexsort((spans["checksum"], spans["doc_id"]))]
    is_doc_start = mark_run_starts(spans["doc_id"], spans["checksum"])
    doc_offsets = (np.cumsum(is_doc_start) - 1) << 32
    starts, ends = merge_spans(doc_offsets + spans["start"], doc_offsets + spans["end"])
    merged = spans[is_doc_start][starts >> 32]
    merged["start"], merged["end"] = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    return merged


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for chunk in iter_text_chunks(batches):
        texts, removed_spans, cleaned_texts = (
            chunk["text"].cast(pa.binary()).to_pylist(),
            [],
            [],
        )
        for text, spans in zip(texts, chunk["spans"]):
            starts, ends = [], []
            if spans.is_valid:
                starts, ends = merge_spans(
                    *(field.to_numpy() for field in spans.values.flatten())
                )
            removed_spans.append(list(zip(starts, ends)))
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
