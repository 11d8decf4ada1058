"""Generates comparison candidates with a pigeonhole join on block sketches (see ``sketches``).

All public functions take *nodes*: rows of ``doc_id``, ``text`` and a ``label`` shared by texts that
are already known to be connected. Pairs of texts are never enumerated. Candidates are grouped into
*clusters* instead: rows of ``cluster``, ``doc_id`` and ``probe``, where each probe must be compared
with every member of its cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, dense_rank, desc, explode, struct

from epitally.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    pack_binary,
    run_lengths,
    mark_run_starts,
    mix64,
    slice_by_bytes,
    iter_text_chunks,
    unpack_binary,
)
from epitally.llm.jobs import apply_by_bucket, map_batches, get_shuffle_partitions
from epitally.llm.sketches import JaccardSimilarity
from epitally.operators.rows import left_join_skewed

BLOCK_SCHEMA = "doc_id long, label long, sketch long, needed int, block long"
POSTINGS_SCHEMA = (
    "bucket long, keys binary, doc_ids binary, label_gaps binary, needed binary"
)
VOTES_SCHEMA = "bucket long, doc_ids binary, needed binary"
CHUNK_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 1_000_000
MAX_POSTINGS_PER_CHUNK = 4
LEADER_BLOCKS = 4


def find_candidate_nodes(
    nodes: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` of each node sharing enough blocks with other labels to possibly match.

    This is the semi-join form of the pigeonhole join. It prunes most of a corpus at a cost linear
    in corpus size, however frequent a passage is. ``n_shingles`` estimates that size.
    """
    n_buckets = max(
        get_shuffle_partitions(nodes.sparkSession),
        math.ceil(n_shingles / SHINGLES_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_postings(sketches, n_buckets)
            for sketches in _iter_sketch_batches(batches, similarity)
        )

    def emit_votes(postings: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_build_votes(postings, n_buckets)])

    # Sort for a deterministic row order, so that a retried task salts the same blocks.
    postings = map_batches(
        nodes.sortWithinPartitions("doc_id", "text"), emit_postings, POSTINGS_SCHEMA
    )
    return apply_by_bucket(
        apply_by_bucket(postings, emit_votes, VOTES_SCHEMA),
        _filter_by_vote_count,
        "doc_id long",
    )


def leader_clusters(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Cluster nodes on a few blocks of each sketch, with the lowest ``doc_id`` as the only probe.

    This finds most links in a near-duplicate group with one comparison per member.
    """
    blocks = _explode_blocks(nodes, similarity, LEADER_BLOCKS)
    leaders = blocks.groupBy("block").agg(F.min("doc_id").alias("cluster"))
    followers = left_join_skewed(blocks, leaders, ["block"]).filter(
        col("doc_id") != col("cluster")
    )
    members = followers.select(
        "cluster", explode(array("cluster", "doc_id")).alias("doc_id")
    )
    return members.distinct().withColumn("probe", col("doc_id") == col("cluster"))


def build_candidate_clusters(
    nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build clusters that cover every linked pair with different labels, with one node as a probe.

    Uses prefix filtering: a sketch that must share n blocks with a match can skip its n - 1 most
    frequent blocks. Blocks with the same lowest ``doc_id`` form one cluster, and nodes with the
    cluster's most frequent label do not need to be probes.
    """
    blocks = _explode_blocks(nodes, similarity)
    shared_blocks = (
        blocks.groupBy("block")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("cluster"),
            (F.min("label") != F.max("label")).alias("between_labels"),
        )
        .filter("between_labels")
    )
    frequency_window = Window.partitionBy("doc_id", "sketch").orderBy(
        desc("holders"), "block"
    )
    members = (
        left_join_skewed(blocks, shared_blocks, ["block"])
        .filter("between_labels")
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter(col("rank") >= col("needed"))
        .select("cluster", "doc_id", "label")
        .distinct()
    )
    dominant_labels = (
        members.groupBy("cluster", "label")
        .count()
        .groupBy("cluster")
        .agg(F.max(struct("count", "label"))["label"].alias("largest"))
    )
    is_probe = col("label") != col("largest")
    return members.join(dominant_labels, "cluster").select(
        "cluster", "doc_id", is_probe.alias("probe")
    )


@dataclass(frozen=True)
class _SketchBatch:
    """Sketches for a chunk of nodes: one entry per sketch, with all ``blocks`` concatenated."""

    doc_ids: np.ndarray
    labels: np.ndarray
    needed: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray

    def as_rows(self) -> pa.RecordBatch:
        columns = {
            "doc_id": self.doc_ids,
            "label": self.labels,
            "sketch": np.add.reduceat(
                self.blocks, lengths_to_offsets(self.sizes)[:-1]
            ).view(np.int64),
            "needed": self.needed,
        }
        repeated = {
            name: np.repeat(column, self.sizes) for name, column in columns.items()
        }
        return pa.record_batch({**repeated, "block": self.blocks.view(np.int64)})


def _iter_sketch_batches(
    batches: Iterable[pa.RecordBatch],
    similarity: JaccardSimilarity,
    max_blocks: int | None = None,
) -> Iterator[_SketchBatch]:
    """Yield a task's sketches, optionally limiting each to its ``max_blocks`` smallest hashes."""
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        texts, rows, min_overlaps, blocks = chunk["text"], [], [], []
        shingle_sets = chain.from_iterable(
            similarity.shingle_sets(texts[part]) for part in slice_by_bytes(texts)
        )
        for row, shingles in enumerate(shingle_sets):
            for sketch, min_overlap in similarity.blocks(shingles):
                rows.append(row)
                min_overlaps.append(min_overlap)
                blocks.append(
                    np.sort(mix64(sketch))[:max_blocks] if max_blocks else sketch
                )
        if rows:
            sizes, blocks = np.array(
                [len(hashes) for hashes in blocks]
            ), np.concatenate(blocks)
            doc_ids, labels = (
                chunk[name].to_numpy()[rows] for name in ("doc_id", "label")
            )
            yield _SketchBatch(
                doc_ids, labels, np.array(min_overlaps, np.int32), sizes, mix64(blocks)
            )


def _explode_blocks(
    nodes: DataFrame, similarity: JaccardSimilarity, max_blocks: int | None = None
) -> DataFrame:
    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sketches.as_rows()
            for sketches in _iter_sketch_batches(batches, similarity, max_blocks)
        )

    return map_batches(nodes, emit_blocks, BLOCK_SCHEMA)


def _build_postings(sketches: _SketchBatch, n_buckets: int) -> pa.RecordBatch:
    """Bucket blocks by the high 32 bits of their hash, keeping the low 32 bits as the key.

    Hot blocks in this chunk are salted to avoid bucket skew. Two sentinel postings, with
    ``needed`` 0, then mark each hot block as shared under both its original and salted keys. Like
    a key collision, this can only cause false positives, keeping a node that could be pruned.
    """
    keys = sketches.blocks
    hot_blocks = _find_hot_blocks(sketches.blocks)
    salt = mix64(sketches.doc_ids[:1].view(np.uint64))
    keys[find_sorted(hot_blocks, keys) >= 0] ^= salt
    keys = np.concatenate([keys, hot_blocks, hot_blocks ^ salt])
    sizes = np.append(sketches.sizes, 2 * len(hot_blocks))
    order, pack_buckets = _make_bucket_packer((keys >> 32) % n_buckets)
    sketch_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    return pack_buckets(
        keys=keys.astype(np.uint32)[order],
        doc_ids=np.append(sketches.doc_ids, 0)[sketch_indices],
        label_gaps=np.append(sketches.doc_ids - sketches.labels, 0)[sketch_indices],
        needed=np.append(sketches.needed, np.int32(0))[sketch_indices],
    )


def _find_hot_blocks(blocks: np.ndarray) -> np.ndarray:
    sorted_blocks = np.sort(blocks)
    left = sorted_blocks[:-MAX_POSTINGS_PER_CHUNK]
    right = sorted_blocks[MAX_POSTINGS_PER_CHUNK:]
    return np.unique(right[left == right])


def _build_votes(postings: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Emit a vote per posting whose key has a sentinel or multiple labels, bucketed by document."""
    keys = unpack_binary(postings["keys"], np.uint32)
    min_overlaps = unpack_binary(postings["needed"], np.int32)
    doc_ids = unpack_binary(postings["doc_ids"], np.int64)
    order = np.argsort(keys)
    order = order[run_lengths(mark_run_starts(keys[order])) > 1]
    is_group_start = mark_run_starts(keys[order])
    labels = doc_ids[order] - unpack_binary(postings["label_gaps"], np.int64)[order]
    marks_shared_key = (mark_run_starts(labels) & ~is_group_start) | (
        min_overlaps[order] == 0
    )
    group_ids = np.cumsum(is_group_start)
    vote_indices = order[
        np.isin(group_ids, group_ids[marks_shared_key]) & (min_overlaps[order] > 0)
    ]
    order, pack_buckets = _make_bucket_packer(
        mix64(doc_ids[vote_indices].view(np.uint64)) % n_buckets
    )
    return pack_buckets(
        doc_ids=doc_ids[vote_indices[order]], needed=min_overlaps[vote_indices[order]]
    )


def _filter_by_vote_count(votes: pa.Table) -> pa.Table:
    doc_ids = unpack_binary(votes["doc_ids"], np.int64)
    min_overlaps = unpack_binary(votes["needed"], np.int32)
    order = np.lexsort((min_overlaps, doc_ids))
    doc_ids = doc_ids[order]
    min_overlaps = min_overlaps[order]
    has_enough_votes = (
        run_lengths(mark_run_starts(doc_ids, min_overlaps)) >= min_overlaps
    )
    return pa.table({"doc_id": np.unique(doc_ids[has_enough_votes])})


def _make_bucket_packer(
    buckets: np.ndarray,
) -> tuple[np.ndarray, Callable[..., pa.RecordBatch]]:
    """Return the bucket sort order and a function packing sorted columns into a row per bucket."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(np.flatnonzero(mark_run_starts(buckets[order])), len(order))

    def pack_buckets(**columns: np.ndarray) -> pa.RecordBatch:
        packed = {
            name: pack_binary(column, offsets) for name, column in columns.items()
        }
        return pa.record_batch(
            {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed}
        )

    return order, pack_buckets
