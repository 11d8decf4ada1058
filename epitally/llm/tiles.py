"""Compares texts pairwise within candidate clusters (see ``pigeonhole``), in bounded-size tiles.

A cluster's probes are hash-partitioned into grid rows and all its members into grid columns. Each
task compares a row with a column, first by bit sketches and then exactly, so text pairs are never
materialized as Spark rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from epitally.llm.arrays import slice_by_bytes
from epitally.llm.sketches import JaccardSimilarity, build_bit_sketches
from epitally.operators.rows import left_join_skewed

# When sizing tiles, each text is weighted by its length in these units, rounded up.
TEXT_UNIT_BYTES = 8192


def group_into_tiles(
    clusters: DataFrame, nodes: DataFrame, texts_per_side: int
) -> GroupedData:
    """Group nodes into tiles with about ``texts_per_side`` texts on each side."""
    size_units = ceil(octet_length("text") / TEXT_UNIT_BYTES)
    members = clusters.join(nodes, "doc_id")
    grid_sizes = members.groupBy("cluster").agg(
        ceil(F.sum(when(col("probe"), size_units)) / texts_per_side).alias("n_rows"),
        ceil(F.sum(size_units) / texts_per_side).alias("n_columns"),
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    tile = col("tile")

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("doc_id"), n_buckets)

    column_tiles = sequence(hash_bucket(n_columns), n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(
        hash_bucket(n_rows) * n_columns, (hash_bucket(n_rows) + 1) * n_columns - 1
    )
    tile_ids = when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return (
        left_join_skewed(members, grid_sizes, ["cluster"])
        .filter(n_rows > 0)
        .withColumn("tile", explode(tile_ids))
        .withColumn(
            "is_row", col("probe") & (floor(tile / n_columns) == hash_bucket(n_rows))
        )
        .withColumn("is_column", tile % n_columns == hash_bucket(n_columns))
        # Spark would otherwise reuse the join's partitioning, leaving each cluster in one partition.
        .repartition("cluster", "tile")
        .groupBy("cluster", "tile")
    )


def find_spanning_links(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return a spanning forest of the tile's links, as label pairs ``one`` and ``other``."""
    labels = tile["label"].to_numpy()
    components, links = labels.copy(), []
    for left, right in _iter_linked_pairs(
        tile, similarity, lambda a, b: components[a] != components[b]
    ):
        links.append((labels[left], labels[right]))
        components[components == components[right]] = components[left]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def count_tile_links(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """For each ``doc_id``, sum the ``copies`` of all texts linked to it in this tile.

    Two texts may share several ``clusters``; the pair is counted only in the one with the lowest id.
    """
    cluster_id = tile["cluster"][0].as_py()
    copies = tile["copies"].to_numpy()
    prior_clusters = [
        {c for c in clusters if c < cluster_id}
        for clusters in tile["clusters"].to_pylist()
    ]
    counts = np.zeros(len(tile), np.int64)
    for left, right in _iter_linked_pairs(
        tile, similarity, lambda a, b: prior_clusters[a].isdisjoint(prior_clusters[b])
    ):
        counts[left] += copies[right]
        counts[right] += copies[left]
    return pa.table({"doc_id": tile["doc_id"], "n_links": counts}).filter(counts > 0)


def _iter_linked_pairs(
    tile: pa.Table,
    similarity: JaccardSimilarity,
    should_verify: Callable[[int, int], bool],
) -> Iterator[tuple[int, int]]:
    """Yield the indices of linked pairs, calling ``should_verify`` just before each exact check."""
    doc_ids, labels, is_probe, is_row, is_column = (
        tile[name].to_numpy()
        for name in ("doc_id", "label", "probe", "is_row", "is_column")
    )
    texts = tile["text"].combine_chunks()
    shingle_sets = [
        shingles
        for chunk in slice_by_bytes(texts)
        for shingles in similarity.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = build_bit_sketches(shingle_sets)
    for left in np.flatnonzero(is_row):
        # A pair of probes appears twice, so compare it only when the left one has the smaller id.
        is_candidate = (
            is_column
            & (labels != labels[left])
            & (~is_probe | (doc_ids > doc_ids[left]))
        )
        candidates = np.flatnonzero(is_candidate)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            similarity.may_link(sizes[left], sizes[candidates], distances)
        ].tolist():
            if should_verify(left, right) and similarity.links(
                shingle_sets[left], shingle_sets[right]
            ):
                yield left, right
