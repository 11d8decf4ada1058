"""Groups near-duplicate documents using an exact Jaccard similarity join on parity sketches.

1. Deduplicate documents with identical shingle sets, using the lowest id as the representative.
2. Use the pigeonhole join to prune documents that share too few sketch blocks to have a match.
3. Compare each remaining document with a few likely matches, which resolves most of each group.
4. Repeat step 2 with these groups as labels, and compare the remaining candidates exhaustively.

No link between two groups is missed, yet a group of n near-duplicates costs about n comparisons.
Only texts that overlap heavily without being linked need pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit

from epitally.llm.arrays import iter_text_chunks
from epitally.llm.components import connected_components
from epitally.llm.jobs import map_batches, materialize, sanitize_text
from epitally.llm.pigeonhole import (
    build_candidate_clusters,
    leader_clusters,
    find_candidate_nodes,
)
from epitally.llm.sketches import JaccardSimilarity
from epitally.llm.tiles import count_tile_links, find_spanning_links, group_into_tiles
from epitally.operators.rows import left_join_skewed

SET_SUMMARY = "doc_id long, n_shingles long, fingerprint binary"
LINK = "one long, other long"
LEADER_TILE_TEXTS = 64
COMPLETE_TILE_TEXTS = 512


def find_near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest id in the document's connected component, so links are followed
    transitively. A text that is null or has no words has no shingles and forms its own component.
    Rows that share an id are all returned, and count as one document with the links of all their
    texts. A row with a null id has no links and a null component. Other columns are ignored, and
    empty input gives empty output.
    """

    def find_links(
        clusters: DataFrame, nodes: DataFrame, texts_per_side: int
    ) -> DataFrame:
        tiles = group_into_tiles(
            materialize(clusters, "clusters"), nodes, texts_per_side
        )
        return tiles.applyInArrow(
            lambda tile: find_spanning_links(tile, similarity), LINK
        )

    corpus = _Candidates.of(documents, similarity)
    initial_clusters = leader_clusters(corpus.nodes, similarity)
    initial_groups = connected_components(
        find_links(initial_clusters, corpus.nodes, LEADER_TILE_TEXTS)
    )

    nodes = _with_component_label(corpus.nodes, initial_groups, "label")
    candidate_ids = find_candidate_nodes(nodes, similarity, corpus.n_shingles)
    nodes = materialize(nodes.join(candidate_ids, "doc_id", "left_semi"), "open-texts")
    remaining_links = find_links(
        build_candidate_clusters(nodes, similarity), nodes, COMPLETE_TILE_TEXTS
    )

    components = connected_components(
        remaining_links.union(initial_groups).union(corpus.copies)
    )
    return _with_component_label(
        corpus.sets.select("doc_id", "n_shingles"), components, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(documents, similarity)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return documents.join(duplicate_ids, "doc_id", "left_anti")


def count_links(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``n_links``, the number of other documents directly linked to each ``doc_id``.

    Exact duplicates are counted without being compared. Every link between distinct texts is
    verified, so unlike grouping, the cost is quadratic in group size, spread over many tasks.

    A text with no words has no links. Rows with a null id are dropped, and duplicate rows count
    once. An id with several texts gets a single count, which may include the links of each text.
    """
    corpus = _Candidates.of(documents, similarity)
    copies = corpus.copies.distinct()
    copy_counts = copies.groupBy(col("first").alias("doc_id")).agg(
        count("*").alias("copies")
    )
    clusters = materialize(
        build_candidate_clusters(corpus.nodes, similarity), "clusters"
    )
    # The collected lists are bounded: a text is in fewer clusters than it has sketch blocks.
    memberships = clusters.groupBy("doc_id").agg(
        collect_list("cluster").alias("clusters")
    )
    nodes = (
        corpus.nodes.distinct().join(memberships, "doc_id").join(copy_counts, "doc_id")
    )
    tile_counts = group_into_tiles(clusters, nodes, COMPLETE_TILE_TEXTS).applyInArrow(
        lambda tile: count_tile_links(tile, similarity), "doc_id long, n_links long"
    )
    partial_counts = tile_counts.union(copy_counts.select("doc_id", col("copies") - 1))
    totals = partial_counts.groupBy(col("doc_id").alias("first")).agg(
        F.sum("n_links").alias("n")
    )
    member_counts = left_join_skewed(copies, totals, ["first"]).select("doc_id", "n")
    zero_counts = corpus.sets.select("doc_id", lit(0).alias("n")).filter(
        col("doc_id").isNotNull()
    )
    return (
        member_counts.union(zero_counts)
        .groupBy("doc_id")
        .agg(F.max("n").alias("n_links"))
    )


@dataclass(frozen=True)
class _Candidates:
    """A corpus after exact deduplication and candidate pruning (steps 1 and 2).

    ``copies`` maps each ``doc_id`` to its representative, ``first``, the lowest id with the same
    shingle set. ``nodes`` holds the texts of the representatives that may have a match.
    """

    sets: DataFrame
    n_shingles: int
    copies: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, similarity: JaccardSimilarity) -> "_Candidates":
        texts = documents.select(col("doc_id").cast("long"), sanitize_text("text"))
        summaries = materialize(
            _summarise_shingle_sets(texts, similarity), "shingle-sets"
        )
        n_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
        linkable = summaries.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        representatives = linkable.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        copies = left_join_skewed(linkable, representatives, ["fingerprint"]).select(
            "doc_id", "first"
        )

        nodes = texts.filter(col("doc_id").isNotNull()).withColumn(
            "label", col("doc_id")
        )
        candidate_ids = find_candidate_nodes(nodes, similarity, n_shingles)
        deduplicated_ids = candidate_ids.join(
            representatives, col("doc_id") == col("first"), "left_semi"
        )
        nodes = materialize(
            nodes.join(deduplicated_ids, "doc_id", "left_semi"), "open-texts"
        )
        return cls(summaries, n_shingles, copies, nodes)


def _summarise_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return map_batches(texts, summarise, SET_SUMMARY)


def _with_component_label(
    rows: DataFrame, components: DataFrame, name: str
) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn(name, coalesce("component", "doc_id")).drop("component")
