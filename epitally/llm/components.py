"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's adjacency list is never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from epitally.llm.jobs import materialize
from epitally.operators.rows import left_join_skewed


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the id pairs to its ``component``, the smallest reachable id.

    The smallest node of each component is omitted from the result.
    """
    edges_df = materialize(_orient_edges(pairs_df), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.toDF("node", "component")


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter(col("one") != col("other"))
    high = greatest("one", "other")
    low = least("one", "other")
    return edges_df.select(high.alias("high"), low.alias("low")).distinct()


def _get_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = left_join_skewed(
        edges_df, _get_min_neighbours(edges_df, "low"), ["low"]
    )
    return _orient_edges(joined_df.select("high", coalesce("least", "low")))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = left_join_skewed(
        edges_df, _get_min_neighbours(edges_df, "high"), ["high"]
    )
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(joined_df.select(source_node, "least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()
