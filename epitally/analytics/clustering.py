"""K-means clustering of states by their epidemic curves."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from epitally.operators.calendar import WINDOW_DATES, ReportingCalendar
from epitally.operators.rows import all_not_null
from epitally.session import checkpoint_dataframe

STATES_PER_TASK = 20_000
MAX_ITERATIONS = 100
SEED = 7


def compute_curve_shapes(history: DataFrame) -> DataFrame:
    """Compute each state's ``shape``: the share of its cases in each block of 14 reporting dates.

    Negative block totals count as 0. States with no positive block are omitted.
    """
    calendar = ReportingCalendar.of(history)
    all_blocks = sequence(lit(0), lit(calendar.last_position // WINDOW_DATES))

    def case_share(block: Column) -> Column:
        return coalesce(try_element_at("blocks", block), lit(0)) / col("all_cases")

    return (
        calendar.with_position(history.filter(all_not_null("state")))
        .groupBy("state", (col("position") / WINDOW_DATES).cast("int").alias("block"))
        .agg(F.sum("confirmed_daily").alias("cases"))
        .filter(col("cases") > 0)
        .groupBy("state")
        .agg(
            map_from_entries(collect_list(struct("block", "cases"))).alias("blocks"),
            F.sum("cases").alias("all_cases"),
        )
        .select("state", transform(all_blocks, case_share).alias("shape"))
    )


def cluster_curves(history: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each state's shape, k-means cluster and Euclidean distance to the cluster centroid."""
    assignments = _assign_clusters(
        checkpoint_dataframe(compute_curve_shapes(history)), num_clusters
    )
    coordinates = assignments.select(
        "cluster_id", posexplode("shape").alias("block", "share")
    )
    centroids = (
        coordinates.groupBy("cluster_id", "block")
        .agg(avg("share").alias("share"))
        .groupBy("cluster_id")
        .agg(sort_array(collect_list(struct("block", "share")))["share"].alias("mean"))
    )
    squared_diffs = zip_with("shape", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "state", "shape", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(shapes: DataFrame, num_clusters: int) -> DataFrame:
    num_states = shapes.count()
    if num_states == 0:
        return shapes.withColumn("cluster_id", lit(0))
    points = shapes.withColumn("features", array_to_vector(col("shape")))
    # Seeded initialization depends on partitioning and row order, so pin both for reproducibility.
    num_partitions = math.ceil(num_states / STATES_PER_TASK)
    sorted_points = points.repartition(num_partitions, "state").sortWithinPartitions(
        "state"
    )
    k_means = KMeans(
        k=num_clusters, seed=SEED, maxIter=MAX_ITERATIONS, predictionCol="cluster_id"
    )
    return k_means.fit(sorted_points).transform(points).drop("features")
