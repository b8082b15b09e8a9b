"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import join_aggregate
from riskloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The minimum node of each component has no row of its own in the result.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("points_down") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
