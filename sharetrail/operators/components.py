"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in path length, and the edge count never grows. Each node's minimum neighbour is found with an aggregation
and a salted join, so no single task holds all the edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.operators.skew import with_group_aggregates
from sharetrail.runtime import checkpoint_dataframe


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build ``(high, low)`` edges from each node to its group's minimum, giving the same connectivity as all pairs."""
    # Avoid a broadcast join: members are usually exploded rows, whose count Spark severely underestimates.
    min_max_aggs = F.min(node_col).alias("low"), F.max(node_col).alias("greatest")
    linked_members = with_group_aggregates(
        members.hint("merge"), group_col, node_col, *min_max_aggs
    ).filter("low < greatest")
    return linked_members.select(F.col(node_col).alias("high"), "low").filter(
        "high > low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given edges with ``high`` > ``low``.

    The minimum nodes themselves are omitted from the output.
    """
    edges = checkpoint_dataframe(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, "node", "neighbour", F.min("neighbour").alias("least")
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("least")
    )
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
