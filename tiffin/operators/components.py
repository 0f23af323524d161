"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases. Each step is a ``min`` aggregation and a lookup join, so
a node's adjacency list is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    pairs_df = edge_list_df.toDF("a", "b").filter("a != b")
    edges_df = materialize(
        pairs_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = lookup_join(
        edges_df, _find_min_neighbours(edges_df, "low"), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df, "high"), "high")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
