"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, and the edge count never grows. Each step is an aggregation and a join, so the
neighbours of a high-degree node are never collected into a single list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize
from lastro.operators.joins import lookup


def link_by_shared_value(node_values_df: DataFrame) -> DataFrame:
    """Return edges from each node to the smallest node sharing its value, avoiding all-pairs edges.

    ``node_values_df`` has the columns ``node`` and ``value``.
    """
    roots_df = node_values_df.groupBy("value").agg(F.min("node").alias("root"))
    edges_df = lookup(node_values_df, roots_df, "value", "inner")
    return edges_df.where("node != root").select("node", "root")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    ``edges_df`` has two columns of the same orderable type. Edges are undirected.
    """
    pairs_df = edges_df.toDF("a", "b").where("a != b")
    edges_df = pairs_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    with Scratch(edges_df.sparkSession) as scratch:
        edges_df = scratch.keep(edges_df)
        while not _has_converged(edges_df):
            edges_df = scratch.keep(_small_star_step(_large_star_step(edges_df)))
        return materialize(edges_df)


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    )
    return lookup(edges_df, min_neighbours_df, "root").selectExpr(
        "node", "coalesce(lower, root) AS root"
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup(edges_df, min_neighbours_df, "node", "inner")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("n"), F.max("has_root").alias("has_root")
    )
    return degrees_df.where("has_root = 1 AND n > 1").isEmpty()
