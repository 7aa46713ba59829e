"""Compute connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
is logarithmic in the longest path length, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.joins import with_group_aggregates
from fizzlake.sources.storage import materialize


def find_connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its component.

    ``input_edges_df`` has two columns of non-null nodes. The result has the columns ``node`` and
    ``root`` and excludes nodes that are their own root.
    """
    edges_df = _orient_edges(input_edges_df)
    while not _has_converged(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Materialize distinct edges, directed from the larger ``node`` to the smaller ``root``."""
    pairs_df = edges_df.toDF("a", "b").filter(F.col("a") != F.col("b"))
    directed_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return materialize(directed_df.distinct())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    bidirectional_df = edges_df.union(edges_df.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    neighbours_df = with_group_aggregates(
        bidirectional_df, ["centre"], smallest=F.min("neighbour")
    )
    larger_neighbours_df = neighbours_df.filter(F.col("neighbour") > F.col("centre"))
    return _orient_edges(
        larger_neighbours_df.select("neighbour", F.least("centre", "smallest"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(edges_df, ["node"], smallest=F.min("root"))
    return _orient_edges(
        neighbours_df.select(F.explode(F.array("node", "root")), "smallest")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
