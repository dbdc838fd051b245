"""Connected components of a graph given as a table of edges.

This follows the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and even a long
chain converges in a logarithmic number of iterations.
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
)

from hazecast.operators.skew import skew_aware_join
from hazecast.sources.scratch import truncate_lineage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same type. Edges are treated as undirected.
    """
    node_cols = edges.columns
    graph = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    graph = truncate_lineage(graph.filter("high != low").distinct())
    while not _has_converged(graph):
        graph = truncate_lineage(_small_star(truncate_lineage(_large_star(graph))))
    return graph.select(col("high").alias("node"), col("low").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.filter("is_high = 1 AND n > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Map each node (``node_col``) with a smaller neighbour to its smallest one (``least``)."""
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
