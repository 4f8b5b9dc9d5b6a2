"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, each iteration roughly
halves a path's length, and a node's neighbours are aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    id_cols = edge_list.columns
    edges = materialize(
        edge_list.select(
            F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_aware_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(edges, _min_neighbours(edges), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
