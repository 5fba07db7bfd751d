"""Compute connected components in a number of iterations logarithmic in the graph size.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and adjacency lists are
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import IterationCheckpoint


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes themselves are excluded from the result.
    """
    endpoints = edge_list_df.columns
    edges_df = edge_list_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges_checkpoint = IterationCheckpoint()
    neighbours_checkpoint = IterationCheckpoint()
    edges_df = edges_checkpoint.advance(edges_df.where("node != root").distinct())
    while True:
        min_neighbours_df = neighbours_checkpoint.advance(
            _find_min_neighbours(edges_df), open=F.count_if("unsettled")
        )
        if not neighbours_checkpoint.measured["open"]:
            return edges_df
        edges_df = edges_checkpoint.advance(
            _small_star(_large_star(edges_df, min_neighbours_df))
        )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour.

    Nodes with more than one edge have not converged and are flagged as ``unsettled``.
    """
    return (
        edges_df.selectExpr("stack(2, node, root, root, node) AS (id, neighbour)")
        .groupBy("id")
        .agg(F.min("neighbour").alias("lowest"), (F.count("*") > 1).alias("unsettled"))
        .where("lowest < id")
    )


def _large_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    return edges_df.join(min_neighbours_df, F.expr("root = id"), "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        lookup_join(edges_df, min_neighbours_df, "node")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )
