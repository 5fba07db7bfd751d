"""Traverse parent-child hierarchies of any depth, tolerating missing parents and cycles.

Pointer jumping doubles the distance covered per iteration, so a chain of n nodes takes about
log2(n) iterations. The state is one row per node; the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join, union_all
from salesmart.storage.scratch import IterationCheckpoint, materialize_with_metrics

ROOTED = "rooted"
BROKEN = "broken"
CYCLIC = "cyclic"


def find_paths_to_root(nodes_df: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``id`` to get its ``status``, ``top``, ``depth`` and ``chain``.

    A path is rooted if it ends at a null parent and broken if it ends at a missing one. If it
    reaches a cycle it is cyclic, and the other columns are null. ``chain`` lists the ids top-down.
    """
    paths_df = _with_known_parent(nodes_df).selectExpr(
        "id",
        "next",
        f"CASE WHEN parent IS NULL THEN '{ROOTED}' WHEN next IS NULL THEN '{BROKEN}' END AS status",
        "id AS top",
        "0 AS depth",
        "CAST(id AS string) AS chain",
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df, ended=F.count("status"), open=F.count("next")
        )
        resolved_dfs.append(paths_df.where("next IS NULL"))
        unresolved_df = paths_df.where("next IS NOT NULL")
        # Each iteration resolves the shortest acyclic path left, so no progress means only cycles.
        if not metrics["open"] or not metrics["ended"]:
            break
        paths_df = (
            unresolved_df.alias("low")
            .join(
                union_all([*resolved_dfs[:-1], paths_df]).alias("high"),
                F.expr("low.next = high.id"),
            )
            .selectExpr(
                "low.id",
                "high.next",
                "high.status",
                "high.top",
                "low.depth + high.depth + 1 AS depth",
                "concat(high.chain, '/', low.chain) AS chain",
            )
        )
    cyclic_df = unresolved_df.selectExpr("id", f"'{CYCLIC}' AS status")
    return (
        union_all(resolved_dfs)
        .drop("next")
        .unionByName(cyclic_df, allowMissingColumns=True)
    )


def compute_subtree_totals(
    nodes_df: DataFrame, amount_columns: Sequence[str]
) -> DataFrame:
    """Add ``total_<amount>`` to each ``id``: the sum over the node and all of its descendants.

    Each node is counted once, so all nodes in a cycle have the same total.
    """
    total_columns = {f"total_{amount}": amount for amount in amount_columns}
    state_df = _with_known_parent(nodes_df).selectExpr(
        "*",
        "id AS lowest",
        *[f"{amount} AS {total}" for total, amount in total_columns.items()],
    )
    checkpoint = IterationCheckpoint()
    state_df = checkpoint.advance(state_df)
    prev_reached_count = None
    while True:
        state_df = checkpoint.advance(
            _pointer_jump(state_df, nodes_df.columns, list(total_columns)),
            reached=F.count_if("reached"),
            relabelled=F.count_if(F.expr("reached AND relabelled")),
        )
        metrics = checkpoint.measured
        # The set of nodes reachable in 2^k steps shrinks until only nodes on cycles remain.
        if metrics["reached"] in (0, prev_reached_count) and not metrics["relabelled"]:
            break
        prev_reached_count = metrics["reached"]

    columns = [*nodes_df.columns, *total_columns]
    per_cycle = state_df.where("cycle IS NOT NULL").groupBy("cycle")
    per_cycle = per_cycle.agg(
        *[F.sum(amount).alias(total) for total, amount in total_columns.items()]
    )
    cycle_nodes_df = lookup_join(
        state_df.where("reached").drop(*total_columns), per_cycle, "cycle"
    )
    return (
        state_df.where("NOT reached")
        .select(columns)
        .unionByName(cycle_nodes_df.select(columns))
    )


def _with_known_parent(nodes_df: DataFrame) -> DataFrame:
    """Add ``next``: the parent id if that node exists, otherwise null."""
    return nodes_df.join(
        nodes_df.selectExpr("id AS next"), F.expr("parent = next"), "left"
    )


def _pointer_jump(
    state_df: DataFrame,
    passthrough_columns: Sequence[str],
    total_columns: Sequence[str],
) -> DataFrame:
    """Propagate each node's totals to its ``next`` ancestor, then double that pointer's distance.

    ``lowest`` is the minimum id on the path to ``next``. Once the path covers a whole cycle, it
    serves as the cycle's id.
    """
    types = dict(state_df.dtypes)
    ancestors_df = state_df.selectExpr(
        "id AS next", "next AS beyond", "lowest AS cycle"
    )
    incoming_totals_df = (
        state_df.where("next IS NOT NULL")
        .groupBy(F.col("next").alias("id"))
        .agg(
            F.struct([F.sum(total).alias(total) for total in total_columns]).alias(
                "received"
            )
        )
    )
    sum_exprs = [
        f"CAST({total} + coalesce(CAST(received.{total} AS {types[total]}), 0) AS {types[total]})"
        f" AS {total}"
        for total in total_columns
    ]
    return (
        state_df.drop("cycle")
        .join(ancestors_df, "next", "left")
        .join(incoming_totals_df, "id", "left")
        .selectExpr(
            *passthrough_columns,
            *sum_exprs,
            "beyond AS next",
            "least(lowest, cycle) AS lowest",
            "cycle",
            "received IS NOT NULL AS reached",
            "cycle < lowest AS relabelled",
        )
    )
