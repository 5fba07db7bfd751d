"""Allocate an integer total across a group's rows by weight, so that the shares sum exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.partitioning import apply_in_bounded_partitions
from salesmart.operators.ranking import with_row_number
from salesmart.storage.scratch import materialize, materialize_with_metrics

LARGE_GROUP_THRESHOLD = 10_000


def apportion(
    df: DataFrame,
    group_key: str,
    tie_break: str,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add each row's ``share`` of its group's ``units``, in proportion to a positive ``weight``.

    Uses the largest remainder method: every row gets the integer part of its exact share, and the
    leftover units go to the largest remainders. Ties are broken by ascending ``tie_break``, nulls
    last. Small groups use a single window; large groups are ranked across multiple tasks.
    """
    df = materialize(df)
    agg_exprs = [F.count("*").alias("size"), F.sum("weight").alias("total")]
    group_stats_df = apply_in_bounded_partitions(
        df, [group_key], lambda subset_df: subset_df.groupBy(group_key).agg(*agg_exprs)
    )
    large_groups_df, metrics = materialize_with_metrics(
        group_stats_df.where(F.col("size") > large_group_threshold), n=F.count("*")
    )

    quota_columns = {"whole": _exact_share("div"), "remainder": _exact_share("%")}
    sort_keys = [F.desc("remainder"), F.asc_nulls_last(tie_break)]
    output_exprs = [
        *df.columns,
        "whole + if(position <= units - handed_out, 1, 0) AS share",
    ]

    group_window = Window.partitionBy(group_key)

    def apportion_with_window(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.withColumn("total", F.sum("weight").over(group_window))
            .withColumns(quota_columns)
            .withColumn("handed_out", F.sum("whole").over(group_window))
            .withColumn(
                "position", F.row_number().over(group_window.orderBy(sort_keys))
            )
            .selectExpr(*output_exprs)
        )

    small_group_shares_df = apply_in_bounded_partitions(
        df.join(large_groups_df, group_key, "left_anti"),
        [group_key],
        apportion_with_window,
    )
    if not metrics["n"]:
        return small_group_shares_df
    quotas_df = df.join(large_groups_df, group_key).withColumns(quota_columns)
    allocated_df = quotas_df.groupBy(group_key).agg(F.sum("whole").alias("handed_out"))
    ranked_df = lookup_join(
        with_row_number(quotas_df, [group_key], sort_keys), allocated_df, group_key
    )
    return small_group_shares_df.unionByName(ranked_df.selectExpr(*output_exprs))


def _exact_share(operator: str) -> Column:
    """Compute ``units * weight <operator> total``, falling back to decimal on 64-bit overflow."""
    bigint_expr = f"try_multiply(units, weight) {operator} total"
    decimal_expr = f"CAST(units AS decimal(19,0)) * weight {operator} total"
    return F.expr(f"coalesce({bigint_expr}, bigint({decimal_expr}))")
