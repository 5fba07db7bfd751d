"""Ranks and running totals for groups of any size.

A window function sorts each group in one task. These operators instead range-partition the rows
into slices of about equal size, sum each slice, and offset it by the total of the preceding slices,
so even a group as large as the table is processed across all executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join_null_safe
from salesmart.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame, group: Sequence[str], measure: str, n: int = 1
) -> DataFrame:
    """Return each group's top ``n`` rows by ``measure``, with their rank as ``place``.

    Ties are all kept and nulls rank last. Spark applies a rank limit within each task before the
    shuffle, so only candidate rows are shuffled.
    """
    rank_window = Window.partitionBy(*group).orderBy(F.desc_nulls_last(measure))
    return df.withColumn("place", F.rank().over(rank_window)).where(F.col("place") <= n)


def with_preceding_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each named amount's sum over the preceding rows in the group, or 0 for the first row.

    ``order`` must be unique within a group.
    """
    sliced_df = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    # This window has one row per slice and group, so at most one per shuffle partition per group.
    slice_window = (
        Window.partitionBy(*group).orderBy("slice").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(*group, "slice")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    offsets_df = (
        sliced_df.groupBy(*group, "slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns({name: F.sum(name).over(slice_window) for name in amounts})
        .dropna(how="all", subset=list(amounts))
    )
    zero = F.lit(0)
    totals = {
        name: F.coalesce(name, zero) + F.coalesce(F.sum(amount).over(row_window), zero)
        for name, amount in amounts.items()
    }
    with_offsets_df = lookup_join_null_safe(
        sliced_df, offsets_df, [*group, "slice"], "left"
    )
    return with_offsets_df.withColumns(totals).drop("slice")


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Number each group's rows from 1 as ``position``. ``order`` must be unique within a group."""
    numbered_df = with_preceding_totals(df, group, order, {"position": F.lit(1)})
    return numbered_df.withColumn("position", F.col("position") + 1)


def value_counts(
    df: DataFrame, group: Sequence[str], measure: str, descending: bool = False
) -> DataFrame:
    """Return each group's distinct values with their ``rows`` and cumulative ``rows_before`` counts.

    Aggregating first means that even a heavily skewed value is sorted only once.
    """
    order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    counts_df = df.groupBy(*group, measure).agg(F.count("*").alias("rows"))
    return with_preceding_totals(
        counts_df, group, [order], {"rows_before": F.col("rows")}
    )


def with_rank(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Add the descending rank in each group as ``place``. Ties share a rank and nulls rank last."""
    df = materialize(df)
    ranks_df = value_counts(df, group, measure, descending=True).select(
        *group, measure, (F.col("rows_before") + 1).alias("place")
    )
    return lookup_join_null_safe(df, ranks_df, [*group, measure])


def compute_lower_medians(
    df: DataFrame, group: Sequence[str], measure: str
) -> DataFrame:
    """Return each group's ``group_rows`` and exact ``median``, the value at position ceil(n/2)."""
    counts_df = materialize(df.groupBy(*group, measure).agg(F.count("*").alias("rows")))
    group_sizes_df = counts_df.groupBy(*group).agg(F.sum("rows").alias("group_rows"))
    cumulative_df = with_preceding_totals(
        counts_df, group, [measure], {"rows_before": F.col("rows")}
    )
    return (
        lookup_join_null_safe(cumulative_df, group_sizes_df, group)
        .where(
            "2 * rows_before < group_rows AND 2 * (rows_before + rows) >= group_rows"
        )
        .select(*group, "group_rows", F.col(measure).alias("median"))
    )
