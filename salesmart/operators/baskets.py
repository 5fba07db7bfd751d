"""Exact frequent itemset mining. The input must be distinct (``basket``, ``item``) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import fan_out_join, lookup_join, union_all
from salesmart.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

LARGE_BASKET_THRESHOLD = 512


def find_frequent_items(items_df: DataFrame, min_support: int) -> DataFrame:
    """Return the items that occur in at least ``min_support`` baskets, counted in ``baskets``."""
    counts_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    return materialize(counts_df.where(F.col("baskets") >= min_support))


def find_frequent_pairs(
    items_df: DataFrame,
    frequent_df: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that share at least ``min_support`` ``baskets``.

    Only baskets within the size threshold are collected into arrays. Among larger baskets, each
    item's ``min_support - 1`` largest are deferred during candidate generation. A frequent pair
    still co-occurs in at least one other basket, and the deferred baskets are then checked for
    each candidate. A very large basket is thus fully counted through lookups, without generating
    a quadratic number of pairs.
    """
    items_df = items_df.join(frequent_df, "item", "left_semi")
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df, metrics = materialize_with_metrics(
        sizes_df.where(F.col("size") > large_basket_threshold), n=F.count("*")
    )
    cooccurrences_df = (
        _collect_basket_items(items_df.join(large_baskets_df, "basket", "left_anti"))
        .selectExpr("items", "posexplode(items) AS (at, item_a)")
        .selectExpr("item_a", "explode(slice(items, at + 2, size(items))) AS item_b")
    )
    if metrics["n"]:
        pairs_df = _add_large_basket_counts(
            cooccurrences_df,
            materialize(items_df.join(large_baskets_df, "basket")),
            min_support,
        )
    else:
        pairs_df = _count_cooccurrences(cooccurrences_df)
    return pairs_df.where(F.col("baskets") >= min_support)


def find_frequent_itemsets(items_df: DataFrame, min_support: int) -> DataFrame:
    """Return every sorted ``item_set``, of any size, found in at least ``min_support`` ``baskets``.

    Each iteration extends only the known frequent itemsets, using the frequent items that follow
    them in a basket. Identical baskets and identical suffixes are aggregated into one weighted row.
    A basket's array holds only frequent items, of which there are at most rows / ``min_support``.
    """
    frequent_df = find_frequent_items(items_df, min_support)
    level_df = frequent_df.selectExpr("array(item) AS item_set", "baskets")
    suffixes_df = (
        _collect_basket_items(items_df.join(frequent_df, "item", "left_semi"))
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
        .selectExpr("slice(items, 1, 0) AS item_set", "items", "baskets")
    )
    level_dfs = [level_df]
    checkpoint = IterationCheckpoint()
    while True:
        suffixes_df = checkpoint.advance(
            _extend_itemsets(suffixes_df)
            .join(level_df, "item_set", "left_semi")
            .where("at + 1 < size(items)")
            .groupBy(
                "item_set", F.expr("slice(items, at + 2, size(items))").alias("items")
            )
            .agg(F.sum("baskets").alias("baskets"))
        )
        counts_df = (
            _extend_itemsets(suffixes_df)
            .groupBy("item_set")
            .agg(F.sum("baskets").alias("baskets"))
        )
        level_df, metrics = materialize_with_metrics(
            counts_df.where(F.col("baskets") >= min_support), sets=F.count("*")
        )
        if not metrics["sets"]:
            return union_all(level_dfs)
        level_dfs.append(level_df)


def _collect_basket_items(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _extend_itemsets(suffixes_df: DataFrame) -> DataFrame:
    return suffixes_df.selectExpr("*", "posexplode(items) AS (at, item)").withColumn(
        "item_set", F.expr("concat(item_set, array(item))")
    )


def _count_cooccurrences(cooccurrences_df: DataFrame) -> DataFrame:
    return cooccurrences_df.groupBy("item_a", "item_b").agg(
        F.count("*").alias("baskets")
    )


def _add_large_basket_counts(
    cooccurrences_df: DataFrame, large_basket_items_df: DataFrame, min_support: int
) -> DataFrame:
    """Count pairs across both the small-basket co-occurrences and the large baskets."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_df = materialize(
        large_basket_items_df.withColumn("nth", F.row_number().over(size_window))
        .where(F.col("nth") < min_support)
        .select("basket", "item")
    )
    remaining_df = large_basket_items_df.join(
        deferred_df, ["basket", "item"], "left_anti"
    ).drop("size")
    remaining_df = lookup_join(
        remaining_df,
        remaining_df.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )
    join_sides = [
        remaining_df.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    ]
    large_basket_pairs_df = (
        fan_out_join(*join_sides, "basket", "size")
        .where("item_a < item_b")
        .drop("basket")
    )
    pairs_df = _count_cooccurrences(cooccurrences_df.unionByName(large_basket_pairs_df))

    deferred_by_item_df = deferred_df.groupBy("item").agg(
        F.collect_list("basket").alias("held")
    )
    pairs_df = lookup_join(
        pairs_df, deferred_by_item_df.toDF("item_a", "held_a"), "item_a", "left"
    )
    pairs_df = lookup_join(
        pairs_df, deferred_by_item_df.toDF("item_b", "held_b"), "item_b", "left"
    )
    max_extra_support = F.expr(
        "least(nvl(array_size(held_a), 0), nvl(array_size(held_b), 0))"
    )
    membership_df = large_basket_items_df.selectExpr("basket", "item", "true")
    return (
        pairs_df.where(F.col("baskets") + max_extra_support >= min_support)
        .withColumn("basket", F.explode_outer(F.array_union("held_a", "held_b")))
        .join(
            membership_df.toDF("basket", "item_a", "has_a"),
            ["basket", "item_a"],
            "left",
        )
        .join(
            membership_df.toDF("basket", "item_b", "has_b"),
            ["basket", "item_b"],
            "left",
        )
        .groupBy("item_a", "item_b")
        .agg(F.expr("max(baskets) + count_if(has_a AND has_b)").alias("baskets"))
    )
