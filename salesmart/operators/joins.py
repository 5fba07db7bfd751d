"""Join and union helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.partitioning import repartition_for_fan_out

ROWS_PER_TILE = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when none of the columns is null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup DataFrame that was just aggregated or joined on the same key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A lookup side
    that is already partitioned by the join key would prevent that, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left ``lookup_join`` in which null keys match each other."""
    aliases = {column: f"summary_{column}" for column in keys}
    condition = F.expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in aliases.items())
    )
    return lookup_join(df, lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def force_shuffle_join(exploded_df: DataFrame) -> DataFrame:
    """Force the next join to be a shuffle sort-merge join.

    Spark estimates the size of exploded rows from the input to the explode, and would broadcast
    them regardless of their actual size.
    """
    return exploded_df.hint("merge")


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of a large table whose key occurs in the batch.

    An outer or anti join from the batch would shuffle the whole table. A semi join filters the
    table without shuffling it whenever the batch's keys are small enough to broadcast.
    """
    return lookup_join(table_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def get_new_rows(
    batch_df: DataFrame, table_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the table. Keys containing a null never match."""
    return lookup_join(
        batch_df, get_existing_keys(table_df, batch_df, keys), keys, "left_anti"
    ).select(*batch_df.columns)


def get_existing_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the distinct batch keys that exist in the table, reading only its key columns."""
    return filter_by_batch_keys(table_df.select(*keys), batch_df, keys).distinct()


def fan_out_join(
    left_df: DataFrame, right_df: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Perform a salted many-to-many join, spreading its intended fan-out across all executors.

    Both sides must have ``size_column``, the number of right rows per key. Right rows are hashed
    into tiles (salt buckets) and each left row is replicated to every tile, so no single task has
    to produce all the matches for a hot key.
    """

    def repartition_by_tile(df: DataFrame, tile_index: Column) -> DataFrame:
        tiled_df = df.withColumn("tile", tile_index).withColumn(
            "tile", F.struct(key, "tile")
        )
        return repartition_for_fan_out(tiled_df.drop(size_column), "tile")

    n_tiles = F.ceil(F.col(size_column) / ROWS_PER_TILE)
    replicated_df = repartition_by_tile(
        left_df, F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    salted_df = repartition_by_tile(
        right_df, F.pmod(F.xxhash64(*right_df.columns), n_tiles)
    )
    return (
        force_shuffle_join(replicated_df).join(salted_df.drop(key), "tile").drop("tile")
    )


def tiled_join(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join like ``fan_out_join``, for keys that may be skewed on either or both sides.

    Each side is hashed into tiles, and each left-right pair of a key's tiles is joined in one task.
    """
    sides = {"left": left_df, "right": right_df}
    keys_df = union_all(
        df.selectExpr(*keys, f"'{side}' AS side") for side, df in sides.items()
    )
    count_exprs = [
        f"ceil(count_if(side = '{side}') / {ROWS_PER_TILE}) AS {side}_tiles"
        for side in sides
    ]
    tile_counts_df = (
        keys_df.groupBy(*keys)
        .agg(*map(F.expr, count_exprs))
        .where("least(left_tiles, right_tiles) > 0")
    )
    salted_keys = [*keys, "left_tile", "right_tile"]

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salted_df = lookup_join(df, tile_counts_df, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_tiles")).alias(
                f"{side}_tile"
            ),
            F.expr(
                f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile"
            ),
        )
        return repartition_for_fan_out(salted_df, *salted_keys)

    joined_df = force_shuffle_join(salt_and_replicate("left", "right")).join(
        salt_and_replicate("right", "left"), salted_keys
    )
    return joined_df.drop("left_tile", "right_tile")
