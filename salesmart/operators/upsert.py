"""Deduplicate and upsert by key, replacing a key's existing rows with its latest record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join

# Version columns that order a key's records. Null for rows that did not come from a change record.
VERSION_TYPES = {"batch_date": "date", "record_id": "bigint"}


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = tuple(VERSION_TYPES)
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def upsert(
    current_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``current_df`` after upserting ``changes_df``, whose keys must not contain nulls.

    All rows of a changed key are replaced by its latest version, which may be the existing one.
    Applying changes is therefore idempotent and order-independent.
    """
    changes_df = changes_df.select(*current_df.columns)
    unversioned_df = current_df.where("record_id IS NULL")
    unchanged_df = lookup_join(
        unversioned_df, changes_df.select(*key).distinct(), list(key), "left_anti"
    )
    latest_df = latest_per_key(
        current_df.where("record_id IS NOT NULL").unionByName(changes_df), key
    )
    return latest_df.unionByName(unchanged_df)


def with_default_version(df: DataFrame) -> DataFrame:
    """Add null version columns so that an unversioned table can be passed to ``upsert``."""
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in VERSION_TYPES.items()}
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key]
    selected_row = agg_func(
        F.expr(f"struct({', '.join(value_cols)})"), F.struct(*order)
    ).alias("picked")
    return (
        df.groupBy(*key)
        .agg(selected_row)
        .selectExpr(*key, "picked.*")
        .selectExpr(*df.columns)
    )
