"""Merge changes into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.storage.scratch import materialize_with_metrics, temporary_folder
from salesmart.storage.table import DEFAULT_PART, StoredTable, part_name


def merge_parts(
    table: StoredTable,
    changes_df: DataFrame,
    partition_by: Column,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    **notes: Any,
) -> None:
    """Overwrite the affected partitions with ``merge_fn(current_df, changes_df)`` in one commit.

    ``partition_by`` must have bounded cardinality, such as months, and depend only on the key.
    An unpartitioned table is partitioned by its first merge.
    """
    with temporary_folder(table.spark, "merge") as scratch:
        changes_df, metrics = materialize_with_metrics(
            changes_df, scratch, parts=F.collect_set(part_name(partition_by))
        )
        affected_partitions = (
            [*metrics["parts"], DEFAULT_PART] if metrics["parts"] else []
        )
        current_df = (
            table.read(affected_partitions) if table.exists else changes_df.limit(0)
        )
        table.replace_parts(
            affected_partitions, merge_fn(current_df, changes_df), partition_by, **notes
        )
