"""Repartitioning helpers for cases where Spark's byte-based sizing creates too few partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

MERGE_GROUPS = 512
ROWS_PER_TASK = 500_000
KEY_BUCKETS = 1024


def repartition_for_fan_out(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key without coalescing small partitions, as the rows are about to fan out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A small file often holds a single row group, which only one task can read. A scan with more
    splits than cores is returned unchanged, so the shuffle never exceeds one split per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def apply_in_bounded_partitions(
    df: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key transformation with about ``ROWS_PER_TASK`` rows per task.

    Narrow rows compress so well that a task sized by bytes would group or sort tens of millions.
    Rows are therefore counted per hash bucket and repartitioned by key into enough tasks. Buckets
    with a hot key are not repartitioned and rely on partial aggregation and Spark's skew join
    handling instead. ``transform`` must process each key independently.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if total_rows <= ROWS_PER_TASK:
        return transform(df)
    num_partitions = max(
        -(-total_rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > ROWS_PER_TASK + total_rows / KEY_BUCKETS
    ]
    if not skewed_buckets:
        return transform(df.repartition(num_partitions, *key))
    non_skewed_df = df.where(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *key
    )
    return transform(non_skewed_df).unionByName(
        transform(df.where(bucket.isin(skewed_buckets)))
    )


def group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows by input partition as the first stage of a global aggregation.

    Otherwise one task would have to merge the sketches of all the others, which for a large table
    takes longer than the scan.
    """
    return df.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")
    )
