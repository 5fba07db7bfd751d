"""Helpers to build document keys, materialize intermediate results and join them to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.storage.scratch import materialize_with_metrics

DOCUMENT_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name(label: str) -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"{label}_{uuid4().hex}"


def document_key() -> list[Column]:
    """Return the composite key (``doc``, ``variant``) that identifies and orders documents.

    Null ids sort last. Rows with the same id are distinguished by a hash of their text, which
    avoids skew even if most rows share one id. Exact duplicates have the same key.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc"
        ),
        F.xxhash64("text").alias("variant"),
    ]


def text_hash_fraction() -> Column:
    """Hash ``text`` to a number in [0, 1) for deterministic sampling."""
    return F.expr("pmod(xxhash64(text), 1000000007) / 1000000007")


def excerpt(max_chars: int) -> Column:
    """Return up to ``max_chars`` characters of ``text``, from an offset derived from its hash."""
    num_offsets = f"greatest(length(text) - {max_chars}, 0) + 1"
    return F.expr(
        f"substr(text, 1 + int(pmod(xxhash64(1, text), {num_offsets})), {max_chars})"
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``, so the optimizer cannot inline it into a loop."""
    return F.transform(F.array(value), func)[0]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a single-row generator so downstream filters do not recompute them."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def join_by_document(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on the document key. Non-key columns of ``results_df`` replace same-named columns."""
    temp_names = {name: temp_column_name(name) for name in DOCUMENT_KEY}
    keyed_df = docs.withColumns(dict(zip(temp_names.values(), document_key())))
    return (
        keyed_df.drop(
            *(name for name in results_df.columns if name not in DOCUMENT_KEY)
        )
        .join(results_df.withColumnsRenamed(temp_names), list(temp_names.values()), how)
        .drop(*temp_names.values())
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the block.

    The files are never read again and would otherwise accumulate across steps and fill the disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_count(
    df: DataFrame, folder: str | None = None, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage and count all its rows, or those matching ``condition``."""
    count = F.count("*") if condition is None else F.count_if(condition)
    with freeing_shuffles(df.sparkSession):
        materialized_df, metrics = materialize_with_metrics(
            df, folder, rows_written=count
        )
    return materialized_df, metrics["rows_written"]


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    return materialize_and_count(df, folder)[0]


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow key table if it has few enough rows; otherwise leave it to shuffle."""
    return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def materialize_keys(keys_df: DataFrame, folder: str | None = None) -> DataFrame:
    return broadcast_if_small(*materialize_and_count(keys_df, folder))
