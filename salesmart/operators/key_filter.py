"""A distributed Bloom filter stored as a table, so it can scale beyond one machine's memory.

This is a split-block filter (Putze et al., 2007): each key hashes to one block (a table row) and
sets one bit in each of its words. The filter is built with an aggregation and probed with a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import all_not_null
from salesmart.storage.table import StoredTable

WORDS_PER_BLOCK = 8
# Sets half of a block's 512 bits: under 12 bits per key, and about 0.6% false positives.
KEYS_PER_BLOCK = 44


def build_key_filter(
    filter_table: StoredTable, df: DataFrame, key: Sequence[str]
) -> None:
    """Build and store a Bloom filter of the keys in ``df``, skipping keys that contain a null."""
    num_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    word_aggs = [
        F.expr(f"bit_or({_bit_mask_sql(word)})").alias(f"word_{word}")
        for word in range(WORDS_PER_BLOCK)
    ]
    hashed_df = _with_key_hashes(df.where(all_not_null(key)), key, num_blocks)
    key_types = dict(df.select(*key).dtypes)
    filter_table.replace(
        hashed_df.groupBy("block").agg(*word_aggs),
        blocks=num_blocks,
        key_types=key_types,
    )


def probe_key_filter(filter_table: StoredTable, df: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is true for all keys in the filter and rare false positives."""
    key_types = filter_table.notes["key_types"]
    key = list(key_types)
    if dict(df.select(key).dtypes) != key_types:
        raise TypeError(f"the summary was built from keys of the types {key_types}")
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask_sql(word)} != 0" for word in range(WORDS_PER_BLOCK)
    )
    might_contain = all_not_null(key) & F.expr(f"coalesce({all_bits_set}, false)")
    return (
        _with_key_hashes(df, key, filter_table.notes["blocks"])
        .join(filter_table.read(), "block", "left")
        .select(*df.columns, might_contain.alias("maybe_known"))
    )


def _with_key_hashes(df: DataFrame, key: Sequence[str], num_blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64(*key), F.lit(num_blocks))
    return df.withColumns({"block": block, "bits": F.xxhash64(F.lit("bits"), *key)})


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word}) & 63 AS int))"
