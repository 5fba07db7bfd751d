"""Tests that compare operators with brute-force results, covering the large-group code paths."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from salesmart.operators.joins import ROWS_PER_TILE, fan_out_join
from tests.support.datasets import make_df


@pytest.fixture
def many_slices(configure):
    """Disable AQE coalescing so that small test inputs are not merged into one partition."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def scores():
    """Return (id, group, value) rows with a skewed group, a null group, ties and null values."""
    choice = random.Random(1).choice
    return [
        (n, choice([1, 1, 1, 2, None]), choice([*range(40), 7, 7, 7, None]))
        for n in range(300)
    ]


@pytest.fixture
def baskets():
    """Return many small baskets and several large ones that contain most of the items."""
    rng = random.Random(2)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [12, 12, 9, 8, 7, 7, 6]
    return {
        basket_id: sorted(rng.sample(range(13), size))
        for basket_id, size in enumerate(sizes)
    }


@pytest.fixture
def parents():
    """Return a parent map with a deep chain, an orphan, a self-loop and cycles with descendants."""
    parent_map = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        70: 999,
        71: 70,
        72: 72,
        73: 72,
    }
    for start, length in ((100, 2), (200, 8), (300, 13)):
        parent_map |= {start + n: start + (n + 1) % length for n in range(length)}
        parent_map |= {start + n: start + n - 1 for n in range(length, length + 5)}
    return parent_map


def walk_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def basket_items(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return make_df(spark, rows, basket="bigint", item="bigint")


def test_fan_out_join_returns_all_matches_and_spreads_hot_key_across_partitions(spark):
    size = 20 * ROWS_PER_TILE
    left_df = spark.range(3).selectExpr("id AS a", "1 AS key", f"{size} AS size")
    right_df = spark.range(size).selectExpr("id AS b", "1 AS key", f"{size} AS size")
    joined_df = fan_out_join(left_df, right_df, "key", "size").select(
        "a", "b", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * size
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 2
