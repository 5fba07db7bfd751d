"""Tests that estimates and samples stay within their documented error bounds."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.definitions import get_sql_definitions
from salesmart.operators.key_filter import build_key_filter, probe_key_filter
from salesmart.plans.sketches import estimates, screening
from salesmart.schema import TABLES
from salesmart.storage.table import StoredTable
from tests.support.datasets import read_folder
from tests.support.staging_model import parse_record

PRICED_LINES = f"({get_sql_definitions()['order_line_revenue']})"


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_heavy_hitters(rows, counts):
    total = counts.total()
    assert {row.key_text for row in rows} >= {
        key for key, n in counts.items() if n * 100 >= total
    }
    for row in rows:
        assert row.total_rows == total
        assert counts[row.key_text] * 200 >= total
        assert abs(row.estimated_rows - counts[row.key_text]) * 500 <= total


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    rows = estimates.approx_heavy_keys(spark, folder).collect()
    for table, column in estimates.HEAVY_HITTER_COLUMNS:
        values = [
            str(row[column])
            for row in read_folder(folder, table)
            if row[column] is not None
        ]
        assert_heavy_hitters(
            [row for row in rows if row.column_name == column], Counter(values)
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    keys_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    counts = Counter(str(row.key) for row in keys_df.collect())
    assert_heavy_hitters(
        estimates.find_heavy_hitters(keys_df, "key", 0.01).collect(), counts
    )


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    expected = {}
    for name, spec in TABLES.items():
        rows = read_folder(folder, name)
        for column, sql_type in spec.types.items():
            values = [row[column] for row in rows if row[column] is not None]
            stats = (None, None, None)
            if values and sql_type == "string":
                stats = (None, None, max(map(len, values)))
            elif values:
                stats = (str(min(values)), str(max(values)), None)
            null_count = len(rows) - len(values)
            expected[name, column] = (
                len(rows),
                null_count,
                *stats,
                approx_count(len(set(values))),
            )
    actual = estimates.approx_column_profile(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_key_filter_has_no_false_negatives(spark, folder):
    staged_keys = {tuple(row.values()) for row in read_folder(folder, "order_details")}
    incoming_keys = {
        record["record_id"]: tuple(row.values())
        for record in read_folder(folder, "source_records")
        if record["source_table"] == "order_details"
        and (row := parse_record(record["csv_text"], "order_details"))
    }
    results = dict(screening.approx_staged_key_filter(spark, folder).collect())
    assert results.keys() == incoming_keys.keys()
    new_key_results = {}
    for record_id, key in incoming_keys.items():
        if None in key or key in staged_keys:
            assert results[record_id] is (None not in key)
        else:
            assert (
                new_key_results.setdefault(key, results[record_id])
                is results[record_id]
            )
    assert sum(new_key_results.values()) <= 0.02 * len(new_key_results) + 5


def test_stored_key_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    build_key_filter(StoredTable(spark, str(tmp_path)), spark.range(100_000), ["id"])
    key_filter = StoredTable(spark, str(tmp_path))
    assert (
        probe_key_filter(key_filter, spark.range(100_000))
        .where("NOT maybe_known")
        .isEmpty()
    )
    assert (
        probe_key_filter(key_filter, spark.range(100_000, 200_000))
        .where("maybe_known")
        .count()
        < 1000
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 100_000
    )
    with pytest.raises(TypeError):
        probe_key_filter(key_filter, spark.range(1).selectExpr("int(id) AS id"))


def test_sample_is_uniform_and_independent_of_row_order(spark):
    orders_df = spark.range(100_000).selectExpr(
        "id AS order_id", "DATE '2024-01-01' AS order_date"
    )
    sample_ids, reordered_sample_ids = (
        sorted(row.order_id for row in screening.sample_orders(df, 100).collect())
        for df in (
            orders_df,
            orders_df.repartition(3).sortWithinPartitions(F.desc("order_id")),
        )
    )
    assert sample_ids == reordered_sample_ids
    assert 450 < sum(order_id < 50_000 for order_id in sample_ids) < 550
