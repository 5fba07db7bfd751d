"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators.joins import get_existing_keys
from salesmart.plans.changes.merging import (
    read_corrected_sales,
    order_details_apply_corrections,
)
from salesmart.plans.marts.monthly import employee_mart, supplier_mart
from salesmart.plans.marts.sales import (
    priced_lines,
    read_priced_lines,
    read_priced_orders,
)
from salesmart.plans.models.recommendations import product_recommendations
from salesmart.sources.tables import read_table, read_tables
from salesmart.streaming.live_marts import price_increment
from tests.support.datasets import dataset_path


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_final_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


def test_supplier_mart_prunes_unused_columns(spark, plan_of):
    folder = dataset_path("sf0.001")
    suppliers_df = read_table(spark, folder, "suppliers")
    plan = plan_of(supplier_mart(read_priced_lines(spark, folder), suppliers_df))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {" ".join(re.findall(r"(\w+):", schema)) for schema in schemas} == {
        "order_id product_id unit_price quantity discount",
        "order_id order_date",
        "product_id supplier_id",
        "supplier_id company_name",
    }
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_employee_mart_applies_window_group_limit_before_shuffle(spark, plan_of):
    folder = dataset_path("sf0.001")
    employees_df = read_table(spark, folder, "employees")
    plan = plan_of(employee_mart(read_priced_orders(spark, folder), employees_df))
    assert re.search(r"WindowGroupLimit\nInput.*\nArguments: .*, 1, Partial", plan)


def test_exploded_rows_are_never_broadcast(spark, capsys):
    product_recommendations(spark, dataset_path("sf0.001")).explain()
    [join] = re.findall(
        r"(\w+Join) \[coalesce\(circle.*position", capsys.readouterr().out
    )
    assert join == "SortMergeJoin"


def test_skewed_order_id_triggers_aqe_skew_join(spark, plan_of, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    headers_df, products_df = read_tables(
        spark, dataset_path("sf0.001"), "order_headers", "products"
    )
    lines_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS order_id",
        "xxhash64(id) AS product_id",
        "1.00 AS unit_price",
        "1 AS quantity",
        "0.00 AS discount",
    )
    sales_df = (
        priced_lines(headers_df, lines_df, products_df)
        .groupBy("month", "supplier_id")
        .count()
    )
    assert "Join(skew=true) Inner" in plan_of(sales_df)


def first_wide_operator_above(df, table):
    """Return the first join or aggregate above a table's scan in the physical plan."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    [scan_idx] = [i for i, line in enumerate(lines) if f"/{table}.parquet]" in line]
    depths = [re.search("[A-Z]", line).start() for line in lines]
    for idx in reversed(range(scan_idx)):
        if depths[idx] < min(depths[idx + 1 : scan_idx + 1]) and re.search(
            "Join|Agg", lines[idx]
        ):
            return lines[idx]


def test_large_tables_are_prefiltered_by_semi_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "999"})
    folder = dataset_path("sf0.001")
    table_names = ["order_headers", "order_details", "products"]
    headers_df, lines_df, products_df = read_tables(spark, folder, *table_names)
    for df, table in [
        (order_details_apply_corrections(spark, folder), "order_details"),
        (get_existing_keys(headers_df, lines_df, ["order_id"]), "order_headers"),
        (
            read_corrected_sales(spark, folder, F.year("order_date") == 2024)[1],
            "order_details",
        ),
        (price_increment(headers_df, lines_df, products_df), "order_headers"),
        (price_increment(headers_df, lines_df, products_df), "products"),
    ]:
        assert "LeftSemi" in first_wide_operator_above(df, table)
