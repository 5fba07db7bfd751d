"""Refresh the supplier mart incrementally, without rescanning the whole fact table.

Staging is insert-only, so counted lines never change and totals are additive. A line whose order,
product or supplier is missing stays pending and is retried on each refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, order_month
from salesmart.functions.money import MONEY_TYPE, pips_to_money, line_revenue_pips
from salesmart.operators.joins import lookup_join_null_safe, filter_by_batch_keys
from salesmart.plans.marts.monthly import TOTAL_REVENUE_COLUMN, supplier_names
from salesmart.plans.staging.area import StagingArea
from salesmart.plans.staging.batches import stage_day_by_day
from salesmart.plans.staging.keys import sieve_for
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.storage.merge import merge_parts
from salesmart.storage.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from salesmart.storage.table import StoredTable

_INPUT_TABLES = ("order_details", "order_headers", "products", "suppliers")
# The mart's inputs, plus the parent tables that staging validates them against.
_STAGED_TABLES = (*_INPUT_TABLES, "shippers", "categories", "customers", "employees")
_PENDING_SCHEMA = (
    "order_id bigint, product_id bigint, line_count bigint, revenue_pips bigint"
)


def add_supplier_totals(
    mart: StoredTable, totals_df: DataFrame, **metadata: object
) -> None:
    """Add line counts and revenue per month and supplier to a mart partitioned by month."""

    def merge_totals(current_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            current_df.unionByName(new_df)
            .groupBy("month", "supplier_id", "supplier_name")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum(TOTAL_REVENUE_COLUMN)
                .cast(MONEY_TYPE)
                .alias(TOTAL_REVENUE_COLUMN),
            )
        )

    merge_parts(mart, totals_df, F.col("month"), merge_totals, **metadata)


def refresh_supplier_mart(mart: StoredTable, staging: StagingArea) -> None:
    """Apply newly staged batches to the mart. This is a no-op if it is already up to date."""
    processed_partitions = set(mart.notes.get("absorbed", []))
    all_partitions = processed_partitions.union(
        *[staging.parts(name) for name in _INPUT_TABLES]
    )
    if mart.exists and all_partitions == processed_partitions:
        return

    headers_df, products_df, suppliers_df = map(
        staging.read, ("order_headers", "products", "suppliers")
    )
    new_partitions = set(staging.parts("order_details")) - processed_partitions
    lines_df = staging.read("order_details", new_partitions).dropna(
        subset=["order_id", "product_id"]
    )
    lines_df = lines_df.select(
        "order_id",
        "product_id",
        F.lit(1).alias("line_count"),
        line_revenue_pips().alias("revenue_pips"),
    )
    with temporary_folder(staging.spark, "refresh") as scratch_folder:
        if mart.exists:
            previous_sums_df = staging.spark.read.schema(_PENDING_SCHEMA).parquet(
                mart.notes["sums"]
            )
            lines_df = lines_df.unionByName(
                previous_sums_df.where("order_id IS NOT NULL")
            )
            headers_df = _get_referenced_orders(lines_df, headers_df, scratch_folder)
        sums_df = _aggregate_lines(lines_df, headers_df, products_df, suppliers_df)
        sums_path = mart.write(sums_df)
    totals_df = (
        staging.spark.read.schema(sums_df.schema)
        .parquet(sums_path)
        .join(supplier_names(suppliers_df), "supplier_id")
        .withColumn(TOTAL_REVENUE_COLUMN, pips_to_money("revenue_pips"))
        .select(
            "month", "supplier_id", "supplier_name", "line_count", TOTAL_REVENUE_COLUMN
        )
    )
    add_supplier_totals(
        mart, totals_df, absorbed=sorted(all_partitions), sums=sums_path
    )


def _get_referenced_orders(
    lines_df: DataFrame, headers_df: DataFrame, scratch_folder: str
) -> DataFrame:
    """Return the orders referenced by ``lines_df``, prefiltering most others out during the scan.

    The candidates are materialized, or Spark would move the exact match ahead of the prefilter.
    """
    prefilter = sieve_for(lines_df.selectExpr("xxhash64(order_id)"), lines_df.count())
    candidates_df = prefilter.passing(
        headers_df.select("order_id", "order_date"), "xxhash64(order_id)"
    )
    return filter_by_batch_keys(
        materialize(candidates_df, scratch_folder), lines_df, ["order_id"]
    ).hint("rebalance")


def _aggregate_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    products_df: DataFrame,
    suppliers_df: DataFrame,
) -> DataFrame:
    """Aggregate matched lines by month and supplier, and pending lines by order and product."""
    orders_df = headers_df.select(
        "order_id", order_month(), F.lit(True).alias("has_order")
    )
    matched_products_df = products_df.join(suppliers_df, "supplier_id", "left_semi")
    is_matched = F.expr("has_order IS NOT NULL AND supplier_id IS NOT NULL")
    grain = [
        F.when(is_matched, F.col(name)).alias(name) for name in ("month", "supplier_id")
    ]
    grain += [
        F.when(~is_matched, F.col(name)).alias(name)
        for name in ("order_id", "product_id")
    ]
    return (
        lines_df.join(orders_df, "order_id", "left")
        .join(
            matched_products_df.select("product_id", "supplier_id"),
            "product_id",
            "left",
        )
        .groupBy(grain)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue_pips").alias("revenue_pips"),
        )
    )


def supplier_revenue_incremental(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the supplier mart, then refresh it after staging each daily export batch.

    Only months with new lines are rewritten. The result matches a full rebuild, plus an
    ``added_lines`` column counting the lines added to each row in this run.
    """
    root = target or create_scratch_folder(spark, "incremental")
    specs = [spec for name, spec in TABLES.items() if name in _STAGED_TABLES]
    staging = StagingArea(spark, f"{root}/staging", seed=folder, specs=specs)
    mart = StoredTable(spark, f"{root}/mart")
    refresh_supplier_mart(mart, staging)
    baseline_df = mart.read().selectExpr(
        "month", "supplier_id", "line_count AS lines_at_start"
    )
    baseline_df = materialize(baseline_df)

    exports_df = read_exports(spark, folder).where(
        F.col("source_table").isin(*_STAGED_TABLES)
    )
    for _ in stage_day_by_day(staging, exports_df):
        refresh_supplier_mart(mart, staging)

    added_lines = F.expr("line_count - coalesce(lines_at_start, 0)")
    return lookup_join_null_safe(
        mart.read(), baseline_df, ["month", "supplier_id"], "left"
    ).select(
        format_month(),
        "supplier_id",
        "supplier_name",
        TOTAL_REVENUE_COLUMN,
        added_lines.alias("added_lines"),
    )
