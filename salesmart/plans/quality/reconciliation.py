"""Reconciliation of the order lines, revenue and months excluded from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, order_month
from salesmart.functions.money import line_revenue_pips, money_sum
from salesmart.operators.joins import lookup_join_null_safe
from salesmart.operators.ranking import top_n_per_group
from salesmart.plans.marts.monthly import TOTAL_REVENUE_COLUMN, monthly_revenue
from salesmart.plans.marts.sales import read_priced_lines, read_priced_orders
from salesmart.sources.tables import Location, read_tables
from salesmart.storage.scratch import materialize


def mart_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile all order lines and their revenue against the supplier mart.

    Returns one row per month and line status (``fate``). The status is the first that applies:
    no_order, no_product, no_supplier, no_revenue or counted. A month's counted revenue equals its
    total in the mart.
    """
    headers, lines, products, suppliers = read_tables(
        spark, location, "order_headers", "order_details", "products", "suppliers"
    )
    orders = headers.select("order_id", order_month(), F.lit(True).alias("has_order"))
    product_lookup = products.join(
        suppliers.selectExpr("supplier_id", "true AS has_supplier"),
        "supplier_id",
        "left",
    ).selectExpr("product_id", "true AS has_product", "has_supplier")
    line_status = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnull("has_product"), "no_product")
        .when(F.isnull("has_supplier"), "no_supplier")
        .when(F.isnull("revenue_pips"), "no_revenue")
        .otherwise("counted")
    )
    return (
        lines.withColumn("revenue_pips", line_revenue_pips())
        .join(orders, "order_id", "left")
        .join(product_lookup, "product_id", "left")
        .groupBy("month", line_status.alias("fate"))
        .agg(
            F.count("*").alias("line_count"), money_sum("revenue_pips").alias("revenue")
        )
        .withColumn("month", format_month())
    )


def vanished_winners(spark: SparkSession, location: Location) -> DataFrame:
    """Explain the months missing from the top-category and top-employee marts.

    Returns one row per top-ranked entry that was dropped for a null or unmatched id, along with
    the month's highest revenue among the ids present in the dimension table.
    """
    categories, employees = read_tables(spark, location, "categories", "employees")
    category_sales = read_priced_lines(spark, location).where("product_known")
    employee_sales = read_priced_orders(spark, location)
    totals = _winner_candidates("category", category_sales, categories).unionByName(
        _winner_candidates("employee", employee_sales, employees)
    )
    top_ranked = materialize(
        top_n_per_group(totals, ["mart", "month", "known"], TOTAL_REVENUE_COLUMN)
    )
    max_known_revenue = (
        top_ranked.where("known")
        .groupBy("mart", "month")
        .agg(F.max(TOTAL_REVENUE_COLUMN).alias("best_known_revenue"))
    )
    reason = (
        F.when(F.isnull("winner_id"), "null_key")
        .otherwise("unknown_key")
        .alias("reason")
    )
    return (
        lookup_join_null_safe(
            top_ranked.where("NOT known"), max_known_revenue, ["mart", "month"], "left"
        )
        .where(
            f"best_known_revenue IS NULL OR {TOTAL_REVENUE_COLUMN} >= best_known_revenue"
        )
        .select(
            "mart",
            format_month(),
            "winner_id",
            reason,
            TOTAL_REVENUE_COLUMN,
            "best_known_revenue",
        )
    )


def _winner_candidates(mart: str, sales: DataFrame, dimension: DataFrame) -> DataFrame:
    join_key = f"{mart}_id"
    return (
        monthly_revenue(sales, join_key)
        .join(dimension.selectExpr(join_key, "true AS known"), join_key, "left")
        .selectExpr(
            f"'{mart}' AS mart",
            "month",
            f"{join_key} AS winner_id",
            "known IS TRUE AS known",
            TOTAL_REVENUE_COLUMN,
        )
    )
