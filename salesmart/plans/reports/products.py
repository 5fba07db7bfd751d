"""Product reports: top sellers, stock cover, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month
from salesmart.functions.money import line_revenue_pips, money_sum
from salesmart.operators.baskets import (
    find_frequent_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from salesmart.operators.joins import lookup_join_null_safe
from salesmart.operators.ranking import top_n_per_group, with_preceding_totals
from salesmart.plans.marts.monthly import supplier_names
from salesmart.plans.marts.sales import dated_lines
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.storage.scratch import materialize


def top_products_per_category(
    spark: SparkSession, location: Location, places: int = 3
) -> DataFrame:
    """List each category's top products per month, including ties, with their share of its revenue.

    Lines are aggregated before the product join, so even a best seller contributes only one row
    per month to that join.
    """
    headers, lines, products, categories = read_tables(
        spark, location, "order_headers", "order_details", "products", "categories"
    )
    priced_lines = lines.dropna().withColumn("revenue_pips", line_revenue_pips())
    product_categories = products.select("product_id", "category_id").dropna()
    sales = materialize(
        dated_lines(headers, priced_lines)
        .groupBy("month", "product_id")
        .agg(money_sum("revenue_pips").alias("revenue"))
        .join(product_categories, "product_id")
    )
    group_keys = ["month", "category_id"]
    totals = sales.groupBy(group_keys).agg(F.sum("revenue").alias("category_revenue"))
    return (
        lookup_join_null_safe(
            top_n_per_group(sales, group_keys, "revenue", places), totals, group_keys
        )
        .join(categories, "category_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            format_month(),
            "category_id",
            "category_name",
            "product_id",
            "product_name",
            "revenue",
            F.col("place").alias("product_rank"),
            F.expr("try_divide(double(revenue), category_revenue)").alias(
                "category_share"
            ),
        )
    )


def product_stock_cover(
    spark: SparkSession, location: Location, days: int = 90
) -> DataFrame:
    """Report each product's days of stock cover, reorder status and supplier.

    Returns one row per product that is not discontinued. Days of cover is the units in stock and on
    order divided by the average daily units sold over the latest ``days`` days of orders.
    """
    products, suppliers, headers, lines = read_tables(
        spark, location, "products", "suppliers", "order_headers", "order_details"
    )
    period_start = headers.agg(F.date_sub(F.max("order_date"), days - 1)).scalar()
    recent_sales = (
        lines.where("quantity > 0")
        .join(
            headers.where(F.col("order_date") >= period_start), "order_id", "left_semi"
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    return (
        products.where("coalesce(discontinued, 0) = 0")
        .join(recent_sales, "product_id", "left")
        .join(supplier_names(suppliers), "supplier_id", "left")
        .fillna(0, ["units_in_stock", "units_on_order", "units_sold"])
        .selectExpr(
            "product_id",
            "supplier_id",
            "supplier_name",
            "bigint(units_in_stock) + units_on_order AS units_available",
            "units_sold",
            f"try_divide(units_available * {days}, units_sold) AS days_of_cover",
            "coalesce(units_available <= reorder_level, false) AS needs_reorder",
        )
    )


def product_abc(spark: SparkSession, location: Location) -> DataFrame:
    """Prioritise products by assigning ABC classes based on cumulative revenue share.

    Returns one row per product with positive revenue. Class A covers the first 80% of revenue, B
    the next 15%, and C the rest.
    """
    products, lines = read_tables(spark, location, "products", "order_details")
    product_revenue = materialize(
        lines.groupBy("product_id")
        .agg(money_sum(line_revenue_pips()).alias("revenue"))
        .join(products.select("product_id"), "product_id")
        .where("revenue > 0")
    )
    ranked = with_preceding_totals(
        product_revenue,
        group=[],
        order=[F.desc("revenue"), "product_id"],
        amounts={"products_before": F.lit(1), "revenue_before": F.col("revenue")},
    )
    return ranked.withColumn(
        "total", product_revenue.agg(F.sum("revenue")).scalar()
    ).selectExpr(
        "product_id",
        "revenue",
        "products_before + 1 AS revenue_position",
        "double(revenue_before + revenue) / total AS cumulative_share",
        """CASE WHEN revenue_before * 100 < total * 80 THEN 'A'
                WHEN revenue_before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class""",
    )


def products_bought_together(
    spark: SparkSession, location: Location, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, for cross-selling.

    Confidence is the fraction of one product's orders that also contain the other. Lift is the
    ratio of observed co-occurrence to that expected by chance. There is no limit on order size.
    """
    items, order_count = _read_baskets(spark, location)
    frequent_items = find_frequent_items(items, min_orders)
    return (
        find_frequent_pairs(items, frequent_items, min_orders)
        .join(frequent_items.toDF("item_a", "orders_a"), "item_a")
        .join(frequent_items.toDF("item_b", "orders_b"), "item_b")
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "baskets AS pair_orders",
            "orders_a",
            "orders_b",
            "baskets / orders_a AS confidence_a_to_b",
            "baskets / orders_b AS confidence_b_to_a",
            f"double(baskets) * {order_count} / (double(orders_a) * orders_b) AS lift",
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    location: Location,
    one_order_in: int = 200,
    min_orders: int = 5,
) -> DataFrame:
    """Find frequent product itemsets of any size, for bundling.

    Returns one row per itemset that has a support of at least ``1 / one_order_in`` and appears in
    at least ``min_orders`` orders, with its exact order count.
    """
    items, order_count = _read_baskets(spark, location)
    min_support_count = max(min_orders, -(-order_count // one_order_in))
    return find_frequent_itemsets(items, min_support_count).selectExpr(
        "array_join(CAST(item_set AS array<string>), ',') AS product_ids",
        "size(item_set) AS set_size",
        "baskets AS order_count",
        f"baskets / {order_count} AS support",
    )


def _read_baskets(spark: SparkSession, location: Location) -> tuple[DataFrame, int]:
    """Return the distinct non-null (order, product) pairs and the number of orders they cover."""
    lines = read_table(spark, location, "order_details")
    items = (
        lines.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )
    items = materialize(items)
    return items, items.select("basket").distinct().count()
