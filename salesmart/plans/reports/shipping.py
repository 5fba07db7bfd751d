"""Shipping reports: shipper performance, open order backlog and freight allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, order_month
from salesmart.functions.money import pips_to_money, line_revenue_pips
from salesmart.operators.apportion import apportion
from salesmart.operators.partitioning import apply_in_bounded_partitions
from salesmart.plans.marts.sales import priced_orders
from salesmart.sources.tables import Location, read_tables


def shipper_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each shipper's monthly order volume, late shipments, days to ship and freight.

    An order is late if it ships after its required date. Days to ship is null if the shipped date
    precedes the order date.

    Orders are pre-aggregated by days to ship, so the exact median processes each value only once.
    """
    headers, shippers = read_tables(spark, location, "order_headers", "shippers")
    days_to_ship = F.expr(
        "if(shipped_date >= order_date, datediff(shipped_date, order_date), NULL)"
    )
    is_late = F.expr("shipped_date > required_date")
    totals = (
        headers.groupBy(order_month(), "ship_via", days_to_ship.alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count("shipped_date").alias("shipped"),
            F.count(is_late).alias("comparable"),
            F.count_if(is_late).alias("late"),
            F.sum("freight").alias("freight"),
        )
        .groupBy("month", "ship_via")
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(orders - shipped) AS unshipped_count"),
            F.expr("sum(late) AS late_count"),
            F.expr("try_divide(sum(late), sum(comparable)) AS late_share"),
            F.expr(
                "sum(days * orders) / sum(if(days IS NULL, NULL, orders)) AS mean_days"
            ),
            F.expr("percentile(days, 0.5, orders) AS median_days"),
            F.expr("CAST(sum(freight) AS decimal(18,2)) AS total_freight"),
        )
    )
    shipper_names = shippers.selectExpr(
        "shipper_id AS ship_via", "company_name AS shipper_name"
    )
    return totals.join(shipper_names, "ship_via", "left").select(
        format_month(), "ship_via", "shipper_name", *totals.columns[2:]
    )


def open_order_backlog(spark: SparkSession, location: Location) -> DataFrame:
    """Reconstruct end-of-day snapshots of open orders, overdue orders and open revenue.

    An order changes the backlog on at most three days: when it is placed, becomes overdue and
    ships. These deltas are aggregated by day, so the running total processes only one row per day.
    """
    headers, lines = read_tables(spark, location, "order_headers", "order_details")
    backlog_orders = headers.where("order_date < shipped_date OR isnull(shipped_date)")
    deltas = (
        priced_orders(backlog_orders.where("order_date IS NOT NULL"), lines, "left")
        .selectExpr(
            "*",
            "if(required_date < order_date, order_date, date_add(required_date, 1)) AS due",
            "if(due < shipped_date OR (due IS NOT NULL AND shipped_date IS NULL), 1, 0) AS slips",
        )
        .selectExpr("""stack(3, order_date, 1, 0, revenue_pips,
                        due, 0, slips, NULL,
                        shipped_date, -1, -slips, -revenue_pips)
               AS (backlog_date, open_orders, overdue_orders, open_pips)""")
    )
    measures = deltas.columns[1:]
    daily_deltas = deltas.groupBy("backlog_date").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    date_spine = headers.selectExpr(
        "min(order_date) AS first_day",
        "datediff(max(order_date), min(order_date)) AS span",
    ).selectExpr("first_day", "explode(sequence(0, span)) AS day")
    running_window = Window.orderBy("backlog_date")
    return (
        date_spine.selectExpr("date_add(first_day, day) AS backlog_date")
        .join(daily_deltas, "backlog_date", "left")
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
                for name in measures
            }
        )
        .withColumn("open_revenue", pips_to_money("open_pips"))
        .drop("open_pips")
    )


def freight_allocation(spark: SparkSession, location: Location) -> DataFrame:
    """Allocate each order's freight to its products by revenue, for joining to the fact table.

    Returns one row per order and product, using only lines with positive revenue. An order's
    allocations sum exactly to its freight.
    """
    headers, lines = read_tables(spark, location, "order_headers", "order_details")
    charges = headers.where("freight IS NOT NULL").selectExpr(
        "order_id", "freight < 0 AS refund", "bigint(abs(freight) * 100) AS units"
    )
    revenue_lines = lines.select(
        "order_id", "product_id", line_revenue_pips().alias("pips")
    ).where("pips > 0")

    def build_allocation_inputs(lines_df: DataFrame) -> DataFrame:
        weights = lines_df.groupBy("order_id", "product_id").agg(
            F.sum("pips").alias("weight")
        )
        return weights.join(charges, "order_id")

    allocation_inputs = apply_in_bounded_partitions(
        revenue_lines, ["order_id"], build_allocation_inputs
    )
    return apportion(allocation_inputs, "order_id", tie_break="product_id").select(
        "order_id",
        "product_id",
        pips_to_money("weight").alias("revenue"),
        F.expr(
            "CAST(if(refund, -share, share) * 0.01 AS decimal(12,2)) AS allocated_freight"
        ),
    )
