"""Sales facts shared by marts and reports: priced lines and priced orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, order_month
from salesmart.functions.money import (
    pips_to_money,
    money_to_pips,
    raise_on_overflow,
    try_line_revenue_pips,
    try_sum_pips,
)
from salesmart.operators.partitioning import apply_in_bounded_partitions
from salesmart.sources.tables import Location, read_tables
from salesmart.storage.scratch import create_scratch_folder
from salesmart.storage.table import StoredTable


def priced_lines(
    headers: DataFrame, lines: DataFrame, products: DataFrame, bounded: bool = False
) -> DataFrame:
    """Enrich each line whose order exists with its month, dimension keys and ``revenue_pips``.

    Lines with unknown products are kept, with ``product_known`` false. Revenue is computed first,
    so the joins shuffle one value instead of three. Both joins are many-to-one against a plain
    scan, which lets adaptive execution split skewed order or product keys. With ``bounded``, the
    lines are counted first so that the rows joined and aggregated per task stay bounded as the
    table grows.
    """
    orders = headers.select("order_id", order_month(), "customer_id", "employee_id")
    product_lookup = _product_lookup(products)
    priced = lines.withColumn("revenue_pips", try_line_revenue_pips())

    def enrich_lines(df: DataFrame) -> DataFrame:
        return df.join(orders, "order_id").join(product_lookup, "product_id", "left")

    sales = (
        apply_in_bounded_partitions(priced, ["order_id"], enrich_lines)
        if bounded
        else enrich_lines(priced)
    )
    return sales.selectExpr(
        *lines.columns,
        "month",
        "customer_id",
        "employee_id",
        "listed IS NOT NULL AS product_known",
        "supplier_id",
        "category_id",
        raise_on_overflow("revenue_pips"),
    )


def aggregate_sales(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate monthly line revenue at product and employee grain, flagged by ``by_employee``.

    Lines are aggregated while still partitioned by order, and only the aggregates are joined to
    the products. Joining the lines first would shuffle each employee's month across all tasks.
    """
    orders = headers.select("order_id", order_month(), "employee_id")
    priced = lines.withColumn("revenue_pips", try_line_revenue_pips())
    unpivot_sql = (
        "stack(2, false, product_id, true, employee_id) AS (by_employee, party_id)"
    )
    return (
        apply_in_bounded_partitions(
            priced, ["order_id"], lambda df: df.join(orders, "order_id")
        )
        .selectExpr("month", unpivot_sql, raise_on_overflow("revenue_pips"))
        .groupBy("month", "by_employee", "party_id")
        .agg(F.sum("revenue_pips").alias("revenue_pips"))
        .join(
            _product_lookup(products),
            F.expr("party_id = product_id AND NOT by_employee"),
            "left",
        )
        .selectExpr(
            "month",
            "by_employee",
            "if(by_employee, party_id, NULL) AS employee_id",
            "listed IS NOT NULL AS product_known",
            "supplier_id",
            "category_id",
            "revenue_pips",
        )
    )


def priced_orders(
    headers: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return orders with their ``month``, ``line_count`` and ``revenue_pips``.

    Lines are pre-aggregated to one row per order, so a very large order cannot skew the join.
    With ``how="left"``, orders without lines are kept with null totals.
    """
    totals = (
        lines.withColumn("pips", try_line_revenue_pips())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"), try_sum_pips("pips").alias("revenue_pips")
        )
    )
    joined = headers.select("*", order_month()).join(totals, "order_id", how)
    return joined.selectExpr(
        "* EXCEPT (revenue_pips)", raise_on_overflow("revenue_pips")
    )


def dated_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines whose order exists, with the order's ``month``."""
    return lines.join(headers.select("order_id", order_month()), "order_id")


def read_priced_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Compute ``priced_lines`` from the staged tables at ``location``."""
    tables = read_tables(spark, location, "order_headers", "order_details", "products")
    return priced_lines(*tables, bounded=True)


def read_priced_orders(
    spark: SparkSession, location: Location, how: str = "inner"
) -> DataFrame:
    """Compute ``priced_orders`` from the staged tables at ``location``."""
    return priced_orders(
        *read_tables(spark, location, "order_headers", "order_details"), how
    )


def order_line_revenue(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Write all priced lines to ``target`` so that analysts and marts can skip the joins.

    One row per line whose order exists, with its month, customer, employee, supplier and category.
    ``gross_revenue`` is unit_price * (1 - discount) * quantity, using the billed price.
    """
    lines = read_priced_lines(spark, location).withColumns(
        {"month": format_month(), "gross_revenue": pips_to_money("revenue_pips")}
    )
    table = StoredTable(spark, target or create_scratch_folder(spark, "priced-lines"))
    table.replace(lines.drop("revenue_pips"))
    return table.read()


def read_stored_priced_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by ``order_line_revenue``, restoring ``revenue_pips`` for the marts."""
    return (
        StoredTable(spark, target)
        .read()
        .withColumn("revenue_pips", money_to_pips("gross_revenue"))
    )


def _product_lookup(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "product_id", "supplier_id", "category_id", "true AS listed"
    )
