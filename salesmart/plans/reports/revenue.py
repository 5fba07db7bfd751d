"""Revenue by period, category, supplier and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month
from salesmart.functions.money import (
    MONEY_TYPE,
    pips_to_money,
    hundredths,
    line_revenue_pips,
    money_sum,
    coalesce_zero,
)
from salesmart.operators.joins import lookup_join
from salesmart.plans.marts.monthly import TOTAL_REVENUE_COLUMN, monthly_revenue
from salesmart.plans.marts.sales import (
    dated_lines,
    read_priced_lines,
    read_priced_orders,
)
from salesmart.sources.tables import Location, read_table, read_tables

ROLLUP_GRAINS = {
    "month_category": ("order_year", "order_month", "category_id"),
    "month": ("order_year", "order_month"),
    "year_category": ("order_year", "category_id"),
    "year": ("order_year",),
    "category": ("category_id",),
    "total": (),
}


def revenue_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up lines, orders and revenue by month, year and category, with subtotals for dashboards.

    Columns outside a row's ``grain`` are null; use the grain to distinguish these from data nulls.

    Each order belongs to one month, so order counts are additive over time. Orders are therefore
    counted once per month, with and without category, and every subtotal is summed from that small
    monthly aggregate.
    """
    headers, lines, products = read_tables(
        spark, location, "order_headers", "order_details", "products"
    )
    per_order = (
        lines.where("order_id IS NOT NULL")
        .withColumn("revenue_pips", line_revenue_pips())
        .join(products.select("product_id", "category_id"), "product_id")
        .groupingSets(
            [["order_id", "category_id"], ["order_id"]], "order_id", "category_id"
        )
        .agg(
            (F.grouping("category_id") == 0).alias("by_category"),
            F.count("*").alias("line_count"),
            F.lit(1).alias("order_count"),
            F.sum("revenue_pips").alias("revenue_pips"),
        )
    )
    order_periods = headers.selectExpr(
        "order_id", "year(order_date) AS order_year", "month(order_date) AS order_month"
    )
    dimensions = ROLLUP_GRAINS["month_category"]
    measures = ("line_count", "order_count", "revenue_pips")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    per_month = (
        per_order.join(order_periods, "order_id")
        .groupBy(*dimensions, "by_category")
        .agg(*sum_exprs)
    )

    stack_args = ", ".join(
        f"'{grain}', {'category_id' in grain_columns}, "
        + ", ".join(
            column if column in grain_columns else "NULL" for column in dimensions
        )
        for grain, grain_columns in ROLLUP_GRAINS.items()
    )
    stack_expr = f"stack({len(ROLLUP_GRAINS)}, {stack_args}) AS (grain, wanted, {', '.join(dimensions)})"
    return (
        per_month.selectExpr(stack_expr, "by_category", *measures)
        .where("by_category = wanted")
        .groupBy("grain", *dimensions)
        .agg(*sum_exprs)
        .withColumn("revenue", pips_to_money("revenue_pips"))
        .drop("revenue_pips")
    )


def supplier_revenue_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Build gap-filled supplier mart time series with growth, year-to-date and trailing totals.

    Returns one row per supplier and month from its first sale to its last, with 0 for months
    without sales. The windows run over one supplier's months, so partition size is bounded by the
    number of months.
    """
    totals = monthly_revenue(read_priced_lines(spark, location), "supplier_id")
    supplier_window = Window.partitionBy("supplier_id").orderBy("month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(supplier_window), -1), "month"
    )
    series = (
        totals.where("month IS NOT NULL")
        .join(
            read_table(spark, location, "suppliers").select("supplier_id"),
            "supplier_id",
        )
        .select(
            "supplier_id",
            TOTAL_REVENUE_COLUMN,
            F.col("month").alias("sold_in"),
            fill_end_month.alias("until"),
        )
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, sold_in)))) AS gap"
        )
        .select(
            "supplier_id",
            F.add_months("sold_in", "gap").alias("month"),
            coalesce_zero(F.when(F.col("gap") == 0, F.col(TOTAL_REVENUE_COLUMN))).alias(
                "revenue"
            ),
        )
    )
    ytd_window = Window.partitionBy("supplier_id", F.year("month")).orderBy("month")
    prior_year = F.lag("revenue", 12).over(supplier_window)
    yoy_growth = F.when(
        prior_year > 0, F.col("revenue").cast("double") / prior_year - 1
    )
    return series.select(
        "supplier_id",
        format_month(),
        "revenue",
        F.lag("revenue").over(supplier_window).alias("prior_month_revenue"),
        prior_year.alias("prior_year_revenue"),
        yoy_growth.alias("year_growth"),
        F.sum("revenue").over(ytd_window).cast(MONEY_TYPE).alias("year_to_date"),
        F.sum("revenue")
        .over(supplier_window.rowsBetween(-2, 0))
        .cast(MONEY_TYPE)
        .alias("trailing_3_months"),
    )


def region_monthly_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Attribute monthly revenue to the sales regions that each order's employee covers.

    ``covered_revenue`` credits each region in full. ``allocated_revenue`` is split equally among
    them, so it sums to the monthly total. Sales without a region are grouped under a null region.
    """
    assignments, territories, regions = read_tables(
        spark, location, "employee_territories", "territories", "regions"
    )
    coverage = (
        assignments.join(territories, "territory_id")
        .join(regions, "region_id")
        .select("employee_id", "region_id", "region_description")
        .distinct()
        .withColumn("regions", F.count("*").over(Window.partitionBy("employee_id")))
    )
    sales = read_priced_orders(spark, location).where("revenue_pips IS NOT NULL")
    group_keys = ["month", "region_id", "region_description"]
    return (
        lookup_join(
            monthly_revenue(sales, "employee_id"), coverage, "employee_id", "left"
        )
        .groupBy(*group_keys, "regions")
        .agg(F.sum(TOTAL_REVENUE_COLUMN).alias("revenue"))
        .groupBy(*group_keys)
        .agg(
            F.sum("revenue").cast(MONEY_TYPE).alias("covered_revenue"),
            F.sum(F.expr("double(revenue) / coalesce(regions, 1)")).alias(
                "allocated_revenue"
            ),
        )
        .withColumn("month", format_month())
    )


def price_waterfall(spark: SparkSession, location: Location) -> DataFrame:
    """Break down list value into price concessions (lower billed prices), discounts and revenue.

    Returns one row per month and category, where ``revenue`` is ``list_value`` minus
    ``price_concession`` and ``discount_value``.
    """
    headers, lines, products = read_tables(
        spark, location, "order_headers", "order_details", "products"
    )
    list_price, price, discount = map(
        hundredths, ("list_price", "unit_price", "discount")
    )
    quantity = F.col("quantity")
    amounts = {
        "list_value": list_price * 100 * quantity,
        "price_concession": (list_price - price) * 100 * quantity,
        "discount_value": price * discount * quantity,
        "revenue": line_revenue_pips(),
    }
    list_prices = products.selectExpr(
        "product_id", "category_id", "unit_price AS list_price"
    )
    return (
        dated_lines(headers, lines.dropna())
        .join(list_prices.where("list_price IS NOT NULL"), "product_id")
        .groupBy("month", "category_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("discount") > 0).alias("discounted_lines"),
            *[money_sum(pips).alias(name) for name, pips in amounts.items()],
        )
        .withColumn("month", format_month())
    )


def discount_response(spark: SparkSession, location: Location) -> DataFrame:
    """Fit a least squares regression of log quantity on discount for each category.

    If the discount is constant, the fit is undefined (null). If the quantity is constant, the slope
    is 0 and R-squared is null. Both cases are detected by comparing exact values rather than by
    testing for near-zero variance.
    """
    lines, products, categories = read_tables(
        spark, location, "order_details", "products", "categories"
    )
    products_with_category = products.join(categories, "category_id", "left_semi")
    return (
        lines.where("quantity > 0 AND discount >= 0 AND discount < 1")
        .join(products_with_category.select("product_id", "category_id"), "product_id")
        .selectExpr(
            "category_id", "quantity", "ln(quantity) AS y", "double(discount) AS x"
        )
        .groupBy("category_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min(x) < max(x) AS fitted"),
            F.expr("min(quantity) < max(quantity) AS responds"),
            F.expr("regr_slope(y, x) AS slope"),
            F.expr("regr_intercept(y, x) AS intercept"),
            F.expr("regr_r2(y, x) AS r_squared"),
        )
        .selectExpr(
            "category_id",
            "line_count",
            "if(fitted, if(responds, slope, 0), NULL) AS slope",
            "if(fitted, intercept, NULL) AS intercept",
            "if(fitted AND responds, r_squared, NULL) AS r_squared",
        )
    )
