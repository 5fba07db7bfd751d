"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_between, format_month
from salesmart.functions.money import pips_to_money
from salesmart.operators.joins import lookup_join_null_safe, union_all
from salesmart.operators.partitioning import group_for_partial_merge
from salesmart.plans.marts.sales import read_priced_lines, read_priced_orders
from salesmart.schema import TABLES, TableSpec
from salesmart.sources.tables import Location, read_table
from salesmart.storage.scratch import materialize_with_metrics, create_scratch_folder
from salesmart.storage.table import StoredTable

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The quantile sketch stores doubles, so estimates of this magnitude or more can lose precision
# and must be mapped back to actual values.
MAX_EXACT_DOUBLE_INT = 2**53
# Number of counters per column. The error in a key's count is less than 0.1% of all rows.
TRACKED_KEYS = 3072
HEAVY_HITTER_COLUMNS = (
    ("order_details", "product_id"),
    ("order_headers", "customer_id"),
    ("order_headers", "employee_id"),
)


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ``buyers`` in each month and category."""
    # Hash the id first, because sketches ignore empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_PRECISION)
    return (
        sales.where("product_known AND month IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("month", "category_id")
        .agg(buyer_sketch.alias("buyers"))
    )


def estimate_distinct_buyers(
    sketches: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Estimate each category's distinct buyers over a range of months using only the sketches."""
    sketches_in_range = sketches.where(month_between(start_month, end_month))
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return sketches_in_range.groupBy("category_id").agg(buyer_count.alias("buyers"))


def approx_rolling_buyers(
    spark: SparkSession, location: Location, target: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers per month and over the trailing twelve months.

    Distinct counts are not additive, but the monthly sketches stored at ``target`` can be merged.
    """
    sketch_table = StoredTable(
        spark, target or create_scratch_folder(spark, "buyer-sketches")
    )
    sketch_table.replace(buyer_sketches(read_priced_lines(spark, location)))
    is_same_month = F.col("age") == 0
    return (
        sketch_table.read()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("month", "age").alias("month"), "category_id")
        .agg(
            F.max(F.when(is_same_month, F.hll_sketch_estimate("buyers"))).alias(
                "buyers_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_12_months"),
        )
        .where("buyers_month IS NOT NULL")
        .withColumn("month", format_month())
    )


def approx_order_value_quantiles(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value, without sorting the orders.

    Returns one row per year and shipping country. Each estimate is an actual order value from
    that group.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "revenue_pips", list(probabilities.values()), QUANTILE_ACCURACY
    )
    group_keys = ["order_year", "ship_country"]
    orders = read_priced_orders(spark, location).where("revenue_pips IS NOT NULL")
    orders = orders.withColumn("order_year", F.year("order_date"))
    estimates, metrics = materialize_with_metrics(
        orders.groupBy(group_keys).agg(
            F.count("*").alias("order_count"), quantiles.alias("pips")
        ),
        inexact=F.count_if(
            F.expr(f"exists(pips, one -> abs(one) >= {MAX_EXACT_DOUBLE_INT})")
        ),
    )
    if metrics["inexact"]:
        estimates = _restore_exact_values(
            estimates, orders, group_keys, len(probabilities)
        )
    quantile_columns = [
        pips_to_money(F.col("pips")[index]).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return estimates.select(*group_keys, "order_count", *quantile_columns)


def _restore_exact_values(
    estimates: DataFrame, orders: DataFrame, group_keys: list[str], num_quantiles: int
) -> DataFrame:
    """Replace estimates beyond double precision with order values that cast to the same double."""
    large_orders = orders.where(f"abs(revenue_pips) >= {MAX_EXACT_DOUBLE_INT}").select(
        *group_keys, "revenue_pips"
    )
    exact_values_sql = ", ".join(
        f"""coalesce(min(revenue_pips) FILTER (WHERE double(revenue_pips) = double(pips[{index}])),
                     pips[{index}])"""
        for index in range(num_quantiles)
    )
    return (
        lookup_join_null_safe(large_orders, estimates, group_keys)
        .unionByName(estimates, allowMissingColumns=True)
        .groupBy(estimates.columns)
        .agg(F.expr(f"array({exact_values_sql}) AS mapped"))
        .withColumn("pips", F.col("mapped"))
    )


def approx_heavy_keys(
    spark: SparkSession, location: Location, share: float = 0.01
) -> DataFrame:
    """Find the product, customer and employee keys that dominate the large tables and skew joins.

    Includes every key that accounts for at least ``share`` of a column's non-null values, with its
    estimated row count.
    """
    return union_all(
        find_heavy_hitters(read_table(spark, location, table), column, share)
        for table, column in HEAVY_HITTER_COLUMNS
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find a column's frequent values in a single scan, without shuffling the input rows.

    The threshold is 25% below ``share``, a margin well above the sketch's error, so no value with
    a frequency of at least ``share`` is missed.
    """
    threshold = 0.75 * share
    sketch = F.expr(f"approx_top_k_accumulate({column}, {TRACKED_KEYS})")
    return (
        group_for_partial_merge(df.where(f"{column} IS NOT NULL"))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(column).alias("column_name"))
        .agg(
            F.expr("approx_top_k_combine(sketch)").alias("sketch"),
            F.sum("rows").alias("total"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {int(1 / threshold) + 1}))"
        )
        .where(F.col("count") >= F.col("total") * threshold)
        .selectExpr(
            "column_name",
            "CAST(item AS string) AS key_text",
            "count AS estimated_rows",
            "total AS total_rows",
        )
    )


def approx_column_profile(spark: SparkSession, location: Location) -> DataFrame:
    """Profile every staged column as a quick post-load sanity check.

    Null counts, numeric and date ranges, and maximum string lengths are exact; distinct counts are
    approximate.
    """
    return union_all(
        profile_table(read_table(spark, location, name), spec)
        for name, spec in TABLES.items()
    )


def profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile all columns of a table in one scan."""

    def build_partial_agg(column: str) -> Column:
        range_expr, text_expr = (
            ("NULL", column) if spec.types[column] == "string" else (column, "NULL")
        )
        hash_expr = f"nvl2({column}, xxhash64({column}), NULL)"
        return F.expr(
            f"""struct(count(*) - count({column}) AS nulls,
                       min({range_expr}) AS lowest,
                       max({range_expr}) AS highest,
                       max(length({text_expr})) AS longest,
                       hll_sketch_agg({hash_expr}, {DISTINCT_PRECISION}) AS sketch)"""
        ).alias(column)

    def build_final_agg_sql(column: str) -> str:
        sketch = f"hll_union_agg({column}.sketch)"
        return f"""struct('{spec.name}' AS table_name,
                          '{column}' AS column_name,
                          nvl(sum(rows), 0) AS row_count,
                          nvl(sum({column}.nulls), 0) AS null_count,
                          string(min({column}.lowest)) AS min_value,
                          string(max({column}.highest)) AS max_value,
                          max({column}.longest) AS max_length,
                          hll_sketch_estimate({sketch}) AS distinct_estimate)"""

    partial_stats = group_for_partial_merge(df).agg(
        F.count("*").alias("rows"), *map(build_partial_agg, spec.columns)
    )
    return partial_stats.selectExpr(
        f"inline(array({', '.join(map(build_final_agg_sql, spec.columns))}))"
    )
