"""Restate and backfill previously published figures using corrected data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_between, format_month, order_month
from salesmart.functions.money import line_revenue_pips, money_sum
from salesmart.plans.changes.merging import read_corrected_sales
from salesmart.plans.marts.monthly import TOTAL_REVENUE_COLUMN, employee_mart
from salesmart.plans.marts.sales import dated_lines, priced_orders, read_priced_orders
from salesmart.sources.tables import read_table, read_tables
from salesmart.storage.scratch import create_scratch_folder
from salesmart.storage.table import NULL_PART, StoredTable


def top_employee_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top employees before and after merging late-arriving rows and corrections.

    Returns one row per month and employee in either version of the mart, with a ``change_type`` of
    gained, lost, restated or same.
    """
    employees_df = read_table(spark, folder, "employees")
    before_df = employee_mart(read_priced_orders(spark, folder), employees_df)
    after_df = employee_mart(
        priced_orders(*read_corrected_sales(spark, folder)), employees_df
    )
    change_type_sql = """CASE WHEN every(corrected) THEN 'gained' WHEN NOT any(corrected) THEN 'lost'
                     WHEN revenue_before <=> revenue_after THEN 'same' ELSE 'restated' END"""
    return (
        before_df.withColumn("corrected", F.lit(False))
        .unionByName(after_df.withColumn("corrected", F.lit(True)))
        .groupBy("month", "employee_id")
        .agg(
            F.max(F.when(~F.col("corrected"), F.col(TOTAL_REVENUE_COLUMN))).alias(
                "revenue_before"
            ),
            F.max(F.when(F.col("corrected"), F.col(TOTAL_REVENUE_COLUMN))).alias(
                "revenue_after"
            ),
            F.expr(change_type_sql).alias("change_type"),
        )
    )


def backfill_months(
    fact_table: StoredTable, df: DataFrame, first: date, last: date
) -> None:
    """Overwrite the monthly partitions from ``first`` to ``last``, inclusive.

    Partitions in the range that no longer have rows are dropped. Other partitions are untouched.
    """
    months = [name for name in fact_table.parts if name != NULL_PART]
    months_in_range = [
        name for name in months if first <= date.fromisoformat(name) <= last
    ]
    fact_table.replace_parts(
        months_in_range, df.where(month_between(first, last)), F.col("month")
    )


def fact_month_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first: date = date(2024, 11, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Backfill the fact table with corrected data for the months from ``first`` to ``last``.

    The table at ``target`` is built from the staged rows if it is missing. Other months keep their
    lines, even if an order has moved to a different month. Returns the totals for every month.
    """
    fact_table = StoredTable(spark, target or create_scratch_folder(spark, "fact"))
    if not fact_table.exists:
        staged_df = dated_lines(
            *read_tables(spark, folder, "order_headers", "order_details")
        )
        fact_table.replace_parts([], staged_df, F.col("month"))
    corrected_dfs = read_corrected_sales(
        spark, folder, order_month().between(str(first), str(last))
    )
    backfill_months(fact_table, dated_lines(*corrected_dfs), first, last)
    in_range = F.coalesce(month_between(first, last), F.lit(False))
    return (
        fact_table.read()
        .groupBy("month", in_range.alias("in_range"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum(line_revenue_pips()).alias("revenue"),
        )
        .withColumn("month", format_month())
    )
