"""Staff reports: employee hierarchy and team revenue rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import pips_to_money
from salesmart.operators.hierarchy import find_paths_to_root, compute_subtree_totals
from salesmart.plans.marts.sales import read_priced_orders
from salesmart.sources.tables import Location, read_table


def employee_reporting_chain(spark: SparkSession, location: Location) -> DataFrame:
    """Flatten the employee hierarchy to any depth and flag broken or cyclic reporting chains.

    Returns one row per employee, with the ``chain`` of ids from the top down. A chain is rooted if
    it ends at an employee without a manager, broken if at an unknown manager, and otherwise cyclic.
    """
    return find_paths_to_root(_read_employee_hierarchy(spark, location)).selectExpr(
        "id AS employee_id", "status", "top AS top_id", "depth", "chain"
    )


def manager_team_revenue(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up revenue to each manager from all direct and indirect reports.

    Returns one row per employee. A team includes its manager and counts each member once, even in
    a cycle.
    """
    hierarchy = _read_employee_hierarchy(spark, location)
    direct_report_counts = (
        hierarchy.where("parent != id")
        .groupBy(F.col("parent").alias("id"))
        .agg(F.count("*").alias("reports"))
    )
    sales = (
        read_priced_orders(spark, location)
        .groupBy(F.col("employee_id").alias("id"))
        .agg(F.sum("revenue_pips").alias("pips"))
    )
    nodes = (
        hierarchy.join(direct_report_counts, "id", "left")
        .join(sales, "id", "left")
        .fillna(0, ["reports", "pips"])
        .withColumn("people", F.lit(1).cast("bigint"))
    )
    return compute_subtree_totals(nodes, ["people", "pips"]).select(
        F.col("id").alias("employee_id"),
        F.col("reports").alias("direct_reports"),
        F.col("total_people").alias("team_size"),
        pips_to_money("pips").alias("own_revenue"),
        pips_to_money("total_pips").alias("team_revenue"),
    )


def _read_employee_hierarchy(spark: SparkSession, location: Location) -> DataFrame:
    employees = read_table(spark, location, "employees")
    return employees.selectExpr("employee_id AS id", "reports_to AS parent")
