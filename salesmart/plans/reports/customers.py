"""Customer reports: top customers, activity, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, month_diff
from salesmart.functions.money import MONEY_TYPE, money_sum, coalesce_zero
from salesmart.operators.ranking import top_n_per_group, value_counts
from salesmart.plans.marts.sales import priced_orders, read_priced_orders
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.storage.scratch import materialize_with_metrics

SCORE_LEVELS = 5
# Maps each score column to its measure. Recency is negated so that higher is always better.
_SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "revenue_score": "revenue",
}


def top_customer_per_country(spark: SparkSession, location: Location) -> DataFrame:
    """Find each country's top customer by monthly revenue, including ties, for account management.

    Uses the customer's country, not the shipping country. Unknown customers are excluded.
    """
    totals = (
        read_priced_orders(spark, location)
        .where("revenue_pips IS NOT NULL")
        .groupBy("month", "customer_id")
        .agg(
            money_sum("revenue_pips").alias("revenue"),
            F.count("*").alias("order_count"),
        )
        .join(read_table(spark, location, "customers"), "customer_id")
        .select(
            format_month(),
            "country",
            "customer_id",
            "company_name",
            "revenue",
            "order_count",
        )
    )
    return top_n_per_group(totals, ["month", "country"], "revenue").drop("place")


def customer_activity(spark: SparkSession, location: Location) -> DataFrame:
    """Return days since last order, order count and revenue for each customer with a dated order.

    Recency is relative to the latest order date in the dataset.
    """
    customers, headers, lines = read_tables(
        spark, location, "customers", "order_headers", "order_details"
    )
    as_of_date = headers.agg(F.max("order_date")).scalar()
    return (
        priced_orders(headers.where("order_date IS NOT NULL"), lines, "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            coalesce_zero(money_sum("revenue_pips")).alias("revenue"),
        )
        .join(customers.select("customer_id"), "customer_id")
        .withColumn("recency_days", F.datediff(as_of_date, "last_order"))
        .select("customer_id", "recency_days", "order_count", "revenue")
    )


def customer_rfm(spark: SparkSession, location: Location) -> DataFrame:
    """Score each customer with a dated order from 1 to 5 on recency, frequency and revenue.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties
    get the same score. Only the score thresholds (at most 15 rows) are collected to the driver.
    """
    activity, metrics = materialize_with_metrics(
        customer_activity(spark, location), n=F.count("*")
    )
    stack_args = ", ".join(
        f"'{name}', CAST({sql} AS {MONEY_TYPE})"
        for name, sql in _SCORED_MEASURES.items()
    )
    unpivoted = activity.selectExpr(
        f"stack({len(_SCORED_MEASURES)}, {stack_args}) AS (score, value)"
    )
    thresholds = (
        value_counts(unpivoted, ["score"], "value")
        .withColumn(
            "level", F.expr(f"int(1 + {SCORE_LEVELS} * rows_before div {metrics['n']})")
        )
        .groupBy("score", "level")
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        value = F.expr(_SCORED_MEASURES[name])
        matching_levels = [
            F.when(value >= row.start, row.level)
            for row in thresholds
            if row.score == name
        ]
        return F.array_max(F.array(F.lit(1), *matching_levels))

    return activity.withColumns(
        {name: build_score_column(name) for name in _SCORED_MEASURES}
    )


def customer_cohorts(spark: SparkSession, location: Location) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    Returns one row per cohort and month in which any of its customers ordered.

    Both windows run over the months of one customer or one cohort, so partition size is bounded by
    the number of months.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        read_priced_orders(spark, location, "left")
        .where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue_pips").alias("revenue_pips"))
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month", month_diff("month", "cohort_month").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue_pips").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            format_month("cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            F.expr("active_customers / cohort_size").alias("retention"),
            coalesce_zero("revenue").alias("revenue"),
        )
    )
