"""Recommend products based on the purchases of customers in the same cohort.

Customers are grouped into cohorts (the ``circle`` column) by their highest TF-IDF product: one that
they order often and few others buy. A product's score in a cohort is its purchase count there plus
a global popularity prior, which dominates in small cohorts. No pairwise customer or product
comparisons are needed, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join_null_safe, force_shuffle_join
from salesmart.operators.partitioning import repartition_for_fan_out
from salesmart.operators.ranking import with_row_number
from salesmart.plans.models import DEFAULT_CUTOFF
from salesmart.sources.tables import Location, read_tables
from salesmart.storage.scratch import materialize, materialize_with_metrics

# Weight of the global popularity prior, as a pseudo-count of purchases within a cohort.
PRIOR_PURCHASES = 500
_POSITIONS_PER_PAGE = 1024


def product_recommendations(
    spark: SparkSession,
    location: Location,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` products per customer, excluding any they bought before ``cutoff``."""
    customers, products, headers, lines = read_tables(
        spark, location, "customers", "products", "order_headers", "order_details"
    )
    past_orders = headers.where(F.col("order_date") < cutoff).select(
        "order_id", "customer_id"
    )
    purchases = (
        lines.join(past_orders.join(customers, "customer_id", "left_semi"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
        .join(products, "product_id", "left_semi")
    )
    return recommend(purchases, count)


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Rank each customer's unpurchased products, given (customer_id, product_id, times) rows."""
    purchases, metrics = materialize_with_metrics(purchases, n=F.count("*"))
    popularity = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customer_count = (
        purchases.select("customer_id").distinct().agg(F.count("*")).scalar()
    )
    tf_idf = F.col("times") * F.ln(customer_count / F.col("buyers"))
    customer_cohorts = materialize(
        purchases.join(popularity, "product_id")
        .withColumn("distinction", tf_idf)
        .groupBy("customer_id")
        .agg(
            F.expr("min_by(product_id, struct(-distinction, product_id))").alias(
                "circle"
            ),
            F.count("*").alias("owned"),
        )
    )

    prior = popularity.selectExpr(
        "product_id", f"{PRIOR_PURCHASES} * buyers / {metrics['n']} AS score"
    )
    cohort_scores = (
        purchases.join(customer_cohorts, "customer_id")
        .groupBy("circle", "product_id")
        .agg(F.sum("times").alias("times"))
        .join(prior, "product_id")
        .selectExpr("circle", "product_id", "score + times AS score")
    )
    # The global ranking uses a null cohort key.
    scores = cohort_scores.unionByName(prior, allowMissingColumns=True)
    sort_order = [F.desc("score"), F.asc("product_id")]
    rankings = with_row_number(scores, ["circle"], sort_order)

    candidates = force_shuffle_join(_candidate_positions(customer_cohorts, count))
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(sort_order)
    )
    return (
        lookup_join_null_safe(candidates, rankings, ["circle", "position"])
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select("customer_id", position.alias("list_position"), "product_id", "score")
        .where(F.col("list_position") <= count)
    )


def _candidate_positions(customer_cohorts: DataFrame, count: int) -> DataFrame:
    """Generate each customer's candidate positions in the cohort and global rankings.

    For a customer who bought n products, the first n + ``count`` positions are guaranteed to hold
    the top unpurchased ones. Positions are paged and repartitioned so that a customer who bought
    nearly everything does not skew a single task.
    """
    page_size = _POSITIONS_PER_PAGE
    pages = customer_cohorts.selectExpr(
        "customer_id",
        f"owned + {count} AS reach",
        "explode(array(circle, NULL)) AS circle",
    ).selectExpr("*", f"explode(sequence(1, reach, {page_size})) AS start")
    return repartition_for_fan_out(pages, "customer_id", "start").selectExpr(
        "customer_id",
        "circle",
        f"explode(sequence(start, least(start + {page_size - 1}, reach))) AS position",
    )
