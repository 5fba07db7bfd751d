"""Integrity checks for the staged tables, covering constraints that files do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import pips_to_money, line_revenue_pips, money_sum
from salesmart.operators.joins import all_not_null, lookup_join, union_all
from salesmart.operators.partitioning import apply_in_bounded_partitions
from salesmart.operators.ranking import compute_lower_medians
from salesmart.schema import TABLES
from salesmart.sources.tables import Location, read_table, read_tables

# Foreign keys, as (child table, column), that link the fact table to the mart dimensions.
_MART_FOREIGN_KEYS = (
    ("order_details", "order_id"),
    ("order_details", "product_id"),
    ("order_headers", "customer_id"),
    ("order_headers", "employee_id"),
    ("products", "supplier_id"),
    ("products", "category_id"),
)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, primary_key: str
) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with ``child_rows`` counts."""
    counts = (
        child_df.dropna(subset=foreign_key)
        .groupBy(foreign_key)
        .agg(F.count("*").alias("child_rows"))
    )
    return counts.join(
        parent_df.select(F.col(primary_key).alias(foreign_key)),
        foreign_key,
        "left_anti",
    )


def foreign_key_orphans(spark: SparkSession, location: Location) -> DataFrame:
    """Check all ten declared foreign keys, since the marts silently drop orphaned rows.

    Returns one row per foreign key and non-null orphaned value, with its child row count.
    """
    tables = dict(zip(TABLES, read_tables(spark, location, *TABLES)))
    return union_all(
        find_orphan_keys(
            tables[child], column, tables[parent], TABLES[parent].primary_key
        ).selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            f"'{parent}' AS parent_table",
            f"CAST({column} AS string) AS missing_key",
            "child_rows",
        )
        for child, spec in TABLES.items()
        for column, parent in spec.foreign_keys.items()
    )


def unreferenced_rows(spark: SparkSession, location: Location) -> DataFrame:
    """List parent rows that no child row references and that therefore never reach a mart.

    These are orders without lines, unsold products, customers and employees without orders, and
    suppliers and categories without products.
    """

    def find_unreferenced_keys(child: str, column: str) -> DataFrame:
        parent = TABLES[child].foreign_keys[column]
        referenced_keys = read_table(spark, location, child).select(column).distinct()
        return (
            read_table(spark, location, parent)
            .join(referenced_keys, column, "left_anti")
            .selectExpr(
                f"'{parent}' AS table_name", f"CAST({column} AS string) AS key_text"
            )
        )

    return union_all(
        find_unreferenced_keys(child, column) for child, column in _MART_FOREIGN_KEYS
    )


def double_counted_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Find products staged more than once on an order, which the marts do not deduplicate.

    Returns one row per order and product, labelled ``repeat`` if its lines are exact duplicates and
    ``correction`` otherwise. ``excess_revenue`` is the total minus the highest single line revenue.
    """
    lines = read_table(spark, location, "order_details")
    key_columns = ["order_id", "product_id"]
    counted_pips = line_revenue_pips() * F.col("copies")

    def aggregate_lines(lines_df: DataFrame) -> DataFrame:
        versions = lines_df.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
        return versions.groupBy(*key_columns).agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("versions"),
            F.when(F.count("*") == 1, "repeat").otherwise("correction").alias("kind"),
            money_sum(counted_pips).alias("counted_revenue"),
            pips_to_money(F.sum(counted_pips) - F.max(line_revenue_pips())).alias(
                "excess_revenue"
            ),
        )

    return apply_in_bounded_partitions(
        lines.where(all_not_null(key_columns)), key_columns, aggregate_lines
    ).where("line_count > 1")


def line_price_outliers(
    spark: SparkSession, location: Location, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Flag order lines with outlier unit prices before they distort the marts.

    Returns one row per line priced more than ``factor`` times above or below its product's exact
    median, for products with at least ``min_lines`` prices and a positive median.
    """
    lines = read_table(spark, location, "order_details")
    priced_lines = lines.where(all_not_null(["product_id", "unit_price"]))
    medians = (
        compute_lower_medians(priced_lines, ["product_id"], "unit_price")
        .where((F.col("group_rows") >= min_lines) & (F.col("median") > 0))
        .select("product_id", F.col("median").alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(priced_lines, medians, "product_id")
        .select(*lines.columns, "median_price", direction.alias("direction"))
        .where("direction IS NOT NULL")
    )
