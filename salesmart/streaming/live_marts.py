"""Incrementally update marts from a stream of order lines.

Late lines are always accepted, so a watermark could never evict state. Totals are therefore stored
in tables instead of query state, which also lets adaptive query execution handle skewed order or
product keys in each increment's joins. The other tables are reloaded for every increment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month
from salesmart.functions.money import money_sum
from salesmart.operators.joins import filter_by_batch_keys
from salesmart.plans.changes.incremental import add_supplier_totals
from salesmart.plans.marts.monthly import (
    TOTAL_REVENUE_COLUMN,
    category_mart,
    supplier_names,
)
from salesmart.plans.marts.sales import priced_lines
from salesmart.schema import TABLES
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.streaming.base import (
    DEFAULT_INCREMENTS,
    StreamJob,
    is_new_increment,
    replay_in_any_order,
)


def price_increment(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Run ``priced_lines`` on a small batch, shuffling only the orders and products it references."""
    headers = filter_by_batch_keys(headers, lines, ["order_id"]).hint("rebalance")
    products = filter_by_batch_keys(products, lines, ["product_id"]).hint("rebalance")
    return priced_lines(headers, lines, products)


class SupplierMartStream(StreamJob):
    """Add each increment's lines to the supplier mart, rewriting only the affected months."""

    input_types = TABLES["order_details"].types

    def __init__(
        self, spark: SparkSession, location: Location, root: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.location = location
        self.mart = self.table("mart")

    def apply(self, lines: DataFrame, increment: int) -> None:
        if not is_new_increment(self.mart, increment):
            return
        headers, products, suppliers = read_tables(
            self.spark, self.location, "order_headers", "products", "suppliers"
        )
        totals = (
            price_increment(headers, lines, products)
            .groupBy("month", "supplier_id")
            .agg(
                F.count("*").alias("line_count"),
                money_sum("revenue_pips").alias(TOTAL_REVENUE_COLUMN),
            )
            .join(supplier_names(suppliers), "supplier_id")
        )
        add_supplier_totals(self.mart, totals, increment=increment)

    def result(self) -> DataFrame:
        return self.mart.read().withColumn("month", format_month())


class TopCategoryStream(StreamJob):
    """Maintain monthly totals for all categories and recompute the leaderboard from them.

    Returns can lower a total, so the top category can change even if no other has new sales.
    """

    input_types = TABLES["order_details"].types

    def __init__(
        self, spark: SparkSession, location: Location, root: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.location = location
        self.totals = self.table("totals")
        self.board = self.table("board")

    def apply(self, lines: DataFrame, increment: int) -> None:
        headers, products, categories = read_tables(
            self.spark, self.location, "order_headers", "products", "categories"
        )
        if is_new_increment(self.totals, increment):
            group_keys = ["month", "product_known", "category_id"]
            sales = price_increment(headers, lines, products).where("product_known")
            sales = sales.select(*group_keys, "revenue_pips")
            if self.totals.exists:
                sales = sales.unionByName(self.totals.read())
            updated_totals = sales.groupBy(group_keys).agg(
                F.sum("revenue_pips").alias("revenue_pips")
            )
            self.totals.replace(updated_totals, increment=increment)
        self.board.replace(category_mart(self.totals.read(), categories))

    def result(self) -> DataFrame:
        return self.board.read()


def stream_supplier_monthly_revenue(
    spark: SparkSession, location: Location, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all order lines into the supplier mart, keeping it current between daily runs.

    The result is ``supplier_monthly_revenue`` plus a ``line_count``, regardless of batching.
    """
    lines = read_table(spark, location, "order_details")
    return replay_in_any_order(SupplierMartStream(spark, location), lines, increments)


def stream_top_category(
    spark: SparkSession, location: Location, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all order lines into a live leaderboard of each month's best-selling category.

    The result equals ``top_selling_category``, regardless of batching.
    """
    lines = read_table(spark, location, "order_details")
    return replay_in_any_order(TopCategoryStream(spark, location), lines, increments)
