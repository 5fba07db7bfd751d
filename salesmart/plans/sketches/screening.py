"""Select rows for further checking: duplicate candidates and an audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month, order_month
from salesmart.functions.money import pips_to_money
from salesmart.operators.joins import lookup_join_null_safe
from salesmart.operators.key_filter import build_key_filter, probe_key_filter
from salesmart.plans.marts.sales import priced_orders
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import parse_valid_records
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.storage.scratch import materialize, create_scratch_folder
from salesmart.storage.table import StoredTable

# Number of leading bits of the order id hash used to split a month into equal-width hash buckets.
_BAND_BITS = 12


def approx_staged_key_filter(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build a key filter of staged order lines at ``target`` and probe it with exported lines.

    There are no false negatives, so only lines flagged ``maybe_staged`` need the exact check.
    """
    spec = TABLES["order_details"]
    key_filter = StoredTable(
        spark, target or create_scratch_folder(spark, "key-filter")
    )
    build_key_filter(key_filter, read_table(spark, folder, spec.name), spec.staging_key)
    probed = probe_key_filter(
        key_filter, parse_valid_records(read_exports(spark, folder), spec)
    )
    return probed.selectExpr("record_id", "maybe_known AS maybe_staged")


def order_audit_sample(
    spark: SparkSession, location: Location, one_in: int = 100
) -> DataFrame:
    """Return a deterministic sample of orders, stratified by month, for manual mart audits.

    A month with n orders yields exactly ceil(n / ``one_in``) rows. Each has the order's line count,
    revenue and sampling ``weight`` (the number of orders it represents).
    """
    headers, lines = read_tables(spark, location, "order_headers", "order_details")
    sampled = materialize(sample_orders(headers, one_in))
    return priced_orders(
        sampled, lines.join(sampled, "order_id", "left_semi"), "left"
    ).select(
        "order_id",
        format_month(),
        "weight",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        pips_to_money("revenue_pips").alias("revenue"),
    )


def sample_orders(headers: DataFrame, one_in: int) -> DataFrame:
    """Sample deterministically by taking each month's orders with the lowest id hash (``lot``).

    Cumulative counts per hash bucket (``band``) determine which buckets are needed to reach the
    sample size. Only those buckets are sorted, each independently.
    """
    hashed = headers.select("order_id", "order_date", order_month()).withColumn(
        "lot", F.xxhash64("order_id")
    )
    hashed = hashed.withColumn("band", F.shiftright("lot", 64 - _BAND_BITS))
    month_window = Window.partitionBy("month")
    order_count = F.sum("count").over(month_window)
    sample_size = F.ceil(order_count / one_in)
    preceding_count = F.sum("count").over(month_window.orderBy("band")) - F.col("count")
    buckets = (
        hashed.groupBy("month", "band")
        .count()
        .withColumns(
            {"room": sample_size - preceding_count, "weight": order_count / sample_size}
        )
        .where("room > 0")
    )
    bucket_window = Window.partitionBy("month", "band").orderBy("lot", "order_id")
    return (
        lookup_join_null_safe(hashed, materialize(buckets), ["month", "band"])
        .withColumn("nth", F.row_number().over(bucket_window))
        .where("nth <= room")
        .select("order_id", "order_date", "weight")
    )
