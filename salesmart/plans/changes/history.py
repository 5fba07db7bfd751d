"""Type 2 slowly changing dimension (SCD) history for customers, and as-of list price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.upsert import latest_per_key
from salesmart.schema import TABLES, TableSpec
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import batch_dates, parse_valid_records
from salesmart.sources.tables import read_table
from salesmart.storage.scratch import create_scratch_folder
from salesmart.storage.table import NULL_PART, StoredTable


def get_daily_states(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest valid record per primary key and day, with that day as ``valid_from``."""
    valid_df = parse_valid_records(records_df, spec).dropna(subset=spec.staging_key)
    valid_df = valid_df.select(*spec.columns, "batch_date", "record_id")
    return latest_per_key(
        valid_df, [*spec.staging_key, "batch_date"], ["record_id"]
    ).selectExpr(*spec.columns, "batch_date AS valid_from")


def extend_history(
    history: StoredTable, staged_df: DataFrame, records_df: DataFrame, spec: TableSpec
) -> None:
    """Apply pending batches to a history table, seeding a new table from ``staged_df``.

    The table is partitioned by ``valid_to``, so closed versions are never reread or rewritten.
    """
    records_df = records_df.where(F.col("source_table") == spec.name)
    applied_dates = history.notes.get("batch_dates", [])
    pending_dates = [
        str(day) for day in batch_dates(records_df) if str(day) not in applied_dates
    ]
    if history.exists and not pending_dates:
        return
    if applied_dates and pending_dates[0] < applied_dates[-1]:
        raise ValueError(
            f"the history has reached {applied_dates[-1]} and cannot take {pending_dates[0]}"
        )
    if history.exists:
        current_df = history.read([NULL_PART]).drop("valid_to", "is_current")
    else:
        current_df = staged_df.selectExpr(
            "*", "1 AS version_number", "CAST(NULL AS date) AS valid_from"
        )
    states_df = get_daily_states(
        records_df.where(F.col("batch_date").isin(pending_dates)), spec
    )
    versions_df = _versions(
        current_df.unionByName(states_df, allowMissingColumns=True), spec
    )
    history.replace_parts(
        [], versions_df, F.col("valid_to"), batch_dates=applied_dates + pending_dates
    )


def _versions(states_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build versions, dropping consecutive duplicates. Expects at most one state per key and day."""
    version_window = Window.partitionBy(*spec.staging_key).orderBy(
        F.asc_nulls_first("valid_from")
    )
    row_struct = F.expr(f"struct({', '.join(spec.columns)})")
    first_version = F.coalesce(F.first("version_number").over(version_window), F.lit(1))
    return (
        states_df.withColumn(
            "repeats", row_struct.eqNullSafe(F.lag(row_struct).over(version_window))
        )
        .where("NOT repeats")
        .select(
            *spec.columns,
            (first_version + F.row_number().over(version_window) - 1).alias(
                "version_number"
            ),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def customer_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 customer history at ``target``, including the updates staging drops.

    Returns one row per version, valid from its batch date (null for the staged row) until the next
    version starts. Later runs on the same target apply only new batches.
    """
    spec = TABLES["customers"]
    history = StoredTable(
        spark, target or create_scratch_folder(spark, "customer-history")
    )
    extend_history(
        history, read_table(spark, folder, spec.name), read_exports(spark, folder), spec
    )
    return history.read()


def line_list_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each exported line's billed price with the list price as of its export date.

    Lines are range-joined to price validity periods, with at most one period per product and day.
    """
    exports_df = read_exports(spark, folder)
    staged_prices_df = read_table(spark, folder, "products").selectExpr(
        "product_id",
        "unit_price",
        "DATE '0001-01-01' AS valid_from",
        "'staged' AS origin",
    )
    exported_prices_df = get_daily_states(exports_df, TABLES["products"]).selectExpr(
        "product_id", "unit_price", "valid_from", "'export' AS origin"
    )
    price_window = Window.partitionBy("product_id").orderBy("valid_from")
    price_periods_df = staged_prices_df.unionByName(exported_prices_df).select(
        F.col("product_id").alias("listed_id"),
        F.col("unit_price").alias("list_price"),
        "origin",
        "valid_from",
        F.lead("valid_from").over(price_window).alias("valid_to"),
    )
    as_of_condition = F.expr("""product_id = listed_id AND batch_date >= valid_from
           AND (valid_to IS NULL OR batch_date < valid_to)""")
    lines_df = parse_valid_records(exports_df, TABLES["order_details"])
    return lookup_join(lines_df, price_periods_df, as_of_condition, "left").selectExpr(
        "record_id",
        "batch_date",
        "order_id",
        "product_id",
        "unit_price",
        "list_price",
        "coalesce(origin, 'unknown') AS price_source",
        "unit_price - list_price AS price_gap",
    )
