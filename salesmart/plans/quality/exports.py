"""Data quality checks to run on the raw exports before loading."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import csv_fields
from salesmart.operators.joins import union_all
from salesmart.operators.type_detection import narrowest_kind, value_kind
from salesmart.operators.upsert import latest_per_key
from salesmart.schema import TABLES
from salesmart.sources import records
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import read_table

# Tables whose rows can be updated at the source after their initial export.
MUTABLE_TABLES = ("suppliers", "products", "customers", "employees", "order_headers")


def read_orders_csv(spark: SparkSession, source: str) -> DataFrame:
    """Parse raw order records against their declared schema and flag invalid ones.

    One row per record. Its status is malformed, mistyped or ok, and only ok records have values.
    """
    spec = TABLES["order_headers"]
    parsed = records.parse_records(read_exports(spark, source), spec)
    return parsed.select("record_id", "status", *spec.columns)


def source_missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing-value markers in each column, since all of them silently load as null.

    One row per table, column and marker, with its share of the table's well-formed records.
    """
    marker = F.expr(f"CASE WHEN {csv_fields.is_missing('field')} THEN field END")
    total_count = F.sum("occurrences").over(
        Window.partitionBy("source_table", "position")
    )
    return (
        _explode_fields(read_exports(spark, source))
        .groupBy("source_table", "position", marker.alias("marker"))
        .agg(F.count("*").alias("occurrences"))
        .select(
            "source_table",
            records.column_at("position").alias("column_name"),
            "marker",
            "occurrences",
            (F.col("occurrences") / total_count).alias("share"),
        )
        .where("marker IS NOT NULL")
    )


def detect_csv_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer each column's type per batch, as a load without a declared schema would.

    A type that differs between days indicates schema drift. Digit strings with a leading zero are
    treated as codes, not numbers.
    """
    value_type = value_kind("field", missing=F.expr(csv_fields.is_missing("field")))
    return (
        _explode_fields(read_exports(spark, source))
        .groupBy("batch_date", "source_table", "position", value_type.alias("kind"))
        .agg(F.count("*").alias("fields"))
        .groupBy(
            "batch_date",
            "source_table",
            records.column_at("position").alias("column_name"),
        )
        .agg(
            F.sum(F.expr("if(kind = 'empty', 0, fields)")).alias("value_count"),
            narrowest_kind("kind").alias("detected_type"),
        )
    )


def export_completeness(
    spark: SparkSession,
    source: str,
    days: int = 7,
    factor: int = 3,
    until: date | None = None,
) -> DataFrame:
    """Find missing batches and volume anomalies, which staging cannot detect.

    One row per known table and calendar day, from the first export to the later of the last export
    and ``until``; pass today's date to detect a stalled feed. A batch is flagged ``short`` or
    ``swollen`` if its record count is more than ``factor`` times below or above ``usual_records``,
    the median batch size over the preceding ``days`` days.
    """
    exports = read_exports(spark, source)
    end_date = F.greatest(F.max("batch_date"), F.lit(until).cast("date"))
    expected = (
        exports.select(F.min("batch_date").alias("first"), end_date.alias("last"))
        .select(
            "first",
            F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("day"),
        )
        .select(
            F.date_add("first", "day").alias("batch_date"),
            F.explode(F.lit(list(TABLES))).alias("source_table"),
        )
    )
    received = exports.groupBy(*expected.columns).agg(
        F.count("*").alias("records"), F.max("received_at").alias("complete_at")
    )
    trailing_window = (
        Window.partitionBy("source_table").orderBy("batch_date").rowsBetween(-days, -1)
    )
    batch_size = F.col("records")
    median_size = F.col("usual_records")
    finding = (
        F.when(batch_size.isNull(), "missing")
        .when(batch_size * factor < median_size, "short")
        .when(batch_size > median_size * factor, "swollen")
        .otherwise("ok")
    )
    return (
        expected.join(received, expected.columns, "left")
        .withColumn(
            "usual_records", F.percentile(batch_size, 0.5).over(trailing_window)
        )
        .withColumn("finding", finding)
        .fillna({"records": 0})
    )


def source_type_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the validation errors that need to be fixed at the source.

    One row per record that is malformed or belongs to an unknown table, and one row per field that
    does not match its column type, including the field's text.
    """
    return (
        records.validate_records(read_exports(spark, source))
        .where(F.col("status") != records.OK)
        .selectExpr(
            "*", f"posexplode_outer({records.TYPE_MISMATCHES}) AS (position, misfit)"
        )
        .where("misfit IS NOT FALSE")
        .select(
            "record_id",
            "source_table",
            "batch_date",
            F.col("status").alias("problem"),
            records.column_at("position").alias("column_name"),
            F.expr(csv_fields.unescape_field("fields[position]")).alias("field_text"),
        )
    )


def source_primary_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find primary keys that are null or duplicated within a batch, before loading.

    One row per batch and key, with counts of its valid ``records`` and distinct ``versions``.
    """
    keyed_tables = [name for name, spec in TABLES.items() if spec.primary_key]
    return (
        _keyed_values(read_exports(spark, source), keyed_tables)
        .groupBy("batch_date", "source_table", "key_text")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("values").alias("versions"),
            F.min("record_id").alias("first_record_id"),
        )
        .where("key_text IS NULL OR records > 1")
    )


def skipped_changes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the source updates that insert-only staging ignores.

    One row per staged key and column that differs from the latest valid record, with both values.
    """
    join_keys = ["source_table", "key_text"]
    latest = latest_per_key(
        _keyed_values(read_exports(spark, folder), MUTABLE_TABLES), join_keys
    )
    staged = union_all(
        read_table(spark, folder, name).selectExpr(
            f"'{name}' AS source_table",
            f"string({TABLES[name].primary_key}) AS key_text",
            f"array({', '.join(f'string({column})' for column in TABLES[name].columns)}) AS staged",
        )
        for name in MUTABLE_TABLES
    )
    return (
        staged.join(latest, join_keys)
        .selectExpr("*", "posexplode(values) AS (position, source_value)")
        .select(
            *join_keys,
            records.column_at("position").alias("column_name"),
            F.expr("staged[position]").alias("staged_value"),
            "source_value",
            "record_id",
        )
        .where("NOT staged_value <=> source_value")
    )


def _keyed_values(exports: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the values of valid records in ``tables``, with the primary key as ``key_text``."""
    key_sql = records.case_by_table(
        lambda spec: f"values[{spec.columns.index(spec.primary_key)}]",
        map(TABLES.get, tables),
    )
    return (
        records.validate_records(exports.where(F.col("source_table").isin(*tables)))
        .where(F.col("status") == records.OK)
        .selectExpr(
            "source_table",
            f"{key_sql} AS key_text",
            "batch_date",
            "record_id",
            "values",
        )
    )


def _explode_fields(exports: DataFrame) -> DataFrame:
    """Explode well-formed records from known tables into one row per field."""
    # An inner explode would add a filter on the fields, which splits each record a second time.
    explode_expr = F.posexplode_outer("fields").alias("position", "field")
    fields = records.with_fields(exports).select(
        "batch_date", "source_table", explode_expr
    )
    return fields.where("field IS NOT NULL")
