"""Merge exports into a table by key, so that later records replace earlier rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import all_not_null
from salesmart.operators.upsert import VERSION_TYPES, with_default_version, upsert
from salesmart.schema import TABLES, TableSpec
from salesmart.session import concurrent_jobs
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import OK, parse_records
from salesmart.sources.tables import Location, open_copy, read_table
from salesmart.storage.merge import merge_parts
from salesmart.storage.scratch import materialize, create_scratch_folder
from salesmart.storage.table import StoredTable

ORDER_KEY = ("order_id",)
LINE_KEY = ("order_id", "product_id")

MAX_PARTITIONS = 1024
MIN_ROWS_PER_PARTITION = 1 << 16


def split_valid_and_rejected(
    records_df: DataFrame, spec: TableSpec, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table's records into parsed rows with non-null keys and rejects with a ``reason``."""
    parsed_df = parse_records(records_df, spec)
    is_valid = all_not_null(key)
    reason = F.when(F.col("status") == OK, "null_key").otherwise(F.col("status"))
    return (
        parsed_df.where(is_valid).drop("status", "csv_text"),
        parsed_df.where(~is_valid).select(*records_df.columns, reason.alias("reason")),
    )


class MergedTable:
    """A stored copy of a staged table that keeps the latest record for each key.

    It is partitioned by ranges of its first key column. Changes cluster in recent IDs, so a merge
    rewrites few partitions regardless of how much history the table holds.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        spec: TableSpec,
        key: Sequence[str],
        seed: Location | None = None,
    ) -> None:
        self.root = root or create_scratch_folder(spark, spec.name)
        self.spec = spec
        self.key = list(key)
        self.table = open_copy(
            spark, f"{self.root}/{spec.name}", spec, seed, VERSION_TYPES
        )

    def read(self) -> DataFrame:
        """Read all rows with the ``batch_date`` and ``record_id`` of their source record, if any."""
        return self.table.read()

    def set_aside(self) -> StoredTable:
        """Return the quarantine table of rejected records, with their raw text and reason."""
        return StoredTable(self.table.spark, f"{self.root}/set_aside/{self.spec.name}")

    def merge_records(self, records_df: DataFrame) -> None:
        """Merge whole batches of raw records in one commit, quarantining invalid records."""
        valid_df, rejected_df = split_valid_and_rejected(
            records_df, self.spec, self.key
        )
        with concurrent_jobs(self.table.spark) as submit:
            submit(self.set_aside().replace_parts, [], rejected_df, F.col("batch_date"))
            self.merge(valid_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert parsed records into the table."""
        upsert_into(self.table, changes_df, self.key)


def upsert_into(
    table: StoredTable, changes_df: DataFrame, key: Sequence[str], **metadata: Any
) -> None:
    """Upsert into a stored table partitioned by ranges of its first key column."""
    current_df = table.read()
    changes_df = changes_df.select(*current_df.columns)
    is_integer_key = dict(current_df.dtypes)[key[0]] in ("int", "bigint")
    id_sql = key[0] if is_integer_key else f"xxhash64({key[0]})"
    ids_per_partition = table.notes.get("ids_per_part") or _estimate_ids_per_partition(
        current_df.unionByName(changes_df), id_sql
    )
    merge_parts(
        table,
        changes_df,
        F.expr(f"pmod({id_sql} div {ids_per_partition}, {MAX_PARTITIONS})"),
        lambda existing_df, new_df: upsert(existing_df, new_df, key),
        ids_per_part=ids_per_partition,
        **metadata,
    )


def _estimate_ids_per_partition(df: DataFrame, id_sql: str) -> int:
    """Estimate the ID range width that fills a partition, based on interquartile ID density."""
    quartiles_agg = F.percentile_approx(F.expr(id_sql), [0.25, 0.75], 100)
    row_count, quartiles = df.agg(F.count("*"), quartiles_agg).first()
    q1, q3 = quartiles or (0, 0)
    ids_per_row = max(1, 2 * (q3 - q1) // max(1, row_count))
    return min(
        ids_per_row * max(MIN_ROWS_PER_PARTITION, row_count // MAX_PARTITIONS), 1 << 62
    )


def read_corrected_sales(
    spark: SparkSession, folder: str, order_filter: Column | None = None
) -> list[DataFrame]:
    """Read a folder's orders and lines with its exports merged in, without modifying the tables.

    If given, ``order_filter`` is applied to the corrected orders, and only the lines of matching
    orders are merged.
    """
    exports_df = read_exports(spark, folder)

    def read_corrected_table(
        name: str, key: Sequence[str], orders_df: DataFrame | None = None
    ) -> DataFrame:
        changes_df = materialize(
            split_valid_and_rejected(exports_df, TABLES[name], key)[0]
        )
        input_dfs = [with_default_version(read_table(spark, folder, name)), changes_df]
        if orders_df is not None:
            input_dfs = [
                df.join(orders_df, "order_id", "left_semi") for df in input_dfs
            ]
        return upsert(*input_dfs, key).drop(*VERSION_TYPES)

    headers_df = read_corrected_table("order_headers", ORDER_KEY)
    if order_filter is None:
        return [headers_df, read_corrected_table("order_details", LINE_KEY)]
    headers_df = materialize(headers_df.where(order_filter))
    return [headers_df, read_corrected_table("order_details", LINE_KEY, headers_df)]


def orders_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the order exports into the orders table to apply late-arriving shipping dates.

    Returns one row per order, with all columns from its latest valid record and a ``change_type``
    of inserted, updated or unchanged. The merge is idempotent and never deletes orders.
    """
    spec = TABLES["order_headers"]
    merged_table = MergedTable(spark, target, spec, ORDER_KEY, seed=folder)
    merged_table.merge_records(read_exports(spark, folder))
    row_sql = f"struct({', '.join(spec.columns)})"
    before_df = read_table(spark, folder, spec.name).selectExpr(
        "order_id", f"{row_sql} AS before"
    )
    change_type_sql = f"""CASE WHEN before IS NULL THEN 'inserted'
                      WHEN before <=> {row_sql} THEN 'unchanged' ELSE 'updated' END AS change_type"""
    columns = [*spec.columns, "record_id AS last_record_id"]
    orders_df = merged_table.read()
    upserted_df = orders_df.where("record_id IS NOT NULL").join(
        before_df, "order_id", "left"
    )
    return upserted_df.selectExpr(*columns, change_type_sql).unionByName(
        orders_df.where("record_id IS NULL").selectExpr(
            *columns, "'unchanged' AS change_type"
        )
    )


def order_details_apply_corrections(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    key: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Upsert exported order lines by ``key`` and report how many staged lines each one replaced.

    A line with a corrected quantity replaces the old line, so its revenue is not double-counted.
    """
    spec, key = TABLES["order_details"], list(key)
    merged_table = MergedTable(spark, target, spec, key, seed=folder)
    merged_table.merge_records(read_exports(spark, folder))
    lines_df = merged_table.read()
    upserted_df = lines_df.where("record_id IS NOT NULL")
    upserted_keys_df = materialize(upserted_df.select(key))
    replaced_df = read_table(spark, folder, spec.name).join(
        upserted_keys_df, key, "left_semi"
    )
    replaced_counts_df = replaced_df.groupBy(key).agg(F.count("*").alias("lines"))
    columns = [*spec.columns, "record_id"]
    return (
        upserted_df.join(replaced_counts_df, key, "left")
        .selectExpr(*columns, "coalesce(lines, 0) AS replaced_lines")
        .unionByName(
            lines_df.where("record_id IS NULL").selectExpr(
                *columns, "0 AS replaced_lines"
            )
        )
    )
