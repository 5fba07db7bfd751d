"""Live monitoring views for hourly ingestion metrics and overdue orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import union_all
from salesmart.operators.upsert import with_default_version
from salesmart.plans.changes.merging import (
    ORDER_KEY,
    split_valid_and_rejected,
    upsert_into,
)
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import OK, validate_records
from salesmart.sources.tables import Location, read_table
from salesmart.storage.merge import merge_parts
from salesmart.streaming.base import (
    DEFAULT_INCREMENTS,
    StreamJob,
    is_new_increment,
    replay_in_arrival_order,
)

# Truncation would convert through the session time zone, where DST can skip an hour.
_HOUR_START = """make_timestamp_ntz(
    year(received_at), month(received_at), day(received_at), hour(received_at), 0, 0)"""


class IntakeMonitor(StreamJob):
    """Count total, malformed and late records by arrival hour and source table.

    Each increment is added to the stored counts, so late-arriving records are always counted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.counts = self.table("hourly_counts")

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_records(stream).selectExpr(
            f"{_HOUR_START} AS hour_start",
            "source_table",
            "1 AS records",
            f"int(status != '{OK}') AS unreadable_records",
            "int(date(received_at) > batch_date) AS late_records",
            "batch_date AS oldest_batch_date",
        )

    def apply(self, rows: DataFrame, increment: int) -> None:
        def aggregate_counts(*counts: DataFrame) -> DataFrame:
            sums = [
                F.sum(name).alias(name)
                for name in rows.columns
                if name.endswith("records")
            ]
            min_batch_date = F.min("oldest_batch_date").alias("oldest_batch_date")
            return (
                union_all(counts)
                .groupBy("hour_start", "source_table")
                .agg(*sums, min_batch_date)
            )

        if is_new_increment(self.counts, increment):
            month = F.expr("trunc(date(hour_start), 'month')")
            merge_parts(
                self.counts,
                aggregate_counts(rows),
                month,
                aggregate_counts,
                increment=increment,
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class OverdueOrders(StreamJob):
    """List unshipped orders past their required date, as of the latest batch date seen.

    State is seeded with only the open staged orders. Every order with a change record is tracked,
    shipped or not, so that a stale record arriving late cannot reopen it.
    """

    def __init__(
        self, spark: SparkSession, location: Location, root: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.watched = self.table("watched")
        self.overdue = self.table("overdue")
        if not self.watched.exists:
            open_orders = (
                read_table(spark, location, "order_headers")
                .where("shipped_date IS NULL AND required_date IS NOT NULL")
                .select(
                    "order_id",
                    "customer_id",
                    "employee_id",
                    "required_date",
                    "shipped_date",
                )
            )
            self.watched.replace(with_default_version(open_orders))

    def apply(self, records: DataFrame, increment: int) -> None:
        """Refresh overdue orders. Idempotent because the latest batch date and records are kept."""
        previous_date = F.lit(self.watched.notes.get("today")).cast("date")
        as_of_date = records.agg(
            F.greatest(F.max("batch_date"), previous_date).cast("string")
        ).first()[0]
        changes, _ = split_valid_and_rejected(
            records, TABLES["order_headers"], ORDER_KEY
        )
        upsert_into(self.watched, changes, ORDER_KEY, today=as_of_date)
        self.overdue.replace(
            self.watched.read()
            .withColumn(
                "days_overdue",
                F.datediff(F.lit(as_of_date).cast("date"), "required_date"),
            )
            .where("shipped_date IS NULL AND days_overdue > 0")
            .select(
                "order_id",
                "customer_id",
                "employee_id",
                "required_date",
                "days_overdue",
            )
        )

    def result(self) -> DataFrame:
        return self.overdue.read()


def stream_intake_monitor(
    spark: SparkSession, folder: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream a folder's exports through the monitor to detect broken or delayed feeds on arrival.

    Returns one row per arrival hour and table. A record is late if received after its batch date.
    """
    return replay_in_arrival_order(
        IntakeMonitor(spark), read_exports(spark, folder), increments
    )


def stream_overdue_orders(
    spark: SparkSession, folder: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream a folder's exports as changes to its orders, maintaining a list of overdue orders.

    Returns one row per unshipped order past its required date, as of the latest batch date seen.
    """
    job = OverdueOrders(spark, folder)
    return replay_in_arrival_order(job, read_exports(spark, folder), increments)
