"""Stage new orders and upsert products from a stream of export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.joins import get_new_rows
from salesmart.operators.upsert import earliest_per_key
from salesmart.plans.changes.merging import MergedTable, split_valid_and_rejected
from salesmart.schema import TABLES, TableSpec
from salesmart.session import concurrent_jobs
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import Location, open_copy
from salesmart.storage.scratch import materialize, temporary_folder
from salesmart.streaming.base import (
    DEFAULT_INCREMENTS,
    StreamJob,
    is_new_increment,
    replay_in_arrival_order,
)

_ARRIVAL_TYPES = {"record_id": "bigint", "received_at": "timestamp_ntz"}


class InsertNewStream(StreamJob):
    """Append the first record received per key, and quarantine malformed or missing-key records.

    Records are deduplicated against the target table, so duplicates are detected however late they
    arrive and the query stays stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        seed: Location | None = None,
        root: str | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.spec = spec
        self.staged = open_copy(
            spark, f"{self.root}/{spec.name}", spec, seed, _ARRIVAL_TYPES
        )
        self.quarantine = self.table("quarantine")

    def apply(self, records: DataFrame, increment: int) -> None:
        key = self.spec.staging_key
        valid, rejected = split_valid_and_rejected(records, self.spec, key)
        with temporary_folder(self.spark, "new") as temp_dir, concurrent_jobs(
            self.spark
        ) as submit:
            submit(self.quarantine.put, str(increment), rejected)
            if is_new_increment(self.staged, increment):
                rows = valid.selectExpr(*self.spec.columns, *_ARRIVAL_TYPES)
                deduplicated = earliest_per_key(rows, key, ["received_at", "record_id"])
                new_rows = get_new_rows(
                    materialize(deduplicated, temp_dir), self.staged.read(), key
                )
                self.staged.put(str(increment), new_rows, increment=increment)

    def result(self) -> DataFrame:
        """Return the rows appended by the stream, with their source record metadata."""
        return self.staged.read().where("record_id IS NOT NULL")


class UpsertStream(StreamJob):
    """Upsert the latest record per key, ignoring stale records that arrive out of order."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        seed: Location | None = None,
        root: str | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.merged = MergedTable(spark, self.root, spec, spec.staging_key, seed)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid, _ = split_valid_and_rejected(stream, self.merged.spec, self.merged.key)
        return valid

    def apply(self, changes: DataFrame, increment: int) -> None:
        """Merge the changes. This is idempotent because the latest record per key is kept."""
        self.merged.merge(changes)

    def result(self) -> DataFrame:
        return self.merged.read().selectExpr(
            *self.merged.spec.columns, "record_id", "batch_date"
        )


def stream_stage_orders(
    spark: SparkSession, folder: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream a folder's exports into its orders table to stage new orders before the daily run.

    Returns one row per appended order, taken from the first valid record received for it.
    """
    job = InsertNewStream(spark, TABLES["order_headers"], seed=folder)
    return replay_in_arrival_order(job, read_exports(spark, folder), increments)


def stream_products_upsert(
    spark: SparkSession, folder: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream a folder's exports into its product dimension as upserts.

    Returns one row per staged or new product, from its record with the highest batch date and ID.
    """
    job = UpsertStream(spark, TABLES["products"], seed=folder)
    return replay_in_arrival_order(job, read_exports(spark, folder), increments)
