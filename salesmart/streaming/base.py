"""Shared streaming support: checkpointing, exactly-once micro-batches and replay of stored rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.functions.dates import ntz_to_utc
from salesmart.schema import RECORD_TYPES, to_ddl
from salesmart.storage import files
from salesmart.storage.scratch import create_scratch_folder, temporary_folder
from salesmart.storage.table import StoredTable

DEFAULT_INCREMENTS = 3


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``root`` or a scratch folder."""

    input_types: ClassVar[Mapping[str, str]] = RECORD_TYPES

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "stream")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Spark may redeliver it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream of ``input_types``, ready for a trigger and ``start``."""
        return (
            self.transform(stream_df)
            .writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.apply)
        )

    def follow(self, landing: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on the Parquet files that arrive in a landing folder.

        With a trigger interval such as "5 minutes" it keeps running; otherwise it stops after
        processing all available files.
        """
        reader = self.spark.readStream.schema(to_ddl(self.input_types))
        stream_df = reader.parquet(landing, recursiveFileLookup=True)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self.writer(stream_df).trigger(**trigger).start()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")


def is_new_increment(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch is not yet applied. Writers commit its ID with the data."""
    return batch_id > table.notes.get("increment", -1)


def replay(job: StreamJob, df: DataFrame, batch_col: Column) -> DataFrame:
    """Replay stored rows through a new job in numbered micro-batches, and return its result.

    Each micro-batch arrives as a folder of any number of files, and the query restarts from its
    checkpoint for each one.
    """
    spark = job.spark
    with temporary_folder(spark, "replay") as scratch, temporary_folder(
        spark, "inbox"
    ) as landing:
        pending = f"{scratch}/pending"
        df.withColumn("increment", batch_col).write.partitionBy("increment").parquet(
            pending
        )
        if not files.list_names(spark, pending):
            df.write.parquet(f"{pending}/increment=0")
        for batch in sorted(
            int(name.split("=")[1]) for name in files.list_names(spark, pending)
        ):
            files.rename(spark, f"{pending}/increment={batch}", f"{landing}/{batch}")
            job.follow(landing).awaitTermination()
    return job.result()


def replay_in_arrival_order(
    job: StreamJob, records_df: DataFrame, num_batches: int
) -> DataFrame:
    """Replay export records in ``received_at`` order, in micro-batches of roughly equal size."""
    arrival_time = F.unix_seconds(ntz_to_utc(F.col("received_at")))
    quantiles = [index / num_batches for index in range(num_batches)]
    bounds = (
        records_df.agg(F.percentile_approx(arrival_time, quantiles, 1000)).first()[0]
        or []
    )
    exceeds_bounds = [(arrival_time > bound).cast("int") for bound in bounds[1:]]
    return replay(job, records_df, sum(exceeds_bounds, F.lit(0)))


def replay_in_any_order(job: StreamJob, df: DataFrame, num_batches: int) -> DataFrame:
    """Replay rows that have no arrival time, hash-partitioned into micro-batches."""
    return replay(job, df, F.pmod(F.xxhash64(*df.columns), F.lit(num_batches)))
