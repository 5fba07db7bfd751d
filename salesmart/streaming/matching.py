"""Join streaming order lines to streaming orders, regardless of which arrives first."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import ntz_to_utc
from salesmart.operators.joins import get_new_rows, tiled_join
from salesmart.plans.changes.merging import ORDER_KEY, split_valid_and_rejected
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import Location, read_table
from salesmart.storage.scratch import materialize, temporary_folder
from salesmart.streaming.base import (
    DEFAULT_INCREMENTS,
    StreamJob,
    is_new_increment,
    replay_in_arrival_order,
)

# Sentinel timestamp for an increment with no arrivals, in microseconds.
_MIN_TIMESTAMP = -(2**63)


class LineMatchStream(StreamJob):
    """Match lines of unstaged orders to order records that arrive within ``max_wait`` of them.

    A stream-stream join would send all lines of an order to one task, and would never emit lines
    still pending when the stream ends. Recent arrivals are instead buffered in a table, one part
    per increment. A part is evicted once it is more than ``max_wait`` behind the latest arrival.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        root: str | None = None,
        max_wait: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, root)
        self.location = location
        self.patience_micros = max_wait // timedelta(microseconds=1)
        self.recent = self.table("recent")
        self.matches = self.table("matches")

    def apply(self, records: DataFrame, increment: int) -> None:
        """Overwrite the increment's own parts, then mark it processed in the final commit."""
        if not is_new_increment(self.recent, increment):
            return
        part = str(increment)
        end_times = {
            **self.recent.notes.get("ends", {}),
            part: self._remember(records, part),
        }
        latest_time = max(end_times.values())
        active = {
            name: end
            for name, end in end_times.items()
            if latest_time - end <= self.patience_micros
        }
        expired = set(end_times) - set(active)

        new_rows = self.recent.read([part])
        buffered_rows = self.recent.read(set(end_times) - {part})
        self.matches.put(part, self._pairs(new_rows, buffered_rows))
        if expired:
            self.matches.put(f"{part}-unmatched", self._unmatched(expired, end_times))
        self.recent.commit(drop=expired, ends=active, increment=increment)

    def result(self) -> DataFrame:
        """Return all matches, plus a null-padded row for each line that timed out or is pending."""
        pending = self._unmatched(self.recent.parts, self.matches.parts)
        return self.matches.read().unionByName(pending)

    def _remember(self, records: DataFrame, part: str) -> int:
        """Buffer an increment's orders and lines, and return their latest arrival time."""
        micros = F.unix_micros(ntz_to_utc(F.col("received_at"))).alias("micros")
        orders, _ = split_valid_and_rejected(
            records, TABLES["order_headers"], ORDER_KEY
        )
        lines, _ = split_valid_and_rejected(records, TABLES["order_details"], ORDER_KEY)
        columns = ["source_table", "record_id", "order_id", micros]
        staged = read_table(self.spark, self.location, "order_headers")
        observation = Observation()
        with temporary_folder(self.spark, "increment") as temp_dir:
            unstaged = get_new_rows(
                materialize(lines.select(columns), temp_dir), staged, ["order_id"]
            )
            arrivals = orders.select(*columns, "order_date").unionByName(unstaged, True)
            self.recent.put(
                part, arrivals.observe(observation, F.max("micros").alias("last"))
            )
        return (
            _MIN_TIMESTAMP
            if observation.get["last"] is None
            else observation.get["last"]
        )

    def _pairs(self, new_rows: DataFrame, buffered_rows: DataFrame) -> DataFrame:
        """Join new lines to all orders, and previously buffered lines to new orders.

        Arrival times are bucketed by ``max_wait``. A line joins its own and both adjacent buckets.
        """
        bucket_width = max(self.patience_micros, 1)
        bucket_expr = f"(micros - pmod(micros, {bucket_width})) div {bucket_width}"
        arrivals = new_rows.selectExpr("*", "true AS is_new").union(
            buffered_rows.selectExpr("*", "false")
        )
        lines = arrivals.where("source_table = 'order_details'").selectExpr(
            "order_id",
            f"struct({bucket_expr} AS period, is_new AS of_new_lines) AS meeting",
            "record_id AS line_record_id",
            "micros AS line_micros",
        )
        join_key_exprs = ", ".join(
            f"struct({bucket_expr} + {offset} AS period, {is_new_line} AS of_new_lines)"
            for is_new_line in (True, False)
            for offset in (-1, 0, 1)
        )
        orders = arrivals.where("source_table = 'order_headers'").selectExpr(
            "order_id",
            f"explode(slice(array({join_key_exprs}), 1, if(is_new, 6, 3))) AS meeting",
            "record_id AS order_record_id",
            "micros",
            "order_date",
        )
        return (
            tiled_join(lines, orders, ["order_id", "meeting"])
            .where(f"abs(micros - line_micros) <= {self.patience_micros}")
            .selectExpr(
                "line_record_id",
                "order_record_id",
                "order_id",
                "order_date",
                "(micros - line_micros) div 1000000 AS wait_seconds",
            )
        )

    def _unmatched(
        self, parts: Collection[str], match_parts: Collection[str]
    ) -> DataFrame:
        matches = self.matches.read(match_parts)
        unmatched_lines = (
            self.recent.read(parts)
            .where("source_table = 'order_details'")
            .selectExpr("record_id AS line_record_id", "order_id")
            .join(
                matches.select("line_record_id").distinct(),
                "line_record_id",
                "left_anti",
            )
        )
        return matches.limit(0).unionByName(unmatched_lines, allowMissingColumns=True)


def stream_match_lines_to_orders(
    spark: SparkSession, folder: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream a folder's exports through the matcher to find lines with late-arriving orders.

    Only lines of unstaged orders are included. Returns one row per match, with the line's wait in
    seconds (negative if the order arrived first), and one null-padded row per unmatched line.
    """
    job = LineMatchStream(spark, folder)
    return replay_in_arrival_order(job, read_exports(spark, folder), increments)
