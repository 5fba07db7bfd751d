"""Run a streaming job by name on the files arriving in a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import TABLES
from salesmart.sources.tables import Location
from salesmart.streaming.base import StreamJob
from salesmart.streaming.live_marts import SupplierMartStream, TopCategoryStream
from salesmart.streaming.loading import InsertNewStream, UpsertStream
from salesmart.streaming.matching import LineMatchStream
from salesmart.streaming.monitoring import IntakeMonitor, OverdueOrders


def open_stream_job(
    spark: SparkSession, name: str, location: Location, root: str
) -> StreamJob:
    """Create the named job over the staged tables at ``location``, with its state at ``root``."""
    factories: Mapping[str, Callable[[], StreamJob]] = {
        "stage_orders": lambda: InsertNewStream(
            spark, TABLES["order_headers"], location, root
        ),
        "products_upsert": lambda: UpsertStream(
            spark, TABLES["products"], location, root
        ),
        "supplier_monthly_revenue": lambda: SupplierMartStream(spark, location, root),
        "top_category": lambda: TopCategoryStream(spark, location, root),
        "match_lines_to_orders": lambda: LineMatchStream(spark, location, root),
        "intake_monitor": lambda: IntakeMonitor(spark, root),
        "overdue_orders": lambda: OverdueOrders(spark, location, root),
    }
    if name not in factories:
        raise ValueError(
            f"unknown streaming job {name!r}; expected one of {', '.join(factories)}"
        )
    return factories[name]()


def follow_stream(
    spark: SparkSession,
    name: str,
    landing: str,
    location: Location,
    root: str,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on the Parquet files in a landing folder, and return its result.

    ``name`` is a ``stream_*`` job name without the prefix. The two mart jobs read order lines, and
    the others read export records. If ``every`` is a trigger interval, such as "5 minutes", the job
    keeps running. Otherwise it stops after processing all available files, and the next call with
    the same ``root`` resumes from the checkpoint.
    """
    job = open_stream_job(spark, name, location, root)
    job.follow(landing, every).awaitTermination()
    return job.result()
