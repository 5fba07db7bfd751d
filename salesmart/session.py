"""Build a Spark session for the jobs, and share it between threads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

SETTINGS = {
    # An amount that overflows must fail the job, not wrap around.
    "spark.sql.ansi.enabled": "true",
    # AQE chooses broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If every orders partition is below this size, join lines with a shuffled hash join (no sort).
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs repeat the same plans for each day, pass and increment. These two settings let Spark
    # reuse generated code; by default it caches only 100 classes and recompiles for each stream.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "salesmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the launcher."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(function, *args)`` whose calls run concurrently in one Spark application.

    This lets jobs on small tables use the cores that large ones leave idle. Exiting the context
    waits for all calls and raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(function: Callable, *args: object) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(function), *args)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def map_concurrently(
    spark: SparkSession, function: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a function that runs Spark jobs to each item concurrently, preserving input order."""
    with concurrent_jobs(spark) as submit:
        futures = [submit(function, item) for item in items]
    return [future.result() for future in futures]
