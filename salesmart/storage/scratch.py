"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A written result survives the loss of any executor, ends the lineage of a loop, and tells the
optimizer its true size, so that Spark broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from salesmart.storage import files


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{shared_root(spark)}/{label}-{uuid4().hex}"
    fs, path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty shared folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _remove(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``folder`` or a new scratch folder, and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols), folder), observation.get


class IterationCheckpoint:
    """Checkpoints the state of an iterative job, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._folder: str | None = None
        self.measured: dict[str, Any] = {}

    def advance(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Checkpoint the next state and collect any metrics. Earlier states become unreadable."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, "pass"
        )
        if metrics:
            df, self.measured = materialize_with_metrics(df, self._folder, **metrics)
        else:
            df = materialize(df, self._folder)
        if previous_folder:
            _remove(df.sparkSession, previous_folder)
        return df


def _remove(spark: SparkSession, owned_folder: str) -> None:
    fs, path = files.resolve_hadoop_path(spark, owned_folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
