"""Recovery drills: simulate a crash and overlapping runs on real data, in scratch space.

Safe restarts depend on atomic directory renames. Running the drills on a cluster verifies that its
shared storage provides them.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import union_all
from salesmart.plans.staging.area import StagingArea
from salesmart.plans.warehouse.daily import DailyRun, table_totals
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import batch_dates
from salesmart.storage.table import ConcurrentWriteError


class _InjectedFailure(Exception):
    """Raised to simulate a crash in the middle of a batch."""


def daily_elt_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash in the daily run's last batch of order lines, then restart the run twice.

    The failure is injected after the batch's rows are written but before they are committed.
    Returns totals for every staged and warehouse table, which match those of an uninterrupted run.
    """
    daily = DailyRun.trial(spark, folder)
    lines = read_exports(spark, folder).where("source_table = 'order_details'")
    last_day = lines.agg(F.max("batch_date")).first()[0]

    def inject_failure(day: date) -> None:
        if day == last_day:
            raise _InjectedFailure

    with suppress(_InjectedFailure):
        daily.stage(before_commit=inject_failure)
    daily.run()
    area = daily.run()
    layers = {
        "staging": table_totals({name: area.read(name) for name in TABLES}),
        "warehouse": daily.warehouse_totals(),
    }
    return union_all(
        df.select(F.lit(name).alias("layer"), "*") for name, df in layers.items()
    )


def stage_overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate concurrent writers: start a manual run halfway through the scheduled run's staging.

    The manual run takes over as writer and finishes, and the scheduled run's next commit is
    rejected. Returns the ledger, with the ``run`` that applied each batch and whether that run was
    fenced off (``told_to_stop``). ``staged_rows`` counts the batch's rows actually in its table,
    and equals ``inserted`` because each batch is applied exactly once.
    """
    scheduled = DailyRun.trial(spark, folder)
    manual = replace(scheduled, label="manual")
    days = batch_dates(read_exports(spark, folder))

    def start_manual_run(day: date) -> None:
        if day >= days[len(days) // 2]:
            manual.stage()

    fenced_runs = []
    try:
        scheduled.stage(before_commit=start_manual_run)
    except ConcurrentWriteError:
        fenced_runs.append(scheduled.label)

    area = StagingArea(spark, manual.staging)
    appended = union_all(
        area.read(name).selectExpr(
            "loaded_on AS batch_date", f"'{name}' AS source_table"
        )
        for name in TABLES
    )
    batch_key = ["batch_date", "source_table"]
    return (
        area.ledger()
        .withColumn("told_to_stop", F.col("run").isin(fenced_runs))
        .join(
            appended.groupBy(batch_key).agg(F.count("*").alias("staged_rows")),
            batch_key,
            "left",
        )
        .fillna({"staged_rows": 0})
    )
