"""Stage export records incrementally as they arrive, and report the outcome of each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.staging.area import StagingArea
from salesmart.plans.staging.batches import stage_batches
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import Location


def stage_landed_by(
    spark: SparkSession,
    source: str,
    staging: str,
    day: date,
    seed: Location | None = None,
) -> DataFrame:
    """Stage the pending records received on or before ``day``.

    Late-arriving records are processed separately from the settled records of their batch, and
    rejected records are retried. Returns the ledger, where the run is labeled with its date.
    """
    area = StagingArea(spark, staging, seed, run=str(day))
    stage_batches(
        area, read_exports(spark, source).where(f"date(received_at) <= '{day}'")
    )
    return area.ledger()


def stage_late_records(
    spark: SparkSession, folder: str, staging: str | None = None
) -> DataFrame:
    """Stage a folder's exports in one run per arrival date, and return each record's outcome.

    A settled record has the outcome inserted or already_staged, with the run date in
    ``settled_on``. For any other record, the outcome is its batch's latest rejection reason.
    """
    records = read_exports(spark, folder)
    root = StagingArea(spark, staging, folder).root
    for (day,) in sorted(records.selectExpr("date(received_at)").distinct().collect()):
        stage_landed_by(spark, folder, root, day)
    area = StagingArea(spark, root)
    batch_key = ["source_table", "batch_date"]
    return (
        records.join(area.ledger().select(*batch_key, "status"), batch_key, "left")
        .join(
            area.decided_records().select("record_id", "outcome", "run"),
            "record_id",
            "left",
        )
        .selectExpr(
            "record_id",
            *batch_key,
            "coalesce(outcome, status) AS outcome",
            "try_cast(run AS date) AS settled_on",
        )
    )
