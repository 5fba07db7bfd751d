"""Find the records lost to whole-batch rejection, which the source needs to resend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join, union_all
from salesmart.operators.picking import POSITION, pick
from salesmart.plans.staging.area import LOADED, StagingArea
from salesmart.plans.staging.batches import stage_batches
from salesmart.plans.staging.keys import staged_keys, with_keys
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import IS_KNOWN_TABLE, UNKNOWN_TABLE, validate_records
from salesmart.storage.scratch import materialize_with_metrics


def find_missing_records(area: StagingArea, records: DataFrame) -> DataFrame:
    """Return the records of rejected batches whose staging key is still missing from the area.

    Only the ids and keys of those batches are shuffled, and only their target tables are scanned.
    """
    batch_key = ["batch_date", "source_table"]
    rejections = area.ledger().where(F.col("status") != LOADED)
    # Broadcast known tables only: they have at most eleven batches a day; others are unbounded.
    known_rejections = F.broadcast(
        rejections.where(IS_KNOWN_TABLE).selectExpr(*batch_key, "status AS refusal")
    )
    rejected_records = (
        records.join(known_rejections, batch_key, "left")
        .where(f"refusal IS NOT NULL OR NOT {IS_KNOWN_TABLE}")
        .fillna({"refusal": UNKNOWN_TABLE})
    )
    columns = ["record_id", *batch_key, "refusal", "csv_text"]
    keyed = with_keys(validate_records(rejected_records), area.specs.values())
    keyed, metrics = materialize_with_metrics(
        keyed.selectExpr(
            *columns, "key", "slice(key_hashes, 1, 1) AS key_hashes", POSITION
        ),
        records=F.count("*"),
        tables=F.collect_set(F.expr("if(key IS NULL, NULL, source_table)")),
    )
    tables = [name for name in area.specs if name in metrics["tables"]]
    existing_keys = staged_keys(area, tables, keyed, metrics["records"]).distinct()
    already_staged = lookup_join(keyed, existing_keys, "key", "left_semi")
    decisions = area.decided_records().join(known_rejections, batch_key, "left_semi")
    already_processed = keyed.join(decisions, "record_id", "left_semi")
    unprocessed = keyed.where(f"NOT {IS_KNOWN_TABLE}").join(
        rejections, batch_key, "left_anti"
    )
    excluded = [
        df.select("position") for df in (already_staged, already_processed, unprocessed)
    ]
    missing = pick(keyed, union_all(excluded), metrics["records"], "left_anti")
    return missing.selectExpr(*columns, "key IS NOT NULL AS has_key")


def records_to_resend(
    spark: SparkSession, folder: str, staging: str | None = None
) -> DataFrame:
    """Stage a folder's exports, and return the rejected records that no other batch loaded.

    Most rows of a rejected batch are redelivered the next day; the rest would be silently lost.
    Returns one row per such record, with its batch's rejection reason in ``refusal``. If
    ``has_key`` is false, the record is malformed or its key contains a null, so redelivery cannot
    be detected.
    """
    area = StagingArea(spark, staging, seed=folder)
    records = read_exports(spark, folder)
    stage_batches(area, records)
    return find_missing_records(area, records)
