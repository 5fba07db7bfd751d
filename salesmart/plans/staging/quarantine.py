"""Stage exports at record level, quarantining invalid records instead of rejecting their batch.

A key is inserted by its first valid record: one that parses and whose parents are staged by the
day it is processed. That record determines the outcome of all others with the same key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import union_all
from salesmart.plans.staging import intake
from salesmart.plans.staging.area import (
    ALREADY_STAGED,
    DECISION_TYPES,
    INSERTED,
    LOADED,
    ORPHANS,
    QUARANTINE,
    SETTLED,
    BatchOutcome,
    StagingArea,
    day_of,
)
from salesmart.plans.staging.arrivals import Arrivals, find_arrivals
from salesmart.schema import TableSpec
from salesmart.sources.export_files import read_exports
from salesmart.sources.records import UNKNOWN_TABLE, case_by_table
from salesmart.storage.scratch import materialize

UNKNOWN_RECORDS = "unknown_records"

_QUARANTINE_TYPES = {**DECISION_TYPES, "csv_text": "string"}
_ID_COLUMNS = ["record_id", "source_table", "batch_date"]
_RAW_COLUMNS = [*_ID_COLUMNS, "csv_text"]


def stage_records(
    area: StagingArea, records: DataFrame, retry: bool = False
) -> DataFrame:
    """Process new records, and return the outcome of every record the area has processed.

    Records that are neither inserted nor already staged are quarantined in the same commit.
    With ``retry``, each day first revalidates the quarantined orphans, oldest batch first.
    Otherwise they stay quarantined, though a later record may still insert their key. The ledger
    counts only the rows a batch inserted on its own batch date.
    """
    area.become_writer()
    arrivals = find_arrivals(area, records)
    if retry:
        for day in sorted({day for day, _ in arrivals.deliveries}):
            orphan_parts = [part for part in area.parts(ORPHANS) if day_of(part) <= day]
            _stage_days(area, arrivals, [day], retried=orphan_parts)
    else:
        for days, _ in intake.in_passes(arrivals.batches(area.specs)):
            _stage_days(area, arrivals, days, retried=[])
    intake.refuse_unknown(area, arrivals, keep_as=UNKNOWN_RECORDS)
    return area.decided_records().unionByName(
        _read_unknown_records(area).drop("csv_text")
    )


def read_quarantine(area: StagingArea) -> DataFrame:
    """Return all currently quarantined records, with their raw text and quarantine reason."""
    known = area.store.read_as(
        _QUARANTINE_TYPES, area.parts(QUARANTINE) + area.parts(ORPHANS)
    )
    return known.unionByName(_read_unknown_records(area)).selectExpr(
        *_RAW_COLUMNS, "outcome AS reason"
    )


def stage_with_quarantine(
    spark: SparkSession, folder: str, staging: str | None = None
) -> DataFrame:
    """Stage a folder's exports at record level, so an invalid record does not block its batch.

    Returns one row per record, with the first outcome that applies: unknown_table, unreadable,
    null_key, already_staged, orphan, repeated_key or inserted.
    """
    decisions = stage_records(
        StagingArea(spark, staging, seed=folder), read_exports(spark, folder)
    )
    return decisions.select("record_id", "source_table", "outcome")


def quarantine_retry(
    spark: SparkSession, folder: str, staging: str | None = None
) -> DataFrame:
    """Stage a folder's exports at record level, retrying orphans until their parents are staged.

    When an order leaves quarantine, its lines are resolved on the same day. Returns one row per
    record, with its latest outcome as in ``stage_with_quarantine`` and, for former orphans, the
    ``resolved_on`` date.
    """
    area = StagingArea(spark, staging, seed=folder)
    resolved_on = (
        "if(outcome != 'orphan' AND decided_on > batch_date, decided_on, NULL)"
    )
    return stage_records(area, read_exports(spark, folder), retry=True).selectExpr(
        "record_id",
        "source_table",
        "batch_date",
        "outcome",
        f"{resolved_on} AS resolved_on",
    )


def _read_unknown_records(area: StagingArea) -> DataFrame:
    stored = area.store.read_as(_QUARANTINE_TYPES, area.parts(UNKNOWN_RECORDS))
    return stored.withColumn("outcome", F.lit(UNKNOWN_TABLE))


def _stage_days(
    area: StagingArea, arrivals: Arrivals, days: Sequence[date], retried: Sequence[str]
) -> None:
    """Stage the batches for ``days``, reprocessing and replacing the ``retried`` orphan parts."""
    batches = arrivals.batches(area.specs, days)
    if not batches and not retried:
        return
    sources = [arrivals.of(batches), area.store.read_as(_QUARANTINE_TYPES, retried)]
    records = union_all(df.select(*_RAW_COLUMNS) for df in sources)
    with intake.prepared(area, records, days, keep=["csv_text"]) as pending:
        decisions = materialize(_with_outcomes(pending), pending.scratch)
        sizes, inserted = Counter(), Counter()
        counts = (
            decisions.groupBy("batch_date", "source_table", "outcome").count().collect()
        )
        for day, name, outcome, count in counts:
            sizes[day, name] += count
            inserted[day, name] += count if outcome == INSERTED else 0
        outputs = _split_by_destination(
            pending, decisions, {row.outcome for row in counts}
        )
        folders = pending.write(decisions, {name for _, name in +inserted}, outputs)
    for day in days:
        outcomes = [
            BatchOutcome(
                *batch,
                LOADED,
                sizes[batch],
                inserted[batch],
                arrivals.deliveries[batch],
            )
            for batch in arrivals.batches(area.specs, [day])
        ]
        area.finish_day(day, outcomes, folders[day], drop=retried)


def _split_by_destination(
    pending: intake.Intake, decisions: DataFrame, outcomes: Collection[str]
) -> dict[str, DataFrame]:
    """Split processed records by destination, restoring the raw text of quarantined ones."""

    def select_quarantined(reason: str) -> DataFrame:
        records = pending.in_full(decisions.where(F.col("outcome") == reason))
        return records.select(
            *_RAW_COLUMNS, F.lit(reason).alias("outcome"), "decided_on"
        )

    success_outcomes = [INSERTED, ALREADY_STAGED]
    outputs = {
        SETTLED: decisions.where(F.col("outcome").isin(success_outcomes)).drop(
            "position"
        )
    }
    if reasons := sorted({*outcomes} - {*success_outcomes, "orphan"}):
        outputs[QUARANTINE] = union_all(map(select_quarantined, reasons))
    if "orphan" in outcomes:
        outputs[ORPHANS] = select_quarantined("orphan")
    return outputs


def _with_outcomes(pending: intake.Intake) -> DataFrame:
    """Resolve keys in dependency order, parents first, then assign each record an outcome.

    A resolved key has the batch date it was first staged (``since``) and the id of the record that
    inserted it (``inserted_by``). Values and raw text are excluded so no task has to sort them.
    """
    existing_keys = pending.keys.where("staged")
    resolved_keys = existing_keys.selectExpr(
        "key", "DATE '0001-01-01' AS since", "CAST(NULL AS bigint) AS inserted_by"
    )
    orphans = [_find_orphans(pending.records.limit(0), resolved_keys)]
    for level in _dependency_levels(pending.area.specs):
        if not (specs := [spec for spec in pending.specs if spec.name in level]):
            continue
        records = pending.records.where(
            F.col("source_table").isin([spec.name for spec in specs])
        )
        if any(spec.foreign_keys for spec in specs):
            orphans.append(
                materialize(_find_orphans(records, resolved_keys), pending.scratch)
            )
            records = records.join(orphans[-1], "record_id", "left_anti")
        first_valid = (
            records.where("key IS NOT NULL")
            .groupBy("key")
            .agg(F.expr("min(struct(batch_date, record_id)) AS first"))
            .join(existing_keys, "key", "left_anti")
            .selectExpr(
                "key", "first.batch_date AS since", "first.record_id AS inserted_by"
            )
        )
        resolved_keys = resolved_keys.unionByName(
            materialize(first_valid, pending.scratch)
        )

    has_primary_key = case_by_table(lambda spec: str(bool(spec.primary_key)))
    outcome_expr = f"""CASE WHEN NOT readable THEN 'unreadable'
                       WHEN {has_primary_key} AND key IS NULL THEN 'null_key'
                       WHEN since < batch_date THEN '{ALREADY_STAGED}'
                       WHEN orphan THEN 'orphan'
                       WHEN {has_primary_key} AND inserted_by < record_id THEN 'repeated_key'
                       ELSE '{INSERTED}' END AS outcome"""
    flagged = pending.records.join(union_all(orphans), "record_id", "left")
    enriched = intake.with_facts(flagged, resolved_keys)
    return enriched.selectExpr(*_ID_COLUMNS, outcome_expr, "decided_on", "position")


def _dependency_levels(specs: Mapping[str, TableSpec]) -> list[list[str]]:
    """Group table names by foreign key depth, starting with tables that have no parents."""
    depths: dict[str, int] = {}
    for name, spec in specs.items():
        depths[name] = max(
            (depths[parent] + 1 for parent in spec.foreign_keys.values()), default=0
        )
    return [
        [name for name in specs if depths[name] == depth]
        for depth in sorted(set(depths.values()))
    ]


def _find_orphans(records: DataFrame, resolved_keys: DataFrame) -> DataFrame:
    """Return the records that reference a parent not staged by their ``decided_on`` date."""
    return (
        records.selectExpr("record_id", "decided_on", "explode(parent_keys) AS parent")
        .where("parent IS NOT NULL")
        .join(
            resolved_keys, F.expr("parent = key AND since <= decided_on"), "left_anti"
        )
        .selectExpr("record_id", "true AS orphan")
        .distinct()
    )
