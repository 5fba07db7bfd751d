"""Jobs for teams that keep their staged tables in a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.staging.area import StagingArea
from salesmart.plans.staging.batches import stage_batches
from salesmart.sinks.database import append_once
from salesmart.sources.database import Database


def stage_into_database(
    spark: SparkSession, source: str, database: Database, staging: str | None = None
) -> DataFrame:
    """Stage the exports and append each loaded batch to the database's tables; return the ledger.

    Spark validates against a staging area seeded from the database, then appends only new rows,
    parent tables first. Persisting the area at ``staging`` lets later runs skip seeding, provided
    that nothing else writes to the tables. It must be persisted if records can arrive late, since
    only the area tracks which of a batch's records are settled.
    """
    area = StagingArea(spark, staging, seed=database)
    stage_batches(area, source)
    for part, batch_id in area.appended_parts():
        spec = area.specs[part.partition("/")[0]]
        df = area.read(spec.name, [part]).drop("loaded_on")
        df = df.withColumnsRenamed(database.column_names(spark, spec))
        append_once(database, database.table_name(spec), df, batch_id)
    return area.ledger()


def extract_table(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Sequence[str] = (),
    split_on: Sequence[str] = (),
) -> DataFrame:
    """Read any database table, or a subset of its columns, over parallel connections."""
    return database.read(spark, table, columns, split_on)
