"""Read staged tables by name from Parquet, a database or a staging area."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import RECORD_TYPES, TableSpec, to_ddl, table_spec
from salesmart.sources.database import Database
from salesmart.storage import files
from salesmart.storage.table import DEFAULT_PART, StoredTable

# A folder of <table>.parquet datasets, a database, or a staging area (a path or an open table).
Location = str | Database | StoredTable


def parquet_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one staged table with its declared schema."""
    return read_tables(spark, location, name)[0]


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    """Read several staged tables. Tables in a staging area are all read from the same snapshot."""
    specs = [table_spec(name) for name in names]
    if isinstance(location, Database):
        return [location.read_staged(spark, spec) for spec in specs]
    staging = (
        location if isinstance(location, StoredTable) else StoredTable(spark, location)
    )
    if staging.exists:
        return [
            staging.read_as(spec.types, list_table_parts(staging, spec.name))
            for spec in specs
        ]
    return [
        spark.read.schema(to_ddl(spec.types)).parquet(
            parquet_path(staging.path, spec.name)
        )
        for spec in specs
    ]


def list_table_parts(staging: StoredTable, name: str) -> list[str]:
    """List the staging area partitions that belong to the given table."""
    return [
        partition for partition in staging.parts if partition.startswith(f"{name}/")
    ]


def read_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw export records stored alongside the tables in a folder."""
    return spark.read.schema(to_ddl(RECORD_TYPES)).parquet(
        parquet_path(folder, "source_records")
    )


def seed_files(target: StoredTable, seed: Location, name: str) -> str:
    """Return the path to a staged table's rows in Parquet, for seeding ``target``.

    Existing files are referenced rather than copied, so seeding from them is free at any table
    size. They are never modified, and must not be moved or deleted.
    """
    spark = target.spark
    if isinstance(seed, str) and files.exists(spark, parquet_path(seed, name)):
        return files.qualify_path(spark, parquet_path(seed, name))
    return target.write(read_table(spark, seed, name))


def open_copy(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    seed: Location | None,
    extra_types: Mapping[str, str],
) -> StoredTable:
    """Open a writable copy of a staged table, creating it from ``seed`` (or empty) if missing.

    The extra columns are null in seeded rows.
    """
    table = StoredTable(spark, path)
    if not table.exists:
        partitions = {DEFAULT_PART: seed_files(table, seed, spec.name)} if seed else {}
        table.commit(partitions, types={**spec.types, **extra_types})
    return table
