"""Versioned tables with atomic commits, built on plain Spark output folders.

Spark's append and overwrite modes expose partial data while they run, and leave it behind when
they fail. Here every write goes to a new folder, and a small numbered manifest then lists the
folders that make up the table::

    <table>/data/<write>/...       immutable data files
    <table>/_versions/00000007/    manifest: partitions (parts), schema and commit metadata (notes)

An application garbage-collects the partitions it wrote a few replacements after they were dropped,
so that in-flight readers have time to finish. It never deletes anything else: ``superseded`` lists
the orphaned folders of earlier applications.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import to_ddl
from salesmart.storage import files

# Partition name for unpartitioned data.
DEFAULT_PART = "whole"
# Partition name for rows with a null partition value.
NULL_PART = "none"
RETAINED_REPLACEMENTS = 2

_PART_COLUMN = "table_part"
# Folders created by this application and, per table, the dropped ones awaiting deletion.
_owned_folders: set[str] = set()
_dropped: dict[str, deque[set[str]]] = defaultdict(deque)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of the rejected changes are visible."""


def part_name(value: Column) -> Column:
    """Return the partition name for a date or numeric value."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PART))


class StoredTable:
    """A table snapshot taken on open, plus the changes committed through this instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = f"{self.path}/_versions"
        self._version = 0
        self._entry: dict[str, Any] = {"types": None, "parts": {}, "notes": {}}
        latest_version = files.last_numbered_name(spark, self._versions)
        if latest_version:
            self._version = int(latest_version)
            self._entry = json.loads(
                files.read_entry(spark, f"{self._versions}/{latest_version}")
            )

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def version(self) -> int:
        return self._version

    @property
    def parts(self) -> Mapping[str, str]:
        """Mapping of partition name to folder."""
        return self._entry["parts"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the data, such as the batches applied so far."""
        return self._entry["notes"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.read_as(
            self._entry["types"], self.parts if partitions is None else partitions
        )

    def read_as(
        self, types: Mapping[str, str], partitions: Collection[str]
    ) -> DataFrame:
        """Read partitions with the given schema. Columns missing from the files are null."""
        folders = [path for name, path in self.parts.items() if name in partitions]
        if not folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in types.items()
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")
        return self.spark.read.schema(to_ddl(types)).parquet(*folders)

    def new_location(self) -> str:
        """Return an unused folder path, invisible to readers until a commit references it."""
        folder = files.qualify_path(self.spark, f"{self.path}/data/{uuid4().hex}")
        _owned_folders.add(folder)
        return folder

    def write(self, df: DataFrame) -> str:
        """Write a DataFrame without committing it, and return the output folder."""
        folder = self.new_location()
        df.write.parquet(folder)
        return folder

    def write_parts(self, df: DataFrame, partition_by: Column) -> dict[str, str]:
        """Write one partition per value of ``partition_by`` without committing.

        Rebalancing spreads large partitions over many tasks and writes small ones as a single file.
        """
        folder = self.new_location()
        output_df = df.withColumn(_PART_COLUMN, part_name(partition_by))
        output_df.hint("rebalance", _PART_COLUMN).write.partitionBy(
            _PART_COLUMN
        ).parquet(folder)
        partition_folders = files.list_names(self.spark, folder)
        partitions = {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders
        }
        _owned_folders.discard(folder)
        _owned_folders.update(partitions.values())
        return partitions

    def commit(
        self,
        add: Mapping[str, str] | None = None,
        drop: Iterable[str] = (),
        types: Mapping[str, str] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically drop and add partitions and update metadata. Fail on a concurrent commit."""
        dropped = set(drop)
        retained = {
            name: path for name, path in self.parts.items() if name not in dropped
        }
        manifest = {
            "commit_id": uuid4().hex,
            "types": types or self._entry["types"],
            "parts": {**retained, **(add or {})},
            "notes": {**self.notes, **notes},
        }
        name = f"{self._version + 1:08d}"
        if not files.create_entry(
            self.spark, self._versions, name, json.dumps(manifest)
        ):
            raise ConcurrentWriteError(f"another run has taken over {self.path}")
        replaced_folders = set(self.parts.values()) - set(manifest["parts"].values())
        self._version += 1
        self._entry = manifest
        self._free(replaced_folders & _owned_folders)

    def put(self, name: str, df: DataFrame, **notes: Any) -> None:
        """Commit a DataFrame as one partition, overwriting any partition with that name."""
        self.commit({name: self.write(df)}, types=dict(df.dtypes), **notes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with a DataFrame."""
        self.commit(
            {DEFAULT_PART: self.write(df)},
            drop=self.parts,
            types=dict(df.dtypes),
            **notes,
        )

    def replace_parts(
        self, names: Iterable[str], df: DataFrame, partition_by: Column, **notes: Any
    ) -> None:
        """Drop the named partitions and add the partitions of ``df``. Other files are untouched."""
        self.commit(
            self.write_parts(df, partition_by),
            drop=names,
            types=dict(df.dtypes),
            **notes,
        )

    def require_latest(self) -> None:
        """Raise if another writer has committed a version newer than this snapshot."""
        if (
            int(files.last_numbered_name(self.spark, self._versions) or 0)
            != self._version
        ):
            raise ConcurrentWriteError(f"another run has taken over {self.path}")

    def superseded(self) -> list[str]:
        """List folders not in the current version: replaced, failed or in-progress writes."""
        manifest_json, unreferenced = json.dumps(self._entry), []
        for write_id in files.list_names(self.spark, f"{self.path}/data"):
            if write_id not in manifest_json:
                unreferenced.append(write_id)
            elif f"{write_id}/" in manifest_json:
                partitions = files.list_names(
                    self.spark, f"{self.path}/data/{write_id}"
                )
                unreferenced += [
                    f"{write_id}/{part}"
                    for part in partitions
                    if f'{write_id}/{part}"' not in manifest_json
                ]
        return [f"{self.path}/data/{name}" for name in unreferenced]

    def _free(self, dropped_folders: set[str]) -> None:
        """Queue this application's dropped folders for deletion and delete those past retention."""
        pending_deletes = _dropped[self.path]
        if dropped_folders:
            pending_deletes.append(dropped_folders)
        while len(pending_deletes) > RETAINED_REPLACEMENTS:
            for folder in pending_deletes.popleft():
                fs, path = files.resolve_hadoop_path(self.spark, folder)
                fs.delete(path, True)
                _owned_folders.discard(folder)
