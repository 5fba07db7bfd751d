"""Read daily exports that arrive as CSV files with a header line.

Each batch is ``<folder>/<yyyy-MM-dd>/<table>.csv``, or any number of files in
``<folder>/<yyyy-MM-dd>/<table>/``. A file must be complete when it appears under a name that does
not start with a dot or an underscore, and must not change afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.csv_fields import reorder_fields
from salesmart.schema import RECORD_TYPES, TABLES, Batch
from salesmart.sources.csv_files import read_raw_records
from salesmart.sources.literals import literal_rows
from salesmart.sources.records import IS_KNOWN_TABLE
from salesmart.sources.tables import parquet_path, read_source_records
from salesmart.storage import files

# Maps source file names to staged table names where they differ.
FILE_NAMES = {"orders": "order_headers"}
LINE_BITS = 38

_BATCH_IN_PATH = r".*/(\d{4}-\d{2}-\d{2})/([^/.]+)"


@dataclass(frozen=True)
class LandingFolder:
    """A snapshot of the files under ``path``, mapping each relative file path to its batch."""

    spark: SparkSession
    path: str
    batches: Mapping[str, Batch]

    @classmethod
    def listed(cls, spark: SparkSession, path: str) -> LandingFolder:
        path = files.qualify_path(spark, path)
        root = files.resolve_hadoop_path(spark, path)[1].toUri().getPath()
        text_df = spark.read.text(files.escape_glob(path), recursiveFileLookup=True)
        uris = text_df.inputFiles()
        batches = {}
        for name in sorted(
            unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in uris
        ):
            batch_date, _, subpath = name.partition("/")
            stem = subpath.partition("/")[0].partition(".")[0]
            batches[name] = (date.fromisoformat(batch_date), FILE_NAMES.get(stem, stem))
        return cls(spark, path, batches)

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the given CSV files as export records, with fields in table schema order.

        Headers may list columns in any order, but missing or extra columns fail the read.
        Malformed records keep their raw text. ``record_id`` increases within each file, and across
        files in arrival order.
        """
        if not names:
            return literal_rows(self.spark, [], RECORD_TYPES)
        raw_df = read_raw_records(
            self.spark, [f"{self.path}/{name}" for name in names], _file_metadata
        )
        return raw_df.selectExpr(
            f"shiftleft(bigint(file_number), {LINE_BITS}) + line AS record_id",
            "source_table",
            "batch_date",
            "received_at",
            f"{reorder_fields('csv_text', 'places')} AS csv_text",
        )


def has_record_table(spark: SparkSession, source: str) -> bool:
    return files.exists(spark, parquet_path(source, "source_records"))


def read_exports(spark: SparkSession, source: str) -> DataFrame:
    """Read all export records from a folder containing either the record table or CSV batches."""
    if has_record_table(spark, source):
        return read_source_records(spark, source)
    landing = LandingFolder.listed(spark, source)
    if not landing.batches:
        raise FileNotFoundError(f"no exports in {source}")
    return landing.read(list(landing.batches))


def _file_metadata(described: DataFrame) -> Column:
    """Build a struct of each file's batch metadata and column positions.

    The positions (``places``) are null if the columns are already in schema order.
    """
    stem = (
        f"url_decode(replace(regexp_extract(file, r'{_BATCH_IN_PATH}', 2), '+', '%2B'))"
    )
    rename_cases = " ".join(
        f"WHEN '{name}' THEN '{table}'" for name, table in FILE_NAMES.items()
    )
    table = F.expr(f"CASE {stem} {rename_cases} ELSE {stem} END")
    headers_df = described.select(table.alias("source_table"), "header").where(
        IS_KNOWN_TABLE
    )
    positions_by_header = {
        f"{name}/{header}": positions
        for name, header in headers_df.dropna().distinct().collect()
        if (positions := _column_positions(name, header)) != sorted(positions)
    }
    positions_map = F.from_json(
        F.lit(json.dumps(positions_by_header)), "map<string, array<int>>"
    )
    return F.struct(
        "file_number",
        table.alias("source_table"),
        F.expr(f"date(regexp_extract(file, r'{_BATCH_IN_PATH}', 1)) AS batch_date"),
        F.expr("CAST(modified AS timestamp_ntz) AS received_at"),
        F.try_element_at(positions_map, F.concat_ws("/", table, "header")).alias(
            "places"
        ),
    )


def _column_positions(table: str, header: str) -> list[int]:
    """Return the index of each of the table's columns in a CSV header."""
    header_cols = header.split(",")
    matched_cols = TABLES[table].match_columns(header_cols).values()
    if len(header_cols) > len(matched_cols):
        raise ValueError(f"the header {header!r} has more columns than {table}")
    return [header_cols.index(name) for name in matched_cols]
