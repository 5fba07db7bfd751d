"""Tests for reading CSV export files. Files are synthetic, and some are intentionally malformed."""

import random
from datetime import date

import pytest
from salesmart.sources import csv_files
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import read_table
from tests.support.datasets import write_export

REGIONS_HEADER = "region_id,region_description"


@pytest.mark.parametrize(
    "header", ["region_id", "region_id,name", f"{REGIONS_HEADER},extra", "1,north"]
)
def test_read_exports_raises_on_header_mismatch(spark, tmp_path, header):
    write_export(tmp_path, 1, "regions", header, "2,south")
    with pytest.raises(ValueError, match="columns"):
        read_exports(spark, str(tmp_path))


def test_multiline_csv_is_split_across_tasks_and_preserves_record_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    rng = random.Random(0)

    def generate_field():
        tokens = rng.choices(["a", ",", '""', "\n", "\r\n"], k=rng.choice([0, 1, 2, 5]))
        return rng.choice(["plain", '"' + "".join(tokens) + '"'])

    records = [f"{generate_field()},{generate_field()}" for _ in range(500)]
    records.insert(100, '1,"' + "longer than a split\n" * 60 + '"')
    write_export(tmp_path, 1, "regions", REGIONS_HEADER, *records)
    assert [
        row.csv_text for row in sorted(read_exports(spark, str(tmp_path)).collect())
    ] == records
    lines_df = csv_files._scan_lines(spark, [str(tmp_path / "2025-01-01")])
    assert lines_df.select("split").distinct().count() > 20


def test_read_exports_raises_on_empty_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(tmp_path))
