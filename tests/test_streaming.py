"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from salesmart.jobs import JOBS
from salesmart.streaming.continuous import follow_stream
from tests.support.datasets import make_export_records, line, write_folder

NAMES = [name.removeprefix("stream_") for name in JOBS if name.startswith("stream_")]


def write_to_landing(arrow_table, landing_dir: Path) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )
    return str(landing_dir)


def replay_row_by_row(spark, job_name, folder, table, tmp_path):
    """Write rows to the landing directory one at a time, yielding the job's result after each."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    for offset in range(len(arrow_table)):
        landing_dir = write_to_landing(
            arrow_table.slice(offset, 1), tmp_path / "landing"
        )
        yield follow_stream(spark, job_name, landing_dir, folder, str(tmp_path / "job"))


def test_product_return_updates_top_category(spark, tmp_path):
    folder = write_folder(
        tmp_path / "tables",
        categories=[{"category_id": n} for n in (1, 2)],
        products=[{"product_id": n, "category_id": n} for n in (1, 2)],
        order_headers=[{"order_id": 1}],
        order_details=[line(1, 1, "5"), line(1, 2, "9"), line(1, 2, "9", -1)],
    )
    snapshots = replay_row_by_row(
        spark, "top_category", folder, "order_details", tmp_path
    )
    assert [[row.category_id for row in df.collect()] for df in snapshots] == [
        [1],
        [2],
        [1],
    ]


def test_order_is_overdue_after_required_date_until_shipped(spark, tmp_path):
    records = make_export_records(
        (1, "order_headers", "1,,,,2025-01-02" + "," * 9),
        (4, "regions", "1,north"),
        (5, "order_headers", "1,,,,2025-01-02,2025-01-05" + "," * 8),
    )
    folder = write_folder(tmp_path / "tables", source_records=records)
    snapshots = replay_row_by_row(
        spark, "overdue_orders", folder, "source_records", tmp_path
    )
    assert [[row.days_overdue for row in df.collect()] for df in snapshots] == [
        [],
        [2],
        [],
    ]
