"""End-to-end tests for the daily run, including restarts and concurrent runs."""

from datetime import date

import pytest
from salesmart.plans.warehouse import drills
from salesmart.schema import TABLES
from tests.support.datasets import write_export
from tests.support.staging_model import StagingModel


def write_padded_export(source, day, table, *records):
    """Write an export of synthetic records, padded with empty fields to match the table schema."""
    columns = TABLES[table].columns
    padded = [text + "," * (len(columns) - 1 - text.count(",")) for text in records]
    write_export(source, day, table, ",".join(columns), *padded)


def test_concurrent_runs_apply_each_batch_once_and_report_conflict(spark, folder):
    ledger = drills.stage_overlapping_runs(spark, folder).collect()
    assert sorted(row[:5] for row in ledger) == sorted(
        StagingModel(folder).whole_batches()
    )
    assert all(row.staged_rows == row.inserted for row in ledger)
    runs = {(row.run, row.told_to_stop) for row in ledger}
    assert runs == ({("scheduled", True), ("manual", False)} if ledger else set())
