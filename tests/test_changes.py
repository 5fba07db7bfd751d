"""Tests that merges, history updates and refreshes are idempotent and incremental."""

from datetime import date

import pytest

from salesmart.definitions import get_sql_definitions
from salesmart.plans.changes import history, merging
from salesmart.schema import TABLES
from salesmart.sources.export_files import read_exports
from salesmart.sources.tables import read_table
from salesmart.storage.table import StoredTable
from tests.support.datasets import EdgeCaseData, make_export_records, line, write_folder

SQL = get_sql_definitions()


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return EdgeCaseData(7).write(tmp_path_factory.mktemp("awkward"))


def test_sparse_ids_do_not_over_partition_small_table(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        order_details=[line(i * 7**19, 1) for i in range(-300, 300)],
        source_records=make_export_records((1, "order_details", "0,1,1,2,0")),
    )
    merged = merging.MergedTable(
        spark, None, TABLES["order_details"], merging.LINE_KEY, folder
    )
    merged.merge_records(read_exports(spark, folder))
    assert (len(merged.table.parts), merged.read().count()) == (1, 600)


def test_extend_history_rejects_out_of_order_batch(spark, awkward, tmp_path):
    spec = TABLES["customers"]
    history_table = StoredTable(spark, str(tmp_path))
    staged_df = read_table(spark, awkward, "customers")
    records_df = read_exports(spark, awkward)
    history.extend_history(
        history_table, staged_df, records_df.where("day(batch_date) = 3"), spec
    )
    with pytest.raises(ValueError, match="cannot take"):
        history.extend_history(history_table, staged_df, records_df, spec)
