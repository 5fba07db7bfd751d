"""Tests for stored tables and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from salesmart.session import map_concurrently
from salesmart.storage.scratch import materialize, shared_root, temporary_folder
from salesmart.storage.table import ConcurrentWriteError, StoredTable


def test_exactly_one_concurrent_writer_commits(spark, tmp_path):
    writers = [StoredTable(spark, str(tmp_path)) for _ in range(12)]

    def try_commit(writer_id):
        try:
            writers[writer_id].commit(winner=writer_id)
        except ConcurrentWriteError:
            return False
        return True

    with ThreadPoolExecutor(len(writers)) as pool:
        committed = list(pool.map(try_commit, range(len(writers))))
    assert sum(committed) == 1
    assert StoredTable(spark, str(tmp_path)).notes == {"winner": committed.index(True)}


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with temporary_folder(spark, "test") as scratch_dir:
        materialize(spark.range(3), scratch_dir)
    assert not Path(scratch_dir).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_map_concurrently_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda size: spark.range(size).count(), [3, 1]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])
