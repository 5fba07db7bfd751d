"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.frames import temp_column_name
from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, is_run_start
from salesmart.schema import to_ddl
from salesmart.storage import files
from salesmart.storage.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
VECTOR_CHUNK_SIZE = 2048
VECTOR_CHUNK_SCHEMA = "part int, places array<int>, amounts array<double>"

_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in schema order."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        _raise_mmap_threshold()
        for columns in func(batches):
            arrays = [
                (
                    column.cast(dtype)
                    if isinstance(column, pa.Array)
                    else pa.array(column, dtype)
                )
                for column, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Python workers are reused, so release this task's peak memory before the next stage.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    types: Mapping[str, str],
    inputs: Sequence[str] = ("text",),
    drop: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed by ``func``, which receives slices of ``inputs`` as Arrow arrays.

    Existing columns with the same names are replaced. Columns in ``drop`` are not sent back from
    the Python worker.
    """
    temp_columns = {temp_column_name(name): df[name] for name in inputs}
    input_df = df.withColumns(temp_columns).drop(*types, *drop)
    n_passthrough = len(input_df.columns) - len(temp_columns)
    positional_df = input_df.toDF(
        *[f"column_{i}" for i in range(len(input_df.columns))]
    )
    schema = StructType(
        positional_df.schema.fields[:n_passthrough]
        + StructType.fromDDL(to_ddl(types)).fields
    )

    def compute_columns(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, n_passthrough, slice_bytes):
            yield [
                *batch.columns[:n_passthrough],
                *func(*batch.columns[n_passthrough:]),
            ]

    return map_partitions(positional_df, compute_columns, schema).toDF(
        *input_df.columns[:n_passthrough], *types
    )


def slice_batches(
    batches: Batches, column: str | int = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(offsets // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so that no group spans batches. Group size must be bounded."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def sum_over_tasks(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute a fixed-size vector per partition with ``func`` and return the element-wise sum."""
    chunks_df = map_partitions(
        df, lambda batches: [to_sparse_chunks(func(batches))], VECTOR_CHUNK_SCHEMA
    )
    return sum_sparse_chunks(chunks_df, size)


def to_sparse_chunks(vector: np.ndarray) -> Columns:
    """Convert the nonzero entries of a vector to chunks matching ``VECTOR_CHUNK_SCHEMA``."""
    indices = np.flatnonzero(vector)
    chunk_starts = np.flatnonzero(is_run_start(indices // VECTOR_CHUNK_SIZE))
    offsets = np.append(chunk_starts, len(indices))
    list_columns = [
        RaggedArray(values, offsets).to_lists() for values in (indices, vector[indices])
    ]
    return [indices[chunk_starts] // VECTOR_CHUNK_SIZE, *list_columns]


def sum_sparse_chunks(chunks_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse chunks on the executors, so that the driver collects each entry only once."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            np.add.at(
                total,
                *(batch[name].flatten().to_numpy() for name in ("places", "amounts")),
            )
        return total

    partitioned_df = chunks_df.repartition("part")
    sums_df = map_partitions(
        partitioned_df,
        lambda batches: [to_sparse_chunks(sum_batches(batches))],
        VECTOR_CHUNK_SCHEMA,
    )
    return sum_batches(sums_df.toArrow().to_batches())


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so that glibc reuses smaller ones instead of unmapping them.

    Otherwise every temporary array incurs new page faults, which take a quarter of a task's time.
    """
    np.empty(30 << 20, np.uint8)


def ship_package(spark: SparkSession) -> None:
    """Ship this package's source to the executors, once per SparkContext.

    Skipped if the package was imported from an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(archive.getvalue())
        finally:
            stream.close()
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(sc)
