"""Ragged arrays: variable-length rows of text bytes, words or ids in one flat numpy array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from xxhash import xxh3_128_digest


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first entry and each entry that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View an Arrow string or binary array as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """View an Arrow array of numeric lists as rows. Nulls become empty rows."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Group values into rows by ``row_ids``, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_ids, np.arange(num_rows + 1)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        row_sums = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty_rows = np.flatnonzero(self.sizes)
        row_sums[nonempty_rows] = np.add.reduceat(
            weights, self.bounds[nonempty_rows], dtype=row_sums.dtype
        )
        return row_sums

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def true_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of each run of True in ``values``, split at row bounds."""
        is_boundary = np.append(is_run_start(self.values), True)
        is_boundary[self.bounds] = True
        return (
            np.flatnonzero(is_boundary[:-1] & self.values),
            np.flatnonzero(is_boundary[1:] & self.values) + 1,
        )

    def sorted_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each row, as two arrays of 64-bit halves."""
        data = self.values.tobytes()
        byte_ranges = pairwise((self.bounds * self.values.itemsize).tolist())
        digest_bytes = b"".join(
            [xxh3_128_digest(data[start:end]) for start, end in byte_ranges]
        )
        return np.frombuffer(digest_bytes, "<i8").reshape(-1, 2).T

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
