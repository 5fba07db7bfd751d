"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start:int,end:int>>"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes (all but a character's first byte)."""
    return (data & 0xC0) == 0x80


def group_spans_by_row(
    row_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Group sorted, non-empty spans by row, with offsets relative to the start of the row."""
    list_offsets = np.searchsorted(starts, row_offsets)
    row_starts = np.repeat(row_offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)


def to_character_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert byte spans within a batch to code point spans within each text."""
    continuations = np.flatnonzero(is_continuation_byte(texts.values))
    byte_offsets = (texts.bounds, starts, ends)
    return group_spans_by_row(
        *(offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as spans of ``data``, the ASCII-lowercased text bytes.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, separators: bytes = WHITESPACE) -> Words:
        data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        is_word_byte = ~isin_bytes(data, separators)
        starts, ends = RaggedArray(is_word_byte, texts.bounds).true_runs()
        return cls(
            data, is_word_byte, starts, ends, np.searchsorted(starts, texts.bounds)
        )

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        return RaggedArray(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        ).to_binary()

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash per word, grouped by text. Whole words are read in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, self.ends) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_indices = concat_ranges(1, n_extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
        )
        tail_hashes = mix64(
            tail_hashes + block_indices.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
        )
        return RaggedArray(mix64(hashes), self.bounds)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash the whitespace-separated words of each text. A null text has no words."""
    return Words.of(RaggedArray.from_binary(texts)).hashes()
