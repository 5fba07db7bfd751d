"""Pre-tokenize texts into pieces for byte-level BPE, and cache each piece's token ids."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from salesmart.llm.words import GOLDEN_RATIO_64, is_continuation_byte

# The split pattern of the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
ID_TYPE = np.dtype("<i4")

CACHE_BITS = 21
MAX_CACHED_IDS = 8_000_000
IDS_PER_SLOT = 4
MIN_CACHED_IDS = 100_000
KEY_BYTES = 24

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_KEY_MASKS = (255 * np.tri(KEY_BYTES, k=-1, dtype=np.uint8)).view("<u8")


def find_piece_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the byte offset of each ``SPLIT_PATTERN`` match in a batch, plus the final end offset.

    A piece is a run of one character class, with two exceptions. The last whitespace character
    before non-whitespace is split from its run, and is prepended to the next piece if it is a plain
    space. A lone apostrophe followed by a contraction suffix forms one piece with that suffix.
    """
    data = texts.values
    classes = _classify_bytes(texts.values)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.bounds] = True
    is_class_change = (classes[1:] != classes[:-1]) & ~is_text_start[1:-1]
    is_leading_space = is_class_change & (data[:-1] == ord(" "))
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= is_class_change ^ is_leading_space
    is_boundary[:-2] |= is_leading_space

    whitespace_offsets = np.flatnonzero(
        (is_class_change ^ is_leading_space) & (classes[:-1] == _SPACE)
    )
    for _ in range(2):
        whitespace_offsets -= is_continuation_byte(data[whitespace_offsets])
    is_boundary[whitespace_offsets] = True

    apostrophe_offsets = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophe_offsets
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


class PieceEncoder:
    """Encodes texts using a merge function that maps distinct pieces to token ids.

    Previously seen pieces are served from a direct-mapped cache that uses 48 bytes per slot. Each
    slot stores a piece's bytes and length, which are compared in full, and the location of its ids
    in a shared pool. When broadcast, one instance serves all of a stage's tasks in a Python worker.
    """

    def __init__(
        self,
        merge_fn: Callable[[RaggedArray], RaggedArray],
        cache_bits: int = CACHE_BITS,
    ) -> None:
        self._merge = merge_fn
        self._cache_bits = cache_bits
        self._forget()

    def __reduce__(self) -> tuple:
        return PieceEncoder, (self._merge, self._cache_bits)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._pooled > min(
            max(IDS_PER_SLOT * len(self._slots), MIN_CACHED_IDS), MAX_CACHED_IDS
        ):
            self._forget()
        pieces = RaggedArray(texts.values, find_piece_offsets(texts))
        pool_refs = self._places(pieces)
        starts = pool_refs & 0xFFFFFFFF
        sizes = pool_refs >> 32
        bounds = sizes_to_offsets(sizes)[np.searchsorted(pieces.bounds, texts.bounds)]
        return RaggedArray(self._pool[concat_ranges(starts, sizes)], bounds)

    def _forget(self) -> None:
        self._slots = np.zeros((1 << self._cache_bits, 4), np.uint64)
        self._pool, self._pooled = np.empty(0, ID_TYPE), 0

    def _places(self, pieces: RaggedArray) -> np.ndarray:
        """Return ``token_count << 32 | pool_offset`` for each piece, encoding any cache misses."""
        keys = _build_cache_keys(pieces)
        too_long = pieces.sizes >= KEY_BYTES
        hashes = (keys[:, 0] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[
            :, 2
        ]
        slots = (
            (hashes ^ hashes >> 32) * GOLDEN_RATIO_64 >> (64 - self._cache_bits)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        key_diffs = [entries[:, i] ^ keys[:, i] for i in range(3)]
        misses = np.flatnonzero(
            (key_diffs[0] | key_diffs[1] | key_diffs[2] > 0) | too_long
        )
        pool_refs = entries[:, 3].astype(np.int64)
        missed_pieces = pieces.to_binary().take(misses).dictionary_encode()
        new_refs = self._add(
            self._merge(RaggedArray.from_binary(missed_pieces.dictionary))
        )
        pool_refs[misses] = new_refs[missed_pieces.indices.to_numpy()]
        cacheable = misses[~too_long[misses]]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], pool_refs[cacheable].view(np.uint64)]
        )
        return pool_refs

    def _add(self, ids: RaggedArray) -> np.ndarray:
        start, self._pooled = self._pooled, self._pooled + len(ids.values)
        if self._pooled > len(self._pool):
            self._pool = np.pad(self._pool[:start], (0, len(ids.values) + start // 4))
        self._pool[start : self._pooled] = ids.values
        return ids.sizes << 32 | (start + ids.bounds[:-1])


def _build_cache_keys(pieces: RaggedArray) -> np.ndarray:
    """Pack each piece's zero-padded leading bytes and a final length byte into three uint64s."""
    padded = np.append(pieces.values, np.zeros(KEY_BYTES, np.uint8))
    byte_windows = np.ndarray(len(pieces.values), f"V{KEY_BYTES}", padded, strides=(1,))
    sizes = pieces.sizes
    keys = byte_windows[pieces.bounds[:-1]].view("<u8").reshape(-1, 3)
    keys &= _KEY_MASKS.take(sizes, axis=0, mode="clip")
    keys[:, 2] |= sizes.view(np.uint64) << 56
    return keys


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    table = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = char_class
    return table


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    table = _build_char_class_table()
    classes = np.frombuffer(
        bytearray(data).translate(table[:128].tobytes() + bytes(128)), np.uint8
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for length in (2, 3, 4):
        starts = lead_offsets[lengths == length]
        code_points = data[starts].astype(np.int64) & (0x7F >> length)
        for offset in range(1, length):
            code_points = (
                code_points << 6 | data.take(starts + offset, mode="clip") & 0x3F
            )
        for offset in range(length):
            classes.put(
                starts + offset, table.take(code_points, mode="clip"), mode="clip"
            )
    return classes
