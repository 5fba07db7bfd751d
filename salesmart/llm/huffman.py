"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges

# A codeword must fit in a 32-bit read at any bit offset within its first byte.
MAX_CODE_BITS = 25


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts are tied,
    the smaller id never gets the shorter code. If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in words of up to {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman code defined by its code lengths, with codewords ordered by length, then by id.

    Rows are byte-aligned and encoded most significant bit first. A checkpoint is the row-relative
    bit offset of a block of ``block_ids`` ids. Each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = lengths.astype(np.uint8)
        self.block_ids = block_ids
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._slots = 1 << (self._width - lengths[self._in_order].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        slot_offsets = sizes_to_offsets(self._slots)[:-1].view(np.uint64)
        self._left_aligned[self._in_order] = slot_offsets << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_width`` bits to ``token_id * 32 + code_length``."""
        entries = self._in_order << 5 | self.lengths[self._in_order]
        return np.repeat(entries.astype(np.uint32), self._slots)

    def encode(self, token_ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the encoded bytes and block checkpoints for each row."""
        values = token_ids.values.astype(np.intp)
        sizes = token_ids.sizes
        unpadded_offsets = sizes_to_offsets(self.lengths[values])
        bit_bounds = unpadded_offsets[token_ids.bounds]
        byte_bounds = sizes_to_offsets((np.diff(bit_bounds) + 7) >> 3)
        offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - bit_bounds[:-1], sizes
        )
        # Pack each 32-bit word into the high half of a uint64; overflow bits go in the low half.
        buffer = np.zeros(byte_bounds[-1] // 4 + 1, np.uint64)
        np.add.at(
            buffer,
            offsets >> 5,
            self._left_aligned[values] >> (offsets & 31).view(np.uint64),
        )
        words = (buffer >> 32).astype(np.uint32)
        words[1:] |= buffer[:-1].astype(np.uint32)
        payload = words.astype(">u4").view(np.uint8)[: byte_bounds[-1]]

        block_counts = -(-sizes // self.block_ids)
        block_starts = np.repeat(
            token_ids.bounds[:-1], block_counts
        ) + self.block_ids * concat_ranges(0, block_counts)
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            bit_bounds[:-1], block_counts
        )
        return RaggedArray(payload, byte_bounds), RaggedArray(
            checkpoints, sizes_to_offsets(block_counts)
        )

    def decode(
        self, payloads: RaggedArray, checkpoints: RaggedArray, sizes: np.ndarray
    ) -> RaggedArray:
        """Decode ``sizes`` ids per row from the consecutive blocks at the row's checkpoints.

        Decoding is vectorised across blocks, with one table lookup per id.
        """
        row_indices = checkpoints.owners
        offsets = 8 * payloads.bounds[row_indices] + checkpoints.values
        num_remaining = sizes[row_indices] - self.block_ids * concat_ranges(
            0, checkpoints.sizes
        )
        padded = np.append(payloads.values, np.zeros(4, np.uint8))
        word_at_byte = np.ndarray(
            len(payloads.values), ">u4", padded, strides=(1,)
        ).astype(np.uint32)
        entries = np.empty(
            (min(self.block_ids, num_remaining.max(initial=0)), len(offsets)), np.uint32
        )
        for step_entries in entries:
            lookahead = word_at_byte.take(offsets >> 3, mode="clip") << (
                offsets.astype(np.uint32) & 7
            )
            self._table.take(
                lookahead >> (32 - self._width), mode="clip", out=step_entries
            )
            offsets += step_entries & 31
        valid_mask = np.arange(len(entries)) < num_remaining[:, None]
        return RaggedArray(
            (entries.T[valid_mask] >> 5).astype("<i4"), sizes_to_offsets(sizes)
        )
