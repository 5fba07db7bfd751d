"""Byte-level BPE encoding and decoding using a ranks file in tiktoken's format.

The pieces in a batch are bucketed by length into padded matrices. In each pass, every row merges
its leftmost lowest-rank pair, the matrix shrinks by one column, and finished rows are removed. Only
the two pairs adjacent to a merge are looked up again, in a hash table. No shuffle is needed.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.pieces import ID_TYPE, PieceEncoder
from salesmart.llm.ragged import RaggedArray
from salesmart.llm.tasks import Columns, with_arrow_columns

# Merge cost is quadratic in row width, so pieces longer than the widest bucket use a heap instead.
BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512)
PADDING = -1
# Each Python worker has its own cache outside the JVM heap. This size uses about 13 MB.
CACHE_BITS = 18
NO_RANK = np.iinfo(ID_TYPE).max


class Vocabulary:
    """A BPE vocabulary. A token's rank is also its id, and all 256 byte values must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], ID_TYPE
        )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, ID_TYPE).reshape(-1, 3).T
        self._pairs = pd.Index(_encode_pair_keys(left, right))
        self._pair_ranks = np.append(merged, ID_TYPE.type(NO_RANK))

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a ranks file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encoder(self) -> PieceEncoder:
        return PieceEncoder(self.merge, CACHE_BITS)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes. Raises if an id is not in the vocabulary."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id has no token in this vocabulary")
        token_bytes = RaggedArray.from_binary(tokens)
        return RaggedArray(token_bytes.values, token_bytes.bounds[ids.bounds])

    def merge(self, piece_bytes: RaggedArray) -> RaggedArray:
        """Return each piece's token ids. They are written at its byte offset, then compacted."""
        pieces = piece_bytes.to_binary().to_numpy(zero_copy_only=False)
        starts = piece_bytes.bounds[:-1]
        sizes = piece_bytes.sizes
        byte_ids = self._byte_ids[piece_bytes.values]
        ids = np.full(len(byte_ids), PADDING, ID_TYPE)
        ids[starts] = [self.ranks.get(piece, PADDING) for piece in pieces]
        buckets = np.where(
            ids[starts] == PADDING, np.searchsorted(BUCKET_WIDTHS, sizes), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            matrix = byte_ids.take(starts[piece_indices, None] + columns, mode="clip")
            matrix[columns >= sizes[piece_indices, None]] = PADDING
            for rows, merged in self._merge_rows(matrix):
                row, column = np.nonzero(merged != PADDING)
                ids[starts[piece_indices[rows]][row] + column] = merged[row, column]
        for piece_index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_index])
            ids[starts[piece_index] : starts[piece_index] + len(merged)] = merged
        return RaggedArray(ids, piece_bytes.bounds).where(ids != PADDING)

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and padded token ids of rows once they have no mergeable pairs left."""
        rows = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=PADDING)
        ranks = self._ranks_of(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != NO_RANK
            yield rows[~active], tokens[~active, 1:-1]
            rows = rows[active]
            tokens = tokens[active]
            ranks = ranks[active]
            merge_pos = merge_pos[active]
            merged = merged[active]
            row = np.arange(len(rows))
            tokens = _delete_per_row(tokens, merge_pos)
            ranks = _delete_per_row(ranks, merge_pos)
            tokens[row, merge_pos] = merged
            ranks[row, merge_pos - 1] = self._ranks_of(
                tokens[row, merge_pos - 1], merged
            )
            ranks[row, merge_pos] = self._ranks_of(merged, tokens[row, merge_pos + 1])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(_encode_pair_keys(left, right).ravel())
        return self._pair_ranks[pair_indices].reshape(left.shape)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge in the same order as ``_merge_rows``, using a heap and a linked list of offsets."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := next_start[start]) < size:
                end = next_start[middle]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self.ranks[piece[start:end]]
            for start, end in enumerate(next_start[:size])
            if end
        ]


def encode_documents(
    docs: DataFrame, ranks_path: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each ``text``, without truncation or special tokens.

    The ids are an array or, if ``packed``, one binary value of little-endian 32-bit integers. With
    ``decode``, the same pass adds ``decoded``, the ids decoded back to bytes. Null and empty texts
    produce no ids, duplicate rows are each encoded, and empty input produces empty output.
    """
    vocabulary = Vocabulary.read(ranks_path)
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast((vocabulary, vocabulary.encoder()))

    def encode_batch(texts: pa.Array) -> Columns:
        vocab, encoder = tokenizer_bc.value
        ids = encoder.encode(RaggedArray.from_binary(texts))
        columns = [ids.to_binary() if packed else ids.to_lists(), ids.sizes]
        return [*columns, vocab.decode(ids).to_binary()] if decode else columns

    types = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    return with_arrow_columns(
        docs, encode_batch, types | ({"decoded": "binary"} if decode else {})
    )


def decode_documents(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column. Null ids give empty bytes."""
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(Vocabulary.read(ranks_path))

    def decode_batch(batch: pa.Array) -> Columns:
        is_list = pa.types.is_list(batch.type)
        ids = (
            RaggedArray.from_lists(batch)
            if is_list
            else RaggedArray.from_binary(batch, ID_TYPE)
        )
        return [vocabulary_bc.value.decode(ids).to_binary()]

    return with_arrow_columns(df, decode_batch, {"decoded": "binary"}, ["token_ids"])


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * NO_RANK + right


def _delete_per_row(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Delete the entry at the given position in each row, shifting later entries left."""
    is_before = np.arange(matrix.shape[1] - 1) < positions[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])
