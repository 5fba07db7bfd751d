"""Remove repeated passages by content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk ends at every word whose hash
is the minimum of a sliding window of words. Boundaries depend only on nearby text, so an insertion
only shifts neighbouring boundaries, and they are at most one window apart. Chunks are compared by
a 128-bit digest, and sufficiently long runs of previously seen chunks are removed.

Only digests and offsets are shuffled until the spans to remove are joined back to the documents.
The first document containing a digest is found by partial aggregation, so a passage can occur in
any fraction of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    temp_column_name,
    materialize,
)
from salesmart.llm.ragged import RaggedArray, concat_ranges, is_run_start
from salesmart.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    with_arrow_columns,
)
from salesmart.llm.words import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    WHITESPACE,
    to_character_spans,
    is_continuation_byte,
    isin_bytes,
    mix64,
)
from salesmart.storage.scratch import temporary_folder

# A gear hash's window size in bytes equals its width in bits, as older bytes are shifted out.
GEAR_BYTES = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_SCHEMA = (
    "doc bigint, variant bigint, digest_high bigint, digest_low bigint, "
    "start int, end int, words int, repeats_own boolean"
)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte, in four window doublings."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_texts(texts: RaggedArray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk boundaries as byte offsets into the batch, and each chunk's word count."""
    hashes = compute_gear_hashes(texts.values)
    word_ends = _find_word_ends(texts, hashes)
    words = RaggedArray(
        word_ends, np.searchsorted(word_ends, texts.bounds, side="right")
    )
    window_mins = hashes[word_ends - 1].astype(np.int64) << 32 | word_ends
    window_size = 1
    while window_size < max_words:
        step = min(window_size, max_words - window_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size = window_size + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.sizes - max_words + 1, 0)
    )
    cut_points = window_mins[window_starts] & 0xFFFFFFFF
    bounds = np.sort(
        np.append(cut_points[is_run_start(cut_points)], texts.bounds), kind="stable"
    )
    bounds = bounds[is_run_start(bounds)]
    return bounds, np.diff(np.searchsorted(word_ends, bounds, side="right"))


def remove_repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Remove passages from ``text`` that already occurred in the same or an earlier document.

    Every repeated passage of at least ``passage_words`` words is removed, except for the partial
    chunks at either end. The minimum removed length is that of the guaranteed interior match,
    which is 19 words for a 50-word passage. Adds ``removed_spans``, in code points of the original
    text, and ``removed_chars``.

    Documents are ordered by ``doc_id`` (nulls last). Rows that share an id, including duplicate
    rows, are not deduplicated against each other. Null and empty texts are unchanged, and no rows
    are dropped. Empty input gives empty output.
    """
    max_words = passage_words // 4
    # Subtract the worst-case number of words before the hashes of two copies synchronize, and
    # then before their first and after their last shared chunk boundary.
    min_match_words = passage_words - (GEAR_BYTES // 2 + 1) - 2 * (max_words - 1)
    if min_match_words <= max_words:
        raise ValueError("passages of so few words cannot be told from chance repeats")
    chunks = _chunk_documents(docs, max_words)
    with temporary_folder(docs.sparkSession, "passages") as folder:
        digest_stats = chunks.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc").alias("first"), F.count("*").alias("n")
        )
        repeated_digests = materialize(digest_stats.where("n > 1").drop("n"), folder)
        duplicate_chunks = chunks.join(repeated_digests, _DIGEST_COLUMNS).where(
            "doc > first OR repeats_own"
        )
        spans = materialize(_merge_adjacent_chunks(duplicate_chunks, min_match_words))
    starts_col = temp_column_name("starts")
    ends_col = temp_column_name("ends")
    docs_with_spans = join_by_document(
        docs, spans.withColumnsRenamed({"start": starts_col, "end": ends_col})
    )
    output_types = {
        "text": "string",
        "removed_spans": SPANS_TYPE,
        "removed_chars": "bigint",
    }
    return with_arrow_columns(
        docs_with_spans,
        _remove_spans,
        output_types,
        ["text", starts_col, ends_col],
        drop=[starts_col, ends_col],
    )


def _find_word_ends(texts: RaggedArray, hashes: np.ndarray) -> np.ndarray:
    """Return candidate chunk boundaries: the offset after the first whitespace following each word.

    Where the hash window has no whitespace, as in Chinese or encoded data, the hash selects about
    one in eight characters as a word end. Offsets whose window overlaps the previous text are
    excluded.
    """
    is_space = isin_bytes(texts.values, WHITESPACE)
    window_has_space = is_space.copy()
    for shift in (1, 2, 4, 8):
        window_has_space[shift:] |= window_has_space[:-shift]
    is_word_end = (hashes < 2**13) & ~window_has_space
    is_word_end[:-1] &= ~is_continuation_byte(texts.values[1:])
    is_word_end[1:] |= is_space[1:] & ~is_space[:-1]
    is_word_end[
        concat_ranges(texts.bounds[:-1], np.minimum(texts.sizes, GEAR_BYTES - 1))
    ] = False
    return np.flatnonzero(is_word_end) + 1


def _chunk_documents(docs: DataFrame, max_words: int) -> DataFrame:
    """Return one row per chunk. Recomputing chunks on each use is cheaper than storing them."""

    def chunk_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = RaggedArray.from_binary(batch["text"])
            bounds, word_counts = chunk_texts(texts, max_words)
            row_indices = np.searchsorted(texts.bounds, bounds[:-1], side="right") - 1
            digest_high, digest_low = RaggedArray(texts.values, bounds).digests()
            is_repeat_in_doc = pd.DataFrame(
                {"row": row_indices, "high": digest_high, "low": digest_low}
            ).duplicated()
            offsets = [
                batch_offsets - texts.bounds[row_indices]
                for batch_offsets in (bounds[:-1], bounds[1:])
            ]
            keys = [batch[name].take(row_indices) for name in DOCUMENT_KEY]
            yield [
                *keys,
                digest_high,
                digest_low,
                *offsets,
                word_counts,
                is_repeat_in_doc.to_numpy(),
            ]

    return map_partitions(
        docs.select(*document_key(), "text"), chunk_partition, _CHUNK_SCHEMA
    )


def _merge_adjacent_chunks(chunks: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent chunks into spans and keep those with at least ``min_words`` words.

    Returns one row per document, with arrays of start and end byte offsets.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    is_span_start = F.col("start") != F.lag("end", default=-1).over(doc_window)
    return (
        chunks.select(*DOCUMENT_KEY, "start", "end", "words")
        .distinct()
        .withColumn("after_gap", is_span_start)
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            *map(
                F.expr,
                ["min(start) AS start", "max(end) AS end", "sum(words) AS words"],
            )
        )
        .where(F.col("words") >= min_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("start", "end")
            )
        )
    )


def _remove_spans(
    column: pa.Array, start_lists: pa.Array, end_lists: pa.Array
) -> Columns:
    texts = RaggedArray.from_binary(column)
    span_starts = RaggedArray.from_lists(start_lists)
    text_offsets = texts.bounds[span_starts.owners]
    byte_starts = text_offsets + span_starts.values
    byte_ends = text_offsets + RaggedArray.from_lists(end_lists).values
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    cumulative_removed = np.append(
        0, np.cumsum(span_starts.totals(byte_ends - byte_starts))
    )
    cleaned_texts = RaggedArray(
        texts.values[keep_mask], texts.bounds - cumulative_removed
    ).to_binary()
    char_spans = to_character_spans(texts, byte_starts, byte_ends)
    char_starts, char_ends = (
        offsets.to_numpy() for offsets in char_spans.flatten().flatten()
    )
    row_indices = pa.array(np.arange(len(texts)), mask=np.array(column.is_null()))
    return [
        cleaned_texts.take(row_indices),
        char_spans,
        span_starts.totals(char_ends - char_starts),
    ]
