"""Candidate filters for an exact set-similarity join (Xiao et al., "PPJoin", 2008).

When all sets use the same token order, rarest first, two similar sets must share a prefix token.
A posting records a token's position in a line's prefix. Postings of the same token form candidate
pairs, which are pruned by size, position and bitmap filters. Each token flips one of the bitmap's
128 bits, so the Hamming distance is a lower bound on the number of differing tokens.
None of the filters produce false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from salesmart.llm.ragged import RaggedArray, concat_ranges, is_run_start
from salesmart.llm.words import mix64, hash_words

# ``group`` is the token, with ``salt`` XORed into its low bits if the token spans several groups.
POSTING_TYPES = {
    "group": "bigint",
    "salt": "int",
    "line": "bigint",
    "doc": "bigint",
    "number": "int",
    "size": "int",
    "position": "int",
    "bits_low": "bigint",
    "bits_high": "bigint",
}
POSTING = np.dtype(
    [
        (name, np.int32 if sql_type == "int" else np.int64)
        for name, sql_type in POSTING_TYPES.items()
    ]
)
LEVELS_PER_DOUBLING = 4
MIN_SCAN_LENGTH = 48
PAIRS_PER_BATCH = 1 << 19

_RAW_POSTING = np.dtype(f"V{POSTING.itemsize}")


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale, rounding up. Tokens that occur only once get level 0."""
    return np.ceil(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(
        np.uint8
    )


def get_counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map token hashes to counter indices. ``num_counters`` must be a power of two."""
    return hashes.view(np.int64) & (num_counters - 1)


def build_prefix_postings(
    lines: pa.RecordBatch, levels: np.ndarray, threshold_pct: int, max_group_rows: int
) -> np.ndarray:
    """Build prefix postings for non-blank lines, skipping tokens that occur only once.

    Tokens that occur more than ``max_group_rows`` times are salted by line to cap the group size.
    """
    words = hash_words(lines["text"])
    word_levels = levels[get_counter_indices(words.values, len(levels))].astype(
        np.uint64
    )
    sets = RaggedArray(
        word_levels << 56 | words.values >> 8, words.bounds
    ).sorted_sets()
    starts, sizes = sets.bounds[:-1], sets.sizes
    token_bits = np.uint64(1) << (sets.values & 63)
    bits_high = np.bitwise_xor.reduceat(
        token_bits * (sets.values >> 6 & 1), starts
    ).view(np.int64)
    bits_low = np.bitwise_xor.reduceat(token_bits, starts).view(np.int64) ^ bits_high

    prefix_lengths = sizes - _ceil_percent(sizes, threshold_pct) + 1
    row, position = np.repeat(np.arange(len(sets)), prefix_lengths), concat_ranges(
        0, prefix_lengths
    )
    tokens = sets.values[starts[row] + position]
    shared_indices = np.flatnonzero(tokens >> 56)
    row, position, tokens = (
        row[shared_indices],
        position[shared_indices],
        tokens[shared_indices],
    )
    line, doc, line_number = (
        lines[name].to_numpy()[row] for name in ("line", "doc", "number")
    )
    max_count_by_level = np.exp2(np.arange(256) / LEVELS_PER_DOUBLING)
    num_salts = np.minimum(
        np.ceil(max_count_by_level / max_group_rows), 2**30
    ).astype(np.int64)[tokens >> 56]
    salt = np.where(num_salts > 1, 1 + line % num_salts, 0)
    group = tokens.view(np.int64) ^ salt
    fields = [
        group,
        salt,
        line,
        doc,
        line_number,
        sizes[row],
        position,
        bits_low[row],
        bits_high[row],
    ]
    return np.asarray(np.rec.fromarrays(fields, dtype=POSTING))


def pack_postings(
    postings: list[np.ndarray], cells: int
) -> list[np.ndarray | pa.Array]:
    """Hash-partition groups into ``cells`` buckets and return each bucket's id and binary payload.

    Packing postings lets Spark shuffle and sort a few large rows instead of many tiny ones.
    """
    raw_postings = np.concatenate([batch.view(_RAW_POSTING) for batch in postings])
    bucket_ids = mix64(raw_postings.view(POSTING)["group"].view(np.uint64)) % np.uint64(
        cells
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(cells)), kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    bounds = POSTING.itemsize * np.append(bucket_starts, len(order))
    payloads = RaggedArray(raw_postings.take(order).view(np.uint8), bounds)
    return [bucket_ids[order[bucket_starts]], payloads.to_binary()]


def unpack_postings(packed: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one batch of postings per bucket, all flagged as ``probe`` and ``indexed``.

    Input rows must be sorted by ``cell``, the bucket id.
    """
    rows = RaggedArray.from_binary(packed["postings"], POSTING)
    bucket_starts = np.flatnonzero(is_run_start(packed["cell"].to_numpy()))
    for bucket in RaggedArray(
        rows.values, np.append(rows.bounds[bucket_starts], len(rows.values))
    ):
        all_true = np.ones(len(bucket), bool)
        flags = {"probe": all_true, "indexed": all_true, "visits_all": ~all_true}
        yield pa.record_batch(
            {name: bucket[name].copy() for name in POSTING_TYPES} | flags
        )


def find_earlier_candidates(
    postings: pa.RecordBatch, threshold_pct: int, limit: int
) -> list[pa.Array]:
    """Find up to ``limit`` earlier ``indexed`` candidates for each ``probe``.

    The batch must contain complete groups. Returns the posting columns followed by ``partners``
    and ``open``, which flags probes that may have more candidates in this group or under another
    salt. Postings are dropped if they have no candidates and no open probe could need them.
    """
    postings = postings.take(_get_earliest_posting_indices(postings))
    columns = {name: np.asarray(postings[name]) for name in postings.schema.names}
    group_ids = np.cumsum(is_run_start(columns["group"])) - 1
    probe_rows, candidate_rows, is_unscanned = _scan_candidate_pairs(
        group_ids, columns, threshold_pct, limit
    )

    candidates = RaggedArray.from_owners(
        columns["line"][candidate_rows], probe_rows, len(group_ids)
    )
    is_salted = columns["salt"] != 0
    is_open = (candidates.sizes > limit) | (is_salted & ~columns["visits_all"])
    within_limit = concat_ranges(0, candidates.sizes) < limit
    keep_mask = is_salted | is_unscanned | (candidates.sizes > 0)
    keep_mask[candidate_rows[~within_limit]] = True
    limited_candidates = candidates.where(within_limit)
    output_columns = [
        *postings.select(list(POSTING_TYPES)).columns,
        limited_candidates.to_lists(),
        pa.array(is_open),
    ]
    return [column.filter(keep_mask) for column in output_columns]


def _get_earliest_posting_indices(postings: pa.RecordBatch) -> np.ndarray:
    """Return the index of the earliest posting per (line, group), sorted by group and size."""
    group, size, line, doc, line_number = (
        postings[name].to_numpy() for name in ("group", "size", "line", "doc", "number")
    )
    group = pd.factorize(group)[0]
    dedup_keys = pd.factorize(pd.factorize(line)[0] << 32 | group)[0]
    duplicates = np.flatnonzero(np.bincount(dedup_keys)[dedup_keys] > 1)
    duplicates = duplicates[
        np.lexsort((line_number[duplicates], doc[duplicates], dedup_keys[duplicates]))
    ]
    rows = np.delete(
        np.arange(len(dedup_keys)), duplicates[~is_run_start(dedup_keys[duplicates])]
    )
    return rows[np.argsort((group << 32 | size)[rows], kind="stable")]


def _scan_candidate_pairs(
    group_ids: np.ndarray,
    columns: dict[str, np.ndarray],
    threshold_pct: int,
    limit: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index pairs that pass all filters, sorted by probe, and a mask of unscanned rows.

    Each probe scans rows of compatible size in growing strides. A long scan stops early once it has
    more than ``limit`` candidates, so a group whose lines all match takes near-linear time. The
    mask marks rows that any probe skipped by stopping early.
    """
    size = columns["size"].astype(np.int64)
    # View as unsigned: for signed integers, numpy counts the bits of the absolute value.
    bitmaps = [columns[name].view(np.uint64) for name in ("bits_low", "bits_high")]
    # Largest candidate size for which the tokens from this position on can meet the threshold.
    max_size = (size - columns["position"]) * (
        100 + threshold_pct
    ) // threshold_pct - size
    max_distance = np.minimum(
        (size + max_size) * (100 - threshold_pct) // (100 + threshold_pct), 128
    )
    sort_keys = group_ids << 32 | size
    cursor = np.searchsorted(
        sort_keys, group_ids << 32 | _ceil_percent(size, threshold_pct)
    )
    stop = np.searchsorted(sort_keys, group_ids << 32 | max_size, side="right")
    active = np.flatnonzero(columns["probe"] & (cursor < stop))
    counts = np.zeros(len(size), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    stride = 8
    min_stop = cursor + MIN_SCAN_LENGTH
    while len(active):
        stride = min(2 * stride, max(PAIRS_PER_BATCH // len(active), 1))
        steps = np.minimum(stop[active] - cursor[active], stride)
        x = np.repeat(active, steps)
        y = concat_ranges(cursor[active], steps)
        hamming_distance = np.zeros(len(x), np.uint8)
        for bits in bitmaps:
            hamming_distance += np.bitwise_count(bits.take(x) ^ bits.take(y))
            within_distance = np.flatnonzero(
                (hamming_distance <= max_distance.take(x)) & (x != y)
            )
            x = x[within_distance]
            y = y[within_distance]
            hamming_distance = hamming_distance[within_distance]
        is_candidate = (
            columns["indexed"][y]
            & (size[x] <= max_size[y])
            & (
                hamming_distance
                <= (size[x] + size[y]) * (100 - threshold_pct) // (100 + threshold_pct)
            )
            & _precedes(y, x, [columns[name] for name in ("doc", "number", "line")])
        )
        pairs.append(np.stack([x[is_candidate], y[is_candidate]]))
        np.add.at(counts, x[is_candidate], 1)
        cursor[active] += steps
        can_stop_early = (counts[active] > limit) & (cursor[active] >= min_stop[active])
        active = active[(cursor[active] < stop[active]) & ~can_stop_early]
    probe_rows, candidate_rows = np.concatenate(pairs, axis=1)
    order = np.argsort(probe_rows, kind="stable")
    stopped_early = columns["probe"] & (cursor < stop)
    start_counts, end_counts = (
        np.bincount(bound[stopped_early], None, len(size) + 1)
        for bound in (cursor, stop)
    )
    return (
        probe_rows[order],
        candidate_rows[order],
        np.cumsum(start_counts - end_counts)[:-1] > 0,
    )


def _precedes(
    left: np.ndarray, right: np.ndarray, keys: list[np.ndarray]
) -> np.ndarray:
    """Return whether each ``left`` row sorts before its ``right`` row, most significant key first."""
    is_before = np.zeros(len(left), bool)
    for key in reversed(keys):
        is_before = np.where(key[left] == key[right], is_before, key[left] < key[right])
    return is_before


def _ceil_percent(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)
