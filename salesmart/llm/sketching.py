"""Shingling, similarity sketches, and exact pairwise comparison within a block of sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from salesmart.llm.words import GOLDEN_RATIO_64, mix64, hash_words

EMPTY_BIN = np.iinfo(np.uint64).max
MAX_BINS = 2047
SHINGLES_PER_BATCH = 1024


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct word shingle hashes of each text.

    A text with at least one but fewer than ``shingle_size`` words produces a single shingle.
    """
    words = hash_words(texts)
    offsets = sizes_to_offsets(words.sizes + shingle_size - 1)
    padded_words = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_words[concat_ranges(offsets[:-1], words.sizes)] = words.values
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded_words[i : i + len(hashes)]
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    return RaggedArray(
        hashes[concat_ranges(offsets[:-1], counts)], sizes_to_offsets(counts)
    ).sorted_sets()


def compute_similarity_sketches(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Compute sketches (sets, bins) whose per-bin collision probability is the Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round assigns
    every element to a bin, and a bin keeps the minimum hash from the first round that fills it. The
    first ``num_bins`` rounds assign bins by hash; each later round targets one bin, so all bins get
    filled. A set stops once its sketch is full, after about ``size + num_bins * log(num_bins)``
    steps.
    """
    if not 0 < num_bins <= MAX_BINS:
        raise ValueError(f"a sketch has from 1 to {MAX_BINS} bins")
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    active_rows = np.flatnonzero(sets.sizes)
    elements = sets.values
    sizes = sets.sizes[active_rows]
    row_offsets = np.repeat(active_rows * num_bins, sizes)
    for round_idx, salt in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active_rows):
            break
        hashes = mix64(elements ^ salt)
        bins = (
            ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        np.minimum.at(
            sketches.ravel(), row_offsets + bins, hashes >> 12 | round_idx << 52
        )
        has_empty_bins = sketches[active_rows].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, sizes)
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
            active_rows = active_rows[has_empty_bins]
            sizes = sizes[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> RaggedArray:
    """Compute one LSH key per band of each sketch. Keys match when all bins in the band match."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for bins in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_RATIO_64 + bins)
    return RaggedArray(
        keys.view(np.int64).ravel(), np.arange(len(sketches) + 1) * num_bands
    )


def compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared elements."""
    element_ids, _ = pd.factorize(sets.values)
    is_shared = np.bincount(element_ids) > 1
    shared_mask = is_shared[element_ids]
    blocks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[element_ids[shared_mask]], SHINGLES_PER_BATCH
    )
    set_ids = sets.owners[shared_mask]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for entries in RaggedArray(
        np.argsort(blocks, kind="stable"), sizes_to_offsets(np.bincount(blocks))
    ):
        rows, block_set_ids = pd.factorize(set_ids[entries])
        incidence = np.zeros((len(block_set_ids), SHINGLES_PER_BATCH), np.float32)
        incidence[rows, columns[entries]] = 1
        intersection_sizes[np.ix_(block_set_ids, block_set_ids)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    np.fill_diagonal(intersection_sizes, sets.sizes)
    return intersection_sizes


def cluster_similar_sets(sets: RaggedArray, threshold_pct: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Sets must be non-empty, and are linked if their Jaccard similarity reaches ``threshold_pct``.
    """
    overlap = compute_intersection_sizes(sets)
    overlap *= 100 + threshold_pct
    overlap -= threshold_pct * sets.sizes
    adjacency = overlap >= threshold_pct * sets.sizes[:, None]
    component_ids = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if component_ids[root] < 0 else []
        while len(frontier):
            component_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return component_ids
