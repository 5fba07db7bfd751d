"""Test sketches against exact Jaccard similarity and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import frames, near_duplicates
from salesmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from salesmart.llm.ragged import RaggedArray
from salesmart.llm.sketching import (
    EMPTY_BIN,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_similarity_sketches,
)
from tests.llm.corpus import (
    collect_and_check,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width):
    sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for x, y in combinations(range(len(rows)), 2):
        if sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
            merged = groups[x] | groups[y]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingle_set, group in zip(rows, sets, groups):
        ids = {rows[member][0] for member in group} - {None}
        yield doc_id, len(shingle_set), min(ids, default=None)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**63, (40, size), np.uint64)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            RaggedArray(rows.ravel(), np.arange(41) * rows.shape[1]), 252
        )
        for rows in (elements, elements[:, : size * 4 // 5])
    )
    assert EMPTY_BIN not in full_sketches and EMPTY_BIN not in subset_sketches
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015)
    assert agreement.std() < 1.3 * np.sqrt(0.8 * 0.2 / 252)


def test_sketch_is_independent_of_other_rows_in_batch():
    texts = [
        "one",
        generate_text(random.Random(0), 3000),
        None,
        "a few more words than that",
    ]
    batch_sketches = compute_similarity_sketches(
        build_shingle_sets(pa.array(texts), 5), 64
    )
    for text, sketch in zip(texts, batch_sketches):
        single_sketch = compute_similarity_sketches(
            build_shingle_sets(pa.array([text], pa.string()), 5), 64
        )
        assert (single_sketch == sketch).all() and (EMPTY_BIN in sketch) == (
            text is None
        )


def test_intersection_sizes_are_exact():
    rng = random.Random(1)
    original = generate_text(rng, 3000)
    texts = [
        replace_random_words(rng, original, edits) for edits in (0, 0, 10, 500)
    ] + ["a b", "A b", "a"]
    expected = [[len(shingles(x, 3) & shingles(y, 3)) for y in texts] for x in texts]
    assert (
        compute_intersection_sizes(build_shingle_sets(pa.array(texts), 3)).tolist()
        == expected
    )


def test_groups_match_brute_force_with_small_tiles(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 8)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randint(0, 8)) for _ in range(60)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(8, 60))}" for _ in range(40)
    ]
    at_threshold = [
        "a b c d e f g h",
        "A B C D E F G",
        "a b c d e f",
        "Tiny text",
        "tiny\ntext",
    ]
    long_text = generate_text(rng, 5000)
    texts = [
        original,
        *variants,
        *shared_prefix_texts,
        *edit_chain,
        *at_threshold,
        long_text,
        replace_random_words(rng, long_text, 100),
    ]
    rows = with_edge_case_rows(rng.sample(texts, len(texts)))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows, "node", "buckets"), shingle_words=4
    )
    actual = groups_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, 4))


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(3)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    expected = [(1, text), (4, None), (5, None), (6, ""), (None, other_text)]
    duplicates = [
        (1, text),
        (2, text),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
        (None, other_text),
    ]
    docs_df = documents(spark, duplicates + expected, "component_id", "leads")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_and_check(deduplicated_df, "doc_id", "text") == sort_rows(expected)
