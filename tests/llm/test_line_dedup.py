"""Test line deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import frames, line_dedup
from salesmart.llm.line_dedup import (
    drop_similar_lines,
    tile_postings,
    remove_similar_lines,
)
from salesmart.llm.prefix_filter import (
    POSTING_TYPES,
    find_earlier_candidates,
    pack_postings,
    build_prefix_postings,
    unpack_postings,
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


def is_similar(left, right, percent):
    return 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows, percent):
    def iter_lines(doc_id, text):
        for line_number, line in enumerate((text or "").split("\n")):
            yield (doc_id is None, doc_id, line_number), line, set(split_words(line))

    all_lines = [line for row in rows for line in iter_lines(*row)]
    for doc_id, text in rows:
        removed = [
            key[-1]
            for key, _, words in iter_lines(doc_id, text)
            if words
            and any(
                other_key < key and is_similar(words, other_words, percent)
                for other_key, _, other_words in all_lines
            )
        ]
        remaining = [
            line for key, line, _ in iter_lines(doc_id, text) if key[-1] not in removed
        ]
        yield doc_id, text and "\n".join(remaining), removed


def find_candidates(lines, percent, limit, then=None):
    """Return candidate pairs from one or two search passes, and whether any candidates remain."""
    line_ids = np.arange(len(lines))
    batch = pa.record_batch(
        {"text": lines, "line": line_ids, "doc": line_ids, "number": line_ids}
    )
    packed = pack_postings(
        [build_prefix_postings(batch, np.ones(8, np.uint8), percent, 100)], cells=1
    )
    [postings] = unpack_postings(pa.record_batch(packed, names=["cell", "postings"]))
    pairs = set()
    for max_candidates in filter(None, (limit, then)):
        *columns, candidates, has_more = find_earlier_candidates(
            postings, percent, max_candidates
        )
        remaining = dict(zip(POSTING_TYPES, columns))
        rows = zip(remaining["line"].to_pylist(), candidates.to_pylist())
        pairs |= {
            (line, candidate)
            for line, line_candidates in rows
            for candidate in line_candidates
        }
        all_true = np.ones(len(has_more), bool)
        flags = {"probe": has_more, "indexed": all_true, "visits_all": all_true}
        postings = pa.record_batch(remaining | flags)
    return pairs, any(has_more.to_pylist())


@pytest.mark.parametrize("percent", [35, 50, 80, 90, 100])
def test_candidate_filters_have_full_recall_and_few_false_positives(percent):
    rng = random.Random(percent)
    originals = [
        [f"w{rng.randrange(300)}" for _ in range(size)] for size in range(1, 60, 3)
    ]
    lines = [
        " ".join(rng.sample(words, rng.randint(len(words) * 2 // 3 + 1, len(words))))
        for words in rng.choices(originals, k=300)
    ]
    word_sets = [set(line.split()) for line in lines]
    pairs = [(x, y) for x in range(300) for y in range(x)]
    matches = {
        (x, y) for x, y in pairs if is_similar(word_sets[x], word_sets[y], percent)
    }
    candidates, has_more = find_candidates(lines, percent, limit=300)
    assert matches <= candidates and len(candidates) < 3 * len(matches) and not has_more


def test_near_duplicate_cluster_does_not_yield_all_pairs():
    rng = random.Random(0)
    original = generate_text(rng, 30)
    candidates, has_more = find_candidates(
        [replace_random_words(rng, original, 1) for _ in range(2000)], 80, limit=2
    )
    assert {line for line, _ in candidates} == set(range(1, 2000))
    assert len(candidates) < 2000 * 15 and has_more


def test_pruning_postings_preserves_all_candidates():
    rng = random.Random(2)
    originals = [generate_text(rng, size, "south") for size in (8, 12, 20)]
    lines = [
        replace_random_words(rng, rng.choice(originals), rng.randint(1, 3))
        for _ in range(600)
    ]
    single_pass_pairs, _ = find_candidates(lines, 70, limit=600)
    assert find_candidates(lines, 70, limit=1, then=600)[0] == single_pass_pairs


def test_matches_brute_force_with_small_groups(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(line_dedup, "FIRST_CANDIDATES", 1)
    monkeypatch.setattr(line_dedup, "CANDIDATE_GROWTH", 4)
    rng = random.Random(1)
    originals = [generate_text(rng, size) for size in (4, 5, 9, 10, 20, 40)]
    long_line = generate_text(rng, 1500)

    def generate_line():
        return rng.choice(
            [
                replace_random_words(rng, rng.choice(originals), rng.randint(0, 3)),
                "Footer",
                "",
            ]
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(40)]
    # The bitmap filter cannot distinguish lines this long, so only verification rejects the pairs.
    texts += [replace_random_words(rng, long_line, 130) for _ in range(12)]
    texts += [texts[-1] + " again", "A B C D\r\nd c b a e\na b c\n\nc  B a\n"]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows, "removed_lines")
    result = remove_similar_lines(docs, counter_bits=12, group_rows=16)
    assert collect_and_check(result, "doc_id", "text", "removed_lines") == sort_rows(
        brute_force(rows, 80)
    )


def test_deduplicates_against_removed_lines_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e\n"),
        (3, "b c d e\nnew"),
        (4, " "),
        (5, None),
    ]
    docs = documents(spark, [*rows, (6, "\n".join(["same"] * 30_000))], "removed_lines")
    result = drop_similar_lines(docs)
    assert result.columns == docs.columns
    assert collect_and_check(result, "doc_id", "text") == [
        rows[0],
        (3, "new"),
        *rows[3:],
        (6, "same"),
    ]


def test_tiling_skewed_token_bounds_group_size_and_yields_each_pair_once(spark):
    skewed_key = 1 << 40
    rare_key = 2 << 40
    no_probe_key = 3 << 40
    unused_columns = ["doc", "number", "size", "position", "bits_low", "bits_high"]
    postings = spark.range(320).selectExpr(
        f"if(id < 300, {skewed_key}, if(id < 310, {rare_key}, {no_probe_key})) AS `group`",
        "0 AS salt",
        "id AS line",
        "id < 310 AND id % 7 != 0 AS probe",
        *(f"0 AS {name}" for name in unused_columns),
    )
    groups = {}
    for row in tile_postings(postings, group_rows=16).collect():
        groups.setdefault(row.group, []).append(row)

    assert max(map(len, groups.values())) <= 2 * 16
    actual_pairs = [
        (probe.line, other.line)
        for rows in groups.values()
        for probe in rows
        for other in rows
        if probe.probe and other.indexed
    ]
    posting_lists = [range(300), range(300, 310)]
    expected_pairs = [
        (probe, other)
        for lines in posting_lists
        for probe in lines
        if probe % 7
        for other in lines
    ]
    assert sorted(actual_pairs) == expected_pairs


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_verifies_pairs_by_exact_jaccard_similarity(percent):
    rng = random.Random(percent)
    alphabet = [*"aAbcÉé\u00a0", *"   \t\r\v\f"]
    left, right = (
        ["x " + "".join(rng.choices(alphabet, k=8)) for _ in range(2000)]
        for _ in range(2)
    )
    expected = [
        is_similar({*split_words(a)}, {*split_words(b)}, percent)
        for a, b in zip(left, right)
    ]
    assert (
        line_dedup.are_similar(pa.array(left), pa.array(right), percent).tolist()
        == expected
    )
