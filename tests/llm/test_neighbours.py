"""Test nearest-neighbour search with the hash-prefix forest against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import neighbours
from salesmart.llm.neighbours import PrefixForest, find_nearest_neighbours


def vectors(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    embeddings = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    table = pa.table(
        {"vec_id": ids, "embedding": embeddings, "score": ids, "shard": ids}
    )
    return spark.createDataFrame(table)


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(matrix))


def test_recall_on_random_vectors_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(0).standard_normal((2000, 64))
    vectors_df = vectors(spark, list(enumerate(matrix)))
    exact_scores = cosine_similarities(matrix)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    actual = find_nearest_neighbours(
        vectors_df, queries_df, shard_rows=1000, block_rows=20
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in range(0, 2000, 50) for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], 1e-12)
        for row in actual
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(exact_scores[row.query_id])[-5:]
                for row in actual
            ]
        )
        >= 0.95
    )


def test_search_scores_few_candidates_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    candidates = []
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda *args: candidates.extend(args[0]) or original_best(*args),
    )
    matrix = rng.standard_normal((200, 32)).repeat(10, axis=0)
    matrix += 0.1 * rng.standard_normal(matrix.shape)
    ids = np.arange(len(matrix))
    results = PrefixForest(ids, matrix, 16, seed=0).search(
        ids[::100], matrix[::100], 5, 0.98
    )
    assert all(
        (neighbour_ids // 10 == query_id // 10).all()
        for query_id, (neighbour_ids, _) in zip(ids[::100], results)
    )
    assert len(candidates) / len(results) < 0.05 * len(matrix)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0, 0.0])]
    rows += [(9, [3.0, 4.0]), (8, [3.0, 4.0]), (7, [-1e-300, 0.0]), (6, [0.0, 1.0])]
    rows += [(6, [1e300, 0.0]), *enumerate(invalid_vectors, 20)]
    vectors_df = vectors(spark, rows)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 2 OR vec_id >= 20")
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(result_df.collect()) == [
        (0, 1, 6, 1),
        (0, 2, 8, 0.6),
        (0, 3, 9, 0.6),
        (0, 4, 7, -1),
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id():
    ids = np.random.default_rng(2).permutation(1000)
    matrix = np.tile(np.random.default_rng(3).standard_normal(33), (1000, 1))
    [(neighbour_ids, _)] = PrefixForest(ids, matrix, 8, seed=0).search(
        np.array([2]), matrix[:1], 5, 0.98
    )
    assert neighbour_ids.tolist() == [0, 1, 3, 4, 5]


def test_returns_no_rows_if_either_input_is_empty(spark):
    vectors_df = vectors(spark, [(0, [1.0]), (1, [2.0])])
    empty_df = vectors(spark, [])
    assert find_nearest_neighbours(vectors_df, empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, vectors_df).collect() == []
