"""Approximate nearest neighbours by cosine similarity (Bawa et al., "LSH Forest", 2005).

Each tree is a sorted array of long hash strings, with one bit per random hyperplane. A query starts
at its longest matching prefix, then shortens it one bit at a time across all trees and scores the
new candidates. The search stops once a row as close as the k-th result would have been found with
the target probability (Aumüller et al., "PUFFINN", 2019), so recall is independent of the data.

Rows are split into bounded-size shards by a hash of the whole row, so duplicate vectors do not
cause skew. Each shard has its own forest, which is queried in bounded-size blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.ragged import concat_ranges
from salesmart.llm.tasks import ship_package
from salesmart.operators.partitioning import repartition_for_fan_out

HASH_BITS = 48
MAX_TREES = 2 ** (63 - HASH_BITS)


class PrefixForest:
    """LSH forest stored as one sorted array. Each entry is a tree index followed by a hash."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_trees: int, seed: int
    ) -> None:
        self.ids = ids
        self.vectors, self.norms = _rescale_vectors(vectors)
        shape = (num_trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self.hash_strings(self.vectors)
        sort_order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, sort_order, 1).ravel()
        self._rows = sort_order.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors' hashes, prefixed by tree index, with shape (trees, vectors)."""
        vectors_f32 = vectors.astype(np.float32)
        hash_bytes = np.zeros((len(self._planes), len(vectors), 8), np.uint8)
        for tree_bytes, planes in zip(hash_bytes, self._planes):
            tree_bytes[:, -HASH_BITS // 8 :] = np.packbits(
                vectors_f32 @ planes > 0, axis=1
            )
        return (
            hash_bytes.view(">i8")[:, :, 0]
            + (np.arange(len(hash_bytes)) << HASH_BITS)[:, None]
        )

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` ids and cosine similarities, excluding its own id."""
        vectors, norms = _rescale_vectors(vectors)
        return [
            self._search_one(*query, k, recall)
            for query in zip(ids, vectors, norms, self.hash_strings(vectors).T)
        ]

    def _search_one(
        self,
        query_id: int,
        vector: np.ndarray,
        norm: float,
        hashes: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        unseen = self.ids != query_id
        ids, scores = self.ids[:0], np.empty(0)
        low = high = np.searchsorted(self._strings, hashes)
        adjacent_hashes = self._strings.take([low - 1, low], mode="clip")
        max_depth = max(
            HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length(), 0
        )
        for depth in range(max_depth, -1, -1):
            suffix_mask = (1 << (HASH_BITS - depth)) - 1
            next_low = np.searchsorted(self._strings, hashes & ~suffix_mask)
            next_high = np.searchsorted(
                self._strings, hashes | suffix_mask, side="right"
            )
            range_sizes = np.append(low - next_low, next_high - high)
            new_entries = concat_ranges(np.append(next_low, high), range_sizes)
            low, high = next_low, next_high
            if len(new_entries):
                prev_unseen = unseen.copy()
                unseen[self._rows[new_entries]] = False
                rows = np.flatnonzero(prev_unseen ^ unseen)
                # Unlike matmul, einsum gives identical rows identical scores, which preserves ties.
                dot_products = np.einsum("ij,j->i", self.vectors[rows], vector)
                cosines = dot_products / (self.norms[rows] * norm)
                ids, scores = _best(
                    np.append(ids, self.ids[rows]), np.append(scores, cosines), k
                )
            if (
                len(ids) == k
                and _collision_probability(scores[-1], depth, len(hashes)) >= recall
            ):
                break
        return ids, scores


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    trees: int = 96,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every row is indexed,
    and each true neighbour is found with a probability of at least ``recall``. Scores are exact
    double-precision cosine similarities, ties go to the smaller id, and a query's own id is
    excluded from its results.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Only vectors of equal length are compared. Duplicate ids on either side
    appear once, with their best score. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < recall < 1 or not 0 < trees <= MAX_TREES:
        raise ValueError(f"need k >= 1, 0 < recall < 1 and 0 < trees <= {MAX_TREES}")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, results = np.empty(0, np.int64), []
        if len(shard) and len(block):
            query_ids, query_vectors = _as_matrix(block)
            forest = PrefixForest(*_as_matrix(shard), trees, seed)
            results = forest.search(query_ids, query_vectors, k, recall)
        ids = pa.array([ids for ids, _ in results], pa.list_(pa.int64()))
        scores = pa.array([scores for _, scores in results], pa.list_(pa.float64()))
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    ship_package(vectors.sparkSession)
    group_cols = ["length", "shard", "block"]
    grouped_vectors = repartition_for_fan_out(
        _shard_and_replicate(vectors, "shard", num_shards, "block", num_blocks),
        *group_cols,
    ).groupBy(*group_cols)
    grouped_queries = repartition_for_fan_out(
        _shard_and_replicate(queries, "block", num_blocks, "shard", num_shards),
        *group_cols,
    ).groupBy(*group_cols)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_vectors.cogroup(grouped_queries)
        .applyInArrow(
            search_shard, "query_id bigint, vec_id array<bigint>, score array<double>"
        )
        .select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return (
        df.select(F.col("vec_id").cast("bigint"), "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .distinct()
    )


def _shard_and_replicate(
    df: DataFrame, shard_col: str, num_shards: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Assign ``shard_col`` by hash and replicate each row for every value of ``replica_col``."""
    return df.selectExpr(
        "*",
        "size(embedding) AS length",
        f"int(pmod(xxhash64(vec_id, embedding), {num_shards})) AS {shard_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms, scaled exactly by powers of two to avoid overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, ordered by descending score, then id."""
    selected, remaining = [], scores.copy()
    while len(selected) < k and (max_score := remaining.max(initial=-np.inf)) > -np.inf:
        tied = np.flatnonzero(remaining == max_score)
        selected.append(tied[ids[tied].argmin()])
        remaining[ids == ids[selected[-1]]] = -np.inf
    return ids[selected], scores[selected]


def _collision_probability(cosine: float, depth: int, num_trees: int) -> float:
    """Return the probability of a ``depth``-bit prefix match in any tree at this similarity."""
    bit_match_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
    return 1 - (1 - bit_match_prob**depth) ** num_trees
