"""Group near-duplicate documents using LSH banding, exact verification and connected components.

Documents with identical shingle sets are first collapsed into one node, so duplicates add no
further cost. Nodes that share a sketch band are candidates. The pairs in a bucket are never
enumerated:

1. Each node is verified against one hub, a highly connected member of its buckets, and takes the
   hub's label if they are similar. This resolves pairs and clusters derived from one original.
2. A node can only have another edge if enough of its shingles occur under a different label. This
   prunes large groups of documents that only share a passage.
3. Buckets that still contain multiple labels are compared in bounded-size tiles, each of which
   returns a spanning forest of its edges.

No step loses a candidate, and every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    broadcast_if_small,
    document_key,
    join_by_document,
    temp_column_name,
    materialize,
    materialize_and_count,
    materialize_keys,
)
from salesmart.llm.ragged import RaggedArray
from salesmart.llm.sketching import (
    compute_band_keys,
    build_shingle_sets,
    cluster_similar_sets,
    compute_similarity_sketches,
)
from salesmart.llm.tasks import Batches, Columns, map_partitions, with_arrow_columns
from salesmart.operators.components import connected_components
from salesmart.operators.joins import force_shuffle_join
from salesmart.operators.partitioning import repartition_for_fan_out
from salesmart.storage.scratch import materialize_with_metrics, temporary_folder

TILE_SHINGLES = 1 << 19
TILE_NODES = 512
MAX_BUFFERED_EDGE_BATCHES = 100
CONTRACTION_ROUNDS = 3

_DIGEST_COLUMNS = ["set_high", "set_low"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 42,
    band_bins: int = 6,
) -> DataFrame:
    """Return ``doc_id``, the document key, ``n_shingles`` and ``component_id`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than ``shingle_words``
    forms a single shingle. Documents are connected if the Jaccard similarity of their shingles is
    at least ``min_percent``, and each component is identified by its smallest id. The default
    bands miss a pair at 80% similarity with a probability of 3 in a million, and less at higher
    similarity; a lower threshold needs more or narrower bands.

    Null, empty and blank texts never match. Duplicate rows and rows that share an id are compared
    by text like any others. Null ids sort last, so ``component_id`` is null only if all ids in the
    component are null. ``leads`` flags the first row of each component and its duplicate rows.
    Other columns are ignored, and empty input gives empty output.
    """
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), *document_key(), "text")
    with temporary_folder(docs.sparkSession, "near") as folder:
        sketches = materialize(
            _add_sketches(keyed_docs, shingle_words, bands, band_bins), folder
        )
        nodes = materialize(_build_nodes(sketches.where("n_shingles > 0")), folder)
        edges = _build_edges(keyed_docs, nodes, shingle_words, min_percent, folder)
        roots = (
            _find_component_roots(edges)
            if edges
            else nodes.selectExpr("node", "node AS root").limit(0)
        )
        representatives = _get_component_representatives(nodes, roots, folder)
        return materialize(
            sketches.drop("buckets")
            .withColumn("own", F.struct(*DOCUMENT_KEY))
            .join(representatives, _DIGEST_COLUMNS, "left")
            .withColumn("first", F.coalesce("first", "own"))
            .selectExpr(
                "doc_id",
                *DOCUMENT_KEY,
                "n_shingles",
                f"if(first.doc = {NULL_ID_SENTINEL}, doc_id, first.doc) AS component_id",
                "own = first AS leads",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the first row, unchanged, of each group from ``find_near_duplicate_groups``.

    Rows with the same id and text are deduplicated. All other null and empty texts are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    duplicate_keys = (
        groups.groupBy(*DOCUMENT_KEY, "leads").count().where("count > 1 OR NOT leads")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, all=F.count("*"), repeated=F.count_if("leads")
    )
    excluded_keys = broadcast_if_small(
        duplicate_keys.select(*DOCUMENT_KEY), metrics["all"]
    )
    unique_docs = join_by_document(docs, excluded_keys, "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    rank_col = temp_column_name("place")
    dedup_window = Window.partitionBy(*document_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    duplicate_rows = join_by_document(
        docs, duplicate_keys.where("leads").select(*DOCUMENT_KEY), "left_semi"
    )
    first_rows = duplicate_rows.withColumn(
        rank_col, F.row_number().over(dedup_window)
    ).where(F.col(rank_col) == 1)
    return unique_docs.union(first_rows.drop(rank_col))


def _add_sketches(
    keyed_docs: DataFrame, shingle_words: int, bands: int, band_bins: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        sets = build_shingle_sets(texts, shingle_words)
        buckets = compute_band_keys(
            compute_similarity_sketches(sets, bands * band_bins), bands
        )
        return [sets.sizes, *sets.digests(), buckets.to_lists()]

    output_types = dict.fromkeys(["n_shingles", *_DIGEST_COLUMNS], "bigint") | {
        "buckets": "array<bigint>"
    }
    return with_arrow_columns(keyed_docs, sketch_batch, output_types, drop=["text"])


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with the key of its first document.

    The result must be materialized to keep node ids stable.
    """
    agg_exprs = [
        "min(struct(doc, variant)) AS first",
        "first(buckets) AS buckets",
        "count(*) AS copies",
    ]
    nodes = sketches.groupBy(*_DIGEST_COLUMNS).agg(*map(F.expr, agg_exprs))
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _build_edges(
    keyed_docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    min_percent: int,
    folder: str,
) -> DataFrame | None:
    """Return enough verified edges to connect all similar candidates, if there are any."""
    candidates, num_candidates = materialize_and_count(
        _find_candidates(nodes, folder), folder
    )
    if not num_candidates:
        return None
    candidate_keys = broadcast_if_small(
        candidates.select("node", *DOCUMENT_KEY), num_candidates
    )
    sets = materialize(
        _compute_shingle_sets(keyed_docs, candidate_keys, shingle_words), folder
    )
    labels, num_hub_edges = materialize_and_count(
        _assign_hub_labels(candidates, sets, min_percent, folder),
        folder,
        F.expr("label != node"),
    )
    labelled_sets = sets.join(broadcast_if_small(labels, num_candidates), "node")
    if cross_label_candidates := _find_cross_label_candidates(
        candidates, labelled_sets, min_percent, folder
    ):
        return labels.union(
            _build_cross_label_edges(cross_label_candidates, sets, min_percent, folder)
        )
    return labels if num_hub_edges else None


def _find_candidates(nodes: DataFrame, folder: str) -> DataFrame:
    """Return nodes that share ``buckets``, with the total size of those buckets as ``standing``."""
    members = nodes.selectExpr("node", "first.*", "explode(buckets) AS bucket")
    shared_buckets = materialize_keys(
        members.groupBy("bucket").count().where("count > 1"), folder
    )
    return (
        force_shuffle_join(members)
        .join(shared_buckets, "bucket")
        .groupBy("node", *DOCUMENT_KEY)
        .agg(
            F.expr("collect_list(bucket) AS buckets"), F.expr("sum(count) AS standing")
        )
    )


def _compute_shingle_sets(
    keyed_docs: DataFrame, candidate_keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing every document's."""

    def shingle_batch(texts: pa.Array) -> Columns:
        sets = build_shingle_sets(texts, shingle_words)
        return [
            sets.sizes,
            RaggedArray(sets.values.view(np.int64), sets.bounds).to_lists(),
        ]

    texts = (
        keyed_docs.join(candidate_keys, DOCUMENT_KEY).select("node", "text").distinct()
    )
    output_types = {"size": "bigint", "shingles": "array<bigint>"}
    return with_arrow_columns(texts, shingle_batch, output_types, drop=["text"])


def _assign_hub_labels(
    candidates: DataFrame, sets: DataFrame, min_percent: int, folder: str
) -> DataFrame:
    """Assign each candidate ``node`` a ``label``: its hub if they are similar, otherwise itself.

    A bucket's hub is the member with the highest ``standing``, which in a cluster of edited copies
    is the original. Each node is compared with the hub it shares the most buckets with.
    """
    members = candidates.selectExpr("node", "standing", "explode(buckets) AS bucket")
    hubs = members.groupBy("bucket").agg(
        F.expr("max(struct(standing, node)).node AS hub")
    )
    hub_assignments = (
        force_shuffle_join(members)
        .join(materialize_keys(hubs, folder), "bucket")
        .groupBy("node")
        .agg(F.expr("coalesce(mode(nullif(hub, node), true), node) AS hub"))
    )
    hub_sets = sets.selectExpr(
        "node AS hub", "size AS hub_size", "shingles AS hub_shingles"
    )
    is_similar = f"""hub != node AND {min_percent} * (size + hub_size)
        <= {100 + min_percent}L * size(array_intersect(shingles, hub_shingles))"""
    return (
        force_shuffle_join(
            hub_sets.join(materialize_keys(hub_assignments, folder), "hub")
        )
        .join(sets, "node")
        .selectExpr("node", f"if({is_similar}, hub, node) AS label")
    )


def _find_cross_label_candidates(
    candidates: DataFrame, labelled_sets: DataFrame, min_percent: int, folder: str
) -> DataFrame | None:
    """Return a row per node and bucket where a cross-label match is possible, or None."""
    shingles = labelled_sets.selectExpr(
        "node", "label", "size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS crosses")
    )
    eligible_nodes = (
        shingles.join(
            materialize_keys(shingle_flags.where("crosses"), folder),
            "shingle",
            "left_semi",
        )
        .groupBy("node", "label", "size")
        .count()
        .where(f"100 * count >= {min_percent} * size")
    )
    members = candidates.join(
        materialize_keys(eligible_nodes, folder), "node"
    ).selectExpr("node", "label", "size", "explode(buckets) AS bucket")
    agg_exprs = [F.min("label").alias("lowest"), F.max("label").alias("highest")]
    label_ranges = members.groupBy("bucket").agg(*agg_exprs)
    mixed_buckets, num_buckets = materialize_and_count(
        label_ranges.where("lowest < highest"), folder
    )
    if not num_buckets:
        return None
    return force_shuffle_join(members).join(
        broadcast_if_small(mixed_buckets, num_buckets), "bucket"
    )


def _build_cross_label_edges(
    candidates: DataFrame, sets: DataFrame, min_percent: int, folder: str
) -> DataFrame:
    """Build edges between labels that connect all similar cross-label candidates.

    Overlapping buckets are merged into a region so that two nodes are compared once rather than
    once per band. A region's nodes are hashed into tiles, and each pair of tiles is compared in a
    task. Nodes of the highest-weight label get separate tiles, numbered downwards from -1, which
    do not need to be compared with each other.
    """
    roots = _find_component_roots(candidates.select("label", "lowest")).toDF(
        "label", "root"
    )
    weight_expr = (
        f"greatest(size, {TILE_SHINGLES // TILE_NODES}) / {TILE_SHINGLES} AS weight"
    )
    node_regions = materialize_keys(
        candidates.join(roots, "label", "left")
        .selectExpr("node", "label", "coalesce(root, label) AS region", weight_expr)
        .distinct(),
        folder,
    )
    regions = (
        node_regions.groupBy("region", "label")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("region")
        .agg(
            F.expr("max(struct(weight, label)) AS core"), F.expr("sum(weight) AS total")
        )
        .selectExpr(
            "region",
            "core.label AS core_label",
            "ceil(core.weight) AS cores",
            "ceil(total - core.weight) AS others",
        )
    )
    tile_expr = "if(label = core_label, -1 - pmod(xxhash64(node), cores), pmod(xxhash64(node), others))"
    replicated_sets = (
        sets.join(node_regions, "node")
        .join(materialize_keys(regions, folder), "region")
        .selectExpr("*", f"{tile_expr} AS tile")
        .selectExpr(
            "*", "explode(sequence(if(tile < 0, 0, -cores), others - 1)) AS other"
        )
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        labels = tile_pair["label"].to_numpy()
        root_indices = cluster_similar_sets(
            RaggedArray.from_lists(tile_pair["shingles"].combine_chunks()), min_percent
        )
        return pa.table({"node": labels, "label": labels[root_indices]}).filter(
            labels != labels[root_indices]
        )

    group_cols = ["region", "low", "high"]
    tile_pairs = repartition_for_fan_out(
        replicated_sets.select(*group_cols, "label", "shingles"), *group_cols
    ).groupBy(*group_cols)
    return tile_pairs.applyInArrow(compare_tiles, "node bigint, label bigint")


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a lookup table from each non-root ``node`` to ``root``, its component's smallest node.

    For a few rounds, edges are shuffled to the partitions of both endpoints and contracted locally
    into stars. This resolves shallow components, so ``connected_components`` only needs further
    iterations for long chains.
    """

    def contract_to_stars(batches: Batches) -> Iterator[Columns]:
        while buffered := list(islice(batches, MAX_BUFFERED_EDGE_BATCHES)):
            endpoints = np.array(
                [column.to_numpy() for column in pa.concat_batches(buffered).columns]
            )
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield [nodes, nodes[roots]]

    edges = edges.toDF("node", "root")
    for _ in range(CONTRACTION_ROUNDS):
        symmetric_expr = "stack(2, node, root, root, node) AS (one, other)"
        symmetric_edges = (
            edges.where("node != root")
            .selectExpr(symmetric_expr)
            .hint("rebalance", "one")
        )
        edges = map_partitions(
            symmetric_edges, contract_to_stars, "node bigint, root bigint"
        )
    roots = connected_components(edges)
    return broadcast_if_small(roots, roots.count())


def _get_component_representatives(
    nodes: DataFrame, roots: DataFrame, folder: str
) -> DataFrame:
    """Map each shingle set in a multi-row component to the component's ``first`` document key."""
    nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    agg_exprs = ["min(first) AS first", "sum(copies) AS rows"]
    components = nodes_with_roots.groupBy("root").agg(*map(F.expr, agg_exprs))
    duplicate_groups = materialize_keys(components.where("rows > 1"), folder)
    return materialize_keys(
        nodes_with_roots.drop("first")
        .join(duplicate_groups, "root")
        .select(*_DIGEST_COLUMNS, "first"),
        folder,
    )
