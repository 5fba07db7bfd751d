"""Exact line-level deduplication: remove lines whose word set is similar to an earlier line's.

1. Count all corpus tokens in a fixed-size table to order them by frequency.
2. Index each distinct line by its prefix tokens; see ``prefix_filter``.
3. Verify candidates by Jaccard similarity on the actual words.
4. Detect exact duplicates by digest alone; they reuse the match result of the first occurrence.

One earlier match is enough to remove a line, so matching pairs are never fully enumerated. Each
line is first compared with a few candidates in its own partition of a token's postings. Only
unmatched lines with candidates remaining are retried, against all partitions and with a growing
candidate limit, until none remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    let,
    temp_column_name,
    materialize,
    materialize_and_count,
    materialize_keys,
)
from salesmart.llm.prefix_filter import (
    POSTING_TYPES,
    get_counter_indices,
    find_earlier_candidates,
    pack_postings,
    build_prefix_postings,
    compute_frequency_levels,
    unpack_postings,
)
from salesmart.llm.ragged import RaggedArray, is_run_start
from salesmart.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    sum_over_tasks,
    rebatch_by_group,
    with_arrow_columns,
)
from salesmart.llm.words import Words, hash_words
from salesmart.operators.joins import lookup_join, force_shuffle_join, union_all
from salesmart.schema import to_ddl
from salesmart.storage.scratch import temporary_folder

FIRST_CANDIDATES = 2
CANDIDATE_GROWTH = 16
MAX_CACHED_LINES = 200_000
TOKENS_PER_CELL = 100_000
SLICES_PER_PACK = 16

# Two 64-bit hashes identify a line's text. The first is enough for candidate generation.
_DIGEST_COLUMNS = ["line", "line_check"]
_TOKEN_EXPR = "`group` ^ salt"


def remove_similar_lines(
    docs: DataFrame,
    min_percent: int = 80,
    counter_bits: int = 21,
    group_rows: int = 8192,
    removed: str = "removed_lines",
) -> DataFrame:
    """Remove lines that match an earlier line from ``text`` and add their 0-based line numbers.

    Lines are split on LF and words on ASCII whitespace, with A-Z lowercased. Two lines match if
    the Jaccard similarity of their words is at least ``min_percent``, even if the earlier line is
    itself removed. Lines are ordered by ``doc_id`` (nulls last), then line number, then a hash.

    Blank lines and null or empty texts are preserved; a text with all lines removed becomes empty.
    Lines with the same text, line number and id count as one, so duplicate rows get the same
    result. No rows are dropped, and empty input gives empty output. ``counter_bits`` and
    ``group_rows`` only affect performance: increase ``counter_bits``, up to about 27, for larger
    vocabularies.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    lines = _explode_lines(docs)
    with temporary_folder(docs.sparkSession, "lines") as folder:
        postings = _build_postings(
            lines,
            _estimate_token_counts(docs, 1 << counter_bits),
            min_percent,
            group_rows,
        )
        candidates = materialize(
            _find_candidates(postings, "cell", min_percent, FIRST_CANDIDATES), folder
        )
        positions, texts = _get_line_positions_and_texts(lines, candidates, folder)
        matched = _find_matched_lines(
            candidates, texts, min_percent, group_rows, folder
        )
        line_numbers = F.sort_array(F.collect_set("number")).alias(removed)
        removals = materialize(
            _get_duplicate_positions(positions, matched, folder)
            .groupBy(*DOCUMENT_KEY)
            .agg(line_numbers)
        )

    def join_remaining_lines(text_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), removed
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: text_lines[number]), "\n"
        )

    deduplicated_text = F.when(
        F.col(removed).isNotNull(), let(F.split("text", "\n"), join_remaining_lines)
    )
    return join_by_document(docs, removals).withColumns(
        {
            "text": F.coalesce(deduplicated_text, "text"),
            removed: F.coalesce(removed, F.array()),
        }
    )


def drop_similar_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Apply ``remove_similar_lines`` without adding a column; drop documents it leaves blank."""
    removed_col = temp_column_name("removed")
    return (
        remove_similar_lines(docs, min_percent, removed=removed_col)
        .where((F.size(removed_col) == 0) | F.col("text").rlike(r"\S"))
        .drop(removed_col)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select(*document_key(), "text")
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "text")
        )
        .where(F.ltrim("text", F.lit(" \t\v\f\r")) != "")
        .withColumns(
            {"line": F.xxhash64("text"), "line_check": F.xxhash64(F.lit(1), "text")}
        )
    )


def _estimate_token_counts(docs: DataFrame, num_counters: int) -> np.ndarray:
    """Count tokens in hashed counters. Collisions inflate counts, which only adds candidates."""

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(num_counters, np.uint32)
        for batch in slice_batches(batches):
            tokens = hash_words(batch["text"]).values
            np.add.at(counts, get_counter_indices(tokens, num_counters), np.uint32(1))
        return counts

    return sum_over_tasks(docs.select("text"), count_tokens, num_counters)


def _build_postings(
    lines: DataFrame, token_counts: np.ndarray, min_percent: int, group_rows: int
) -> DataFrame:
    """Build packed postings. A task re-emits a cached line only for an earlier position."""
    broadcast_levels = lines.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(token_counts)
    )
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(int(token_counts.sum()) // TOKENS_PER_CELL, 8 * num_partitions)

    def generate_postings(batches: Batches) -> Iterator[np.ndarray]:
        earliest_positions: dict[int, tuple[int, int]] = {}
        for batch in slice_batches(batches):
            if len(earliest_positions) > MAX_CACHED_LINES:
                earliest_positions.clear()
            doc_ids, line_numbers, digests = (
                batch[name].to_numpy().tolist() for name in input_cols[:3]
            )
            new_rows = []
            for position, digest, row in sorted(
                zip(zip(doc_ids, line_numbers), digests, range(len(batch)))
            ):
                if (
                    digest not in earliest_positions
                    or position < earliest_positions[digest]
                ):
                    earliest_positions[digest] = position
                    new_rows.append(row)
            if new_rows:
                yield build_prefix_postings(
                    batch.take(new_rows),
                    broadcast_levels.value,
                    min_percent,
                    group_rows,
                )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        postings = generate_postings(batches)
        while buffered := list(islice(postings, SLICES_PER_PACK)):
            yield pack_postings(buffered, num_cells)

    input_cols = ["doc", "number", "line", "text"]
    return map_partitions(
        lines.select(*input_cols), pack_partition, "cell bigint, postings binary"
    )


def _get_line_positions_and_texts(
    lines: DataFrame, candidates: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return all line positions and the texts referenced by ``candidates``, in one corpus scan."""
    flagged = lines.join(_get_referenced_lines(candidates, folder), "line", "left")
    positions = flagged.selectExpr(
        *DOCUMENT_KEY, "number", *_DIGEST_COLUMNS, "if(named, text, NULL) AS text"
    )
    positions = materialize(positions, folder)
    texts = (
        positions.where("text IS NOT NULL").select(*_DIGEST_COLUMNS, "text").distinct()
    )
    return positions.drop("text"), materialize(texts, folder)


def _find_matched_lines(
    candidates: DataFrame,
    texts: DataFrame,
    min_percent: int,
    group_rows: int,
    folder: str,
) -> DataFrame:
    """Return the digests of lines that first occur after a similar but non-identical line."""
    limit = FIRST_CANDIDATES
    matches_by_round = []
    while True:
        matches_by_round.append(
            materialize(
                _verify_candidates(candidates, texts, min_percent, folder), folder
            )
        )
        resolved = matches_by_round[-1].selectExpr("line", "true AS done")
        needs_retry = F.expr("open AND done IS NULL")
        flagged = candidates.join(resolved, "line", "left").withColumn(
            "probe", needs_retry
        )
        flagged, num_probes = materialize_and_count(
            flagged.drop("partners"), folder, F.col("probe")
        )
        if not num_probes:
            return union_all(matches_by_round)
        limit *= CANDIDATE_GROWTH
        probe_tokens = materialize_keys(
            flagged.where("probe").selectExpr(f"{_TOKEN_EXPR} token").distinct(), folder
        )
        token_postings = flagged.join(
            probe_tokens, F.expr(f"{_TOKEN_EXPR} = token"), "left_semi"
        )
        tiled_postings = tile_postings(token_postings, group_rows)
        candidates = materialize(
            _find_candidates(tiled_postings, "group", min_percent, limit), folder
        )


def _get_referenced_lines(candidates: DataFrame, folder: str) -> DataFrame:
    referenced = candidates.selectExpr(
        "explode(array_append(partners, line)) AS line"
    ).distinct()
    return materialize_keys(referenced.withColumn("named", F.lit(True)), folder)


def _find_candidates(
    postings: DataFrame, key: str, min_percent: int, limit: int
) -> DataFrame:
    """Find candidates in packed postings keyed by ``cell`` or unpacked ones keyed by ``group``."""

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, key):
            for groups in unpack_postings(batch) if key == "cell" else [batch]:
                yield find_earlier_candidates(groups, min_percent, limit)

    output_types = POSTING_TYPES | {"partners": "array<bigint>", "open": "boolean"}
    return map_partitions(
        postings.repartition(key).sortWithinPartitions(key),
        search_partition,
        to_ddl(output_types),
    )


def tile_postings(postings: DataFrame, group_rows: int) -> DataFrame:
    """Regroup postings so that each probe is paired exactly once with each posting of its token.

    A token's postings are hashed into parts and its probes into blocks of about ``group_rows``
    rows each. A group pairs one part with one block, so it stays small even for hot tokens.
    """
    value_cols = [name for name in POSTING_TYPES if name not in ("group", "salt")]
    token = F.expr(f"{_TOKEN_EXPR} AS token")
    distinct_postings = postings.groupBy(token, *value_cols).agg(
        F.bool_or("probe").alias("probe")
    )
    split_counts = distinct_postings.groupBy("token").agg(
        F.ceil(F.count("*") / group_rows).alias("parts"),
        F.ceil(F.count_if("probe") / group_rows).alias("blocks"),
    )
    part_tiles = "sequence(part * blocks, (part + 1) * blocks - 1)"
    block_tiles = "sequence(block, parts * blocks - 1, blocks)"
    return (
        lookup_join(distinct_postings, split_counts.where("blocks > 0"), "token")
        .selectExpr("*", "pmod(line, parts) AS part", "pmod(line, blocks) AS block")
        .selectExpr(
            "*",
            f"explode(array_union({part_tiles}, if(probe, {block_tiles}, array()))) AS tile",
        )
        .withColumn("salt", F.expr("int(if(parts > 1, tile + 1, 0))"))
        .selectExpr(
            "token ^ salt AS `group`",
            "salt",
            *value_cols,
            "probe AND tile % blocks = block AS probe",
            "tile DIV blocks = part AS indexed",
            "true AS visits_all",
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, min_percent: int, folder: str
) -> DataFrame:
    pairs = candidates.select("line", F.explode("partners").alias("partner")).distinct()
    texts = texts.join(
        _get_referenced_lines(candidates.where("size(partners) > 0"), folder),
        "line",
        "left_semi",
    )
    partner_texts = texts.selectExpr("line AS partner", "text AS partner_text")
    text_pairs = force_shuffle_join(force_shuffle_join(pairs).join(texts, "line")).join(
        partner_texts, "partner"
    )
    text_cols = ["text", "partner_text"]
    compared = with_arrow_columns(
        text_pairs,
        lambda *pair: [are_similar(*pair, min_percent)],
        {"similar": "boolean"},
        text_cols,
        drop=text_cols,
    )
    return compared.where("similar").select(*_DIGEST_COLUMNS).distinct()


def are_similar(left: pa.Array, right: pa.Array, min_percent: int) -> np.ndarray:
    """Return whether each text pair's exact word Jaccard similarity is at least ``min_percent``."""
    words = Words.of(RaggedArray.from_binary(pa.concat_arrays([left, right])))
    word_ids = words.spellings().dictionary_encode().indices.to_numpy().astype(np.int64)
    sides, pair_ids = np.divmod(np.arange(2 * len(left)), len(left))
    entries = np.sort(
        np.repeat(pair_ids << 32 | sides, np.diff(words.bounds)) | word_ids << 1
    )
    total_sizes, union_sizes = (
        np.bincount(entries[is_run_start(keys)] >> 32, minlength=len(left))
        for keys in (entries, entries >> 1)
    )
    return 100 * (total_sizes - union_sizes) >= min_percent * union_sizes


def _get_duplicate_positions(
    positions: DataFrame, matched: DataFrame, folder: str
) -> DataFrame:
    """Return every occurrence of matched lines, and all but the first occurrence of other lines."""
    line_stats = (
        positions.selectExpr(*_DIGEST_COLUMNS, "false AS matched")
        .union(matched.selectExpr(*_DIGEST_COLUMNS, "true"))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.expr("bool_or(matched) AS matched"), F.expr("count(*) AS mentions"))
    )
    candidate_positions = positions.join(
        materialize_keys(line_stats.where("mentions > 1"), folder), _DIGEST_COLUMNS
    )
    first_positions = candidate_positions.groupBy(*_DIGEST_COLUMNS).agg(
        F.expr("min(struct(doc, number)) AS first")
    )
    joined = candidate_positions.join(
        materialize_keys(first_positions, folder), _DIGEST_COLUMNS
    )
    return joined.where("matched OR struct(doc, number) > first")
