"""Find all pairs of strings within an edit distance of two, without an all-pairs comparison.

If a string is split into three segments, two edits leave at least one intact, and it appears in the
other string at nearly the same offset (Li et al., "Pass-Join", 2011). An oversized candidate group
can therefore be split into subgroups that share a segment without losing matches. Two matching
strings still match once that segment is removed, so splitting repeats until no group is oversized.

A string is an ``anchor`` in the subgroups of its own three segments, and a probe in those that
could contain a shorter or shifted match. Strings are compared only with their groups' anchors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import (
    fan_out_join,
    lookup_join,
    force_shuffle_join,
    union_all,
)
from salesmart.storage.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2
MAX_ANCHORS = 128
_NUM_SEGMENTS = MAX_EDITS + 1
# Segment offsets to probe for a match that is shorter by ``length_diff``. At least one intact
# segment has no more edits before it than there are segments before it, and likewise after it.
_SEGMENT_ALIGNMENTS = [
    (segment, length_diff, shift)
    for segment in range(_NUM_SEGMENTS)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_near_matches(
    df: DataFrame, block: Sequence[str], max_anchors: int = MAX_ANCHORS
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` in each block whose ``text`` is at most two ``edits`` apart.

    Strings are deduplicated before matching and joined back to their rows at the end.
    ``max_anchors`` trades group splits against comparisons and does not affect the result.
    """
    text_key = [*block, "text"]
    texts_df = materialize(
        df.groupBy(text_key).agg(
            F.min("id").alias("text_id"), F.count("*").alias("copies")
        )
    )
    near_matches_df = _compare_with_anchors(
        _build_candidate_groups(texts_df, block, max_anchors)
    )
    exact_matches_df = texts_df.where("copies > 1").selectExpr(
        "text_id", "text_id AS other_text_id", "copies", "0 AS edits"
    )
    members_df = df.join(texts_df, text_key).select("id", "text_id", "copies")
    other_members_df = members_df.selectExpr(
        "id AS other_id", "text_id AS other_text_id", "copies"
    )
    matches_df = near_matches_df.unionByName(exact_matches_df).join(
        members_df.drop("copies"), "text_id"
    )
    return (
        fan_out_join(matches_df, other_members_df, "other_text_id", "copies")
        .where("edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b", "edits"
        )
    )


def _build_candidate_groups(
    texts_df: DataFrame, block: Sequence[str], max_anchors: int
) -> DataFrame:
    """Return one row per string and ``group``, such that any two matching strings share a group."""
    members_df = texts_df.select(
        F.xxhash64(*block).alias("group"),
        F.struct(F.struct(*block).alias("block"), "text", "text_id", "copies").alias(
            "member"
        ),
        F.col("text").alias("rest"),
        F.lit(True).alias("anchor"),
    )
    # Anchors with at most two characters left all match each other, so the limit excludes them.
    is_oversized = (
        F.count_if(F.col("anchor") & (F.length("rest") > MAX_EDITS)) > max_anchors
    )
    finalized_dfs = []
    while True:
        group_stats_df = members_df.groupBy("group").agg(
            F.count_if("anchor").alias("anchors"),
            (F.count("*") > 1).alias("shared"),
            is_oversized.alias("crowded"),
        )
        members_df, metrics = materialize_with_metrics(
            lookup_join(
                force_shuffle_join(members_df),
                group_stats_df.where("shared AND anchors > 0"),
                "group",
            ),
            crowded=F.count_if("crowded"),
        )
        finalized_dfs.append(
            members_df.where("NOT crowded").select(
                "group", "member", "anchor", "anchors"
            )
        )
        if not metrics["crowded"]:
            return union_all(finalized_dfs)
        members_df = _split_by_segment(
            _strip_common_affixes(members_df.where("crowded"))
        )


def _strip_common_affixes(members_df: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to a whole group, such as a retail chain's name."""
    affixes_df = members_df.groupBy("group").agg(
        _common_prefix_length(F.col("rest")).alias("head"),
        _common_prefix_length(F.reverse("rest")).alias("tail"),
    )
    stripped_sql = "substring(rest, head + 1, length(rest) - head - tail) AS rest"
    return (
        lookup_join(members_df, affixes_df, "group")
        .selectExpr("group", "member", stripped_sql)
        .distinct()
    )


def _common_prefix_length(text: Column) -> Column:
    """Aggregate a group's common prefix length, which equals that of its min and max strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a == b
    )
    return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast("int")


def _split_by_segment(members_df: DataFrame) -> DataFrame:
    return (
        members_df.selectExpr(
            "*",
            f"inline(array{tuple(_SEGMENT_ALIGNMENTS)}) AS (segment, growth, shift)",
        )
        .selectExpr(
            "*",
            "length(rest) - growth AS size",
            f"segment * size div {_NUM_SEGMENTS} + shift AS start",
            f"(segment + 1) * size div {_NUM_SEGMENTS} + shift AS stop",
        )
        .where("size >= 0 AND start >= 0")
        .selectExpr(
            "xxhash64(group, size, segment, substring(rest, start + 1, stop - start)) AS group",
            "member",
            "left(rest, start) || substring(rest, stop + 1) AS rest",
            "growth = 0 AND shift = 0 AS anchor",
        )
    )


def _compare_with_anchors(members_df: DataFrame) -> DataFrame:
    anchors_df = members_df.where("anchor").selectExpr(
        "group", "anchors", "member AS other"
    )
    return (
        fan_out_join(members_df, anchors_df, "group", "anchors")
        # Longer strings probe shorter ones and equal-length strings probe each other, so this
        # filter keeps one direction of every match.
        .where(_length_and_id("member") > _length_and_id("other"))
        .where("member.block = other.block")
        .selectExpr(
            "member.text_id",
            "other.text_id AS other_text_id",
            "other.copies",
            f"levenshtein(member.text, other.text, {MAX_EDITS}) AS edits",
        )
        .where("edits > 0")
        .distinct()
    )


def _length_and_id(struct_col: str) -> Column:
    return F.struct(
        F.length(f"{struct_col}.text").alias("length"), f"{struct_col}.text_id"
    )
