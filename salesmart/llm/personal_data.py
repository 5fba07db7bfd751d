"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Regex detectors extract candidate spans. Email addresses and valid IP addresses, card numbers and
international phone numbers are marked as certain. Regex, gazetteer and context labelers vote on
every candidate. Expectation-maximisation estimates each labeler's reliability from corpus-wide vote
counts, and the resulting soft labels train a classifier for the uncertain spans.

Texts are scanned once and not shuffled for detection. The largest group is one document's
candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    let,
    materialize,
    with_columns_once,
)
from salesmart.llm.label_model import estimate_reliabilities, fit_classifier
from salesmart.llm.labelers import DETECTORS, PII_TYPES, LABELERS, SPAN_FEATURES

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities, and weights for each PII type, vote and span feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def log_odds(self) -> Column:
        cases = " ".join(
            f"WHEN '{pii_type}' THEN {self.weights[pii_type]:e}"
            for pii_type in PII_TYPES
        )
        terms = [
            f"{name} * {self.weights[name]:e}" for name in (*LABELERS, *SPAN_FEATURES)
        ]
        return F.expr(" + ".join([f"CASE kind {cases} END", *terms]))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add ``spans`` and ``redacted``, a copy of ``text`` with each span replaced by its PII type.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a
    ``certain`` flag. Spans are sorted by start, then by ``PII_TYPES`` order. Certain spans are
    always kept, even if they overlap. Other spans need a positive vote and a positive prediction,
    and are dropped if they overlap a certain or earlier span. If no classifier is given, one is
    trained on ``docs``.

    Null and empty texts have no spans and are unchanged. Duplicate rows, and rows with a null or
    duplicate id, each get the spans of their own text. Empty input produces empty output.
    """
    candidates = materialize(label_candidates(docs))
    classifier = classifier or train_span_classifier(candidates)
    is_predicted_pii = (F.greatest(*LABELERS) > 0) & (classifier.log_odds() > 0)
    spans = _collect_spans(candidates.where(F.col("certain") | is_predicted_pii))
    redacted = F.when(
        F.col("spans").isNotNull(), let(F.split("text", ""), _redact_spans)
    )
    return join_by_document(docs, spans.hint("rebalance")).withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "redacted": F.coalesce(redacted, "text"),
        }
    )


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return spans that are certain or have any vote, with document key, votes and features."""

    def case_by_detector(exprs: list[str]) -> Column:
        cases = " ".join(
            f"WHEN {index} THEN {expr}" for index, expr in enumerate(exprs)
        )
        return F.expr(f"CASE finder {cases} END")

    pii_type = F.when(
        F.col("certain"),
        case_by_detector([repr(detector.kind) for detector in DETECTORS]),
    ).otherwise(
        case_by_detector(
            [repr(detector.doubtful_kind or detector.kind) for detector in DETECTORS]
        )
    )
    matches = with_columns_once(
        _find_matches(docs), {"digits": F.regexp_replace("value", "[^0-9]+", "")}
    )
    matches = with_columns_once(
        matches,
        {"certain": case_by_detector([detector.certain for detector in DETECTORS])},
    )
    matches = matches.where(
        F.col("certain")
        | case_by_detector([detector.doubtful for detector in DETECTORS])
    )
    matches = with_columns_once(
        matches, {"kind": pii_type, "words": F.split(F.lower("value"), " ")}
    )
    feature_cols = {
        name: F.expr(rule) for name, rule in (LABELERS | SPAN_FEATURES).items()
    }
    return (
        with_columns_once(matches, feature_cols)
        .select(*DOCUMENT_KEY, "start", "end", "kind", "certain", *feature_cols)
        .where(" OR ".join(["certain", *(f"{name} != 0" for name in LABELERS)]))
    )


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate reliabilities from all ``label_candidates`` rows and train on the uncertain ones."""
    feature_names = [*LABELERS, *SPAN_FEATURES]
    pattern_counts = sorted(
        candidates.groupBy("kind", "certain", *feature_names).count().collect()
    )
    matrix = np.array(
        [(PII_TYPES.index(pii_type), *rest) for pii_type, *rest in pattern_counts],
        np.int64,
    )
    matrix = matrix.reshape(-1, len(feature_names) + 3)
    one_hot_types = np.eye(len(PII_TYPES))[matrix[:, 0]]
    is_certain = matrix[:, 1] == 1
    counts = matrix[:, -1]
    votes = matrix[:, 2 : 2 + len(LABELERS)]
    reliabilities, soft_labels = estimate_reliabilities(
        votes, one_hot_types, is_certain, counts
    )
    weights = fit_classifier(
        np.hstack([one_hot_types, matrix[:, 2:-1]]), soft_labels, counts * ~is_certain
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip([*PII_TYPES, *feature_names], weights.tolist())),
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per regex match for each detector.

    Splitting on a pattern yields the gaps between its matches, so offsets are cumulative sums of
    lengths and no match has to be searched for again.
    """
    match_cols = {
        f"values_{index}": F.expr(
            f"if({detector.needs}, regexp_extract_all(text, r'{detector.pattern}', 0), array())"
        )
        for index, detector in enumerate(DETECTORS)
    }
    match_struct_exprs = [
        f"""zip_with({name}, if(size({name}) > 0, split(text, r'{detector.pattern}'), array()),
            (value, gap) -> named_struct(
                'finder', {index}, 'value', value, 'advance', length(gap) + length(value),
                'before', lower(right(gap, {CONTEXT_CHARS}))))"""
        for index, (name, detector) in enumerate(zip(match_cols, DETECTORS))
    ]
    match_window = Window.partitionBy(*DOCUMENT_KEY, "finder").orderBy("ordinal")
    return (
        docs.where("text IS NOT NULL")
        .select(
            *document_key(), "text", F.col("text").rlike("[0-9]").alias("has_digit")
        )
        .withColumns(match_cols)
        .selectExpr(
            *DOCUMENT_KEY,
            f"posexplode(concat({', '.join(match_struct_exprs)})) AS (ordinal, match)",
        )
        .select(*DOCUMENT_KEY, "ordinal", "match.*")
        .where("value IS NOT NULL")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _collect_spans(accepted_spans: DataFrame) -> DataFrame:
    precedence = F.array_position(F.lit(list(PII_TYPES)), F.col("kind"))
    doc_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_prev_end = F.max("end").over(doc_window.orderBy("start", "precedence", "end"))
    next_certain_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"), F.desc("precedence"))
    )
    span_struct = F.struct("start", "precedence", "end", "kind", "certain")
    sorted_spans = F.sort_array(F.collect_list(span_struct))
    return (
        accepted_spans.withColumn("precedence", precedence)
        .withColumns({"covered": max_prev_end, "next_certain": next_certain_start})
        .where(
            "certain OR coalesce(covered, 0) <= start AND coalesce(next_certain, end) >= end"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("precedence")).alias(
                "spans"
            )
        )
    )


def _redact_spans(characters: Column) -> Column:
    """Replace spans with placeholders, slicing a character array for constant-time indexing.

    End offsets are sorted independently to handle overlaps. Each start is paired with the maximum
    end of the preceding spans if there is a gap between them, and otherwise with an offset at or
    after that start, which gives an empty slice.
    """

    def redact_segment(span: Column, prev_end: Column) -> Column:
        gap_length = F.greatest(
            F.coalesce(span.start, F.size(characters)) - prev_end, F.lit(0)
        )
        placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.concat_ws(
            "", F.slice(characters, prev_end + 1, gap_length), placeholder
        )

    ends = F.array_prepend(F.sort_array("spans.end"), 0)
    return F.array_join(F.zip_with("spans", ends, redact_segment), "")
