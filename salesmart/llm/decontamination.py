"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are normalised by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. Each
word is then encoded as a three-digit code of its index in the benchmark vocabulary, which keeps
the scanned strings short and the automaton's fan-out low. Documents are scanned once and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import temp_column_name, materialize
from salesmart.llm.ragged import RaggedArray
from salesmart.llm.tasks import Columns, with_arrow_columns
from salesmart.llm.words import (
    SPANS_TYPE,
    Words,
    to_character_spans,
    group_spans_by_row,
)
from salesmart.operators.ranking import with_preceding_totals

SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# An automaton uses about 1 KB of memory per benchmark word.
MAX_AUTOMATON_WORDS = 200_000
WORD_CODE_DIGITS = 3

RESULT_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "hit_words": SPANS_TYPE,
    "hit_spans": SPANS_TYPE,
}


class PassageMatcher:
    """An Aho-Corasick automaton over all word n-grams in a set of benchmark texts."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, ngram_size: int
    ) -> None:
        words = Words.of(RaggedArray.from_binary(texts), SEPARATORS)
        self._vocabulary = words.spellings().unique()
        self._digits = _build_word_codes(len(self._vocabulary) + 1)
        width = WORD_CODE_DIGITS * ngram_size
        items_by_passage: dict[str, set[str | None]] = {}
        for item_id, item in zip(item_ids, self._as_strings(words)):
            for start in range(
                0, max(len(item) - width, 0) + 1 if item else 0, WORD_CODE_DIGITS
            ):
                items_by_passage.setdefault(item[start : start + width], set()).add(
                    item_id
                )
        payload_ids: dict[tuple[int, frozenset], int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage, items in items_by_passage.items():
            payload = (len(passage) // WORD_CODE_DIGITS, frozenset(items - {None}))
            self._automaton.add_word(
                passage, payload_ids.setdefault(payload, len(payload_ids))
            )
        self._automaton.make_automaton()
        self._lengths = np.array([length for length, _ in payload_ids])
        self._items = [items for _, items in payload_ids]

    def matches(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, set[str]]]:
        """Yield the row index, start and end word offsets, and item ids for each matching text."""
        for row, text in enumerate(self._as_strings(words) if self._items else ()):
            if hits := list(self._automaton.iter(text)):
                last_offsets, payload_ids = np.array(hits).T
                items = set().union(*(self._items[i] for i in np.unique(payload_ids)))
                ends = (last_offsets + 1) // WORD_CODE_DIGITS
                yield row, ends - self._lengths[payload_ids], ends, items

    def _as_strings(self, words: Words) -> Iterator[str]:
        ids = pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        codes = RaggedArray(
            self._digits.take(ids, axis=0).ravel(), WORD_CODE_DIGITS * words.bounds
        )
        return (text.tobytes().decode("utf-16-le") for text in codes)


def _build_word_codes(count: int) -> np.ndarray:
    """Build ``count`` word codes. Each digit has its own alphabet, so no match starts mid-word."""
    base = int(count ** (1 / WORD_CODE_DIGITS)) + 1
    powers = np.arange(WORD_CODE_DIGITS)
    return (
        1 + base * powers + np.arange(count)[:, None] // base**powers % base
    ).astype("<u2")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_words: int = MAX_AUTOMATON_WORDS,
    prefix: str = "",
) -> DataFrame:
    """Flag the words in each ``text`` that match an n-gram of a benchmark item.

    ``benchmark`` has ``item_id`` and the ``fields`` to match, such as a question and an answer.
    An n-gram is ``ngram_size`` consecutive words of a field, or the whole field if it is shorter.
    Adds these columns, prefixed with ``prefix``: ``n_words``; ``n_hit``; ``item_ids``, distinct and
    sorted as strings; and the matched spans, as word offsets in ``hit_words`` and as code point
    offsets into the original text in ``hit_spans``.

    A benchmark of over ``max_words`` words is split into chunks, with one automaton and scan each.
    Null and empty texts have no words in either input. Items with a null id match but are omitted
    from ``item_ids``. Duplicate items count once, and duplicate documents each get a result. An
    empty benchmark matches nothing, and empty input produces empty output.
    """
    types = {prefix + name: data_type for name, data_type in RESULT_TYPES.items()}
    state_columns = [prefix + "hit_words", prefix + "item_ids"]
    result_df = docs.withColumns(
        {name: F.array().cast(types[name]) for name in state_columns}
    )
    for i, chunk in enumerate(_iter_benchmark_chunks(benchmark, fields, max_words)):
        matcher = PassageMatcher(
            chunk["item_id"].to_pylist(), chunk["text"].combine_chunks(), ngram_size
        )
        result_df = _scan(
            materialize(result_df) if i else result_df, matcher, types, state_columns
        )
    return result_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``. Others, including null texts, are unchanged."""
    prefix = temp_column_name("found")
    return (
        find_contamination(docs, benchmark, fields, ngram_size, prefix=prefix)
        .where(F.col(prefix + "n_hit") == 0)
        .drop(*(prefix + name for name in RESULT_TYPES))
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, fields: Sequence[str], max_words: int
) -> Iterator[pa.Table]:
    """Collect the benchmark texts in chunks that exceed ``max_words`` by at most one text."""
    texts = F.explode(F.array(*fields)).alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN))
    total_words = items_df.agg(F.sum(word_count)).first()[0] or 0
    items_df = items_df.where(word_count > 0)
    if total_words <= max_words:
        yield items_df.toArrow()
        return
    offsets_df = materialize(
        with_preceding_totals(items_df, [], ["text", "item_id"], {"before": word_count})
    )
    for start in range(0, total_words, max_words):
        yield offsets_df.where(
            F.col("before").between(start, start + max_words - 1)
        ).toArrow()


def _scan(
    docs: DataFrame,
    matcher: PassageMatcher,
    types: dict[str, str],
    state_columns: list[str],
) -> DataFrame:
    """Scan documents with one automaton and merge its hits with those of previous scans."""
    matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(
        batch: pa.Array, previous_spans: pa.Array, previous_items: pa.Array
    ) -> Columns:
        texts = RaggedArray.from_binary(batch)
        words = Words.of(texts, SEPARATORS)
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)

        def mark_spans(
            rows: np.ndarray | int, starts: np.ndarray, ends: np.ndarray
        ) -> None:
            np.add.at(coverage_deltas, words.bounds[rows] + starts, 1)
            np.add.at(coverage_deltas, words.bounds[rows] + ends, -1)

        span_rows = np.repeat(np.arange(len(texts)), previous_spans.value_lengths())
        mark_spans(
            span_rows,
            *(bounds.to_numpy() for bounds in previous_spans.flatten().flatten()),
        )
        item_ids = previous_items.to_pylist()
        for row, starts, ends, items in matcher_bc.value.matches(words):
            mark_spans(row, starts, ends)
            item_ids[row] = sorted(items.union(item_ids[row]))
        hit_mask = RaggedArray(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
        run_starts, ends = hit_mask.true_runs()
        return [
            hit_mask.sizes,
            hit_mask.totals(hit_mask.values),
            item_ids,
            group_spans_by_row(hit_mask.bounds, run_starts, ends),
            to_character_spans(texts, words.starts[run_starts], words.ends[ends - 1]),
        ]

    return with_arrow_columns(docs, scan_batch, types, ["text", *state_columns])
