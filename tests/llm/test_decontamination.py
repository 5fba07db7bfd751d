"""Test benchmark decontamination against brute force, using synthetic questions and answers."""

import random
import re

import pytest

from salesmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    collect_and_check,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support.datasets import make_df

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RNG = random.Random(0)
LONG = generate_text(RNG, 30)
OTHER = generate_text(RNG, 12, "east")
ITEMS = [
    (10, LONG, "Ørn is 42"),
    (10, LONG, "Ørn is 42"),
    (9, " ".join(LONG.split()[5:17]), None),
    (2, "la la la", "?!"),
    (None, OTHER, ""),
    (3, None, None),
]
ROWS = with_edge_case_rows(
    [
        f"🙂 é {LONG.replace(' ', ',  ').replace('a', 'A')}!",
        " ".join(LONG.split()[:9]),
        "x " + " ".join(LONG.split()[1:11]),
        "la la la la, lala la la; Ørn_is_42",
        "ørn is 42 is another word, and so is Ørn is 421",
        "la la",
        "la",
        f"{generate_text(RNG, 50_000, 'east')} {OTHER}",
    ]
)


def make_benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", question="string", answer="string")


def brute_force(text):
    words = split_words(text, WORD)
    hit_positions = set()
    item_ids = set()
    for item_id, *fields in ITEMS:
        for field_words in filter(None, (split_words(field, WORD) for field in fields)):
            ngram_size = min(len(field_words), 10)
            ngrams = {
                tuple(field_words[i : i + ngram_size])
                for i in range(len(field_words) - ngram_size + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + ngram_size]) in ngrams:
                    hit_positions.update(range(i, i + ngram_size))
                    item_ids.add(item_id)
    hit_words = [words[i] for i in sorted(hit_positions)]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        hit_words,
    )


@pytest.mark.parametrize("max_words", [1000, 25])
def test_hits_match_brute_force_and_spans_map_to_source_text(spark, max_words):
    docs = documents(spark, ROWS, "n_hit", "item_ids", "hit_words")
    result = find_contamination(
        docs, make_benchmark(spark, ITEMS), ["question", "answer"], 10, max_words
    )
    rows = collect_and_check(
        result, "doc_id", "text", "n_words", "n_hit", "item_ids", "hit_spans"
    )
    assert [row[:2] for row in rows] == sort_rows(ROWS)
    for _, text, *counts, spans in rows:
        passages = [text[start:end] for start, end in spans]
        assert (*counts, split_words(" ".join(passages), WORD)) == brute_force(text)
        assert all(re.fullmatch(r"\w.*\w", passage) for passage in passages)
    assert ["10", "9"] in [row[4] for row in rows]


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, ROWS, "n_hit")
    result = drop_contaminated(
        docs, make_benchmark(spark, ITEMS), ["question", "answer"]
    )
    assert result.columns == docs.columns
    clean_rows = [row for row in ROWS if not brute_force(row[1])[1]]
    assert collect_and_check(result, "doc_id", "text") == sort_rows(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    empty_corpus_result = drop_contaminated(
        documents(spark, []), make_benchmark(spark, ITEMS), ["answer"]
    )
    assert empty_corpus_result.collect() == []
    empty_benchmark_result = drop_contaminated(
        documents(spark, ROWS), make_benchmark(spark, []), ["answer"]
    )
    assert empty_benchmark_result.count() == len(ROWS)
