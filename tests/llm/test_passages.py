"""Test content-defined chunking and the removal of repeated passages."""

import random

import numpy as np
import pytest

from salesmart.llm.passages import (
    GEAR_TABLE,
    chunk_texts,
    compute_gear_hashes,
    remove_repeated_passages,
)
from salesmart.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_batch,
    collect_and_check,
    documents,
    generate_text,
)

RNG = random.Random(0)


def chunks_of(*texts):
    batch = as_batch(texts)
    return [
        chunk.tobytes().decode()
        for chunk in RaggedArray(batch.values, chunk_texts(batch, 12)[0])
    ]


def generate_cjk_text(size):
    return "".join(chr(RNG.randrange(0x4E00, 0x5000)) for _ in range(size))


def test_gear_hashes_match_rolling_reference():
    data = np.frombuffer(generate_text(RNG, 30).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunking_is_lossless_and_independent_of_other_rows_in_batch():
    texts = [
        generate_text(RNG, 300),
        *EDGE_CASE_TEXTS,
        generate_cjk_text(500),
        "a " * 50,
        generate_text(RNG, 13),
    ]
    assert chunks_of(*texts) == [chunk for text in texts for chunk in chunks_of(text)]
    assert "".join(chunks_of(*texts)) == "".join(filter(None, texts))


@pytest.mark.parametrize(
    "text",
    [generate_text(RNG, 2000), generate_cjk_text(15_000)],
    ids=["words", "unspaced"],
)
def test_insertion_changes_only_nearby_chunks(text):
    before = chunks_of(text)
    after = chunks_of(f"{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 200
    assert len(set(before) - set(after)) <= 6


def test_removes_repeated_passages_and_preserves_other_text(spark):
    passages = [generate_text(RNG, 50, "east") for _ in range(60)]
    passages += [" ".join(RNG.choices("abcdefghij", k=50)) for _ in range(20)]
    short_passage = generate_text(RNG, 15, "south")

    def pad_passage(passage):
        return f"{generate_text(RNG, RNG.randint(0, 40))} {passage} {generate_text(RNG, RNG.randint(0, 40))}"

    clean_texts = [
        *map(pad_passage, passages + [short_passage] * 20),
        *EDGE_CASE_TEXTS,
        generate_text(RNG, 100_000),
    ]
    intra_doc_passage = generate_text(RNG, 60, "south")
    duplicate_texts = [
        *map(pad_passage, passages),
        pad_passage(intra_doc_passage) + pad_passage(intra_doc_passage),
        clean_texts[-1],
    ]
    rows = list(enumerate(clean_texts + duplicate_texts)) + [
        (None, pad_passage(passages[0]))
    ]
    originals = dict(rows)
    rows += [rows[0], rows[len(clean_texts)]]
    result_df = remove_repeated_passages(documents(spark, rows[::-1], "removed_spans"))
    actual = collect_and_check(
        result_df, "doc_id", "text", "removed_spans", "removed_chars"
    )

    assert len(actual) == len(rows)
    for doc_id, text, spans, removed_chars in actual:
        original = remaining = originals[doc_id]
        for start, end in reversed(spans):
            assert len(original[start:end].split()) >= 19
            remaining = remaining[:start] + remaining[end:]
        assert text == remaining and removed_chars == len(original or "") - len(
            remaining or ""
        )
        assert bool(spans) == (doc_id is None or doc_id >= len(clean_texts))
    assert (len(clean_texts + duplicate_texts) - 1, "") in [row[:2] for row in actual]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
