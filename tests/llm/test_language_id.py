"""Test language identification on held-out texts."""

import random

import pytest

from salesmart.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_network,
)
from tests.llm.corpus import (
    SYLLABLES,
    as_batch,
    collect_and_check,
    documents,
    sort_rows,
    generate_text,
)

RNG = random.Random(0)
ROWS_WITHOUT_LETTERS = [(1, None), (2, ""), (None, " 12 … 🙂 ²")]


@pytest.fixture(scope="module")
def network(spark):
    labels = ["north"] * 300 + ["south"] * 20 + ["east"] * 20
    rows = [(None, generate_text(RNG, 40, language), language) for language in labels]
    rows += [rows[0], (1, None, "south"), (2, "123", "digits"), (3, "unlabelled", None)]
    return train_language_network(documents(spark, rows), sample_rows=90, steps=80)


def test_predicts_language_of_held_out_texts_regardless_of_label(spark, network):
    rows = [
        (7, generate_text(RNG, RNG.randint(8, 80), lang), lang)
        for lang in list(SYLLABLES) * 30
    ]
    rows += [rows[0], (None, generate_text(RNG, 20_000, "south"), "south")]
    docs = documents(
        spark, [(*row[:2], "north") for row in rows] + ROWS_WITHOUT_LETTERS, "score"
    )
    actual = collect_and_check(
        identify_languages(docs, network), "doc_id", "text", "lang_pred", "score"
    )
    assert [row[:3] for row in actual] == sort_rows(
        rows + [(*row, "und") for row in ROWS_WITHOUT_LETTERS]
    )
    assert all(
        score == 0 if lang == "und" else 0.6 < score <= 1 for *_, lang, score in actual
    )


def test_pools_over_full_text_independently_of_other_batch_rows(network):
    mixed_text = (
        f"{generate_text(RNG, 300, 'north')} {generate_text(RNG, 900, 'south')}"
    )
    assert network.languages == ["east", "north", "south"]
    batch_probs = network.probabilities(as_batch([mixed_text, "", "vin"]))
    assert batch_probs[0] == pytest.approx([0, 0.27, 0.73], abs=0.05)
    assert batch_probs[2] == pytest.approx(
        network.probabilities(as_batch(["vin"]))[0], abs=1e-5
    )


def test_filters_out_texts_without_letters_or_dominant_language(spark, network):
    segments = [generate_text(RNG, 400, lang).encode()[:1500] for lang in SYLLABLES]
    mixed_text = b" ".join(segments).decode(errors="ignore")
    clean_row = (5, generate_text(RNG, 30, "east"))
    docs = documents(
        spark, [*ROWS_WITHOUT_LETTERS, (4, mixed_text), clean_row], "score", "lang_pred"
    )
    result = filter_by_language_score(docs, network)
    assert result.columns == docs.columns
    assert collect_and_check(result, "doc_id", "text") == [clean_row]


def test_model_without_labels_predicts_und_and_keeps_texts_with_words(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "word"), (2, None)])
    empty_model = train_language_network(empty_docs)
    assert identify_languages(empty_docs, empty_model).collect() == []
    assert (
        collect_and_check(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_and_check(filter_by_language_score(docs, empty_model), "text") == [
        ("word",)
    ]


def test_single_language_model_always_predicts_that_language(spark):
    docs = documents(spark, [(1, "word", "north")])
    result = identify_languages(docs, train_language_network(docs))
    assert collect_and_check(result, "lang_pred", "score") == [("north", 1)]
