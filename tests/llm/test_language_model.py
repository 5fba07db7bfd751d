"""Test language model scores against reference token counts and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.language_model import score_documents, train_language_model
from salesmart.llm.word_network import END
from tests.llm.corpus import documents, generate_text, with_edge_case_rows, split_words

RNG = random.Random(0)
PHRASES = [generate_text(RNG, 6) for _ in range(8)]


def generate_phrase_text(num_phrases):
    return " ".join(
        f"{RNG.choice(PHRASES)} {generate_text(RNG, 1, 'south')}"
        for _ in range(num_phrases)
    )


TRAINING = with_edge_case_rows([generate_phrase_text(40) for _ in range(300)])
COUNTS = Counter(token for _, text in TRAINING for token in [*split_words(text), " "])


@pytest.fixture(scope="module")
def model(spark):
    """Train with a low broadcast limit so that most word counts are looked up through the join."""
    return train_language_model(
        documents(spark, TRAINING), symbols=128, broadcast_words=100
    )


def test_held_out_text_scores_above_baseline_and_shuffled_text(spark, model):
    words = generate_phrase_text(40).split()
    rows = [(0, " ".join(words)), (1, " ".join(RNG.sample(words, len(words))))]
    original, shuffled = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > 0.6 * original.base_score
    assert shuffled.score < shuffled.base_score


def test_symbol_mass_equals_sum_of_smoothed_word_counts(model):
    words = [word for word in COUNTS if word != " "]
    symbols = model.lexicon.read(pa.array([" ".join(words)]))[0].values
    weights = [COUNTS[word] + 0.5 for word in [*words, " "]]
    masses = model.lexicon.masses
    unseen_mass = masses - np.bincount(symbols, weights, len(masses))
    is_shared = np.isin(range(len(unseen_mass)), model.lexicon.spelling_symbols)
    assert unseen_mass.tolist() == (0.5 * is_shared).tolist() and not is_shared[END]


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    empty_docs = documents(spark, [])
    empty_model = train_language_model(empty_docs)
    assert score_documents(empty_docs, empty_model).collect() == []
    [row] = score_documents(documents(spark, [(1, "two words")]), empty_model).collect()
    assert row == pytest.approx((1, 3, 0, 0, 3 * math.log10(0.5)))


def test_default_model_learns_bigrams_over_thousand_word_vocabulary(spark):
    # The synthetic words share a prefix, so their spelling carries no signal.
    rng = random.Random(1)

    def generate_bigrams(shift):
        word_ids = rng.choices(range(500), k=50)
        return " ".join(
            f"wo{word_id} wo{500 + (word_id + shift) % 500}" for word_id in word_ids
        )

    trained_model = train_language_model(
        documents(spark, [(n, generate_bigrams(0)) for n in range(1500)])
    )
    held_out = documents(spark, [(0, generate_bigrams(0)), (1, generate_bigrams(1))])
    matching, shifted = sorted(score_documents(held_out, trained_model).collect())
    assert matching.score > matching.base_score + 50
    assert shifted.score < shifted.base_score
