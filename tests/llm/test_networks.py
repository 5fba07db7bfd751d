"""Test gradients against finite differences and WordNetwork scores against a stepwise reference."""

import numpy as np
import pytest

from salesmart.llm import word_network
from salesmart.llm.language_id import PADDING, LanguageNetwork
from salesmart.llm.ragged import RaggedArray, sizes_to_offsets
from salesmart.llm.recurrent import GRULayer
from salesmart.llm.word_network import END, WordNetwork

UNITS = 3


def layer(rng, vocab_size):
    return GRULayer(
        *(rng.standard_normal((3 * UNITS, size)) for size in (vocab_size, UNITS))
    )


def make_word_network(rng):
    weights = [rng.standard_normal((size, UNITS + 1)) for size in (3, 7)]
    return WordNetwork(layer(rng, 7), np.array([0, 1, 3, 7]), *weights)


def as_documents(rows):
    return RaggedArray(
        np.concatenate(rows), sizes_to_offsets(np.array([len(row) for row in rows]))
    )


def log_likelihood(network, symbols):
    """Compute the natural log probability of concatenated documents, one symbol at a time."""
    total = 0
    state = network.layer.zero_state(1)
    prev_symbol = END
    for symbol in symbols:
        state = network.layer.forward(
            np.array([[prev_symbol]]), state * (prev_symbol != END)
        )[0]
        features = np.append(state, 1)
        prev_symbol = symbol
        class_id = np.searchsorted(network.class_bounds, symbol, side="right") - 1
        start, stop = network.class_bounds[class_id : class_id + 2]
        for logits, target in (
            (network.class_weights @ features, class_id),
            (network.symbol_weights[start:stop] @ features, symbol - start),
        ):
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def assert_gradients(rng, parameters, gradients, loss):
    for parameter, gradient in zip(parameters, gradients, strict=True):
        delta = 1e-6 * rng.standard_normal(parameter.shape)
        baseline_loss = loss()
        parameter += delta
        assert loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        parameter -= delta


def test_language_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = [layer(rng, PADDING + 1) for _ in range(2)]
    network = LanguageNetwork(
        ["a", "b"], *layers, rng.standard_normal((2, 2 * UNITS + 1))
    )
    symbols = rng.integers(0, 5, (9, 4))
    labels = np.array([0, 1, 1, 0])

    def loss():
        return -np.log(network.label_positions(symbols)[:, labels, range(4)]).mean()

    assert_gradients(rng, network.parameters, network.gradients(symbols, labels), loss)


def test_word_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = make_word_network(rng)
    symbols = np.array([3, 1, 6, END, 2, 2, 5, 4, END])
    window = [sequence[:, None] for sequence in (np.roll(symbols, 1), symbols)]
    gradients, _ = network.gradients(*window, network.layer.zero_state(1))
    assert_gradients(
        rng, network.parameters, gradients, lambda: -log_likelihood(network, symbols)
    )


@pytest.mark.parametrize("lanes, positions", [(1, 7), (3, 10), (700, 16_000)])
def test_hidden_state_persists_across_windows_and_resets_per_document(
    monkeypatch, lanes, positions
):
    monkeypatch.setattr(word_network, "SCORING_LANES", lanes)
    monkeypatch.setattr(word_network, "SCORING_POSITIONS", positions)
    rng = np.random.default_rng(2)
    network = make_word_network(rng)
    rows = [
        np.append(rng.integers(1, 7, size), END) for size in (4, 0, 90, 0, 0, 1, 25)
    ]
    expected = [log_likelihood(network, row) / np.log(10) for row in rows]
    assert network.log_likelihoods(as_documents(rows)) == pytest.approx(
        expected, rel=1e-6
    )
