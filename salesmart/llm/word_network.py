"""A GRU language model that predicts the next symbol from a fixed vocabulary."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from salesmart.llm.ragged import RaggedArray, sizes_to_offsets, is_run_start
from salesmart.llm.recurrent import (
    Adam,
    GRULayer,
    features_to_states,
    softmax,
    states_to_features,
)

# End-of-document symbol. It is also the input for predicting the next document's first word.
END = 0
BPTT_STEPS = 16
SCORING_LANES = 700
SCORING_POSITIONS = 16_000


@dataclass
class WordNetwork:
    """A GRU language model with a class-factored softmax: first the class, then a symbol in it.

    A class is a contiguous range of symbols. With symbols sorted by frequency and classes balanced
    by total square-root frequency, a prediction costs about 2 * sqrt(vocabulary size).
    """

    layer: GRULayer
    class_bounds: np.ndarray
    class_weights: np.ndarray
    symbol_weights: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, frequencies: np.ndarray, hidden_size: int
    ) -> WordNetwork:
        """Initialize a network that predicts the unigram distribution regardless of its input."""
        sqrt_freqs = np.sqrt(frequencies)
        classes = (np.cumsum(sqrt_freqs) - sqrt_freqs) // (
            sqrt_freqs.sum() / np.sqrt(len(sqrt_freqs) / 2)
        )
        class_starts = np.flatnonzero(is_run_start(classes))
        weights = []
        for level_freqs in (np.add.reduceat(frequencies, class_starts), frequencies):
            weights.append(np.zeros((len(level_freqs), hidden_size + 1), np.float32))
            weights[-1][:, -1] = np.log(level_freqs / level_freqs.max())
        layer = GRULayer.untrained(rng, len(frequencies), hidden_size)
        return cls(layer, np.append(class_starts, len(frequencies)), *weights)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.layer.inputs,
            self.layer.recurrent,
            self.class_weights,
            self.symbol_weights,
        ]

    def flattened(self) -> np.ndarray:
        return np.concatenate([parameter.ravel() for parameter in self.parameters])

    def assign(self, flat_parameters: np.ndarray) -> None:
        offsets = sizes_to_offsets(
            np.array([parameter.size for parameter in self.parameters])
        )
        for parameter, values in zip(
            self.parameters, RaggedArray(flat_parameters, offsets)
        ):
            parameter[:] = values.reshape(parameter.shape)

    def train(
        self, symbols: np.ndarray, optimizer: Adam, lanes: int, rate: float
    ) -> None:
        """Run one epoch of truncated BPTT, with the input split into ``lanes`` parallel sequences.

        Hidden states carry over between windows; only gradients are truncated at a window's start.
        The last lane is padded by wrapping around to the first document.
        """
        lanes = min(lanes, -(-len(symbols) // BPTT_STEPS))
        shape = (lanes, -(-len(symbols) // lanes))
        inputs, targets = (
            np.resize(seq, shape).T for seq in (np.roll(symbols, 1), symbols)
        )
        state = self.layer.zero_state(lanes)
        for start in range(0, len(inputs), BPTT_STEPS):
            window = [
                seq[start : start + BPTT_STEPS].copy() for seq in (inputs, targets)
            ]
            gradients, state = self.gradients(*window, state)
            optimizer.step(gradients, rate * (1 - start / len(inputs)))

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the cross-entropy gradients and final hidden state for a (steps, lanes) window."""
        tape: list = []
        states = self.layer.forward(inputs, state, END, tape)
        features = states_to_features(states)
        d_features = np.zeros_like(features)
        d_weights = [
            np.zeros_like(self.class_weights),
            np.zeros_like(self.symbol_weights),
        ]
        order, softmax_specs = self._choices(targets.ravel())
        features = features.take(order, axis=0)
        for level, outputs, positions, target_indices in softmax_specs:
            weights = (self.class_weights, self.symbol_weights)[level][outputs]
            d_logits = softmax(weights @ features[positions].T)
            d_logits.ravel()[target_indices] -= 1
            d_weights[level][outputs] = d_logits @ features[positions]
            d_features[positions] += d_logits.T @ weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = features_to_states(
            d_features.take(inverse_order, axis=0), len(inputs)
        )
        return [*self.layer.backward(inputs, tape, d_states), *d_weights], states[-1]

    def log_likelihoods(self, documents: RaggedArray) -> np.ndarray:
        """Return each document's log10 likelihood, carrying the hidden state through the document.

        Each lane holds whole documents, and all lanes are processed one window at a time.
        """
        symbols = documents.values
        doc_starts = documents.bounds[:-1]
        log_probs = np.zeros(len(symbols), np.float32)
        cursors = doc_starts[
            is_run_start(doc_starts // (len(symbols) // SCORING_LANES + 1))
        ]
        ends = np.append(cursors[1:], len(symbols))
        state = self.layer.zero_state(len(cursors))
        while len(cursors):
            steps = min(-(-SCORING_POSITIONS // len(cursors)), (ends - cursors).max())
            window = cursors + np.arange(steps)[:, None]
            states = self.layer.forward(
                symbols.take(window - 1, mode="wrap"), state, END
            )
            valid_indices = np.flatnonzero(window < ends)
            symbol_indices = window.ravel()[valid_indices]
            order, softmax_specs = self._choices(symbols[symbol_indices])
            features = states_to_features(states).take(valid_indices[order], axis=0)
            target_probs = np.ones(len(valid_indices))
            for level, outputs, positions, target_indices in softmax_specs:
                weights = (self.class_weights, self.symbol_weights)[level][outputs]
                probs = softmax(weights @ features[positions].T)
                target_probs[positions] *= probs.take(target_indices)
            log_probs[symbol_indices[order]] = np.log10(np.maximum(target_probs, 1e-90))
            is_active = cursors + steps < ends
            cursors = cursors[is_active] + steps
            ends = ends[is_active]
            state = np.ascontiguousarray(states[-1][:, is_active])
        return documents.totals(log_probs)

    def _choices(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return the indices that sort the targets by class, and a spec for each softmax needed.

        A spec holds the level (0 for classes, 1 for symbols), the slice of output units, the slice
        of sorted positions it predicts, and the target indices in its flattened output.
        """

        def to_flat_indices(labels: np.ndarray) -> np.ndarray:
            return labels.astype(np.intp) * len(labels) + np.arange(len(labels))

        class_sizes = np.diff(self.class_bounds)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint8), class_sizes
        ).take(targets)
        order = np.argsort(classes, kind="stable")
        classes, targets = classes[order], targets[order]
        softmax_specs = [(0, slice(None), slice(None), to_flat_indices(classes))]
        position_ranges = pairwise(
            np.searchsorted(classes, np.arange(len(class_sizes) + 1))
        )
        for (class_start, class_end), (start, end) in zip(
            pairwise(self.class_bounds), position_ranges
        ):
            if class_end - class_start > 1 and end > start:
                target_indices = to_flat_indices(targets[start:end] - class_start)
                softmax_specs.append(
                    (
                        1,
                        slice(class_start, class_end),
                        slice(start, end),
                        target_indices,
                    )
                )
        return order, softmax_specs
