"""GRU layer, softmax and Adam optimizer shared by the two sequence models.

Sequences are processed in batches. Hidden states have shape (units, batch), so each time step takes
only a few operations on contiguous arrays. Gates and candidate states use the softsign activation,
x / (1 + |x|), which costs a quarter as much as tanh on a CPU.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)


def init_weights(rng: np.random.Generator, num_rows: int, num_cols: int) -> np.ndarray:
    return (rng.standard_normal((num_rows, num_cols)) / np.sqrt(num_cols)).astype(
        np.float32
    )


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += _ONE
    values /= scale


@dataclass
class GRULayer:
    """A gated recurrent unit (Cho et al., 2014) over symbol sequences.

    Both weight matrices stack the reset gate, update gate and candidate state, in that order.
    ``inputs`` has one column per symbol, and ``recurrent`` has one per hidden unit.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, vocab_size: int, units: int
    ) -> GRULayer:
        input_weights = init_weights(rng, vocab_size, 3 * units).T.copy()
        # A negative update gate bias lets gradients flow across many steps early in training.
        input_weights[units : 2 * units] -= 1
        return cls(input_weights, init_weights(rng, 3 * units, units))

    @property
    def units(self) -> int:
        return self.recurrent.shape[1]

    def zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.units, batch_size), self.recurrent.dtype)

    def forward(
        self,
        symbols: np.ndarray,
        state: np.ndarray,
        reset_symbol: int | None = None,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden states (steps, units, batch) for ``symbols`` (steps, batch).

        A sequence's state is zeroed at each ``reset_symbol``. If ``tape`` is given, the activations
        needed by ``backward`` are appended to it.
        """
        units = self.units
        states = np.empty((len(symbols), *state.shape), state.dtype)
        carry_masks = (
            None
            if reset_symbol is None
            else (symbols != reset_symbol).astype(state.dtype)
        )
        for step, step_symbols in enumerate(symbols.astype(np.intp)):
            if carry_masks is not None:
                state = state * carry_masks[step]
            input_proj = self.inputs.take(step_symbols, axis=1, mode="wrap")
            gates = input_proj[: 2 * units]
            candidate = input_proj[2 * units :]
            hidden_proj = self.recurrent @ state
            gates += hidden_proj[: 2 * units]
            _activate_in_place(gates)
            gates *= _HALF
            gates += _HALF
            candidate += gates[:units] * hidden_proj[2 * units :]
            _activate_in_place(candidate)
            if tape is not None:
                carry_mask = 1 if carry_masks is None else carry_masks[step]
                tape.append(
                    (state, gates, hidden_proj[2 * units :], candidate, carry_mask)
                )
            state = np.add(state, gates[units:] * (candidate - state), out=states[step])
        return states

    def backward(
        self, symbols: np.ndarray, tape: list, d_states: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time and return the gradients of ``inputs`` and ``recurrent``."""
        units = self.units
        d_input_proj = np.empty((3 * units, *symbols.shape), d_states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = self.zero_state(symbols.shape[1])
        for step in reversed(range(len(symbols))):
            state, gates, hidden_proj, candidate, carry_mask = tape[step]
            d_state += d_states[step]
            d_candidate = d_state * gates[units:]
            d_preact = d_candidate * np.square(1 - np.abs(candidate))
            d_hidden_proj = np.concatenate(
                [d_preact * hidden_proj, d_state * (candidate - state), d_preact]
            )
            d_hidden_proj[: 2 * units] *= 2 * np.square(np.minimum(gates, 1 - gates))
            d_input_proj[:, step] = d_hidden_proj
            d_hidden_proj[2 * units :] *= gates[:units]
            d_recurrent += d_hidden_proj @ state.T
            d_state = (
                d_state - d_candidate + self.recurrent.T @ d_hidden_proj
            ) * carry_mask
        flat_symbols = symbols.ravel().astype(np.intp)
        d_inputs = [
            np.bincount(flat_symbols, row.ravel(), self.inputs.shape[1])
            for row in d_input_proj
        ]
        return [np.array(d_inputs, d_input_proj.dtype), d_recurrent]


def states_to_features(states: np.ndarray) -> np.ndarray:
    """Flatten states (steps, units, batch) to one row per position and append a bias of 1."""
    num_steps, units, batch_size = states.shape
    features = np.ones((num_steps, batch_size, units + 1), states.dtype)
    features[:, :, :units] = states.transpose(0, 2, 1)
    return features.reshape(-1, units + 1)


def features_to_states(d_features: np.ndarray, num_steps: int) -> np.ndarray:
    """Invert ``states_to_features`` for a gradient, dropping the bias column."""
    return d_features.reshape(num_steps, -1, d_features.shape[1])[:, :, :-1].transpose(
        0, 2, 1
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits (..., classes, positions) to probabilities in place."""
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=-2, keepdims=True)
    return logits


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
