"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Texts are split into consecutive windows so that the windows of a long text can be processed as a
batch. Inference requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import text_hash_fraction, excerpt, temp_column_name
from salesmart.llm.ragged import RaggedArray, concat_ranges
from salesmart.llm.recurrent import (
    Adam,
    GRULayer,
    features_to_states,
    init_weights,
    softmax,
    states_to_features,
)
from salesmart.llm.tasks import Columns, with_arrow_columns

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 256
INFERENCE_BATCH_SIZE = 1000
TRAINING_BYTES = 64
TRAINING_BATCH_SIZE = 96
LEARNING_RATE = 0.05
# Padding symbol for short windows. Its input weights stay zero, so it preserves a zero state.
PADDING = 256


@dataclass
class LanguageNetwork:
    """A forward and a backward GRU layer, with a softmax output over both hidden states."""

    languages: list[str]
    ahead: GRULayer
    behind: GRULayer
    output: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, languages: list[str], units: int
    ) -> LanguageNetwork:
        layers = [GRULayer.untrained(rng, PADDING + 1, units) for _ in range(2)]
        for layer in layers:
            layer.inputs[:, PADDING] = 0
        return cls(languages, *layers, init_weights(rng, len(languages), 2 * units + 1))

    @property
    def parameters(self) -> list[np.ndarray]:
        fwd, bwd = self.ahead, self.behind
        return [fwd.inputs, fwd.recurrent, bwd.inputs, bwd.recurrent, self.output]

    def label_positions(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-byte probabilities (steps, languages, batch) for windows (steps, batch)."""
        fwd_states, bwd_states = self._states(symbols)
        units = self.ahead.units
        logits = self.output[:, :units] @ fwd_states
        logits += self.output[:, units:-1] @ bwd_states
        logits += self.output[:, -1:]
        return softmax(logits)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, using each sequence's label at every position."""
        units, tapes = self.ahead.units, ([], [])
        features = states_to_features(
            np.concatenate(self._states(symbols, *tapes), axis=1)
        )
        d_logits = softmax(self.output @ features.T)
        d_logits[np.tile(labels, len(symbols)), np.arange(symbols.size)] -= 1
        valid_mask = symbols.ravel() != PADDING
        d_logits *= valid_mask / valid_mask.sum()
        d_states = features_to_states(d_logits.T @ self.output, len(symbols))
        d_fwd = self.ahead.backward(symbols, tapes[0], d_states[:, :units])
        d_bwd = self.behind.backward(symbols[::-1], tapes[1], d_states[::-1, units:])
        d_fwd[0][:, PADDING] = d_bwd[0][:, PADDING] = 0
        return [*d_fwd, *d_bwd, d_logits @ features]

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return probabilities (texts, languages) averaged over bytes; zeros for an empty text."""
        encoded = _encode_texts(texts)
        window_counts = -(-texts.sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.bounds[text_indices] + WINDOW_BYTES * concat_ranges(
            0, window_counts
        )
        sizes = np.minimum(texts.bounds[text_indices + 1] - starts, WINDOW_BYTES)
        size_order = np.argsort(sizes, kind="stable")
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(size_order), INFERENCE_BATCH_SIZE):
            batch_indices = size_order[batch_start : batch_start + INFERENCE_BATCH_SIZE]
            symbols = _build_padded_windows(
                encoded, starts[batch_indices], sizes[batch_indices]
            )
            byte_probs = self.label_positions(symbols)
            byte_probs *= (symbols != PADDING).astype(byte_probs.dtype)[:, None]
            np.add.at(totals, text_indices[batch_indices], byte_probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def _states(
        self,
        symbols: np.ndarray,
        fwd_tape: list | None = None,
        bwd_tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        initial_state = self.ahead.zero_state(symbols.shape[1])
        fwd_states = self.ahead.forward(symbols, initial_state, tape=fwd_tape)
        return (
            fwd_states,
            self.behind.forward(symbols[::-1], initial_state, tape=bwd_tape)[::-1],
        )


def train_language_network(
    labelled_df: DataFrame,
    sample_rows: int = 8000,
    units: int = 6,
    steps: int = 300,
    seed: int = 0,
) -> LanguageNetwork:
    """Fit a network to ``text`` and ``lang`` by backpropagation through time.

    Trains on excerpts from at most ``sample_rows`` rows, sampled by text hash and balanced across
    languages. Rows with a null label or no letters are ignored, and duplicates count once. If no
    rows remain, the network has no languages. Six hidden units per direction are enough for a
    handful of languages; increase ``units`` to support more.
    """
    excerpts = _sample_excerpts(labelled_df, sample_rows)
    languages, labels = np.unique([lang for lang, _ in excerpts], return_inverse=True)
    rng = np.random.default_rng(seed)
    network = LanguageNetwork.untrained(rng, languages.tolist(), units)
    if len(languages) < 2:
        return network
    texts = RaggedArray.from_binary(pa.array([text for _, text in excerpts]))
    encoded = _encode_texts(texts)
    optimizer = Adam(network.parameters)
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])
    for step in range(steps):
        batch_indices = rng.choice(len(texts), TRAINING_BATCH_SIZE, p=sampling_probs)
        text_sizes = texts.sizes[batch_indices]
        sizes = np.minimum(text_sizes, TRAINING_BYTES)
        starts = texts.bounds[batch_indices] + rng.integers(text_sizes - sizes + 1)
        gradients = network.gradients(
            _build_padded_windows(encoded, starts, sizes), labels[batch_indices]
        )
        optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
    return network


def identify_languages(
    docs_df: DataFrame,
    network: LanguageNetwork,
    label_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add columns for the predicted language of each full ``text`` and its pooled probability.

    Predictions depend only on the text, so duplicate rows get the same result. Ties are broken
    by language name, ascending. Null texts and texts with no letters get ``und`` with score 0, as
    do all texts if the network has no languages. Empty input gives an empty result.
    """
    label_names = np.array([*network.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        if not network.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        has_letter = np.array(
            pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        )
        pooled_probs = network.probabilities(RaggedArray.from_binary(texts))
        label_indices = np.where(has_letter, pooled_probs.argmax(axis=1), -1)
        return [label_names[label_indices], pooled_probs.max(axis=1) * has_letter]

    return with_arrow_columns(
        docs_df, predict, {label_col: "string", score_col: "double"}
    )


def filter_by_language_score(
    docs_df: DataFrame, network: LanguageNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose top language score is at least ``min_score``, unchanged.

    Null texts and texts with no letters are always dropped. If the network has no languages, all
    other rows are kept.
    """
    if not network.languages:
        return docs_df.where(F.col("text").rlike(LETTER_PATTERN))
    label_col = temp_column_name("label")
    score_col = temp_column_name("score")
    return (
        identify_languages(docs_df, network, label_col, score_col)
        .where((F.col(label_col) != UNDETERMINED) & (F.col(score_col) >= min_score))
        .drop(label_col, score_col)
    )


def _sample_excerpts(labelled_df: DataFrame, sample_rows: int) -> list[tuple[str, str]]:
    """Collect a sample of (language, excerpt) pairs, stratified by language.

    A row's priority is its expected rank in a random ordering of the rows in its language.
    """
    labelled_df = labelled_df.select("lang", "text").where("lang IS NOT NULL")
    lang_counts_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_rows)
    )
    priority = text_hash_fraction() * F.col("count")
    ranked_df = labelled_df.join(F.broadcast(lang_counts_df), "lang").withColumn(
        "priority", priority
    )
    sample_df = (
        ranked_df.where(f"priority < {sample_rows} AND text RLIKE r'{LETTER_PATTERN}'")
        .select("priority", "lang", excerpt(WINDOW_BYTES).alias("excerpt"))
        .distinct()
        .orderBy("priority", "lang", "excerpt")
        .limit(sample_rows)
    )
    return [(row.lang, row.excerpt) for row in sample_df.collect()]


def _encode_texts(texts: RaggedArray) -> np.ndarray:
    """Return the concatenated byte values of the texts, with ASCII letters lowercased."""
    return np.frombuffer(texts.values.tobytes().lower(), np.uint8).astype(np.int16)


def _build_padded_windows(
    encoded: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Gather ranges of symbols into a padded matrix of shape (steps, batch)."""
    steps = np.arange(sizes.max())[:, None]
    return np.where(steps < sizes, encoded.take(starts + steps, mode="clip"), PADDING)
