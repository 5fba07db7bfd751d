"""Score documents with a GRU language model trained on the corpus.

Tokenisation splits on ASCII whitespace, lowercases ASCII letters and appends an end token.
To cover a training vocabulary of any size, the model factorises word probabilities as:

    P(word | history) = P(class | history) * P(symbol | class, history) * P(word | symbol)

The network predicts the first two factors. The most frequent words have dedicated symbols. Other
words share symbols by word shape, and split each symbol's probability in proportion to their
corpus counts with additive smoothing of 0.5. An unseen word gets only the smoothing count.

Counting and training both use all training documents. Each task trains a local copy of the
network from the same initial weights, and the copies are averaged. Words are identified by 64-bit
hashes. Counts for a bounded number of frequent words are broadcast; the rest are looked up by join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import text_hash_fraction, excerpt, materialize
from salesmart.llm.ragged import RaggedArray, sizes_to_offsets
from salesmart.llm.recurrent import Adam
from salesmart.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    sum_over_tasks,
    with_arrow_columns,
)
from salesmart.llm.word_network import END, WordNetwork
from salesmart.llm.words import Words
from salesmart.operators.joins import force_shuffle_join

SMOOTHING = 0.5
# A word shape (the ``spelling`` column) is a word's first two bytes plus a trailing-period flag.
NUM_WORD_SHAPES = 1 << 17
END_WORD_SHAPE = -1
MAX_SHAPE_SYMBOLS = 512
EXCERPT_CHARS = 1000
TRAINING_BATCH_SIZE = 1000
# Long documents are scored fastest when batched with many others.
SCORING_BYTES = 48 << 20


@dataclass
class Lexicon:
    """Encodes texts as network symbols and stores the counts of frequent words."""

    words: pd.Index
    log_counts: np.ndarray
    word_symbols: np.ndarray
    spelling_symbols: np.ndarray
    masses: np.ndarray

    def read(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
        """Return END-terminated symbols, word hashes and lexicon indices (-1 if not found)."""
        words = Words.of(RaggedArray.from_binary(texts))
        hashes = RaggedArray(words.hashes().values.view(np.int64), words.bounds)
        word_indices = self.words.get_indexer(hashes.values)
        word_symbols = self.word_symbols[word_indices]
        symbols = np.where(
            word_symbols != END,
            word_symbols,
            self.spelling_symbols.take(_compute_word_shapes(words)),
        )
        sequences = RaggedArray(
            np.insert(symbols, words.bounds[1:], END),
            sizes_to_offsets(hashes.sizes + 1),
        )
        return sequences, hashes, word_indices

    def without_counts(self) -> Lexicon:
        """Return a lexicon for symbol lookup only, small enough to fit in the CPU cache."""
        num_dedicated = np.count_nonzero(self.word_symbols != END)
        symbols = self.word_symbols[: num_dedicated + 1]
        return replace(
            self,
            words=self.words[:num_dedicated],
            word_symbols=symbols,
            log_counts=np.empty(0),
        )


@dataclass
class LanguageModel:
    """A trained model. ``vocabulary`` materializes every training ``word`` and its ``count``."""

    vocabulary: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: WordNetwork


def train_language_model(
    docs_df: DataFrame,
    units: int = 32,
    symbols: int = 4096,
    broadcast_words: int = 400_000,
    warm_up_rows: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train the network on the full ``text`` of every row.

    The initial weights are pretrained on excerpts from at most ``warm_up_rows`` documents, so the
    per-task copies stay close enough to average. Null texts are treated as empty, duplicate rows
    each count, and empty input gives an empty vocabulary. The network weights depend slightly on
    the input partitioning; the counts do not.
    """
    texts_df = docs_df.select("text")
    token_counts_df = materialize(_count_tokens(texts_df))
    vocabulary_df = token_counts_df.where(F.col("spelling") != END_WORD_SHAPE)
    agg_exprs = [F.sum("count").alias("tokens"), F.count("*").alias("words")]
    shape_stats = token_counts_df.groupBy("spelling").agg(*agg_exprs).toArrow()
    shapes, token_counts, distinct_counts = (
        column.to_numpy() for column in shape_stats.columns
    )
    num_docs = int(token_counts[shapes == END_WORD_SHAPE].sum())
    shape_masses = np.zeros(NUM_WORD_SHAPES + 1)
    shape_masses[shapes] = token_counts + SMOOTHING * distinct_counts
    frequent_words = _get_most_frequent_words(vocabulary_df, broadcast_words)
    lexicon = _build_lexicon(
        frequent_words, shape_masses[:NUM_WORD_SHAPES], num_docs, symbols
    )

    network = WordNetwork.untrained(np.random.default_rng(seed), lexicon.masses, units)
    _warm_up(
        network,
        lexicon,
        texts_df.where(text_hash_fraction() * num_docs < warm_up_rows),
        warm_up_rows,
    )
    _train_and_average(network, lexicon, texts_df)
    corpus_stats = (num_docs, int(token_counts.sum()), int(distinct_counts.sum()))
    return LanguageModel(
        vocabulary_df.select("word", "count"), *corpus_stats, lexicon, network
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the smoothed
    unigram baseline. ``n_known`` counts tokens seen in training. A null or empty text contains only
    the end token. Rows with null or duplicate ids are scored independently, other columns are
    ignored, and empty input gives an empty result.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )

    def score_batch(texts: pa.Array) -> Columns:
        lexicon, network = broadcast_model.value
        symbols = []
        log_counts = []
        log_masses = []
        rare_words = []
        for chunk in slice_batches(iter([pa.record_batch({"text": texts})])):
            sequences, hashes, word_indices = lexicon.read(chunk["text"])
            symbols.append(sequences.to_lists())
            log_counts.append(hashes.totals(lexicon.log_counts[word_indices]))
            log_masses.append(
                sequences.totals(np.log10(lexicon.masses).take(sequences.values))
            )
            rare_words.append(hashes.where(word_indices < 0).to_lists())
        encoded_docs = RaggedArray.from_lists(pa.concat_arrays(symbols))
        context_scores = network.log_likelihoods(encoded_docs) - np.concatenate(
            log_masses
        )
        return [
            encoded_docs.sizes,
            context_scores,
            np.concatenate(log_counts),
            pa.concat_arrays(rare_words),
        ]

    output_types = {
        "n_tokens": "bigint",
        "in_context": "double",
        "common": "double",
        "rare": "array<bigint>",
    }
    scored_df = with_arrow_columns(
        docs_df.select("doc_id", "text"),
        score_batch,
        output_types,
        drop=["text"],
        slice_bytes=SCORING_BYTES,
    )
    helper_cols = {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
    scored_df = materialize(scored_df.withColumns(helper_cols))
    rare_counts_df = (
        force_shuffle_join(scored_df.select("row", F.explode("rare").alias("word")))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS n_found"),
            F.expr(f"sum(log10(count + {SMOOTHING}D)) AS found"),
        )
    )
    num_unseen = F.col("n_rare") - F.col("n_found")
    end_log_count = math.log10(model.documents + SMOOTHING)
    log_counts = (
        F.col("common")
        + F.col("found")
        + num_unseen * math.log10(SMOOTHING)
        + end_log_count
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return (
        scored_df.join(rare_counts_df, "row", "left")
        .fillna(0, ["n_found", "found"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - num_unseen - int(model.documents == 0)).alias(
                "n_known"
            ),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("in_context")).alias("score"),
        )
    )


def _compute_word_shapes(words: Words) -> np.ndarray:
    first_bytes = words.data[words.starts].astype(np.int32)
    last_offsets = words.ends - 1
    second_bytes = words.data[np.minimum(words.starts + 1, last_offsets)]
    return (first_bytes << 8 | second_bytes) << 1 | (
        words.data[last_offsets] == ord(".")
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return ``word``, ``spelling`` and ``count`` per distinct token, pre-aggregating by batch."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hashes, shapes = [], []
            for chunk in slice_batches(iter([batch])):
                words = Words.of(RaggedArray.from_binary(chunk["text"]))
                hashes.append(words.hashes().values.view(np.int64))
                shapes.append(_compute_word_shapes(words))
            codes, distinct_hashes = pd.factorize(np.concatenate(hashes))
            shape_by_code = np.empty(len(distinct_hashes), np.int32)
            shape_by_code[codes] = np.concatenate(shapes)
            yield [distinct_hashes, shape_by_code, np.bincount(codes)]
            yield [[0], [END_WORD_SHAPE], [len(batch)]]

    partial_counts_df = map_partitions(
        texts_df, count_partition, "word bigint, spelling int, count bigint"
    )
    agg_exprs = [F.min("spelling").alias("spelling"), F.sum("count").alias("count")]
    return partial_counts_df.groupBy("word").agg(*agg_exprs)


def _get_most_frequent_words(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Collect words using the lowest power-of-two count threshold that keeps at most ``limit``."""
    bit_length = F.length(F.bin("count")).alias("magnitude")
    total_words, cutoff_bits = 0, 0
    for num_bits, num_words in sorted(
        vocabulary_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > limit:
            cutoff_bits = num_bits
            break
    frequent_words = vocabulary_df.where(bit_length > cutoff_bits).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


def _build_lexicon(
    frequent_words: pa.Table, shape_masses: np.ndarray, num_docs: int, symbols: int
) -> Lexicon:
    """Assign at most half of the symbols to the most frequent shapes, and the rest to words."""
    shape_budget = min(symbols // 2, MAX_SHAPE_SYMBOLS)
    words, shapes, counts = (
        frequent_words[name].to_numpy() for name in ("word", "spelling", "count")
    )
    word_masses = counts[: symbols - shape_budget - 1] + SMOOTHING
    residual_masses = shape_masses - np.bincount(
        shapes[: len(word_masses)], word_masses, NUM_WORD_SHAPES
    )
    top_shapes = np.argsort(-residual_masses, kind="stable")[
        : min(shape_budget - 1, np.count_nonzero(residual_masses))
    ]
    shape_buckets = np.full(NUM_WORD_SHAPES, len(top_shapes))
    shape_buckets[top_shapes] = np.arange(len(top_shapes))
    masses = np.append(
        word_masses, np.bincount(shape_buckets, residual_masses) + SMOOTHING
    )
    mass_order = np.argsort(-masses, kind="stable")
    symbol_ids = (END + 1 + np.argsort(mass_order)).astype(np.int16)
    # Per-word arrays end with a sentinel entry, selected by index -1 for words not in the lexicon.
    word_symbols = np.full(len(words) + 1, END, np.int16)
    word_symbols[: len(word_masses)] = symbol_ids[: len(word_masses)]
    return Lexicon(
        words=pd.Index(words),
        log_counts=np.append(np.log10(counts + SMOOTHING), 0),
        word_symbols=word_symbols,
        spelling_symbols=symbol_ids[len(word_masses) + shape_buckets],
        masses=np.append(num_docs + SMOOTHING, masses[mass_order]),
    )


def _warm_up(
    network: WordNetwork, lexicon: Lexicon, sample_df: DataFrame, max_rows: int
) -> None:
    excerpts_df = sample_df.select(excerpt(EXCERPT_CHARS).alias("text")).distinct()
    texts = (
        excerpts_df.orderBy(F.xxhash64("text"))
        .limit(max_rows)
        .toArrow()["text"]
        .combine_chunks()
    )
    if len(texts):
        symbols = lexicon.read(texts)[0].values
        optimizer = Adam(network.parameters)
        for learning_rate in (0.08, 0.04):
            network.train(symbols, optimizer, lanes=128, rate=learning_rate)


def _train_and_average(
    network: WordNetwork, lexicon: Lexicon, texts_df: DataFrame
) -> None:
    """Train one copy per task and update ``network`` in place with their token-weighted average."""
    broadcast_model = texts_df.sparkSession.sparkContext.broadcast(
        (lexicon.without_counts(), network)
    )

    def train_partition(batches: Batches) -> np.ndarray:
        local_lexicon = broadcast_model.value[0]
        local_network = deepcopy(broadcast_model.value[1])
        optimizer = Adam(local_network.parameters)
        num_tokens = 0
        for batch in batches:
            symbol_chunks = [
                local_lexicon.read(chunk["text"])[0].values
                for chunk in slice_batches(iter([batch]))
            ]
            symbols = np.concatenate(symbol_chunks)
            batch_size = min(math.isqrt(len(symbols)), TRAINING_BATCH_SIZE)
            local_network.train(symbols, optimizer, batch_size, rate=0.02)
            num_tokens += len(symbols)
        return num_tokens * np.append(local_network.flattened(), 1.0)

    weighted_sum = sum_over_tasks(
        texts_df, train_partition, len(network.flattened()) + 1
    )
    if weighted_sum[-1]:
        network.assign(weighted_sum[:-1] / weighted_sum[-1])
