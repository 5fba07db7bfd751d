"""Queries that run each operator with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``embeddings`` and ``benchmark``. Where an operator's full output
is as large as the corpus, the query returns one row of counts and digests per document instead,
which can be used to compare runs or implementations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_pairs import encode_documents
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.language_id import identify_languages, train_language_network
from salesmart.llm.language_model import score_documents, train_language_model
from salesmart.llm.line_dedup import remove_similar_lines
from salesmart.llm.near_duplicates import find_near_duplicate_groups
from salesmart.llm.neighbours import find_nearest_neighbours
from salesmart.llm.passages import remove_repeated_passages
from salesmart.llm.personal_data import find_personal_data
from salesmart.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from salesmart.operators.partitioning import repartition_small_scan
from salesmart.sources.tables import parquet_path
from salesmart.storage.scratch import create_scratch_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(folder, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return encode_documents(
        _read_documents(spark, folder), ranks_path, packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    train_docs = read_corpus_table(spark, folder, "documents").where(~_is_held_out(3))
    predictions = identify_languages(
        _read_documents(spark, folder), train_language_network(train_docs)
    )
    return predictions.select(
        "doc_id", _is_held_out(3).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{pii_type}'))) AS n_{pii_type}"
        for pii_type in ("email", "ip", "card", "phone")
    ]
    return find_personal_data(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    docs = _read_documents(spark, folder)
    model = train_language_model(docs.where(~_is_held_out(5)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report their line numbers."""
    return remove_similar_lines(_read_documents(spark, folder))


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(_read_documents(spark, folder), output_dir, tokenizer_path)
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    checksums = tokenized_docs.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return with_token_offsets(checksums, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(_read_documents(spark, folder), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% four-word shingle similarity and flag the first in each cluster."""
    return find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=4
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates of earlier passages from each document and report their positions."""
    return remove_repeated_passages(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(num_folds: int) -> Column:
    """Return a predicate selecting one of ``num_folds`` folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
