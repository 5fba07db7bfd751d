"""Pipeline stages that turn raw documents into token ids for training.

Each stage takes a session, the output of the previous stage, and the table directory. All stages
but the last preserve the input columns. The first stage drops null texts; for later stages, see
the underlying operator for how nulls, duplicates and invalid ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_pairs import encode_documents
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.frames import freeing_shuffles
from salesmart.llm.language_id import filter_by_language_score, train_language_network
from salesmart.llm.line_dedup import drop_similar_lines
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.queries import RANKS_FILE, read_corpus_table, get_tokenizer_path
from salesmart.operators.partitioning import repartition_small_scan
from salesmart.storage.scratch import IterationCheckpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier and drop texts with no letters or no confident prediction."""
    return filter_by_language_score(
        repartition_small_scan(docs), train_language_network(docs)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    deduped_df = drop_similar_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Existing columns with those names are replaced, and any ``decoded`` column is dropped.
    """
    encoded_df = encode_documents(docs, get_tokenizer_path(RANKS_FILE), decode=True)
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumn("lossless", F.col("decoded") == original_bytes).drop(
        "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet checkpoint replaces the last one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
