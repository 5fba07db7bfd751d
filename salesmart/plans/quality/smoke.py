"""Word count smoke test that verifies a cluster can read, shuffle and aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.partitioning import repartition_small_scan
from salesmart.sources.tables import parquet_path


def count_words(documents: DataFrame) -> DataFrame:
    """Split ``text`` on single spaces and count each token, including empty tokens."""
    words = documents.select(F.explode(F.split("text", " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words across all documents in a folder, preserving case and punctuation."""
    documents = spark.read.schema("text string").parquet(
        parquet_path(folder, "documents")
    )
    return count_words(repartition_small_scan(documents))
