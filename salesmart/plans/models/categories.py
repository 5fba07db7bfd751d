"""Suggest a product's category from the words in its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.text import clean_name
from salesmart.operators.joins import lookup_join
from salesmart.sources.tables import Location, read_tables


def product_category_suggestion(
    spark: SparkSession, location: Location, hold_out_every: int = 5
) -> DataFrame:
    """Suggest a category for every product, to fill missing labels and detect incorrect ones.

    Each word votes for the categories it occurs in, weighted by the squared share of its
    occurrences in each, so category-specific words outweigh generic ones. Smoothing halves the
    weight of a word seen only once. Names with no known word fall back to the most frequent
    category. Labelled products whose id is a multiple of ``hold_out_every`` are held out of
    training for evaluation.
    """
    products, categories = read_tables(spark, location, "products", "categories")
    split_sql = f"""CASE WHEN labelled IS NULL THEN 'unlabelled'
                     WHEN product_id % {hold_out_every} = 0 THEN 'holdout' ELSE 'train' END"""
    dataset = products.join(
        categories.selectExpr("category_id", "true AS labelled"), "category_id", "left"
    ).withColumn("data_split", F.expr(split_sql))
    words = dataset.withColumn(
        "word", F.explode(F.array_distinct(F.split(clean_name("product_name"), " ")))
    )
    is_train = F.col("data_split") == "train"

    # Each window partition has at most one row per category.
    word_count = F.sum("count").over(Window.partitionBy("word"))
    vote_weight = F.pow(F.col("count") / word_count, 2) * word_count / (word_count + 1)
    votes = (
        words.where(is_train)
        .groupBy("word", F.col("category_id").alias("candidate"))
        .count()
        # Decimal sums are order-independent, so identical names always get the same suggestion.
        .select("word", "candidate", vote_weight.cast("decimal(8,7)").alias("vote"))
    )
    top_candidate = F.expr("min_by(candidate, struct(-votes, candidate))")
    suggestions = (
        lookup_join(words, votes, "word")
        .groupBy("product_id", "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(top_candidate.alias("suggestion"))
    )
    most_frequent_category = (
        dataset.where(is_train)
        .groupBy(F.col("category_id").alias("candidate"))
        .agg(F.count("*").alias("votes"))
        .agg(top_candidate)
    )
    return dataset.join(suggestions, "product_id", "left").select(
        "product_id",
        "data_split",
        "category_id",
        F.coalesce("suggestion", most_frequent_category.scalar()).alias(
            "suggested_category_id"
        ),
    )
