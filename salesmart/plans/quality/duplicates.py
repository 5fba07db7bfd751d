"""Detect duplicate customer registrations that key-based deduplication in staging cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import clean_name, extract_digits
from salesmart.operators.components import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.operators.near_matches import find_near_matches
from salesmart.sources.tables import Location, read_table
from salesmart.storage.scratch import materialize

MIN_PHONE_DIGITS = 7
_HAS_NAME_AND_LOCATION = "text != '' AND country != '' AND postal_code != ''"


def customer_name_matches(spark: SparkSession, location: Location) -> DataFrame:
    """Find likely duplicate customers by fuzzy name matching within a country and postal code.

    One row per pair whose names are within edit distance 2 after normalizing case and whitespace.
    Customers without a name, country or postal code are excluded.
    """
    candidates = _read_customer_match_fields(spark, location).where(
        _HAS_NAME_AND_LOCATION
    )
    matches = find_near_matches(candidates, block=["country", "postal_code"])
    return matches.toDF("customer_a", "customer_b", "edits")


def customer_duplicate_groups(spark: SparkSession, location: Location) -> DataFrame:
    """Assign each customer a master id: the lowest id in its connected component.

    Customers are linked by matching phone digits, or by matching normalized name, country and
    postal code. Each match key is represented by its lowest customer id, so a customer contributes
    at most one edge regardless of how many others share the key.
    """
    customers = _read_customer_match_fields(spark, location).selectExpr(
        "id",
        f"if(length(phone) >= {MIN_PHONE_DIGITS}, phone, NULL) AS phone",
        f"if({_HAS_NAME_AND_LOCATION}, to_json(array(text, country, postal_code)), NULL) AS name",
    )
    match_keys = customers.selectExpr("id", "explode(array(phone, name)) AS key").where(
        "key IS NOT NULL"
    )
    edges = materialize(
        lookup_join(
            match_keys,
            match_keys.groupBy("key").agg(F.min("id").alias("lowest")),
            "key",
        )
        .groupBy("id")
        .agg(F.min("lowest").alias("node"), F.max("lowest").alias("other"))
    )
    master_ids = materialize(
        edges.join(
            connected_components(edges.select("node", "other")), "node", "left"
        ).selectExpr("id", "coalesce(root, node) AS master_id")
    )
    group_sizes = master_ids.groupBy("master_id").agg(F.count("*").alias("members"))
    return customers.join(
        lookup_join(master_ids, group_sizes, "master_id"), "id", "left"
    ).selectExpr(
        "id AS customer_id",
        "coalesce(master_id, id) AS master_id",
        "coalesce(members, 1) AS group_size",
    )


def _read_customer_match_fields(spark: SparkSession, location: Location) -> DataFrame:
    return read_table(spark, location, "customers").select(
        F.col("customer_id").alias("id"),
        clean_name("company_name").alias("text"),
        extract_digits("phone").alias("phone"),
        "country",
        "postal_code",
    )
