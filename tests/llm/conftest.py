"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True, scope="package")
def two_partitions(spark):
    """Use two shuffle partitions for these small tests, since every task starts a Python worker."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
