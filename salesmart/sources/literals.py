"""Build small DataFrames from literal values, such as ledger entries or column names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import to_ddl


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], types: Mapping[str, str]
) -> DataFrame:
    """Embed rows in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(types)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
