"""Read relational database tables in parallel over JDBC."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from salesmart.schema import TableSpec

HISTOGRAM_BUCKETS = 256
COMPARED_CHARACTERS = 200


@dataclass(frozen=True)
class Database:
    """A JDBC source, which must be reachable from every executor.

    ``properties`` holds the credentials and any other JDBC options. ``table_names`` maps staged
    table names to database table names where they differ. ``pieces`` is the approximate number of
    partitions (connections) per table, and ``quote`` is the SQL dialect's identifier quote.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    pieces: int = 8
    quote: str = '"'

    def read(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str] = (),
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, or a subset of its columns, using the types in the database catalog.

        The read is range-partitioned into roughly equal row counts on ``partition_cols``, which
        must be integer or string columns. The default is all integer columns, or the first string
        column if there are none. Every row, including those with null keys, falls in exactly one
        partition. Connections share no transaction, so the table should not change during the read.
        """
        df = self._scan(spark, table)
        int_cols = [
            col.name for col in df.schema if isinstance(col.dataType, IntegralType)
        ]
        text_keys = {
            col.name: self._comparable(col)
            for col in df.schema
            if isinstance(col.dataType, StringType)
        }
        keys = [
            text_keys.get(name, self.quoted(name))
            for name in partition_cols or int_cols or [*text_keys][:1]
        ]
        if self.pieces > 1 and keys:
            partitioner = _RangePartitioner(
                lambda sql: self._scan(spark, f"({sql}) q").collect(),
                table,
                text_keys.values(),
            )
            df = self._scan(spark, table, partitioner.predicates(keys, self.pieces))
        return df.select(*columns) if columns else df

    def read_staged(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a staged table with its declared column names and types."""
        df = self.read(spark, self.table_name(spec))
        names = spec.match_columns(df.columns)
        return df.select(
            [
                F.col(names[column]).cast(dtype).alias(column)
                for column, dtype in spec.types.items()
            ]
        )

    def table_name(self, spec: TableSpec) -> str:
        return self.table_names.get(spec.name, spec.name)

    def column_names(self, spark: SparkSession, spec: TableSpec) -> dict[str, str]:
        """Map each column of a staged table to its name in the database."""
        return spec.match_columns(self._scan(spark, self.table_name(spec)).columns)

    def quoted(self, column: str) -> str:
        return self.quote + column.replace(self.quote, 2 * self.quote) + self.quote

    def _comparable(self, text_field: StructField) -> str:
        """Return a SQL sort key for a string column. LOBs cannot be sorted, so use a prefix."""
        source_type = text_field.metadata.get("jdbcClientType", "")
        is_sortable = re.fullmatch(r"(?i)text|(bp|n?var|n)?char2?", source_type)
        column = self.quoted(text_field.name)
        return (
            column
            if is_sortable
            else f"CAST({column} AS VARCHAR({COMPARED_CHARACTERS}))"
        )

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        # Without a fetch size, some JDBC drivers load the entire result set into memory.
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


@dataclass(frozen=True)
class _RangePartitioner:
    """Splits a table into balanced key ranges using histograms computed in the database.

    Spark's built-in JDBC partitioning uses a fixed stride between the minimum and maximum key, so
    a single outlier ID skews nearly all rows into one partition.
    """

    fetch: Callable[[str], list[Row]]
    table: str
    text_keys: Collection[str]

    def predicates(
        self, keys: Sequence[str], num_partitions: int, where: str = "1 = 1"
    ) -> list[str]:
        """Return disjoint predicates covering ``where``, splitting hot values on the next key."""
        key, *remaining_keys = keys
        [(total_count, non_null_count, low, high)] = self.fetch(
            f"SELECT COUNT(*) AS n, COUNT({key}) AS f, MIN({key}) AS lo, MAX({key}) AS hi "
            f"FROM {self.table} WHERE {where}"
        )
        target_size = max(1, math.ceil(total_count / num_partitions))
        if key in self.text_keys:
            buckets = self._quantiles(key, where, non_null_count, target_size)
        else:
            buckets = (
                self._histogram(key, where, low, high, target_size)
                if non_null_count
                else []
            )
        predicates = []
        for condition, row_count in [
            (f"{key} IS NULL", total_count - non_null_count),
            *_merge_buckets(key, buckets, target_size),
        ]:
            predicate = f"{where} AND {condition}"
            if remaining_keys and row_count > 2 * target_size:
                predicates += self.predicates(
                    remaining_keys, math.ceil(row_count / target_size), predicate
                )
            else:
                predicates.append(predicate)
        return predicates

    def _quantiles(
        self, key: str, where: str, non_null_count: int, target_size: int
    ) -> list[tuple[str, int]]:
        """Return (lower bound SQL literal, approximate row count) buckets in database sort order.

        Backslash escaping in literals varies by database, so values that contain a backslash are
        never used as bounds.
        """
        buckets: Counter[str] = Counter()
        for offset in range(0, non_null_count, target_size):
            [(bound,)] = self.fetch(
                f"SELECT {key} AS k FROM {self.table} WHERE {where} AND {key} IS NOT NULL "
                f"ORDER BY k OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            if bound.isprintable() and "\\" not in bound:
                buckets["'" + bound.replace("'", "''") + "'"] += target_size
        return list(buckets.items())

    def _histogram(
        self, key: str, where: str, low: int, high: int, target_size: int
    ) -> list[tuple[int, int]]:
        """Return (minimum key, row count) buckets in ascending order.

        Only a bucket with a single key value may exceed ``target_size``.
        """
        width = (high - low) // HISTOGRAM_BUCKETS + 1
        bucket_stats = self.fetch(
            "SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n FROM ("
            f"SELECT {key} AS k, FLOOR((CAST({key} AS DECIMAL(20, 0)) - ({low})) / {width}) AS b "
            f"FROM {self.table} WHERE {where} AND {key} BETWEEN {low} AND {high}) t GROUP BY b"
        )
        buckets = []
        for min_key, max_key, row_count in sorted(bucket_stats):
            if row_count > target_size and min_key < max_key:
                buckets += self._histogram(key, where, min_key, max_key, target_size)
            else:
                buckets.append((min_key, row_count))
        return buckets


def _merge_buckets(
    key: str, buckets: Sequence[tuple], target_size: int
) -> Iterator[tuple[str, int]]:
    """Merge adjacent buckets into (predicate, row count) ranges that cover all non-null keys."""
    lower_predicate = f"{key} IS NOT NULL"
    range_size = 0
    for min_key, row_count in buckets:
        if range_size >= target_size or (range_size and row_count > target_size):
            yield f"{lower_predicate} AND {key} < {min_key}", range_size
            lower_predicate = f"{key} >= {min_key}"
            range_size = 0
        range_size += row_count
    yield lower_predicate, range_size
