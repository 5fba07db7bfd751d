"""Parse raw export records into typed rows using declared schemas, without schema inference.

All transformations also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import csv_fields
from salesmart.schema import TABLES, TableSpec

OK = "ok"
MALFORMED = "malformed"
MISTYPED = "mistyped"
UNKNOWN_TABLE = "unknown_table"

IS_KNOWN_TABLE = f"(source_table IN {tuple(TABLES)})"
# For each field of a validated record, whether it failed to cast to its column's type.
TYPE_MISMATCHES = f"zip_with(fields, values, (field, value) -> {csv_fields.is_cast_failure('field', 'value')})"


def parse_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's records, adding a ``status`` and the table's typed columns.

    The status is malformed (invalid quoting or field count), mistyped (a field fails to cast) or
    ok. All typed columns are null unless the status is ok.
    """
    fields = {
        column: f"get(fields, {index})" for index, column in enumerate(spec.columns)
    }
    value_exprs = [
        f"{csv_fields.parse_field(fields[column], sql_type)} AS {column}"
        for column, sql_type in spec.types.items()
    ]
    cast_failures = [
        csv_fields.is_cast_failure(fields[column], column)
        for column, sql_type in spec.types.items()
        if sql_type != "string"
    ]
    status = f"""CASE WHEN fields IS NULL OR size(fields) != {len(fields)} THEN '{MALFORMED}'
                      WHEN {" OR ".join(cast_failures) or "false"} THEN '{MISTYPED}'
                      ELSE '{OK}' END AS status"""
    output_exprs = [
        f"if(status = '{OK}', {column}, NULL) AS {column}" for column in spec.columns
    ]
    return (
        records_df.where(f"source_table = '{spec.name}'")
        .selectExpr("*", f"{csv_fields.split_fields('csv_text')} AS fields")
        .selectExpr("*", *value_exprs)
        .selectExpr("*", status)
        .selectExpr(*records_df.columns, _pushdown_barrier(["status", *output_exprs]))
    )


def parse_valid_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one table's valid records with their typed columns."""
    return (
        parse_records(records_df, spec)
        .where(f"status = '{OK}'")
        .drop("status", "csv_text")
    )


def validate_records(
    records_df: DataFrame, specs: Collection[TableSpec] = TABLES.values()
) -> DataFrame:
    """Validate the records of all given tables in one pass, adding a ``status`` and two arrays.

    ``fields`` comes from ``with_fields``. ``values`` holds the typed values as canonical strings,
    so that equal values have equal text. Missing or invalid fields yield null.
    """
    types = case_by_table(lambda spec: _string_array_sql(spec.types.values()), specs)
    cases = " ".join(
        f"WHEN '{sql_type}' THEN string({csv_fields.parse_field('field', sql_type)})"
        for sql_type in sorted(
            {sql_type for spec in specs for sql_type in spec.types.values()}
        )
    )
    values = (
        f"zip_with(fields, {types}, (field, kind) -> CASE kind {cases} END) AS values"
    )
    status = f"""CASE WHEN NOT {IS_KNOWN_TABLE} THEN '{UNKNOWN_TABLE}'
                      WHEN fields IS NULL THEN '{MALFORMED}'
                      WHEN array_contains({TYPE_MISMATCHES}, true) THEN '{MISTYPED}'
                      ELSE '{OK}' END AS status"""
    return (
        with_fields(records_df)
        .selectExpr("*", values)
        .selectExpr("*", status)
        .selectExpr(
            *records_df.columns, _pushdown_barrier(["status", "fields", "values"])
        )
    )


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array, which is null for malformed records and unknown tables."""
    field_count = case_by_table(lambda spec: str(len(spec.columns)))
    return records_df.selectExpr(
        "*", f"{csv_fields.split_fields('csv_text')} AS pieces"
    ).selectExpr(
        *records_df.columns,
        f"CASE WHEN size(pieces) = {field_count} THEN pieces END AS fields",
    )


def typed_columns(spec: TableSpec) -> list[str]:
    """Return SQL expressions that cast a validated record's ``values`` to the table's columns."""
    return [
        f"CAST(values[{index}] AS {sql_type}) AS {column}"
        for index, (column, sql_type) in enumerate(spec.types.items())
    ]


def case_by_table(
    build_expr: Callable[[TableSpec], str], specs: Iterable[TableSpec] = TABLES.values()
) -> str:
    """Build a SQL CASE on ``source_table`` with one branch per spec; other tables yield null."""
    cases = " ".join(f"WHEN '{spec.name}' THEN {build_expr(spec)}" for spec in specs)
    return f"(CASE source_table {cases} END)"


def column_at(position: str) -> Column:
    """Return the column name at a zero-based position in each row's ``source_table``."""
    return F.expr(
        f"get({case_by_table(lambda spec: _string_array_sql(spec.columns))}, {position})"
    )


def batch_dates(records_df: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    return sorted(
        row.batch_date for row in records_df.select("batch_date").distinct().collect()
    )


def _pushdown_barrier(columns: Iterable[str]) -> str:
    """Return SQL that wraps columns in a single-row generator to block predicate pushdown.

    The optimizer pushes filters below a projection by inlining its expressions, which would parse
    each record once per predicate. It cannot push them below a generator.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def _string_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
