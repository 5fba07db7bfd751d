"""Tests for CSV export parsing rules. Records are synthetic, and many are intentionally invalid."""

import random
from datetime import date
from decimal import Decimal

import pytest

from salesmart.functions.csv_fields import parse_field
from salesmart.schema import TABLES, TableSpec, table_spec
from salesmart.sources.literals import literal_rows
from salesmart.sources.records import validate_records

VALUES_BY_TYPE = {
    "int": {"-0": 0, "007": 7, "2147483647": 2**31 - 1, "-2147483648": -(2**31)},
    "bigint": {"9223372036854775807": 2**63 - 1, "0" * 50 + "1": 1},
    "decimal(4,2)": {
        "2.4": Decimal("2.40"),
        "-99.99": Decimal("-99.99"),
        "0" * 50: Decimal(0),
    },
    "date": {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
    "string": {text: text for text in ("Na", "none", " NULL", "NAME", "01581")},
}
NULLS_BY_TYPE = {
    "int": ["2147483648", "+1", " 1", "1 ", "1\n", "1.0", "1e3", "٣", "-", "NULL"],
    "bigint": ["9223372036854775808", "1L", "0x1"],
    "decimal(4,2)": ["100", "2.400", ".5", "5.", "1e1", "NaN"],
    "date": ["2023-02-29", "2024-1-1", "2024-01-01 00:00", "0000-01-01", "20240101"],
    "string": ["", "NULL", "NA", "n/a", "NaN", "None", "#N/A N/A", "-1.#QNAN"],
}


@pytest.mark.parametrize("sql_type", VALUES_BY_TYPE)
def test_parse_field_accepts_only_well_formed_values_in_range(spark, sql_type):
    expected = VALUES_BY_TYPE[sql_type] | dict.fromkeys(NULLS_BY_TYPE[sql_type])
    df = literal_rows(
        spark, [{"field": text} for text in expected], {"field": "string"}
    )
    assert (
        dict(df.selectExpr("field", parse_field("field", sql_type)).collect())
        == expected
    )


def test_parent_tables_precede_child_tables_in_load_order():
    order = list(TABLES)
    for name, spec in TABLES.items():
        assert all(
            order.index(parent) < order.index(name)
            for parent in spec.foreign_keys.values()
        )


def test_rejects_unknown_tables_and_key_columns():
    with pytest.raises(ValueError, match="unknown table"):
        table_spec("Orders")
    with pytest.raises(ValueError, match="no columns"):
        TableSpec("notes", {"text": "string"}, key_override=("id",))
