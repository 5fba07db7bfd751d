"""Staged table definitions: columns, staging keys and foreign keys, in load order."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

# Identifies one day's export for one table: (batch_date, source_table).
Batch = tuple[date, str]


def quoted(identifier: str) -> str:
    """Quote and escape a name as a single Spark SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(
        f"{quoted(column)} {sql_type}" for column, sql_type in types.items()
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema and key definitions for one staged table.

    ``types`` lists the columns in export order. ``foreign_keys`` maps a column to the table whose
    primary key it references. ``key_override`` narrows the staging key of a table without a
    primary key.
    """

    name: str
    types: Mapping[str, str]
    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    key_override: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown = {*self.staging_key, *self.foreign_keys} - set(self.types)
        if unknown:
            raise ValueError(f"{self.name} has no columns {sorted(unknown)}")
        if self.primary_key and self.key_override:
            raise ValueError(f"{self.name} is staged by its primary key")

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def staging_key(self) -> list[str]:
        """The key used to detect already staged rows: the override, primary key or all columns."""
        if self.key_override:
            return list(self.key_override)
        return [self.primary_key] if self.primary_key else self.columns

    def match_columns(self, names: Iterable[str]) -> dict[str, str]:
        """Map each column to its name in a source system, e.g. ``order_id`` to ``orderID``."""
        source_names = {_normalize_name(name): name for name in names}
        missing = [
            column
            for column in self.types
            if _normalize_name(column) not in source_names
        ]
        if missing:
            raise ValueError(f"the source of {self.name} lacks the columns {missing}")
        return {column: source_names[_normalize_name(column)] for column in self.types}


def _normalize_name(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


_ADDRESS = {
    "address": "string",
    "city": "string",
    "region": "string",
    "postal_code": "string",
    "country": "string",
}
_COMPANY = {
    "company_name": "string",
    "contact_name": "string",
    "contact_title": "string",
    **_ADDRESS,
    "phone": "string",
    "fax": "string",
}

# Load order: every parent comes before the tables that reference it.
_SPECS = (
    TableSpec(
        "regions",
        {"region_id": "bigint", "region_description": "string"},
        primary_key="region_id",
    ),
    TableSpec(
        "territories",
        {
            "territory_id": "string",
            "territory_description": "string",
            "region_id": "bigint",
        },
        primary_key="territory_id",
        foreign_keys={"region_id": "regions"},
    ),
    TableSpec(
        "suppliers",
        {"supplier_id": "bigint", **_COMPANY, "home_page": "string"},
        primary_key="supplier_id",
    ),
    TableSpec(
        "shippers",
        {"shipper_id": "bigint", "company_name": "string", "phone": "string"},
        primary_key="shipper_id",
    ),
    TableSpec(
        "categories",
        {
            "category_id": "bigint",
            "category_name": "string",
            "description": "string",
            "picture": "string",
        },
        primary_key="category_id",
    ),
    TableSpec(
        "products",
        {
            "product_id": "bigint",
            "product_name": "string",
            "supplier_id": "bigint",
            "category_id": "bigint",
            "quantity_per_unit": "string",
            "unit_price": "decimal(12,2)",
            "units_in_stock": "int",
            "units_on_order": "int",
            "reorder_level": "int",
            "discontinued": "int",
        },
        primary_key="product_id",
        foreign_keys={"supplier_id": "suppliers", "category_id": "categories"},
    ),
    TableSpec(
        "customers", {"customer_id": "string", **_COMPANY}, primary_key="customer_id"
    ),
    TableSpec(
        "employees",
        {
            "employee_id": "bigint",
            "last_name": "string",
            "first_name": "string",
            "title": "string",
            "title_of_courtesy": "string",
            "birth_date": "date",
            "hire_date": "date",
            **_ADDRESS,
            "home_phone": "string",
            "extension": "string",
            "photo": "string",
            "notes": "string",
            "reports_to": "bigint",
            "photo_path": "string",
        },
        primary_key="employee_id",
    ),
    TableSpec(
        "order_headers",
        {
            "order_id": "bigint",
            "customer_id": "string",
            "employee_id": "bigint",
            "order_date": "date",
            "required_date": "date",
            "shipped_date": "date",
            "ship_via": "bigint",
            "freight": "decimal(12,2)",
            "ship_name": "string",
            "ship_address": "string",
            "ship_city": "string",
            "ship_region": "string",
            "ship_postal_code": "string",
            "ship_country": "string",
        },
        primary_key="order_id",
        foreign_keys={
            "customer_id": "customers",
            "employee_id": "employees",
            "ship_via": "shippers",
        },
    ),
    TableSpec(
        "order_details",
        {
            "order_id": "bigint",
            "product_id": "bigint",
            "unit_price": "decimal(12,2)",
            "quantity": "int",
            "discount": "decimal(4,2)",
        },
        foreign_keys={"order_id": "order_headers", "product_id": "products"},
    ),
    TableSpec(
        "employee_territories",
        {"employee_id": "bigint", "territory_id": "string"},
        foreign_keys={"employee_id": "employees", "territory_id": "territories"},
    ),
)
TABLES: Mapping[str, TableSpec] = {spec.name: spec for spec in _SPECS}

# One row per record of the daily exports. A batch is identified by batch_date and source_table.
RECORD_TYPES = {
    "record_id": "bigint",
    "source_table": "string",
    "batch_date": "date",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}


def table_spec(name: str) -> TableSpec:
    """Return a staged table's spec, raising ``ValueError`` for an unknown name."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return TABLES[name]
