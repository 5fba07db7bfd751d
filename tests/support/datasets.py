"""Builders for small test datasets. All names, phone numbers and malformed records are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import RECORD_TYPES, TABLES
from salesmart.sources.literals import literal_rows

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
ALL_TYPES = {
    **{name: spec.types for name, spec in TABLES.items()},
    "source_records": RECORD_TYPES,
    "documents": {"text": "string"},
}
EDGE_CASE_TEXTS = (
    *(
        "plain",
        "",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "ends in \\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "NA",
        "Na",
        "none",
        "#hash",
        "00433",
        "ヴェザ 🙂",
    ),
)


def dataset_path(name: str) -> str:
    """Return the path to a generated dataset, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, types in ALL_TYPES.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_folder(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def copy_with_overrides(folder: str, target: Path, **tables: list[dict]) -> str:
    """Copy a folder's staged tables to ``target``, replacing those given in ``tables``."""
    return write_folder(
        target, **{name: read_folder(folder, name) for name in TABLES} | tables
    )


def write_export(source: Path, day: int, table: str, *lines: str) -> None:
    """Write a table's CSV export for a day in January 2025. The first line is the header."""
    folder = source / str(date(2025, 1, day))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{table}.csv").write_bytes(
        "".join(f"{text}\n" for text in lines).encode()
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], **types: str) -> DataFrame:
    return literal_rows(
        spark, [dict(zip(types, row, strict=True)) for row in rows], types
    )


def line(order_id, product_id, unit_price="1", quantity=1, discount="0") -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "unit_price": unit_price and Decimal(unit_price),
        "quantity": quantity,
        "discount": discount and Decimal(discount),
    }


def make_export_records(*entries: tuple[int, str, str]) -> list[dict]:
    """Build records from (day of January 2025, table, CSV text), received a minute apart after noon."""
    return [
        {
            "record_id": record_id,
            "source_table": table,
            "batch_date": date(2025, 1, day),
            "received_at": datetime(2025, 1, day, 12) + timedelta(minutes=record_id),
            "csv_text": text,
        }
        for record_id, (day, table, text) in enumerate(entries, start=1)
    ]


class EdgeCaseData:
    """Generates low-cardinality tables with many ties, duplicates, nulls and orphaned rows."""

    SIZES = {
        "regions": 3,
        "territories": 6,
        "suppliers": 5,
        "shippers": 3,
        "categories": 4,
        "products": 14,
        "customers": 40,
        "employees": 24,
        "order_headers": 110,
        "order_details": 420,
        "employee_territories": 40,
    }
    NAMES = (
        "Café Nord",
        "CAFÉ  NORD ",
        "Cafe Nord",
        "Café Nordic",
        "Süd 🙂",
        "Sud",
        " ",
        "ab",
        "x",
    )
    PHONES = (
        "0",
        "unknown",
        "555-0100",
        "(555) 0100",
        "555 0101",
        "+555.0102",
        "5550103",
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        tables = {
            name: [self.row(name, index, flaws=0.08) for index in range(size)]
            for name, size in self.SIZES.items()
        }
        tables["order_details"] += (
            tables["order_details"][:30] + [line(*[None] * 5)] * 2
        )
        documents = [
            {"text": text} for text in (*EDGE_CASE_TEXTS, None, "a  b a", "a  b a")
        ]
        records = self.records(tables)
        return write_folder(
            folder, source_records=records, documents=documents, **tables
        )

    def key(self, table: str, index: int) -> int | str:
        if table == "territories":
            return "0" * (index % 3) + str(index // 3)
        if table == "customers":
            return "Cc"[index % 2] + str(index // 2)
        return {0: -5, 1: 2**62 + 1}.get(index, index * 5 // 2)

    def row(self, table: str, index: int, flaws: float) -> dict:
        spec = TABLES[table]
        parents = {**spec.foreign_keys, "reports_to": "employees"}
        row = {}
        for column, dtype in spec.types.items():
            if column == spec.primary_key:
                row[column] = self.key(table, index)
            elif self.random.random() < 0.08:
                row[column] = None
            elif column in parents:
                size = self.SIZES[parents[column]]
                is_orphan = self.random.random() < flaws
                parent_index = (
                    size + self.random.randrange(4)
                    if is_orphan
                    else self.random.randrange(size)
                )
                row[column] = self.key(parents[column], parent_index)
            else:
                row[column] = self.value(column, dtype)
        return row

    def value(self, column: str, dtype: str) -> object:
        choice = self.random.choice
        if dtype == "date":
            month = choice(
                [(2022, 1), (2023, 1), (2023, 11), (2024, 6), (2024, 11), (2024, 12)]
            )
            return date(*choice([month, month, (2025, 1)]), choice([1, 2, 3, 28]))
        if dtype == "int":
            return choice([0, 0, 1, 1, 1, 2, 2, 3, -1, -2, 50])
        if dtype == "decimal(4,2)":
            return Decimal(choice(["0", "0", "0", "0.5", "0.15", "1", "1.5"]))
        if dtype == "decimal(12,2)":
            return Decimal(
                choice(["10", "10", "10", "2", "50", "50.01", "0.07", "0", "-3.33"])
            )
        location_values = {
            "country": ("A", "A", "A", "a", ""),
            "postal_code": ("01", "01", "1"),
        }
        values_by_column = {
            "company_name": self.NAMES,
            "phone": self.PHONES,
            **location_values,
        }
        return choice(values_by_column.get(column, EDGE_CASE_TEXTS))

    def records(self, tables: dict[str, list[dict]]) -> list[dict]:
        records = []
        exported_rows = {name: list(rows[:8]) for name, rows in tables.items()}
        for day in range(1, 6):
            entries = [("Orders", "1,2")] if day == 2 else []
            for table in TABLES:
                entries += [
                    (table, text)
                    for text in self.batch(table, exported_rows[table], day)
                ]
            for table, text in entries:
                delay = timedelta(hours=self.random.choice([0, 0, 0, 1, 24, 48]))
                delay += timedelta(
                    microseconds=self.random.choice([0, 0, 1, 1_500_000])
                )
                records.append(
                    {
                        "source_table": table,
                        "batch_date": date(2025, 1, day),
                        "received_at": datetime(2025, 1, day, 23) + delay,
                        "csv_text": text,
                    }
                )
        self.random.shuffle(records)
        return [
            {"record_id": 3 * index, **record} for index, record in enumerate(records)
        ]

    def batch(self, table: str, exported_rows: list[dict], day: int) -> list[str]:
        defect = self.random.choice([None, None, None, "unreadable", "key", "orphan"])
        count = 12 if table.startswith("order") else 3
        offsets = self.random.sample(range(count + day), count)
        orphan_rate = 0.7 if defect == "orphan" else 0
        rows = [
            self.row(table, self.SIZES[table] - 1 + offset, orphan_rate)
            for offset in offsets
        ]
        rows += self.random.sample(
            exported_rows if not TABLES[table].primary_key else exported_rows[:3], 2
        )
        exported_rows += rows
        if defect == "key":
            rows += [rows[0], {**rows[1], TABLES[table].columns[0]: None}][
                : 1 + day % 2
            ]
        texts = [",".join(self.field(value) for value in row.values()) for row in rows]
        if defect == "unreadable":
            rest = texts[0].partition(",")[2]
            malformed = [
                texts[0] + ",",
                rest,
                'a"' + texts[0],
                texts[0] + "\n",
                "1.5," + rest,
            ]
            texts += self.random.sample(
                [*malformed, "9" * 20 + "," + rest, " 1," + rest, ""], 3
            )
        return texts

    def field(self, value: object) -> str:
        text = (
            self.random.choice(["", "NULL", "n/a", "#N/A N/A"])
            if value is None
            else str(value)
        )
        if self.random.random() < 0.1 or any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text
