"""Row-by-row Python reference implementation of the CSV and staging rules, used to test the jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from pathlib import Path

from salesmart.functions.csv_fields import MISSING_MARKERS
from salesmart.schema import TABLES
from tests.support.datasets import read_folder, write_folder

LIMITS = {"int": 2**31, "bigint": 2**63, "decimal(12,2)": 10**10, "decimal(4,2)": 100}


def split(text: str) -> list[str]:
    """Split a CSV record into unquoted fields. Raise ValueError if the quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed" or character in '"\r\n':
            raise ValueError(text)
        else:
            fields[-1], state = fields[-1] + character, "bare"
    if state == "quoted":
        raise ValueError(text)
    return fields


def cast_field(field: str, dtype: str) -> object:
    """Cast a CSV field to ``dtype``. Raise ValueError if it is malformed or out of range."""
    if field in MISSING_MARKERS:
        return None
    if dtype == "string":
        return field
    if dtype == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", field):
        return date.fromisoformat(field)
    if dtype.endswith("int") and re.fullmatch(r"-?[0-9]+", field):
        if -LIMITS[dtype] <= int(field) < LIMITS[dtype]:
            return int(field)
    if dtype.startswith("decimal") and re.fullmatch(r"-?[0-9]+(\.[0-9][0-9]?)?", field):
        if abs(Decimal(field)) < LIMITS[dtype]:
            return Decimal(field)
    raise ValueError(field)


def parse_record(text: str, table: str) -> dict | None:
    """Parse a CSV record into a typed row, or return None if parsing fails."""
    try:
        pairs = zip(split(text), TABLES[table].types.items(), strict=True)
        return {column: cast_field(field, dtype) for field, (column, dtype) in pairs}
    except ValueError:
        return None


class StagingModel:
    """Reference model that applies a folder's batches to in-memory tables in load order."""

    def __init__(self, folder: str, check_parents: bool = True) -> None:
        self.check_parents = check_parents
        self.tables = {name: [] for name in TABLES}
        self.keys = {name: set() for name in TABLES}
        for name in TABLES:
            self.append(name, read_folder(folder, name), None)
        grouped = defaultdict(list)
        for record in sorted(
            read_folder(folder, "source_records"), key=lambda r: r["record_id"]
        ):
            grouped[record["batch_date"], record["source_table"]].append(record)
        self.load_order = defaultdict(
            int, {name: index for index, name in enumerate(TABLES)}
        )
        self.batches = sorted(
            grouped.items(), key=lambda b: (b[0][0], self.load_order[b[0][1]])
        )

    def whole_batches(self) -> list[tuple]:
        """Stage each batch atomically and return the batch ledger."""
        ledger = []
        for (day, table), records in self.batches:
            status, new_rows = self.decide_batch(table, records)
            self.append(table, new_rows, day)
            ledger.append((day, table, status, len(records), len(new_rows)))
        return ledger

    def run_by_run(self) -> Iterator[tuple[date, list[tuple]]]:
        """Stage pending batches atomically on each arrival date and yield the record outcomes."""
        outcomes = {}
        days = {
            record["received_at"].date()
            for _, records in self.batches
            for record in records
        }
        for run_day in sorted(days):
            for (day, table), records in self.batches:
                pending = [
                    record
                    for record in records
                    if record["received_at"].date() <= run_day
                    and not outcomes.get(record["record_id"], [None])[-1]
                ]
                status, new_rows = self.decide_batch(table, pending)
                for record in pending:
                    outcome = (status, None)
                    if status == "loaded":
                        key = self.key(table, parse_record(record["csv_text"], table))
                        is_staged = key in self.keys[table]
                        outcome = (
                            "already_staged" if is_staged else "inserted",
                            run_day,
                        )
                    outcomes[record["record_id"]] = (
                        record["record_id"],
                        table,
                        day,
                        *outcome,
                    )
                self.append(table, new_rows, day)
            yield run_day, list(outcomes.values())

    def record_by_record(self) -> list[tuple]:
        """Stage each valid record and return every record's outcome."""
        return [
            (record["record_id"], table, outcome)
            for (day, table), records in self.batches
            for record, outcome in zip(records, self.apply_records(table, records, day))
        ]

    def with_retries(self) -> list[tuple]:
        """Like ``record_by_record``, but retry orphaned records on every later batch date."""
        outcomes, pending = {}, dict(self.batches)
        batch_order = sorted(
            pending, key=lambda batch: (self.load_order[batch[1]], batch[0])
        )
        for run_day in sorted({day for day, _ in pending}):
            for day, table in (batch for batch in batch_order if batch[0] <= run_day):
                records, pending[day, table] = pending[day, table], []
                for record, outcome in zip(
                    records, self.apply_records(table, records, run_day)
                ):
                    resolved_on = (
                        run_day if day < run_day and outcome != "orphan" else None
                    )
                    outcomes[record["record_id"]] = (table, day, outcome, resolved_on)
                    pending[day, table] += [record] if outcome == "orphan" else []
        return [(record_id, *details) for record_id, details in outcomes.items()]

    def apply_records(self, table: str, records: list[dict], day: date) -> list[str]:
        outcomes = []
        inserted_rows = []
        inserted_keys = set()
        for record in records:
            row = parse_record(record["csv_text"], table) if table in TABLES else None
            outcomes.append(self.decide_record(table, row, inserted_keys))
            if outcomes[-1] == "inserted":
                inserted_rows.append(row)
                inserted_keys.add(self.key(table, row))
        self.append(table, inserted_rows, day)
        return outcomes

    def decide_batch(self, table: str, records: list[dict]) -> tuple[str, list[dict]]:
        if table not in TABLES:
            return "unknown_table", []
        rows = [parse_record(record["csv_text"], table) for record in records]
        if None in rows:
            return "unreadable", []
        new_rows = [row for row in rows if self.key(table, row) not in self.keys[table]]
        key_counts = Counter(self.key(table, row) for row in new_rows)
        if TABLES[table].primary_key and (
            (None,) in key_counts or len(key_counts) < len(new_rows)
        ):
            return "primary_key", []
        if any(self.is_orphan(table, row) for row in new_rows):
            return "foreign_key", []
        return "loaded", new_rows

    def decide_record(self, table: str, row: dict | None, inserted_keys: set) -> str:
        if row is None:
            return "unreadable" if table in TABLES else "unknown_table"
        key = self.key(table, row)
        primary_key = TABLES[table].primary_key
        if primary_key and row[primary_key] is None:
            return "null_key"
        if key in self.keys[table]:
            return "already_staged"
        if self.is_orphan(table, row):
            return "orphan"
        return "repeated_key" if primary_key and key in inserted_keys else "inserted"

    def key(self, table: str, row: dict) -> tuple:
        return tuple(row[column] for column in TABLES[table].staging_key)

    def is_orphan(self, table: str, row: dict) -> bool:
        return self.check_parents and any(
            row[column] is not None and (row[column],) not in self.keys[parent]
            for column, parent in TABLES[table].foreign_keys.items()
        )

    def append(self, table: str, rows: list[dict], day: date | None) -> None:
        for row in rows:
            self.tables[table].append({**row, "loaded_on": day})
            if None not in self.key(table, row):
                self.keys[table].add(self.key(table, row))

    def rows(self, table: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.tables[table]]


def write_staged_folder(folder: str, target: Path) -> str:
    """Write the tables expected after staging each of a folder's export batches atomically."""
    model = StagingModel(folder)
    model.whole_batches()
    return write_folder(target, **model.tables)
