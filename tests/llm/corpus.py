"""Helpers for building small test corpora. Synthetic text is generated from syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.ragged import RaggedArray

SYLLABLES = {
    "north": "ska vin dr ulf gar bj ørn hel sk ald".split(),
    "south": "la mi ra ción do que ña bo zu ta".split(),
    "east": "ка ли мо ст ра же ну ви да щи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "word",
    "İSTANBUL ǅ Éa b c\x1cd",
    "你好，世界 🙂\x00 12",
]
# Names that the operators use for their own intermediate columns, and one that needs quoting.
PASSTHROUGH_COLUMNS = [
    "doc",
    "variant",
    "row",
    "line",
    "count",
    "start",
    "value",
    "column_0",
    "odd.name",
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def as_batch(texts: Iterable[str | None]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(texts, pa.string()))


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs, add edge-case texts, a duplicate row, a duplicate ID and null IDs, and shuffle."""
    rows = [
        (7 * index - 20, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    rows += [
        rows[0],
        (rows[1][0], "same id but other text"),
        (None, texts[2]),
        (None, "no id"),
    ]
    rows += [(None, None)]
    random.Random(0).shuffle(rows)
    return rows


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, with extra columns set to "extra"."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(
        [*PASSTHROUGH_COLUMNS, *conflicting_columns], F.lit("extra")
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def collect_and_check(result: DataFrame, *columns: str) -> list[tuple]:
    """Check that passthrough columns are preserved, then return ``columns`` as sorted tuples."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == "extra" for row in rows for name in PASSTHROUGH_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
