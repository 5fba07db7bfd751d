"""Test the corpus pipeline and its stages on synthetic documents with injected defects."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    collect_and_check,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

RNG = random.Random(0)
QUESTION = generate_text(RNG, 14)
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )


def run(spark, folder, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, folder / "documents.parquet")
    write_benchmark(folder)
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 10
    clean_rows = [
        (doc_id, generate_text(RNG, 120, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    clean_rows.append((None, generate_text(RNG, 50), None))
    words = replace_random_words(RNG, clean_rows[0][1], 1).split()
    unique_line = generate_text(RNG, 30)
    rewrapped = "\n".join(" ".join(words[i : i + 30]) for i in range(0, 120, 30))
    dirty_rows = [
        (100, None, "north"),
        (101, "12 34 !!", None),
        (102, clean_rows[3][1], "north"),
        (
            103,
            f"{unique_line}\n{replace_random_words(RNG, clean_rows[6][1], 2)}",
            "north",
        ),
        (104, rewrapped, "north"),
        (105, f"{generate_text(RNG, 60)} {QUESTION}", "north"),
        clean_rows[1],
    ]
    result_df = run(spark, tmp_path, dirty_rows + clean_rows)
    assert result_df.columns == [*SCHEMA.names, "token_ids", "n_tokens", "lossless"]
    rows = result_df.collect()
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {103: unique_line}
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    assert all(row.lossless and row.n_chars == len(row.text) for row in rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    write_benchmark(tmp_path)
    rows = with_edge_case_rows(
        [generate_text(RNG, size) for size in (20, 30, 40, 50_000)]
    )
    docs_df = documents(spark, rows, "score", "n_tokens").withColumn(
        "seen", F.current_timestamp()
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    dropped_by_stage = {
        "language_id": [row for row in rows if not (row[1] or "").strip()],
        "line_dedup": [
            row for row in rows if row[0] is None and len(row[1] or "") > 100
        ],
    }
    dropped_by_stage["near_dedup"] = [
        *dropped_by_stage["line_dedup"],
        max(rows, key=rows.count),
    ]
    expected = Counter(rows) - Counter(dropped_by_stage.get(name))
    assert collect_and_check(result_df, "doc_id", "text") == sort_rows(
        expected.elements()
    )
    assert name == "byte_pair_encoding" or result_df.dtypes == docs_df.dtypes
