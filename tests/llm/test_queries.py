"""Test corpus queries on generated tables against SQL, reference libraries and held-out labels."""

import zlib

import duckdb
import numpy as np
import pytest

from salesmart.llm import queries
from tests.llm.test_neighbours import cosine_similarities
from tests.support.datasets import dataset_path

FOLDER = dataset_path("sf0.001")


@pytest.fixture(scope="module")
def sql_rows():
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{FOLDER}/{name}.parquet'")
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        yield lambda sql: connection.execute(sql).fetchall()


@pytest.fixture(scope="module")
def texts(sql_rows):
    return dict(sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_similar_vectors_meets_target_recall(spark, sql_rows):
    ids, vectors = zip(*sql_rows("SELECT vec_id, embedding FROM embeddings"))
    exact_neighbours = dict(
        zip(
            ids,
            np.array(ids)[np.argsort(cosine_similarities(np.array(vectors)))[:, -5:]],
        )
    )
    actual = queries.similar_vectors(spark, FOLDER).collect()
    assert len(actual) == 5 * sum(vec_id % 50 == 0 for vec_id in ids)
    assert (
        np.mean([row.vec_id in exact_neighbours[row.query_id] for row in actual]) >= 0.9
    )


def test_language_id_accuracy_on_held_out_documents(spark, sql_rows):
    labels = dict(
        sql_rows("SELECT doc_id, lang FROM documents WHERE crc32(doc_id::TEXT) % 3 = 1")
    )
    predictions = queries.document_languages(spark, FOLDER).where("held_out").collect()
    assert {row.doc_id for row in predictions} == set(labels)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.97
