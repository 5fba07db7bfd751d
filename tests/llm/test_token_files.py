"""Test Huffman codes against brute force and token files against the tokenizers library."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from salesmart.llm.huffman import CanonicalHuffmanCode, compute_limited_code_lengths
from salesmart.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from salesmart.llm.ragged import RaggedArray
from salesmart.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from tests.llm.corpus import (
    as_batch,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.test_byte_pairs import HARD_TEXTS, TRICKY_FRAGMENTS

TOKENIZER = get_tokenizer_path(TOKENIZER_FILE)


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_ragged(rows):
    return RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int64())))


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [7] * 6, [1, 10, 100, 1000, 10**4, 10**12]]
)
def test_length_limited_code_is_optimal(counts, max_bits):
    def is_decodable(lengths):
        return sum(0.5**length for length in lengths) <= 1

    code_lengths = compute_limited_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    candidates = filter(
        is_decodable, product(range(1, max_bits + 1), repeat=len(counts))
    )
    assert (
        code_lengths[0] == 0
        and max(code_lengths) <= max_bits
        and is_decodable(code_lengths[1:])
    )
    assert (
        np.dot(code_lengths[1:], counts) == (np.array(list(candidates)) @ counts).min()
    )


def test_rejects_too_many_ids_for_max_code_length():
    with pytest.raises(ValueError):
        compute_limited_code_lengths(np.ones(9), 3)


def test_codewords_are_ordered_by_length_then_id():
    code = CanonicalHuffmanCode(np.array([3, 1, 3, 2]), block_ids=2)
    bits, checkpoints = code.encode(make_ragged([[0, 1, 2, 3], [1]]))
    assert [row.tolist() for row in bits] == [[0b110_0_111_1, 0b0_0000000], [0]]
    assert [row.tolist() for row in checkpoints] == [[0, 4], [0]]


@pytest.mark.parametrize("counts", [[5], [1, 1], 2.0 ** np.arange(40)])
def test_rows_round_trip_and_blocks_decode_independently(counts):
    rng = random.Random(0)
    rows = [rng.choices(range(len(counts)), k=size) for size in (100, 0, 1, 7, 8, 9)]
    code = CanonicalHuffmanCode(compute_limited_code_lengths(np.array(counts), 25), 8)
    ids = make_ragged(rows)
    bits, checkpoints = code.encode(ids)
    assert [row.tolist() for row in code.decode(bits, checkpoints, ids.sizes)] == rows
    sixth_block = code.decode(
        bits, make_ragged([[checkpoints.values[5]]]), np.array([8])
    )
    assert sixth_block.values.tolist() == rows[0][40:48]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(1)
    path = get_tokenizer_path(name)
    texts = [
        *HARD_TEXTS,
        *("".join(rng.choices(TRICKY_FRAGMENTS, k=100)) for _ in range(50)),
    ]
    texts.append("".join(map(chr, range(0x800))))
    with open(path, encoding="utf-8") as file:
        actual = LibraryTokenizer(file.read()).encoder()(as_batch(texts))
    assert [row.tolist() for row in actual] == list(map(reference_encoder(path), texts))


def test_files_contain_all_token_ids_ordered_by_doc_id(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    encode = reference_encoder(TOKENIZER)
    rows = with_edge_case_rows(
        [generate_text(rng, size) for size in [*range(1, 200, 9), 30_000]]
    )
    write_token_files(
        documents(spark, rows, "ids", "bits", "file"), str(tmp_path), TOKENIZER
    )

    actual = sorted(
        with_token_offsets(
            read_token_files(spark, str(tmp_path)), str(tmp_path)
        ).collect()
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        (doc_id, [*encode(text), 0]) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None, None]
    assert len({row.file for row in actual}) > 1
    *offsets, total_tokens = accumulate(
        (len(row.token_ids) for row in actual), initial=0
    )
    assert [row.start for row in actual] == offsets
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("documents/*.parquet"))
        < 1.2 * total_tokens
    )


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER)
    assert (
        with_token_offsets(
            read_token_files(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, []), str(tmp_path), TOKENIZER)
