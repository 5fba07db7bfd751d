"""Test BPE encoding against tiktoken, and round-trip decoding."""

import random
import tracemalloc

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import pieces
from salesmart.llm.byte_pairs import Vocabulary, decode_documents, encode_documents
from salesmart.llm.pieces import SPLIT_PATTERN, PieceEncoder, find_piece_offsets
from salesmart.llm.queries import RANKS_FILE, get_tokenizer_path
from salesmart.llm.ragged import RaggedArray
from tests.llm.corpus import (
    as_batch,
    collect_and_check,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

RANKS = get_tokenizer_path(RANKS_FILE)
TRICKY_FRAGMENTS = [*"'''   sStrevmld1٣é.!\n\t\r\x1c\x85  　世🙂́𝐀\x00", "'ll", "'re"]
HARD_TEXTS = [
    "It's they're  we'll 'tis ''s don't\n\n  trailing  ",
    "<|endoftext|> is plain text",
    *("a" * size for size in (2, 3, 7, 23, 24, 25, 511, 512, 513, 4001)),
    generate_text(random.Random(1), 2000).replace(" ", ""),
    " " * 700 + "=" * 900 + "0123456789" * 30,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(RANKS)


def reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_pretokenization_matches_split_pattern(texts):
    batch = as_batch(texts)
    actual = [
        piece.tobytes().decode()
        for piece in RaggedArray(batch.values, find_piece_offsets(batch))
    ]
    assert actual == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_with_cache_collisions_and_overflow(name, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CACHED_IDS", 3000)
    vocab = Vocabulary.read(get_tokenizer_path(name))
    rng = random.Random(2)
    encoder = PieceEncoder(vocab.merge, cache_bits=6)
    reference_encode = reference_encoder(vocab)
    batches = [
        ["".join(rng.choices(TRICKY_FRAGMENTS, k=200)), generate_text(rng, 200, "east")]
        for _ in range(20)
    ]
    for texts in [HARD_TEXTS, [], [""], *batches, HARD_TEXTS]:
        ids = encoder.encode(as_batch(texts))
        assert [row.tolist() for row in ids] == [
            reference_encode(text) for text in texts
        ]
        assert [row.tobytes().decode() for row in vocab.decode(ids)] == texts


def test_leftmost_pair_merges_first_on_ties():
    vocab = Vocabulary({bytes([value]): value for value in range(256)} | {b"aa": 256})
    assert vocab.merge(as_batch(["aaa"])).values.tolist() == [256, 97]
    assert vocab.merge(as_batch(["a" * 601])).values.tolist() == [256] * 300 + [97]


def test_invalid_utf8_round_trips(vocabulary):
    # Random bytes simulate corrupted text.
    data = np.random.default_rng(0).integers(0, 256, 5000, np.uint8)
    corrupted = RaggedArray(data, np.array([0, 9, 5000]))
    decoded = vocabulary.decode(PieceEncoder(vocabulary.merge).encode(corrupted))
    assert decoded.to_binary() == corrupted.to_binary()


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(RaggedArray(np.array([10**6], np.int32), np.array([0, 1])))


def test_encodes_and_decodes_documents(spark, vocabulary):
    rows = with_edge_case_rows([*HARD_TEXTS, generate_text(random.Random(3), 200_000)])
    encoded = encode_documents(documents(spark, rows, "token_ids", "decoded"), RANKS)
    reference_encode = reference_encoder(vocabulary)
    decoded = decode_documents(encoded, RANKS)
    assert collect_and_check(decoded, "doc_id", "token_ids", "decoded") == sort_rows(
        (doc_id, reference_encode(text), (text or "").encode()) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    encoded = encode_documents(documents(spark, []), RANKS, packed=True)
    assert decode_documents(encoded, RANKS).collect() == []


def test_encoder_memory_is_bounded_with_many_distinct_pieces():
    # Synthetic words of random letters, almost all of them unique.
    letters = np.random.default_rng(0).choice(list(b"abcdefghijklm  "), (30, 100_000))
    vocab = Vocabulary.read(RANKS)
    vocab.encoder().encode(as_batch(["first use"]))
    tracemalloc.start()
    try:
        encoder = vocab.encoder()
        for text in letters.astype(np.uint8):
            encoder.encode(as_batch([text.tobytes().decode()]))
        assert tracemalloc.get_traced_memory()[0] < 16e6
    finally:
        tracemalloc.stop()
