"""Test the array helpers shared by all operators against plain-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.ragged import RaggedArray
from salesmart.llm.tasks import slice_batches, rebatch_by_group
from salesmart.llm.words import Words
from tests.llm.corpus import as_batch, split_words

TEXTS = st.lists(st.none() | st.text("aAbé \n\t\x00 🙂", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_per_text_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(as_batch(texts))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected
    hashes = words.hashes()
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(as_batch(variants)).hashes().values)) == 100


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.integers(0, 3), max_size=5), max_size=6))
def test_ragged_array_computes_sorted_sets_and_totals_per_row(rows):
    ragged = RaggedArray.from_lists(pa.array([[9], *rows], pa.list_(pa.int64()))[1:])
    assert [row.tolist() for row in ragged.sorted_sets()] == [
        sorted({*(r or ())}) for r in rows
    ]
    assert ragged.totals(ragged.values).tolist() == [sum(row or ()) for row in rows]


def test_slice_batches_preserves_rows_of_any_length():
    texts = ["abc", None, "x" * 50, "", "de", "fghij", "k"]
    batches = list(slice_batches(iter([pa.record_batch({"text": texts})]), size=4))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_rebatching_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys)}) for keys in ([1, 2], [2, 2], [2, 3, 4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key")
    ]
    assert rebatched == [[1], [2, 2, 2, 2, 3], [4]]
