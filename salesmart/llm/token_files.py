"""Read and write token ids as compressed binary files, sorted by ascending ``doc_id``.

A token folder contains three datasets. Parquet is only the container format, so that Spark can
commit and split the files on any file system; the ids themselves are Huffman-encoded.

``code``       One row: ``block_ids``, and ``lengths``, the code length of every token id.
``documents``  ``doc_id``, ``n_tokens``, the encoded ``bits`` and their ``checkpoints``. Reading
               the files in name order yields the documents in ascending order.
``index``      One row per ``file``: ``first_doc_id``, ``n_tokens``, and ``start``, its global
               token offset. Written last, so it also serves as the folder's completion marker.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.frames import materialize
from salesmart.llm.huffman import CanonicalHuffmanCode, compute_limited_code_lengths
from salesmart.llm.pieces import ID_TYPE, PieceEncoder
from salesmart.llm.ragged import RaggedArray, sizes_to_offsets
from salesmart.llm.tasks import (
    VECTOR_CHUNK_SCHEMA,
    Batches,
    Columns,
    to_sparse_chunks,
    map_partitions,
    slice_batches,
    sum_sparse_chunks,
    with_arrow_columns,
)
from salesmart.sources.literals import literal_rows
from salesmart.storage.scratch import temporary_folder

# Byte-level vocabularies map visible Latin-1 bytes to themselves, others to code points from 256.
_VISIBLE = np.array(
    [chr(value).isprintable() and chr(value) != " " for value in range(256)]
)
_BYTE_ALPHABET = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype(
    "<u2"
)


class LibraryTokenizer:
    """Wrapper for a ``tokenizers.Tokenizer`` that encodes special tokens as ordinary text."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __reduce__(self) -> tuple:
        return LibraryTokenizer, (self.definition,)

    @property
    def size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encoder(self) -> Callable[[RaggedArray], RaggedArray]:
        """Return a function that encodes texts to token ids.

        It tokenizes once per distinct piece if that yields the same ids, otherwise once per text.
        """
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        can_encode_by_piece = (
            byte_level_config.items() <= pre_tokenizer.items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )
        return (
            PieceEncoder(self.encode_pieces).encode
            if can_encode_by_piece
            else self.encode_texts
        )

    def encode_texts(self, texts: RaggedArray) -> RaggedArray:
        decoded = (text.tobytes().decode(errors="replace") for text in texts)
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        sizes = np.fromiter(map(len, id_lists), np.int64)
        return RaggedArray(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(sizes)
        )

    def encode_pieces(self, pieces: RaggedArray) -> RaggedArray:
        byte_level_text = _BYTE_ALPHABET[pieces.values].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for start, end in pairwise(pieces.bounds.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, ID_TYPE), np.array(offsets))


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_code_bits: int = 20,
    block_ids: int = 128,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write a new token folder.

    The Huffman code is built from the global token counts, and texts are tokenized only once.
    Documents are sorted after compression to minimize the shuffle size.

    A null or empty text yields only ``end_id``. Duplicate rows are preserved; rows with the same
    ``doc_id`` are ordered by a hash of their bits, and null ids sort last. Other columns are
    ignored. Empty input produces a folder with no documents. An existing token folder is never
    overwritten.
    """
    spark = docs_df.sparkSession
    tokenizer = LibraryTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    vocab_size = max(tokenizer.size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encoder = spark.sparkContext.broadcast(tokenizer.encoder())

    def tokenize(batches: Batches) -> Iterator[Columns]:
        """Yield one row of token ids per document, then rows with the partition's token counts."""
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            ids = encoder.value(RaggedArray.from_binary(batch["text"]))
            terminated_ids = np.insert(
                ids.values.astype(id_dtype), ids.bounds[1:], end_id
            )
            counts += np.bincount(terminated_ids, minlength=vocab_size)
            packed_ids = RaggedArray(
                terminated_ids, sizes_to_offsets(ids.sizes + 1)
            ).to_binary()
            yield [batch["doc_id"], packed_ids, *[[None] * len(batch)] * 3]
        count_chunks = to_sparse_chunks(counts)
        yield [*[[None] * len(count_chunks[0])] * 2, *count_chunks]

    texts_df = docs_df.select("doc_id", "text")
    tokenized_df = map_partitions(
        texts_df, tokenize, f"doc_id bigint, ids binary, {VECTOR_CHUNK_SCHEMA}"
    )
    with temporary_folder(spark, "coded") as encoded_folder:
        with temporary_folder(spark, "ids") as ids_folder:
            tokenized_df = materialize(tokenized_df, ids_folder)
            counts = sum_sparse_chunks(
                tokenized_df.drop("ids").where("part IS NOT NULL"), vocab_size
            )
            code = CanonicalHuffmanCode(
                compute_limited_code_lengths(counts, max_code_bits), block_ids
            )
            ids_df = tokenized_df.where("part IS NULL").select("doc_id", "ids")
            encoded_df = materialize(
                _huffman_encode(ids_df, code, id_dtype), encoded_folder
            )
        code_metadata = {"block_ids": block_ids, "lengths": code.lengths.tolist()}
        types = {"block_ids": "int", "lengths": "array<tinyint>"}
        literal_rows(spark, [code_metadata], types).write.parquet(f"{folder}/code")
        _in_order(encoded_df).write.parquet(f"{folder}/documents", compression="none")
    agg_exprs = ["min(doc_id) AS first_doc_id", "sum(n_tokens) AS n_tokens"]
    file_stats_df = (
        _read_documents(spark, folder).groupBy("file").agg(*map(F.expr, agg_exprs))
    )
    # The unpartitioned window is safe because there is only one row per file.
    index_df = file_stats_df.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    index_df.write.parquet(f"{folder}/index")


def with_token_offsets(docs_df: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, each document's global token offset in the token folder.

    The input must contain all rows of every file it includes.
    """
    index_df = docs_df.sparkSession.read.parquet(f"{folder}/index").select(
        "file", "start"
    )
    offset_in_file = "sum(n_tokens) OVER (PARTITION BY file ORDER BY row) - n_tokens"
    return docs_df.join(index_df, "file").withColumn(
        "start", F.expr(f"start + {offset_in_file}")
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Decode a token folder to ``file``, ``row``, ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed``.
    """
    code_metadata = spark.read.parquet(f"{folder}/code").first()
    code = CanonicalHuffmanCode(
        np.array(code_metadata.lengths), code_metadata.block_ids
    )

    def decode(
        bits: pa.Array, checkpoints: pa.Array, token_counts: pa.Array
    ) -> Columns:
        block_checkpoints = RaggedArray.from_lists(checkpoints)
        ids = code.decode(
            RaggedArray.from_binary(bits), block_checkpoints, token_counts.to_numpy()
        )
        return [ids.to_binary() if packed else ids.to_lists()]

    return with_arrow_columns(
        _read_documents(spark, folder),
        decode,
        {"token_ids": "binary" if packed else "array<int>"},
        inputs=["bits", "checkpoints", "n_tokens"],
        drop=["bits", "checkpoints"],
    )


def _huffman_encode(
    df: DataFrame, code: CanonicalHuffmanCode, id_dtype: np.dtype
) -> DataFrame:
    def encode(column: pa.Array) -> Columns:
        ids = RaggedArray.from_binary(column, id_dtype)
        bits, checkpoints = code.encode(ids)
        return [ids.sizes, checkpoints.to_lists(), bits.to_binary()]

    types = {"n_tokens": "bigint", "checkpoints": "array<bigint>", "bits": "binary"}
    return with_arrow_columns(df, encode, types, inputs=["ids"], drop=["ids"])


def _in_order(encoded_df: DataFrame) -> DataFrame:
    """Sort materialized rows by ``doc_id``, then by a hash of ``bits``.

    The source file and row index break ties, so that duplicates can span output files.
    """
    location_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("bits"), "stored_at"]
    return (
        encoded_df.withColumn("stored_at", location_hash)
        .orderBy(*sort_keys)
        .drop("stored_at")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents").selectExpr(
        "_metadata.file_name AS file", "_metadata.row_index AS row", "*"
    )
