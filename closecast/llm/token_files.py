"""Token ids as Parquet files in document order, read in part or as a whole."""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closecast.llm.tables import Remembered, corpus_table, map_texts
from closecast.sources.store import work_root

#: Signs that often follow a word and are split from it.
STOPS = b".,;:!?"

#: How byte-level tokenizers write each byte: printable Latin-1 characters stand for themselves, the others follow from 256 on.
BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))


def plain_piece(word: str) -> str | None:
    """What the tokenizer's own steps make of a word of Latin letters; None for any other word."""
    if not word.isalpha():
        return None
    if word.isascii():
        return word.lower()
    if max(word) >= "\u0250" or "\u0130" in word or not unicodedata.is_normalized("NFC", word):
        return None
    return word.lower().encode().decode("latin-1").translate(BYTE_LETTERS)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def word_encoder(tokenizer_path: str):
    """A function from a UTF-8 text to its ids as packed little-endian 32-bit integers.

    The tokenizer drops white space and never joins what stands on both sides of
    it, so each distinct word is encoded once.  A Python worker keeps the
    function, and the words it knows, from task to task.  As in the library, the
    strings of special tokens give those tokens' ids.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    normalize, split, model = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model

    def merged(piece: str) -> bytes:
        return packed([t.id for t in model.tokenize(piece)])

    # A word costs little more with another comma behind it.
    pieces = Remembered(merged)
    special = re.compile(b"|".join(re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values()) or b"(?!)").search

    def encoded(word: bytes) -> bytes:
        if special(word):
            return packed(tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        letters = word.rstrip(STOPS)
        piece = plain_piece(letters.decode())
        if piece is None:
            return b"".join([pieces[p] for p, _ in split(normalize(word.decode()))])
        return pieces[piece] + pieces[word[len(letters) :].decode()] if len(letters) < len(word) else pieces[piece]

    words = Remembered(encoded)
    return lambda text: b"".join(map(words.__getitem__, (text or b"").split()))


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, row_group_mb: int = 32, page_rows: int = 500) -> None:
    """Write (part, doc_id, start, n_tokens, ids) in ascending doc_id order, an end id after each document.

    Files follow one another in order, and `part` numbers them; `start` counts
    the ids before a document in its own file.  Ids are stored as lists of
    integers, by dictionary or as packed differences, in row groups of bounded
    size with short pages, whose indexes let a reader skip to the documents it
    wants.  Null and empty texts hold the end id alone.  Rows of equal doc_id
    follow one another by text.
    """

    def start():
        encode, part, at = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()

        def work(ids: list, texts: list) -> Iterator[tuple]:
            nonlocal at
            for i, text in zip(ids, texts):
                tokens = np.frombuffer(encode(text) + end, dtype="<i4")
                yield part, i, at, len(tokens), tokens
                at += len(tokens)

        return work

    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        map_texts(ordered, start, schema)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from written files; `start` counts the ids of all documents before.

    Columns that are not asked for are not read: positions and lengths alone
    leave the ids on disk.
    """
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each file, a few bytes long.
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of token rows, over the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b["ids"]
            flat, cuts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[x:y]) for x, y in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["start"], b["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files written for all documents."""
    path = work_root(spark, "token-files")
    write_tokens(corpus_table(spark, base_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return checksums(read_tokens(spark, path))
