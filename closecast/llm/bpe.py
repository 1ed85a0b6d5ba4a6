"""Byte-level BPE: encode texts by ranked merges of byte pieces, and decode the ids again."""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import Remembered, corpus_table, map_texts

#: Parts of a text that are encoded on their own: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the adjacent pieces of lowest rank merge first, the leftmost of equals.

    Takes n log n steps for n bytes, so a very long word without a break is no trouble.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # by start of a piece; 0 once it is merged into the one before
    before = list(range(-1, n - 1))
    pairs = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, stop = heapq.heappop(pairs)
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(pairs, (rank, i, end[stop]))
        if i and (rank := ranks.get(word[before[i] : stop])) is not None:
            heapq.heappush(pairs, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


@functools.cache
def encoder(ranks_path: str, pattern: str = SPLIT):
    """A function from text to its ids as bytes, little-endian and 32 bits each.

    A space before a sign always starts a new part, so texts are cut there and
    each distinct word with its space is merged once.  A Python worker keeps the
    function, and the words it knows, from task to task.
    """
    ranks = read_ranks(ranks_path)
    parts, cut = regex.compile(pattern), re.compile(r" (?=\S)")

    def ids(text: str) -> bytes:
        return np.array([i for part in parts.findall(text) for i in merge_word(part.encode(), ranks)], dtype="<u4").tobytes()

    known = Remembered(lambda word: ids(" " + word))

    def encode(text: str) -> bytes:
        first, *words = cut.split(text)
        return ids(first) + b"".join(map(known.__getitem__, words))

    return encode


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each text, packed as little-endian 32-bit integers.

    Null and empty texts have no ids; repeated rows are encoded each.  Workers
    read the rank file themselves, so its path must hold on each of them.
    """

    def start():
        packed = encoder(ranks_path)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            return ((i, packed(t or "")) for i, t in zip(ids, texts))

        return work

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), start, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))


def encode_checked(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`encode` with `text`, the bytes that the ids decode to, from one pass in the same workers."""

    def start():
        packed = encoder(ranks_path)
        pieces = {rank: token for token, rank in read_ranks(ranks_path).items()}

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for i, own in zip(ids, (packed(t or "") for t in texts)):
                yield i, own, b"".join(map(pieces.__getitem__, np.frombuffer(own, dtype="<u4").tolist()))

        return work

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), start, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.binary())]))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, text) with the UTF-8 bytes that the packed ids stand for."""

    def start():
        pieces = {rank: token for token, rank in read_ranks(ranks_path).items()}

        def work(ids: list, packed: list) -> Iterator[tuple]:
            return ((i, p, b"".join(map(pieces.__getitem__, np.frombuffer(p, dtype="<u4").tolist()))) for i, p in zip(ids, packed))

        return work

    return map_texts(tokens, start, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.binary())]), ("doc_id", "ids"))


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text decoded from them."""
    path = default_ranks()
    return decode(encode(corpus_table(spark, base_dir, "documents"), path), path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded_sha256) of every document, with the digest of the text decoded from its ids."""
    return encode_checked(docs, default_ranks()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256")
    )
