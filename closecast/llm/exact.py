"""Exact duplicates: compressed fingerprints find suspects, whose texts are then compared."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import corpus_table, staged
from closecast.operators.split_join import join_split

#: Rows whose fingerprints one task holds at once.
PART_ROWS = 500_000

WHITE_SPACE = " \t\n\v\f\r"

#: Bits of the filter that picks suspects' texts in the scan: 16 MB in all, whatever the input.
FILTER_BITS = 1 << 27


def rice_encode(values: np.ndarray) -> bytes:
    """Sorted, distinct 64-bit values as Golomb codes of their differences.

    The divisor is a power of two near the mean difference, so a value takes
    about two bits more than the information it holds.  Quotients stand first in
    unary, then all remainders at fixed width.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(math.log2(max(1, int(values[-1]) // len(values)))))
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], dtype=np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(values), width, len(unary)], dtype="<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    """The values that `rice_encode` was given."""
    n, width, size = (int(x) for x in np.frombuffer(code[:24], dtype="<u8"))
    cut = 24 + (size + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[24:cut], np.uint8), count=size))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    low = np.unpackbits(np.frombuffer(code[cut:], np.uint8), count=n * width).reshape(n, width)
    gaps += (low.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def _by_owner(prints: pd.Series, owners: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct fingerprints in order, how often each occurs, and the positions of each owner's range."""
    values, counts = np.unique(prints.to_numpy().astype(np.int64).view(np.uint64), return_counts=True)
    cuts = np.searchsorted(values, np.array([(i << 64) // owners for i in range(1, owners)], dtype=np.uint64))
    return values, counts, np.split(np.arange(len(values)), cuts)


def suspects(prints: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of `prints` (doc_id, print) whose 64-bit fingerprint occurs more than once.

    Rows are dealt out to parts.  Each part sends every owner of a range of
    fingerprints its distinct ones, sorted and Golomb-coded; the owner answers
    with a bitmap of those that other parts have too.  A fingerprint that fills
    a part is sent once.
    """
    parts = max(1, math.ceil(prints.count() / part_rows), int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = prints.select("doc_id", "print", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values, _, own = _by_owner(rows["print"], parts)
        return pd.DataFrame([(rows["part"].iloc[0], k, rice_encode(values[at])) for k, at in enumerate(own) if len(at)], columns=["part", "owner", "code"])

    def answer(codes: pd.DataFrame) -> pd.DataFrame:
        sent = [rice_decode(c) for c in codes["code"]]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[counts > 1]
        return pd.DataFrame({"part": codes["part"], "owner": codes["owner"], "bits": [np.packbits(np.isin(s, shared)).tobytes() for s in sent]})

    def mark(rows: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows[["doc_id", "print"]]
        values, counts, own = _by_owner(rows["print"], parts)
        repeated = counts > 1
        for owner, bits in zip(bitmaps["owner"], bitmaps["bits"]):
            repeated[own[owner]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own[owner])).astype(bool)
        at = np.searchsorted(values, rows["print"].to_numpy().astype(np.int64).view(np.uint64))
        return rows.loc[repeated[at], ["doc_id", "print"]]

    codes = dealt.groupBy("part").applyInPandas(send, "part int, owner int, code binary")
    bitmaps = codes.groupBy("owner").applyInPandas(answer, "part int, owner int, bits binary")
    return dealt.groupBy("part").cogroup(bitmaps.groupBy("part")).applyInPandas(mark, "doc_id long, print long")


def likely_members(docs: DataFrame, ids: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """All rows of `docs` whose doc_id is in `ids`, and few others, without moving any row of `docs`.

    The ids set bits in bitmaps of a fixed total size, which every task gets.
    The more ids there are, the more other rows pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("_bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("_bucket"))
    return met.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns)


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs` (doc_id, text).

    Texts are equal if they are without white space.  Of equal ones the longest
    original stays, then the smallest doc_id.  Texts whose fingerprint occurs
    again, and the few others that pass the filter of their ids, are moved to be
    compared byte by byte with the first text of that fingerprint; one that
    differs forms a group with its own equals.  The copies of a text that very
    many documents have are compared in several tasks.  doc_id must be unique
    and not null.
    """
    text = normalised(F.col("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = staged(
        docs.select("doc_id", F.xxhash64(text).alias("print"), F.length(F.coalesce("text", F.lit(""))).alias("length"), F.sha2(text, 256).alias("text_sha256")),
        "text-marks",
    )
    found = staged(suspects(marks.select("doc_id", "print")), "suspects")
    texts = likely_members(docs, found).select("doc_id", F.xxhash64(text).alias("print"), text.alias("body"))
    first = texts.groupBy("print").agg(F.min(F.struct("doc_id", "body")).alias("first"))
    copies = found.groupBy("print").agg(F.count("*").alias("n"))
    equal = join_split(texts, first, "print", "doc_id", copies).select("doc_id", F.when(F.col("body") == F.col("first.body"), F.col("first.doc_id")).alias("like"))
    members = staged(marks.join(equal, "doc_id").withColumn("like", F.coalesce(F.col("like").cast("string"), "text_sha256")), "suspects-compared")
    best = members.groupBy("like").agg(
        F.max(F.struct("length", (-F.col("doc_id")).alias("first"))).alias("best"), F.count("*").alias("group_size")
    )
    groups = join_split(members, best, "like", "doc_id", best.select("like", F.col("group_size").alias("n"))).select("doc_id", (-F.col("best.first")).alias("keep_id"), "group_size")
    return marks.join(groups, "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates(corpus_table(spark, base_dir, "documents"))
