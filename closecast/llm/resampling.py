"""Importance resampling: documents are drawn by how much likelier their word runs are in a target than in the corpus.

The distinct words of a block of text form an Aho-Corasick automaton.  Each is
bounded by spaces and carries its CRC and length, so one scan of a text emits
the CRC of every word in order, and the CRC of two words in a row follows from
what the two carry, without hashing their letters again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import corpus_table, map_texts, staged
from closecast.llm.words import folded
from closecast.operators.sequence import sequence_rows

BUCKETS = 10_000

#: Bytes of text whose distinct words share an automaton.
BLOCK = 1 << 20


def _after_zeros() -> np.ndarray:
    """Tables by k, byte place and byte: what a CRC-32 becomes when 2**k zero bytes follow."""
    byte = np.arange(256, dtype=np.uint32)
    one = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)
    tables = [np.stack([one, byte, byte << 8, byte << 16])]
    for _ in range(31):
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


AFTER_ZEROS = _after_zeros()
SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, from their own ones and the second texts' lengths in bytes."""
    for k in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> k & 1, _look_up(AFTER_ZEROS[k], first), first)
    return first ^ second


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a block, cut between words."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def scan(block: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the CRCs of its words, with their lengths in the upper half."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for word in set().union(*(text.split() for text in block)):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    for text in block:
        hits = automaton.iter(f" {text.decode('latin-1')} ") if len(automaton) else ()
        yield np.fromiter(map(itemgetter(1), hits), np.uint64)


def word_crcs(texts: Iterable[str | None]) -> list[np.ndarray]:
    """What `scan` gives for each text, however long it is."""
    found: list[list[np.ndarray]] = []
    block: list[tuple[int, bytes]] = []
    size = 0

    def finish() -> None:
        for (k, _), words in zip(block, scan([piece for _, piece in block])):
            found[k].append(words)
        block.clear()

    for k, text in enumerate(texts):
        found.append([np.empty(0, np.uint64)])
        for piece in _pieces(folded(text)):
            block.append((k, piece))
            size += len(piece)
            if size >= BLOCK:
                finish()
                size = 0
    finish()
    return [np.concatenate(parts) for parts in found]


def run_buckets(words: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of all single words, then of all pairs of neighbours: the CRC-32 of the run modulo their number."""
    crc, length = words.astype(np.uint32), words >> np.uint64(32)
    spaced = _look_up(AFTER_ZEROS[0], crc[:-1]) ^ SPACE
    return np.concatenate([crc, joined_crc(spaced, crc[1:], length[1:].astype(np.int64))]) % np.uint32(buckets)


def word_runs(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, runs): `runs` holds the bucket of each run of one or two words as an unsigned 16-bit number."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError(f"the number of buckets must be from 1 to 65536, got {buckets}")

    def work(ids: list, texts: list) -> Iterator[tuple]:
        for i, words in zip(ids, word_crcs(texts)):
            yield i, len(words), run_buckets(words, buckets).astype("<u2").tobytes()

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.binary())])
    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), lambda: work, schema)


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all rows fall in each bucket; each task adds up its own ones first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    ours, theirs = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each row's runs, rounded down; 0 without any."""

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(row.as_py(), "<u2") for row in batch.column("runs")]
            weights = [int(gains[r].sum()) // len(r) if len(r) else 0 for r in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(r) for r in own], pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return runs.select("doc_id", "n_words", "runs").mapInArrow(mean, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, fewest_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw `percent` of the documents without replacement, likelier the more they resemble the target's texts.

    Returns every document's (doc_id, n_features, weight, score, rank).  The
    score is the weight plus Gumbel noise that depends on `seed` and doc_id
    only, so the highest scores are a weighted draw that can be repeated.  Only
    documents of `fewest_words` are drawn and counted for the share; the rank
    of the others is null.  `target` has a text column.  Null and empty texts
    have no features and weigh 0; repeated rows are drawn each; an empty target
    makes all buckets equally likely there.
    """
    runs = staged(word_runs(docs, buckets), "word-runs")
    wanted = word_runs(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    weighed = weigh(runs, bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets)))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = staged(weighed.withColumn("score", F.col("weight") + gumbel), "scores")
    long_enough = F.col("n_words") >= fewest_words
    drawn = scored.where(long_enough).count() * percent // 100
    # Documents too short to be drawn come last.
    numbered = sequence_rows(scored, [(~long_enough).cast("int"), F.col("score").desc(), F.col("doc_id").asc()])
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("seq") <= drawn, F.col("seq")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts, beside the rest."""
    return resample(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
