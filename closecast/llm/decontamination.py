"""Passages of benchmark items inside documents, found by spaced seeds and checked word by word."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import Remembered, corpus_table, map_texts, without

WORD = re.compile(r"\w+")

#: Words of benchmark items that are searched for in one pass over the documents.
BLOCK_WORDS = 1_000_000


def word_hasher():
    """A function from a text to the hashes of its words."""
    hashes = Remembered(xxhash.xxh64_intdigest)

    def hashed(text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))

    return hashed


#: Masks by the words that a stretch has at least: 1 counts a word, 0 ignores it.
#: Wherever a fifth of the words of such a stretch is changed, one mask of its
#: row fits somewhere without meeting a changed word.
SPACED = {
    20: ("11110111", "1101000011011", "111010010101", "10000010011111", "1100101111"),
    15: ("1101111", "11100100011", "11101011", "11000001111"),
    10: ("111011", "11010011", "11100101"),
    5: ("1111", "10111", "11011", "11101"),
}


def seed_masks(n_words: int, shortest: int, alike: float) -> tuple[str, ...]:
    """Masks such that every stretch that follows an item of `n_words` shares a seed with it, whichever words are changed.

    Where the table doesn't reach, the mask is the longest run of equal words
    that no stretch can lack: its changed words cut the equal ones into one run
    more than they are.
    """
    least = min(shortest, n_words)
    if alike >= 0.8 and least >= 5 and (least >= 20 or least == n_words):
        return SPACED[max(n for n in SPACED if n <= least)]
    runs = []
    for n in range(least, n_words + 1):
        equal = math.ceil(n * (alike - 1e-9))
        runs.append(math.ceil(equal / (n - equal + 1)))
    return ("1" * max(1, min(runs)),)


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each place of a mask over hashed words."""
    n = max(len(words) - len(mask) + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for at, counted in enumerate(mask if n else ""):
        if counted == "1":
            total = total * np.uint64(0x100000001B3) + words[at : at + n]
    return total ^ (total >> np.uint64(31))


class Items:
    """Hashed words of some benchmark items with the sorted seeds that no stretch following them can lack."""

    def __init__(self, rows: list[tuple[int, str]], shortest: int, alike: float):
        hashed = word_hasher()
        texts = [(i, hashed(t)) for i, t in rows]
        self.texts = [(i, w) for i, w in texts if len(w)]
        self.shortest, self.alike = shortest, alike
        by_size = {n: seed_masks(n, shortest, alike) for n in {len(w) for _, w in self.texts}}
        self.seeds = []
        for mask in sorted(set().union(*by_size.values())):
            own = [(k, seed_hashes(w, mask)) for k, (_, w) in enumerate(self.texts) if mask in by_size[len(w)]]
            seeds = np.concatenate([s for _, s in own])
            item = np.concatenate([np.full(len(s), k) for k, s in own])
            at = np.concatenate([np.arange(len(s)) for _, s in own])
            order = np.argsort(seeds, kind="stable")
            near = np.zeros(1 << 20, dtype=bool)
            near[(seeds & np.uint64(0xFFFFF)).astype(np.int64)] = True
            self.seeds.append((mask, seeds[order], item[order], at[order], near))

    def overlaps(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, first word, end, equal words) of stretches of `words` that follow an item."""
        lines = set()
        for mask, seeds, item, at, near in self.seeds:
            own = seed_hashes(words, mask)
            where = np.flatnonzero(near[(own & np.uint64(0xFFFFF)).astype(np.int64)])
            low, high = np.searchsorted(seeds, own[where], "left"), np.searchsorted(seeds, own[where], "right")
            for p, a, b in zip(where[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                lines.update(zip(item[a:b].tolist(), (p - at[a:b]).tolist()))
        for k, shift in sorted(lines):
            i, text = self.texts[k]
            first, end = max(0, -shift), min(len(text), len(words) - shift)
            equal = text[first:end] == words[first + shift : end + shift]
            least = min(self.shortest, len(text))
            # Most lines share a few words only.
            if np.count_nonzero(equal) >= least * (self.alike - 1e-9) and (found := best_stretch(equal, least, self.alike)):
                a, b, n = found
                yield i, first + shift + a, first + shift + b, n


def best_stretch(equal: np.ndarray, shortest: int, alike: float) -> tuple[int, int, int] | None:
    """(start, end, equal words) of the longest stretch in which at least the share `alike` is equal."""
    sums = np.concatenate([[0], np.cumsum(equal - alike + 1e-9)])
    # The longest stretch that begins at a new low of the sums and ends no lower.
    lows, highs = np.minimum.accumulate(sums), np.maximum.accumulate(sums[::-1])[::-1]
    best, j = (0, 0), 0
    for i in range(len(sums)):
        if i and lows[i] == lows[i - 1]:
            continue
        j = max(j, i)
        while j + 1 < len(sums) and highs[j + 1] >= sums[i]:
            j += 1
        if j - i > best[1] - best[0]:
            best = (i, j)
    a, b = best
    return (a, b, int(equal[a:b].sum())) if b - a >= shortest else None


def find_overlaps(docs: DataFrame, items: DataFrame, shortest: int = 20, alike: float = 0.8, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, item_id, start, end, equal) for stretches of documents that follow a benchmark item.

    `items` has item_id and text.  Words are compared in lower case without
    punctuation; a stretch has at least `shortest` words, or those of the whole
    item if it has fewer, of which the share `alike` agrees in place.  Positions
    count words, ends exclusive.  Items go out to the tasks in blocks of at most
    `block_words` words, with one pass over the documents for each block, so
    neither side is shuffled and a large benchmark only takes more passes.  Null
    and empty texts follow nothing; repeated rows are reported each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("equal", pa.int64())])
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    spark = docs.sparkSession

    def search(rows: list[tuple[int, str]]) -> DataFrame:
        block = spark.sparkContext.broadcast(rows)

        def start():
            known, hashed = Items(block.value, shortest, alike), word_hasher()

            def work(ids: list, texts: list) -> Iterator[tuple]:
                for i, text in zip(ids, texts):
                    yield from ((i, *found) for found in known.overlaps(hashed(text or "")))

            return work

        return map_texts(docs, start, schema)

    found, rows, size = spark.createDataFrame([], "doc_id long, item_id long, start long, end long, equal long"), [], 0
    for item in items.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append(tuple(item))
        size += len(item.text) // 4
        if size >= block_words:
            found, rows, size = found.union(search(rows)), [], 0
    return found.union(search(rows)) if rows else found


def document_benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of a document that follows a benchmark item."""
    return find_overlaps(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return without(docs, find_overlaps(docs, corpus_table(spark, base_dir, "benchmark")).select("doc_id").distinct())
