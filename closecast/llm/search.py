"""Ranked search turned round: documents stream past an index of the questions.

The items' terms form a small inverted index that every task holds.  Each
document's term counts go through it once, and each item keeps a heap of its
best documents so far.  The heaps of all tasks are merged in the end, so
documents are neither sorted nor moved.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.tables import ROWS, corpus_table
from closecast.llm.words import folded

#: Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 8_000_000


class ItemIndex:
    """For each term the items that hold it and how often, laid out one term after another."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [i for i, _ in items]
        held: dict[bytes, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            for term, n in Counter(folded(text).split()).items():
                held.setdefault(term, []).append((k, n))
        self.terms = {term: at for at, term in enumerate(held)}
        self.first = np.cumsum([0, *map(len, held.values())])
        postings = [p for own in held.values() for p in own]
        self.items, self.times = np.array(postings, dtype=np.int64).reshape(-1, 2).T

    def known(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """(number of terms, those of the index, how often each occurs) of a text."""
        words = folded(text).split()
        counts = Counter(words)
        found = [(self.terms[t], counts[t]) for t in counts.keys() & self.terms.keys()]
        return len(words), *np.array(found, dtype=np.int64).reshape(-1, 2).T

    def spread(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Each item's sum of the values of its terms, repeats included."""
        sizes = self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[terms] - ends + sizes, sizes)
        total = np.zeros(len(self.ids), dtype=np.int64)
        np.add.at(total, self.items[at], np.repeat(values, sizes) * self.times[at])
        return total


def _reduce_texts(docs: DataFrame, begin: Callable[[], tuple[Callable, Callable]], schema: str) -> DataFrame:
    """Show each task's rows of (doc_id, text) to `see`, then return what `result` gives as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        see, result = begin()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for i, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS).columns)):
                    see(i, text)
        yield pa.RecordBatch.from_pydict(result())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def term_statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """(documents with a term, all their terms, documents that hold each term of the index)."""
    size = len(index.terms)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def begin():
        own, counts = shared.value, np.zeros(size + 2, dtype=np.int64)

        def see(_: int, text: str | None) -> None:
            n, terms, _ = own.known(text)
            counts[terms] += 1
            counts[size:] += (n > 0, n)

        return see, lambda: {"term": np.flatnonzero(counts), "n": counts[np.flatnonzero(counts)]}

    total = np.zeros(size + 2, dtype=np.int64)
    for term, n in _reduce_texts(docs, begin, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[size]), int(total[size + 1]), total[:size]


def search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], most: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for items whose index fits in a task's memory."""
    spark, index = docs.sparkSession, ItemIndex(items)
    n_docs, n_terms, holding = term_statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast((index, weights))

    def begin():
        own, weight = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in own.ids]
        enough = np.ones(len(own.ids), dtype=np.int64)

        def see(doc_id: int | None, text: str | None) -> None:
            n, terms, times = own.known(text)
            if doc_id is None or not len(terms):
                return
            damping = 8 * (25 + 75 * n * n_docs // n_terms)
            scores = own.spread(terms, weight[terms] * (1_000_000_000 * times // (1000 * times + damping)))
            for k in np.flatnonzero(scores >= enough).tolist():
                found = (int(scores[k]), -doc_id)
                if len(heaps[k]) < most:
                    heapq.heappush(heaps[k], found)
                else:
                    heapq.heappushpop(heaps[k], found)
                if len(heaps[k]) == most:
                    enough[k] = heaps[k][0][0]

        def result() -> dict:
            rows = [(k, -i, s) for k, heap in enumerate(heaps) for s, i in heap]
            at, ids, scores = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            return {"at": at, "item_id": pa.array([own.ids[k] for k in at], pa.int64()), "doc_id": ids, "score": scores}

        return see, result

    heaps = _reduce_texts(docs, begin, "at long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("at").orderBy(F.col("score").desc(), "doc_id"))
    return heaps.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The `most` best documents for each item: (item_id, rank, doc_id, score), equal scores by doc_id.

    `items` has item_id and text.  A document's score sums, over the item's
    terms with repeats, how rare the term is times how often the document holds
    it, damped by the document's length against the mean.  Rarity counts all
    documents.  Documents that share no term don't appear.  Items go out to the
    tasks in blocks of about `block_bytes` of text, with two passes over the
    documents for each block, so a larger benchmark takes more passes, not more
    memory.  Null and empty texts hold no term; documents without an id count
    but aren't returned; repeated documents are ranked each, and repeated items
    count once.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows, size = [], 0
    for item in items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        rows.append(tuple(item))
        size += len(item.text)
        if size >= block_bytes:
            found, rows, size = found.union(search_block(docs, rows, most)), [], 0
    return found.union(search_block(docs, rows, most)) if rows else found


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
