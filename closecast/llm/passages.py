"""Passages that documents share: near-equal paragraphs, and equal stretches anywhere in the text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.graph import connected_components, linked_in_buckets
from closecast.llm.tables import Remembered, corpus_table, map_texts, staged
from closecast.operators.split_join import join_split

#: Words in a shingle, and the share of common shingles from which paragraphs are near-equal.
SHINGLE, ALIKE = 5, 0.8

#: Bands of MinHash values: two paragraphs alike by 0.8 meet in one with probability 0.997.
BANDS, BAND_ROWS = 11, 4

#: Lines of fewer words are no paragraphs of their own, but count in stretches.
SHORTEST = 13

#: Words in a stretch.  One of every STRETCH stretches in a row is chosen by its
#: hash, so an equal run of 2 * STRETCH - 1 = 49 words or more always has a chosen one in common.
STRETCH = 25

FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` hashed words."""
    total = np.zeros(max(len(words) - length + 1, 0), dtype=np.uint64)
    for i in range(length if len(total) else 0):
        total = total * FACTOR + words[i : i + len(total)]
    return _mixed(total)


def _chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash of some `window` in a row."""
    if len(hashes) < window:
        return np.arange(0)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _lines(text: str | None) -> list[list[bytes]]:
    """The words of each line."""
    return [line.split() for line in (text or "").lower().encode().split(b"\n")]


def _hashed(lines: list[list[bytes]], hashes: Remembered) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, chain.from_iterable(lines)), np.uint64)


def _signatures(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A digest and the band hashes of each paragraph, which lie one after another in `words`."""
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    digests = np.add.reduceat(_mixed(words ^ _mixed(place.astype(np.uint64) + FACTOR)), starts)
    shingles = np.append(_runs(words, SHINGLE), np.uint64(0))
    cuts = np.column_stack([starts, starts + sizes - SHINGLE + 1]).ravel()
    least = np.stack([np.minimum.reduceat(_mixed(shingles * s), cuts)[::2] for s in SEEDS], axis=1).reshape(-1, BANDS, BAND_ROWS)
    return _mixed(digests), _mixed((least * SEEDS[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _stretches(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digest and first word of the chosen stretches that lie within one document, which follow one another in `words`."""
    runs = _runs(words, STRETCH)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = owner[: len(runs)] == owner[len(words) - len(runs) :]
    at = _chosen(np.where(within, runs, np.uint64(2**64 - 1)), STRETCH)
    at = at[within[at]]
    return runs[at], at


def find_units(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, start, n_words, digest, bands) of paragraphs and of chosen stretches.

    Stretches have no paragraph and no bands; their start counts the words of the document.
    """

    def start():
        hashes = Remembered(xxhash.xxh64_intdigest)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            texts = [_lines(text) for text in texts]
            lines = [line for text in texts for line in text]
            words, sizes = _hashed(lines, hashes), np.array([len(line) for line in lines])
            place = [(i, k) for i, text in zip(ids, texts) for k in range(len(text))]
            long = np.flatnonzero(sizes >= SHORTEST)
            if len(long):
                own = sizes[long]
                digests, bands = _signatures(words[np.repeat(sizes >= SHORTEST, sizes)], np.cumsum(own) - own, own)
                for at, n, digest, band in zip(long.tolist(), own.tolist(), digests.view(np.int64).tolist(), bands.view(np.int64)):
                    yield *place[at], 0, n, digest, band
            sizes = np.array([sum(map(len, text)) for text in texts])
            digests, at = _stretches(words, sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)[at]
            first = at - (np.cumsum(sizes) - sizes)[owner]
            for digest, k, start in zip(digests.view(np.int64).tolist(), owner.tolist(), first.tolist()):
                yield ids[k], None, start, STRETCH, digest, None

        return work

    long = pa.int64()
    schema = pa.schema([("doc_id", long), ("paragraph", pa.int32()), ("start", pa.int32()), ("n_words", pa.int32()), ("digest", long), ("bands", pa.list_(long))])
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), start, schema)


def read_again(docs: DataFrame) -> DataFrame:
    """(node, edge, value, places) of what is listed for each text.

    `docs` has doc_id, text, wanted (paragraph, node) and edges.  A listed
    paragraph yields its distinct shingles, without an edge.  Edge 2 * i yields
    the hashed words before word i of the document, nearest first, with the
    places (line * 2^32 + word in the line) of word i and of those before it;
    edge 2 * i + 1 yields the words from word i on.  More than STRETCH - 1 words
    are never needed; the node is the document then.
    """

    def start():
        hashes = Remembered(xxhash.xxh64_intdigest)

        def work(ids: list, texts: list, wanted: list, edges: list) -> Iterator[tuple]:
            for i, text, rows, ends in zip(ids, texts, wanted, edges):
                lines = _lines(text)
                for r in rows:
                    yield r["node"], None, np.unique(_runs(_hashed(lines[r["paragraph"] : r["paragraph"] + 1], hashes), SHINGLE)).view(np.int64), None
                if not ends:
                    continue
                words, sizes = _hashed(lines, hashes).view(np.int64), np.array([len(line) for line in lines])
                line = np.repeat(np.arange(len(sizes)), sizes)
                places = (line << 32) + np.arange(len(words)) - (np.cumsum(sizes) - sizes)[line]
                for edge in ends:
                    at = edge // 2
                    low = max(at - STRETCH + 1, 0)
                    if edge % 2:
                        yield i, edge, words[at : at + STRETCH - 1], None
                    else:
                        yield i, edge, words[low:at][::-1].copy(), places[low : at + 1][::-1].copy()

        return work

    long = pa.int64()
    schema = pa.schema([("node", long), ("edge", long), ("value", pa.list_(long)), ("places", pa.list_(long))])
    return map_texts(docs, start, schema, ("doc_id", "text", "wanted", "edges"))


def stretch_runs(stretches: DataFrame) -> DataFrame:
    """(doc_id, first_id, shift, start, end) of equal stretches without a gap, against the first document that holds them.

    Word i of the document is word i + shift of the first one.
    """
    first = stretches.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    first = staged(first.where("first.doc_id < last").drop("last"), "shared-stretches")
    met = join_split(stretches, first.drop("n"), "digest", "doc_id", first.select("digest", "n")).where("doc_id > first.doc_id").selectExpr("doc_id", "first.doc_id as first_id", "first.start - start as shift", "start")
    along = Window.partitionBy("doc_id", "first_id", "shift").orderBy("start")
    met = met.withColumn("apart", F.coalesce(F.col("start") - F.lag("start").over(along) > STRETCH, F.lit(True)).cast("int"))
    runs = met.withColumn("run", F.sum("apart").over(along)).groupBy("doc_id", "first_id", "shift", "run")
    return runs.agg(F.min("start").alias("start"), (F.max("start") + STRETCH).alias("end")).drop("run")


def run_edges(runs: DataFrame) -> DataFrame:
    """Both edges of each run, in its document and in the first one."""
    sides = runs.withColumn("edge", F.explode(F.expr("array(2L * start, 2L * end + 1)")))
    return sides.withColumn("first_edge", F.expr("edge + 2L * shift"))


def whole_runs(edges: DataFrame, seen: DataFrame) -> DataFrame:
    """Every occurrence of the runs, lengthened to where the two texts stop agreeing.

    Equal texts choose equal stretches, so fewer than STRETCH words are missing on either side.
    """
    own = seen.selectExpr("node as doc_id", "edge", "value", "places")
    first = seen.selectExpr("node as first_id", "edge as first_edge", "value as first_value", "places as first_places")
    more = edges.join(own, ["doc_id", "edge"]).join(first, ["first_id", "first_edge"]).withColumn(
        "more", F.expr("cast(coalesce(nullif(array_position(zip_with(value, first_value, (x, y) -> x <=> y), false), 0) - 1, size(value)) as int)")
    )
    runs = more.groupBy("doc_id", "first_id", "shift", "start", "end").agg(
        F.expr("cast(end - start + sum(more) as int) as n_words"), F.expr("max(places[more]) as place"), F.expr("max(first_places[more]) as first_place")
    )
    runs = staged(runs.select("doc_id", "place", "n_words", "first_id", "first_place", F.xxhash64("first_id", "first_place", "n_words").alias("passage_id")), "equal-runs")
    kept = runs.groupBy("passage_id", "first_id", "first_place", "n_words").agg((F.count("*") + 1).alias("copies"))
    others = runs.join(kept.select("passage_id", "copies"), "passage_id").withColumn("kept", F.lit(False))
    kept = kept.selectExpr("first_id as doc_id", "first_place as place", "n_words", "passage_id", "copies", "true as kept")
    return others.select(kept.columns).union(kept).selectExpr(
        "doc_id", "cast(shiftright(place, 32) as int) as paragraph", "cast(place & 4294967295 as int) as start", "n_words", "passage_id", "copies", "kept"
    )


def alike(values: list, i: int, rest: np.ndarray) -> np.ndarray:
    """Which sets of shingles share at least the part ALIKE of all shingles with set i."""
    own = np.asarray(values[i])
    sizes = np.array([len(values[j]) for j in rest])
    common = np.zeros(len(rest), dtype=np.int64)
    near = np.flatnonzero((sizes >= ALIKE * len(own)) & (sizes * ALIKE <= len(own)))
    for k in near:
        common[k] = len(np.intersect1d(own, values[rest[k]], assume_unique=True))
    return common >= ALIKE * (sizes + len(own) - common)


def shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, start, n_words, passage_id, copies, kept) of passages that several documents have.

    `docs` has doc_id (unique, not null) and text; null and empty texts have no
    passages.  Paragraphs are lines of 13 words or more, in lower case.  Those
    that share four fifths of their five-word shingles are linked, and what is
    connected by links is one passage.  Equal stretches of 25 words show passages
    of 49 words or more wherever they stand in the text; line breaks count as
    spaces there.  Such a passage is returned from where the text begins to agree
    with the first document that holds the stretch to where it stops.  `start` counts words in the line `paragraph`, and the `n_words`
    from there may run on over the next lines; `kept` marks the document of smallest id, from
    the others the passage can be removed.

    Equal paragraphs are searched for once, and each band's bucket is linked by
    comparing members until all are reached, never by listing all pairs.
    """
    units = staged(find_units(docs), "text-units")
    paragraphs, stretches = units.where("bands is not null"), units.where("bands is null").drop("bands")
    distinct = staged(paragraphs.select(F.col("digest").alias("node"), "bands").distinct(), "paragraphs")
    banded = distinct.select("node", F.explode("bands").alias("bucket"))
    met = staged(banded.join(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket").select("node", "bucket"), "bands-met")
    first = paragraphs.join(met.select("node").distinct(), F.col("digest") == F.col("node")).groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    where = paragraphs.join(first, (F.col("digest") == first["node"]) & (paragraphs["doc_id"] == first["doc_id"])).select(first["doc_id"], "paragraph", "node")
    edges = run_edges(staged(stretch_runs(stretches), "stretch-runs"))
    ends = edges.select("doc_id", "edge").union(edges.select("first_id", "first_edge")).distinct()
    wanted = where.select("doc_id", F.struct("paragraph", "node").alias("paragraph"), F.lit(None).cast("long").alias("edge"))
    wanted = wanted.unionByName(ends, allowMissingColumns=True).groupBy("doc_id").agg(F.collect_list("paragraph").alias("wanted"), F.collect_list("edge").alias("edges"))
    seen = staged(read_again(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")), "texts-again")
    shingles = seen.where("edge is null").select("node", "value").dropDuplicates(["node"])
    links = linked_in_buckets(met.join(shingles, "node"), alike, "array<bigint>", block=1024)
    groups = connected_components(links)
    near = paragraphs.drop("bands").join(groups, F.col("digest") == F.col("node"), "left").withColumn("passage_id", F.coalesce("component", "digest"))
    return _shared(near).union(whole_runs(edges, seen.where("edge is not null")))


def _shared(units: DataFrame) -> DataFrame:
    """The units whose passage is in more than one document."""
    ids = units.groupBy("passage_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return units.join(ids, "passage_id").select("doc_id", "paragraph", "start", "n_words", "passage_id", "copies", (F.col("doc_id") == F.col("first")).alias("kept"))


def document_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of a passage that documents share."""
    return shared_passages(corpus_table(spark, base_dir, "documents"))
