"""SimHash near-duplicates: fingerprints of word shingles linked by few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.graph import connected_components, linked_in_buckets
from closecast.llm.tables import corpus_table, staged, without

#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """The 64-bit SimHash of UTF-8 text, 0 without words.

    ASCII letters count as lower case and ASCII white space parts words; a text
    of fewer than `words` words is one shingle.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([hashed(b" ".join(s), 42) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, bits) for every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, bits long")


def ring_cuts(distance: int) -> list[int]:
    """Where the segments of the ring begin and end."""
    return [round(64 * i / (distance + 1)) for i in range(distance + 2)]


def chain_budgets(distance: int) -> list[tuple[np.uint64, int]]:
    """(mask, most differing bits) of chains of two segments and more, up to the whole ring.

    Segments differ by a bit in length, so a mask covers what chains from every
    start have in common.
    """
    cuts, parts = ring_cuts(distance), distance + 1
    ends = [min((cuts + [64 + c for c in cuts[1:]])[i + k] - cuts[i] for i in range(parts)) for k in range(2, parts + 1)]
    return [(np.uint64((1 << end) - 1), k * distance // parts) for k, end in enumerate(ends, 2)]


def ring_keys(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and turned bits, a row for each fingerprint, such that linked fingerprints share a key.

    The 64 bits form a ring of distance + 1 segments.  For two fingerprints that
    differ in at most `distance` bits, some segment starts a chain whose first k
    segments together differ in at most k * distance / (distance + 1) bits, for
    every k: none in the first segment and at most one in the first two.  The
    second segment then agrees in its lower or its upper half, so the first
    segment with either half is a key.  The bits are turned so that the chain
    begins at the lowest one.
    """
    parts = distance + 1
    cuts = ring_cuts(distance)
    mask = lambda a, b: np.uint64(((1 << (b - a)) - 1) << a)
    keys, turned = [], []
    for i in range(parts):
        first, (a, b) = mask(cuts[i], cuts[i + 1]), (cuts[(i + 1) % parts], cuts[(i + 1) % parts + 1])
        for half, second in enumerate((mask(a, (a + b) // 2), mask((a + b) // 2, b))):
            seen = (bits & (first | second)) * np.uint64(0x9E3779B97F4A7C15)
            keys.append((seen ^ (seen >> np.uint64(29))) + np.uint64(2 * i + half))
            turned.append(bits >> np.uint64(cuts[i]) | bits << np.uint64(64 - cuts[i]) if i else bits)
    return np.stack(keys, axis=1).view(np.int64), np.stack(turned, axis=1).view(np.int64)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    Documents whose fingerprints differ in at most `distance` bits are linked;
    component_id is the smallest doc_id reachable over links, the own one for a
    document without links.  Texts without words have fingerprint 0 and are
    linked like any other.  Equal fingerprints count once in the search, so
    copies cost nothing beyond their first.  Rows without a doc_id get their
    fingerprint and, having no id to be kept by, the component of their links.
    """
    marks = staged(fingerprints(docs, words), "fingerprints")
    nodes = staged(marks.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprint-nodes")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, turned = ring_keys(batch["bits"].to_numpy().view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel()), pa.array(np.repeat(batch["node"].to_numpy(), found.shape[1])), pa.array(turned.ravel())], ["bucket", "node", "value"]
            )

    budgets = chain_budgets(distance)

    def close(values: np.ndarray, i: int, rest: np.ndarray) -> np.ndarray:
        differing, left = (values[rest] ^ values[i]).view(np.uint64), np.arange(len(rest))
        for mask, most in budgets:
            left = left[np.bitwise_count(differing[left] & mask) <= most]
        linked = np.zeros(len(rest), dtype=bool)
        linked[left] = True
        return linked

    links = linked_in_buckets(nodes.mapInArrow(keys, "bucket long, node long, value long"), close, "bigint")
    found = connected_components(links)
    by_bits = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marks.join(by_bits, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))


def keep_one_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))
