"""Links inside buckets, and connected components of the links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.tables import staged

#: Members that one task compares with each other at once.
BLOCK = 4096


def linked_in_buckets(members: DataFrame, linked: Callable[[list, int, np.ndarray], np.ndarray], value_type: str, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) that connect all linked members of each bucket.

    `members` has bucket (long), node (long) and value; `linked(values, i, rest)`
    tells which of the positions `rest` are linked to position i.  Each bucket
    yields a forest: as many pairs as it takes to connect what is linked, never
    all pairs.  A bucket of more than `block` members is dealt out as pairs of
    blocks, so every two members still meet, in different tasks.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    cells = (
        members.join(sizes, "bucket")
        .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "value")
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches):
            pairs = _forest(cell["node"].to_numpy(), cell["value"].to_pylist() if value_type != "bigint" else cell["value"].to_numpy(), linked)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(walk, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal cell, which follow one another, as one table each; single rows are left out."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        cells = table["cell"].to_numpy()
        cuts = np.flatnonzero(cells[1:] != cells[:-1]) + 1
        edges = np.concatenate([[0], cuts])
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


def _forest(nodes: np.ndarray, values, linked) -> np.ndarray:
    """Walk from member to linked member; each member is reached once."""
    pairs, rest = [], np.arange(len(nodes))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(values, i, rest)
            found = rest[hit]
            rest = rest[~hit]
            queue.extend(found)
            pairs.extend((nodes[i], nodes[j]) for j in found if nodes[i] != nodes[j])
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is the smallest node reachable.

    Alternates two steps that hang each node's neighbours on its smallest one
    until nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Each step is a combined minimum and a join, so a node with
    very many neighbours is never gathered in one place.  Each round is staged,
    which also deletes the shuffle files of finding the links.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least).distinct()
        edges = staged(small, "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
