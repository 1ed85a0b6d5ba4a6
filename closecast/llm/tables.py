"""Reading corpus tables, staging intermediate results, and small frame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closecast.sources.store import work_root


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table stored as `<name>.parquet` under a folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


#: Spark's setting to delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared checkpoint folder and read it from there.

    Later steps then read the files instead of repeating the work, also after
    executors are lost.  The shuffle files behind the result are deleted at once;
    they would otherwise stay until the driver happens to collect its garbage.
    """
    path = work_root(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before) if before is not None else conf.unset(SHUFFLE_CLEANUP)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, lengthened until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


#: Numbers that a join sends to every executor at most; larger sides are shuffled.
SENT_NUMBERS = 2_000_000


def sent_if_small(side: DataFrame, numbers: int) -> DataFrame:
    """One side of a join, marked for broadcast if it holds few enough `numbers`.

    Spark would only learn the size after it has begun to move the other side,
    with its texts.
    """
    return F.broadcast(side) if numbers <= SENT_NUMBERS else side


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not among `ids.doc_id`; rows without an id stay."""
    gone = staged(ids.select(F.col("doc_id").alias("_gone")), "removed-ids")
    gone = sent_if_small(gone, gone.count())
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


class Remembered(dict):
    """Results of a function by its argument, each worked out when it is first asked for.

    Holds the `most` last used at most, so that a task's memory stays bounded
    however many distinct words it meets.
    """

    def __init__(self, compute: Callable, most: int = 300_000):
        self.compute, self.half, self.older = compute, most // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.compute(key) if found is None else found
        return found


#: Documents whose results are handed back to Spark at once.
ROWS = 256


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list], Iterable[tuple]]],
    schema: pa.Schema,
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Apply a function to small lists of rows of `columns`, in Arrow batches.

    `start()` runs once in each task and returns the function, which may keep
    what it has learned from earlier rows; it takes one list for each column and
    yields tuples laid out as `schema`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = list(work(*(c.to_pylist() for c in part.columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(*columns).mapInArrow(run, from_arrow_schema(schema))
