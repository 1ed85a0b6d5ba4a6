"""Boilerplate lines: those that a large share of a host's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.tables import corpus_table, sent_if_small, staged, unused_name


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(pages: DataFrame, ratio: float = 0.05, fewest: int = 5) -> DataFrame:
    """(host, line_hash, pages, host_pages, share) of lines on more than the share `ratio` of a host's pages.

    `pages` has host and text.  A line counts once on each page, without the
    spaces around it; empty lines don't count.  Lines on fewer than
    `fewest` pages stay, since a share says nothing about a host of few pages.
    Pages without a host are one host.  Counts are combined before they are
    shuffled, so neither a large host nor a common line gathers in one task.
    """
    host = F.coalesce(F.col("host").cast("string"), F.lit("")).alias("host")
    totals = pages.groupBy(host).agg(F.count("*").alias("host_pages"))
    hashes = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    return (
        pages.select(host, F.explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= fewest)
        .join(totals, "host")
        .withColumn("share", F.col("pages") / F.col("host_pages"))
        .where(F.col("share") > ratio)
    )


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.05, fewest: int = 5, count: str | None = None) -> DataFrame:
    """`docs` with boilerplate lines taken out of `text`; every row and column stays.

    A row whose lines all go has an empty text, and null and empty texts stay
    as they are.  With `count`, a column of that name tells how many lines went.
    The lines of one host that can exceed the ratio are at most its mean number
    of lines over the ratio, so each host's list is short.  The lists go to the
    texts.  Only where they are too large together do texts move to their
    host's list, and adaptive execution then deals out a large host's texts.
    """
    own, key, gone = (unused_name(docs, n) for n in ("_host", "_list_host", "_boilerplate"))
    found = boilerplate_lines(docs.select(F.col(host).alias("host"), "text"), ratio, fewest)
    lists = staged(found.groupBy(F.col("host").alias(key)).agg(F.collect_list("line_hash").alias(gone)), "boilerplate")
    lists = sent_if_small(lists, lists.agg(F.sum(F.size(gone))).first()[0] or 0)
    marked = docs.withColumn(own, F.coalesce(F.col(host).cast("string"), F.lit(""))).join(lists, F.col(own) == F.col(key), "left")

    def is_boilerplate(line: Column) -> Column:
        return (F.trim(line) != "") & F.array_contains(gone, F.xxhash64(F.trim(line)))

    text = F.array_join(F.filter(_lines(F.col("text")), lambda x: ~is_boilerplate(x)), "\n")
    columns = {"text": F.when(F.col(gone).isNull(), F.col("text")).otherwise(text)}
    if count:
        columns[count] = F.coalesce(F.size(F.filter(_lines(F.col("text")), is_boilerplate)).cast("long"), F.lit(0))
    return marked.withColumns(columns).select(*dict.fromkeys([*docs.columns, *([count] if count else [])]))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, with the number of lines taken out.

    Null and empty texts lose no line and stay as they are.
    """
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, count="lines_dropped")


def drop_source_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take boilerplate lines out of the documents of each source."""
    return drop_boilerplate(docs)
