"""Staging of intermediate results."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from closecast.llm import tables
from closecast.llm.graph import connected_components


def test_staging_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(tables.SHUFFLE_CLEANUP, None)
    out = tables.staged(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert out.count() == 10 and spark.conf.get(tables.SHUFFLE_CLEANUP, None) == setting


def test_components_delete_the_shuffle_files_of_their_links(spark):
    def shuffled() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return sum(os.path.getsize(f) for f in files.split("\n") if "shuffle_" in f and os.path.exists(f))

    before = shuffled()
    pairs = spark.range(0, 100_000, 2).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    out = connected_components(pairs.repartition("a"))
    deadline = time.monotonic() + 20
    while shuffled() - before > 20_000 and time.monotonic() < deadline:
        time.sleep(0.2)
    assert shuffled() - before <= 20_000
    assert out.count() == 100_000 and out.where("component != node - node % 2").count() == 0
