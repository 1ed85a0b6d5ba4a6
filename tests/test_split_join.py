"""Joins with very frequent keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from closecast.operators import watchlists as wl
from closecast.operators.split_join import join_split


def test_frequent_keys_are_spread_and_nothing_else_changes(spark):
    rows = spark.createDataFrame([("HOT", i) for i in range(4000)] + [("A", 1), ("A", 2), (None, 3), ("GONE", 4)], "key string, id long")
    side = spark.createDataFrame([("HOT", 1), ("HOT", 1), ("A", 3), (None, 5), ("UNUSED", 4)], "key string, n int")
    got = join_split(rows, side, "key", "id", rows.groupBy("key").agg(F.count("*").alias("n")))
    assert got.exceptAll(rows.join(side, "key")).isEmpty() and got.count() == 8002
    # Without merging of small partitions, each partition is what one task of the join had.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = join_split(rows, side, "key", "id", rows.groupBy("key").agg(F.count("*").alias("n")))
        tasks = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(tasks) == 8002 and max(tasks) < 4000


def test_no_rows_at_all(spark):
    members = spark.createDataFrame([], "watchlist_id long, symbol string")
    assert wl.join_members(members, spark.createDataFrame([("A", 1)], "symbol string, n int")).isEmpty()


def test_watchlist_rows_are_shared_by_as_many_tasks_as_they_need(spark, monkeypatch):
    """A small table of prices can give very many rows, once for each list."""
    members = spark.range(100).selectExpr("id watchlist_id", "concat('T', id % 10) symbol")
    prices = spark.range(1000).selectExpr("concat('T', id % 20) symbol", "id n")
    monkeypatch.setattr(wl, "PAIRS_A_TASK", 250)
    tasks = wl.tasks_for_pairs(members, prices)
    assert tasks == 20
    got = wl.join_members(members, prices, tasks)
    assert got.rdd.getNumPartitions() == 20
    assert got.count() == 5000 and got.exceptAll(members.join(prices, "symbol")).isEmpty()
