"""Joins in which a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is split if it alone has more than one part in so many of the rows that a task gets on average.
PARTS_A_TASK = 4


def join_split(rows: DataFrame, side: DataFrame, key: str, split_by: str, counts: DataFrame, tasks: int | None = None) -> DataFrame:
    """The inner join on `key`, with the rows of very frequent keys spread over many tasks.

    `counts` (key, n) tells how many of `rows` have each key.  Where that is far
    more than a task's share, the rows are dealt out by `split_by`, and the rows
    that `side` has for the key are copied once for each part.  Fewer than
    PARTS_A_TASK keys for each shuffle partition can be so frequent, whatever the
    input, so their table is small enough to send to every executor, and so few
    copies are made.

    `tasks` is for joins that return far more rows than they read: Spark, which
    judges by what is read, would leave them to a few tasks.
    """
    share = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * PARTS_A_TASK
    most = (counts.agg(F.sum("n")).first()[0] or 0) / share
    frequent = F.broadcast(counts.where(F.col("n") > max(most, 1)).select(key, F.ceil(F.col("n") / max(most, 1)).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(split_by), parts).cast("int")).drop("_parts")
    copied = side.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    if tasks:
        dealt, copied = dealt.repartition(tasks, key, "_part"), copied.repartition(tasks, key, "_part")
    return dealt.join(copied, [key, "_part"]).drop("_part")
