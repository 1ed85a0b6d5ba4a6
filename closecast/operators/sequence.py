"""Global positions and running totals without funnelling rows into one task.

A window ordered over a whole table (no partition key) runs in a single task.
Here the rows are range-partitioned on the ordering (Spark samples the key
distribution, so partitions are balanced even when one value range is
dense), sorted within each partition, and numbered locally.  A partition's
offset comes from the row counts of the partitions before it: one row per
partition, a table whose size is the partition count, so broadcasting it is
safe.  The numbered rows are checkpointed to the shared checkpoint folder
first, so that the counts and the rows come from the same partitioning even
if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.sources.store import checkpoint_base

_LOCAL_BITS = 33


def sequence_rows(df: DataFrame, order_cols: list[Column | str], value_col: str | None = None,
                  seq_col: str = "seq", total_col: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add a 1-based global position in `order_cols` order and, optionally, a running sum.

    Rows equal in the whole ordering get consecutive positions in an
    unspecified order among themselves.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) + 1
    )
    ids = ids.checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if value_col is not None:
        aggs.append(F.sum(value_col).alias("_tot"))
    per_part = ids.groupBy("_pid").agg(*aggs)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_cnt_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if value_col is not None:
        per_part = per_part.withColumn("_tot_before", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    out = ids.join(F.broadcast(per_part), "_pid", "inner").withColumn(seq_col, (F.col("_cnt_before") + F.col("_pos")).cast("bigint"))
    if value_col is not None:
        run = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(total_col, F.col("_tot_before") + F.sum(value_col).over(run))
    return out.drop("_id", "_pid", "_pos", "_cnt", "_tot", "_cnt_before", "_tot_before")
