"""Keyed writes expressed as joins: delete, upsert, append, merge.

Parquet tables have no MERGE or DELETE, so each operation computes the full
new contents of the rows it affects as a DataFrame; a sink then writes that
result through a staged copy (see :class:`closecast.sources.TableStore`).

Join strategy is left to Spark: with adaptive execution on, a batch side that
turns out small at run time is broadcast (its measured size is checked
against `spark.sql.adaptive.autoBroadcastJoinThreshold`), and otherwise both
sides shuffle on the key.  Nothing here forces a broadcast of a side whose
size is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.sources.tables import FORECAST_KEY, PRICE_KEY, STOCK_PRICES

PRICE_COLUMNS = [f.name for f in STOCK_PRICES.fields]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def delete_matching(target: DataFrame, batch: DataFrame, keys=PRICE_KEY) -> DataFrame:
    """Target rows whose key does not occur in the batch (all copies of a matching key go)."""
    return target.join(batch.select(*keys).distinct(), list(keys), "left_anti")


def stamped_rows(batch: DataFrame, run_ts, columns=PRICE_COLUMNS) -> DataFrame:
    """Batch rows as the table stores them, with the load time."""
    return batch.withColumn("load_ts", _ts(run_ts)).select(*columns)


def append_rows(target: DataFrame, batch: DataFrame, run_ts, columns=PRICE_COLUMNS) -> DataFrame:
    """Target plus batch rows stamped with the load time; no key check."""
    return target.select(*columns).unionByName(stamped_rows(batch, run_ts, columns))


def upsert_replace(target: DataFrame, batch: DataFrame, run_ts, keys=PRICE_KEY, columns=PRICE_COLUMNS) -> DataFrame:
    """Replace target rows by batch rows on the key; new keys are inserted.

    Rows are replaced whole, so a null in the batch replaces a stored value.
    Rows of other keys keep their load stamp.  Applying the same batch twice
    gives the same rows.  The batch must hold each key once.
    """
    kept = delete_matching(target, batch, keys).select(*columns)
    return kept.unionByName(batch.withColumn("load_ts", _ts(run_ts)).select(*columns))


def latest_per_key(rows: DataFrame, keys, order_cols) -> DataFrame:
    """For each key, the row that is last in the given ordering (last writer wins).

    Applying batches one after another with delete-then-insert leaves, for
    every key any batch holds, the row of the last batch holding it.  That is
    computed here in one pass, clustered by the key (not by batch), so a long
    series of batches costs one shuffle instead of one table rewrite each.

    The choice is an aggregate (the greatest row, ordering first), combined map-side:
    a key held by very many batches is reduced on every executor before its
    rows meet, so it never lands whole in one task.  The ordering must be
    unique per key (it is: one row per batch and key).
    """
    values = [*order_cols, *(c for c in rows.columns if c not in (*keys, *order_cols))]
    picked = rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values]).select(*rows.columns)


def apply_batches(target: DataFrame, batches: DataFrame, run_ts, order_cols, keys=PRICE_KEY, columns=PRICE_COLUMNS) -> DataFrame:
    """Stored table after upserting every batch in the given order.

    Equivalent to applying each batch in turn: keys held by no batch keep all
    their stored rows (repeats included); every key any batch holds ends with
    exactly one row, from the last batch holding it, stamped `run_ts`.
    """
    winners = latest_per_key(batches, keys, order_cols)
    return upsert_replace(target, winners.select(*[c for c in columns if c != "load_ts"]), run_ts, keys, columns)


def month_of(c: str = "trade_date") -> Column:
    """Partition value of a trade date: its month as yyyy-MM."""
    return F.date_format(F.col(c), "yyyy-MM")


def _in_months(target: DataFrame, month_col: str, months: DataFrame) -> DataFrame:
    """Target rows of the given months, as plain values so that the scan opens no other partition."""
    return target.where(F.col(month_col).isin([r[0] for r in months.distinct().collect()]))


def upsert_touched_months(target: DataFrame, batch: DataFrame, run_ts, month_col: str = "trade_month", keys=PRICE_KEY) -> DataFrame:
    """New contents of the months a batch touches, for a month-partitioned table.

    The result holds, for every month present in the batch, the surviving
    stored rows of that month plus the batch rows; a touched month is never
    rewritten with the batch rows alone.  Months the batch does not touch are
    absent, so that replacing partitions leaves their files alone.
    """
    stamped = batch.withColumn("load_ts", _ts(run_ts)).withColumn(month_col, month_of("trade_date"))
    touched = _in_months(target, month_col, stamped.select(month_col))
    survivors = touched.join(stamped.select(*keys), list(keys), "left_anti")
    cols = PRICE_COLUMNS + [month_col]
    return survivors.select(*cols).unionByName(stamped.select(*cols))


def merge_forecasts(target: DataFrame, batch: DataFrame, run_ts, keys=FORECAST_KEY) -> DataFrame:
    """Merge new forecasts into the history on (symbol, ts, model_name).

    A matching target row takes the batch's predicted_close, trained_at and
    horizon_d, and load_ts = run_ts; an unmatched batch row is inserted with
    load_ts = run_ts; target rows matching nothing stay as they are.  Every
    non-key column is overwritten on a match, so the merge is one full outer
    join; merging the same batch twice gives the same table.
    """
    b = batch.select(
        *keys,
        F.col("predicted_close").alias("_b_pred"),
        F.col("trained_at").alias("_b_trained"),
        F.col("horizon_d").cast("int").alias("_b_h"),
        F.lit(True).alias("_b_hit"),
    )
    t = target.withColumn("_t_hit", F.lit(True))
    j = t.join(b, list(keys), "full_outer")
    hit = F.col("_b_hit").isNotNull()
    return j.select(
        *keys,
        F.when(hit, F.col("_b_pred")).otherwise(F.col("predicted_close")).alias("predicted_close"),
        F.when(hit, F.col("_b_trained")).otherwise(F.col("trained_at")).alias("trained_at"),
        F.when(hit, F.col("_b_h")).otherwise(F.col("horizon_d")).alias("horizon_d"),
        F.when(hit, _ts(run_ts)).otherwise(F.col("load_ts")).alias("load_ts"),
    ).select("symbol", "ts", "predicted_close", "model_name", "trained_at", "horizon_d", "load_ts")


def merge_touched_months(target: DataFrame, batch: DataFrame, run_ts, month_col: str = "ts_month", keys=FORECAST_KEY) -> DataFrame:
    """New contents of the forecast months a batch touches, for a month-partitioned history.

    The result holds, for every month of the batch's forecast dates, the
    merged rows of that month (other months are absent, so that replacing
    partitions leaves their files alone).
    """
    touched = _in_months(target, month_col, batch.select(month_of("ts"))).drop(month_col)
    merged = merge_forecasts(touched, batch, run_ts, keys)
    return merged.withColumn(month_col, month_of("ts"))
