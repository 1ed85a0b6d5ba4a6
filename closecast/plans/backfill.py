"""Filling gaps in the stored price history from landed fetches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.functions.trading_days import closed_days, is_trading_day
from closecast.operators import cleaning, upsert
from closecast.plans import sqlparts as _q
from closecast.plans.ingest import RUN_TS, add_prices, check_batch, seeded_store
from closecast.sources.store import TableStore
from closecast.sources.tables import PRICE_KEY, read_table

FILLED, MISSING = "FILLED", "MISSING"
VALUES = ("fetch_id", *cleaning.MEASURES, "volume")


def missing_days(prices: DataFrame, closed: Sequence[dt.date]) -> DataFrame:
    """(symbol, trade_date) of trading days between a symbol's first and last stored dates that have no row.

    Only the days between two stored dates in a row are made, so the work
    follows the gaps, not the calendar.
    """
    dates = prices.where(F.col("trade_date").isNotNull()).select("symbol", "trade_date").distinct()
    before = dates.withColumn("_before", F.lag("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date")))
    between = F.sequence(F.date_add("_before", 1), F.date_sub("trade_date", 1))
    days = before.where(F.datediff("trade_date", "_before") > 1).select("symbol", F.explode(between).alias("trade_date"))
    return days.where(is_trading_day(F.col("trade_date"), closed))


def backfill_gaps(store: TableStore, feed: DataFrame, closed: Sequence[dt.date], run_ts) -> DataFrame:
    """Fill the gaps of stock_prices that a landed fetch covers, and return every gap with what became of it.

    The latest fetch that holds a day fills it.  Filled days are added in files
    of their own, so no stored row can change; they are no gaps any more in the
    next run.  The others go to the table `fetch_requests`, to be fetched again.
    """
    gaps = missing_days(store.read("stock_prices"), closed)
    landed = cleaning.clean_quote_batches(feed).join(gaps, list(PRICE_KEY), "left_semi")
    found = upsert.latest_per_key(landed, PRICE_KEY, ["fetched_at", "fetch_id"]).select(*PRICE_KEY, *VALUES)
    status = F.when(F.col("fetch_id").isNotNull(), FILLED).otherwise(MISSING).alias("status")
    report = store.stage("price_gaps", gaps.join(found, list(PRICE_KEY), "left").select(*PRICE_KEY, status, *VALUES))
    filled = report.where(F.col("status") == FILLED)
    store.replace("fetch_requests", report.where(F.col("status") == MISSING).select(*PRICE_KEY))
    if not filled.isEmpty():
        check_batch(filled)
        add_prices(store, filled, run_ts)
    return report


def backfill_price_gaps(spark: SparkSession, base_dir: str, run_ts=RUN_TS, exchange: str = "XONE") -> DataFrame:
    """Trading days missing inside each symbol's stored history, filled from the feed where it holds them."""
    store = seeded_store(spark, base_dir, "backfill")
    closed = closed_days(read_table(spark, base_dir, "exchange_holidays"), exchange)
    return backfill_gaps(store, read_table(spark, base_dir, "quote_feed"), closed, run_ts)


BACKFILL_PRICE_GAPS_SQL = f"""
WITH s AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM stock_prices GROUP BY symbol),
d AS (SELECT symbol, CAST(g AS DATE) AS trade_date FROM s, generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) t(g)),
gaps AS (SELECT * FROM d WHERE isodow(trade_date) <= 5
    AND trade_date NOT IN (SELECT holiday_date FROM exchange_holidays WHERE exchange = 'XONE')
    AND NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.symbol = d.symbol AND p.trade_date = d.trade_date))
SELECT g.symbol, g.trade_date, CASE WHEN f.fetch_id IS NULL THEN 'MISSING' ELSE 'FILLED' END AS status,
       f.fetch_id, f.open, f.high, f.low, f.close, f.adj_close, f.volume
FROM gaps g LEFT JOIN ({_q.latest_batch_rows(_q.CLEAN_FEED)}) f ON f.symbol = g.symbol AND f.trade_date = g.trade_date
"""
