"""Queries over the landed long quote feed: parsing, cleaning and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions import normalize_symbol, parse_trade_date
from closecast.operators import cleaning
from closecast.plans import sqlparts as _q
from closecast.sources import quotes as quote_source
from closecast.sources.store import TableStore, work_root
from closecast.sources.tables import read_table, table_path


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_feed")


def clean_quote_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long price frame of every fetch, cleaned as one batch per fetch."""
    return cleaning.clean_quote_batches(_feed(spark, base_dir))


def parse_quote_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade date of every quote whose stamp is valid (offsets never move the date)."""
    unique = cleaning.distinct_quotes(_feed(spark, base_dir).select("quote_id", "ts"))
    return unique.select("quote_id", "ts", parse_trade_date("ts").alias("trade_date")).where(F.col("trade_date").isNotNull())


def normalize_feed_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw symbol text with its normalized ticker and row count."""
    feed = _feed(spark, base_dir).where(F.col("symbol").isNotNull())
    per_text = feed.select(F.col("symbol").alias("raw_symbol"), "quote_id").distinct()
    return per_text.groupBy("raw_symbol").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_symbol", normalize_symbol("raw_symbol").alias("symbol"), "n_rows"
    )


def coerce_quote_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed measures of every quote; unreadable texts become null."""
    typed = cleaning.typed_feed_quotes(cleaning.without_copies(_feed(spark, base_dir)))
    return typed.select("quote_id", *cleaning.MEASURES, "volume")


def fill_adj_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch and symbol, whether adjusted close is filled from close."""
    return cleaning.adj_close_fill_report(_feed(spark, base_dir))


def drop_incomplete_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes with a trade date, a symbol and a readable close."""
    typed = cleaning.typed_feed_quotes(cleaning.without_copies(_feed(spark, base_dir)))
    return cleaning.drop_incomplete(typed).select("quote_id", "fetch_id", "symbol", "trade_date", "close")


def dedupe_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First complete quote per fetch, symbol and date, with the number discarded."""
    return cleaning.dedupe_report(_feed(spark, base_dir))


# Requested symbols and half-open date range of the sample download request.
SCAN_SYMBOLS = ["k3vd", " Q7RT", "X0001", "K3VD"]
SCAN_START, SCAN_END = "2024-01-01", "2024-07-01"


def scan_quotes(spark: SparkSession, base_dir: str, symbols: list[str] | None = None, start: str = SCAN_START, end: str = SCAN_END) -> DataFrame:
    """Landed quotes of a symbol list within [start, end), as a download returns them."""
    return quote_source.scan_quotes(_feed(spark, base_dir), SCAN_SYMBOLS if symbols is None else symbols, start, end)


def quarantine_rejects(store: TableStore, feed: DataFrame) -> DataFrame:
    """Write every rejected quote, with its raw landed texts, to the store's quarantine.

    The quarantine sits next to the stored price table; it is replaced
    through a staged copy.
    """
    store.replace("rejected_quotes", cleaning.rejected_quotes(feed, keep_raw=True))
    return store.read("rejected_quotes", schema=None)


def rejected_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote the cleaning chain does not keep, with the first reason.

    Runs the quarantine job against a fresh store seeded with the stored
    prices and returns the quarantined (quote_id, fetch_id, reason).
    """
    store = TableStore(spark, work_root(spark, "quarantine"))
    store.seed("stock_prices", table_path(base_dir, "stock_prices"))
    return quarantine_rejects(store, _feed(spark, base_dir)).select("quote_id", "fetch_id", "reason")


def quote_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each symbol-day was fetched and how much its close moved."""
    cleaned = cleaning.clean_quote_batches(_feed(spark, base_dir))
    return revisions_of(cleaned)


def revisions_of(cleaned: DataFrame) -> DataFrame:
    """Revision statistics per (symbol, trade_date) over cleaned batches."""
    order = F.struct("fetched_at", "fetch_id")
    return cleaned.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("close").alias("n_closes"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


def late_quotes(spark: SparkSession, base_dir: str, max_days: int = 7) -> DataFrame:
    """Symbol-days first delivered more than `max_days` after the trading day."""
    cleaned = cleaning.clean_quote_batches(_feed(spark, base_dir))
    first = cleaned.groupBy("symbol", "trade_date").agg(F.min("fetched_at").alias("first_fetched_at"))
    lateness = F.datediff(F.to_date("first_fetched_at"), F.col("trade_date"))
    return first.select("symbol", "trade_date", "first_fetched_at", lateness.cast("int").alias("lateness_days")).where(
        F.col("lateness_days") > max_days
    )


def feed_symbol_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized ticker: quotes, rejects, dates covered and fetches."""
    classified = cleaning.classify_quotes(cleaning.quotes_by_batch(_feed(spark, base_dir)), "fetch_id", "quote_id")
    per_quote = classified.where(F.col("symbol").isNotNull())
    return per_quote.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_distinct("trade_date").alias("n_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("fetch_id").alias("n_fetches"),
    )


def approx_feed_coverage(spark: SparkSession, base_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Per landing day: exact quote count and sketched distinct tickers and ticker-days.

    Theta sketches keep a bounded state per day (at most 2^lg_nom_entries
    hashes) however many rows arrive, and merge map-side.  Below that many
    distinct values a sketch holds every hash and its estimate is exact;
    above it the relative standard error is about 1/sqrt(2^lg_nom_entries)
    (0.8% for the default), far inside a 5% tolerance.
    """
    feed = _feed(spark, base_dir)
    typed = feed.select(
        F.to_date("fetched_at").alias("fetch_date"),
        "quote_id",
        normalize_symbol("symbol").alias("symbol"),
        parse_trade_date("ts").alias("trade_date"),
    )
    key = F.when(F.col("trade_date").isNotNull() & F.col("symbol").isNotNull(), F.concat_ws("|", "symbol", F.col("trade_date").cast("string")))
    per_day = typed.groupBy("fetch_date").agg(
        F.theta_sketch_agg(F.col("symbol"), lg_nom_entries).alias("_s"),
        F.theta_sketch_agg(key, lg_nom_entries).alias("_k"),
    )
    exact = typed.select("fetch_date", "quote_id").distinct().groupBy("fetch_date").agg(F.count(F.lit(1)).alias("n_rows"))
    return exact.join(per_day, "fetch_date").select(
        "fetch_date",
        "n_rows",
        F.theta_sketch_estimate("_s").alias("approx_symbols"),
        F.theta_sketch_estimate("_k").alias("approx_keys"),
    )


# -- DuckDB statements of what each query returns -------------------------------------------

PARSE_QUOTE_DATES_SQL = f"""
SELECT DISTINCT quote_id, ts, {_q.trade_date('ts')} AS trade_date
FROM quote_feed WHERE {_q.trade_date('ts')} IS NOT NULL
"""

NORMALIZE_FEED_SYMBOLS_SQL = f"""
SELECT symbol AS raw_symbol, {_q.norm('symbol')} AS symbol, count(DISTINCT quote_id) AS n_rows
FROM quote_feed WHERE symbol IS NOT NULL GROUP BY symbol
"""

COERCE_QUOTE_VALUES_SQL = f"""
SELECT quote_id, open, high, low, close, adj_close, volume FROM ({_q.typed_feed()})
"""

FILL_ADJ_CLOSE_SQL = f"""
SELECT fetch_id, symbol, count(*) AS n_rows, count(*) FILTER (WHERE adj_present) AS n_adj_present,
       count(*) FILTER (WHERE adj_present) = 0 AS filled
FROM ({_q.typed_feed()}) WHERE trade_date IS NOT NULL AND symbol IS NOT NULL
GROUP BY fetch_id, symbol
"""

DROP_INCOMPLETE_QUOTES_SQL = f"""
SELECT quote_id, fetch_id, symbol, trade_date, close FROM ({_q.typed_feed()})
WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
"""

DEDUPE_QUOTES_SQL = f"""
SELECT fetch_id, symbol, trade_date, min(quote_id) AS quote_id, arg_min(close, quote_id) AS close, count(*) - 1 AS n_dropped
FROM ({DROP_INCOMPLETE_QUOTES_SQL}) GROUP BY fetch_id, symbol, trade_date
"""

CLEAN_QUOTE_BATCHES_SQL = _q.CLEAN_FEED

SCAN_QUOTES_SQL = f"""
SELECT DISTINCT quote_id, fetch_id, fetched_at, {_q.norm('symbol')} AS symbol, {_q.trade_date('ts')} AS trade_date,
       ts, open, high, low, close, adj_close, volume
FROM quote_feed
WHERE {_q.norm('symbol')} IN ('K3VD', 'Q7RT', 'X0001')
  AND {_q.trade_date('ts')} >= DATE '2024-01-01' AND {_q.trade_date('ts')} < DATE '2024-07-01'
"""

REJECTED_QUOTES_SQL = f"""
WITH t AS ({_q.typed_feed()}), kept AS ({_q.CLEAN_FEED})
SELECT quote_id, fetch_id,
  CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN symbol IS NULL THEN 'no_symbol'
       WHEN close IS NULL THEN 'no_close' ELSE 'duplicate' END AS reason
FROM t WHERE quote_id NOT IN (SELECT quote_id FROM kept)
"""

QUOTE_REVISIONS_SQL = f"""
SELECT symbol, trade_date, count(*) AS n_fetches, count(DISTINCT close) AS n_closes,
       arg_min(close, (fetched_at, fetch_id)) AS first_close, arg_max(close, (fetched_at, fetch_id)) AS last_close,
       min(close) AS min_close, max(close) AS max_close
FROM ({_q.CLEAN_FEED}) GROUP BY symbol, trade_date
"""

LATE_QUOTES_SQL = f"""
SELECT symbol, trade_date, min(fetched_at) AS first_fetched_at,
       CAST(CAST(min(fetched_at) AS DATE) - trade_date AS INTEGER) AS lateness_days
FROM ({_q.CLEAN_FEED}) GROUP BY symbol, trade_date
HAVING CAST(min(fetched_at) AS DATE) - trade_date > 7
"""

FEED_SYMBOL_PROFILE_SQL = f"""
WITH t AS ({_q.typed_feed()}), rej AS ({REJECTED_QUOTES_SQL})
SELECT symbol, count(*) AS n_quotes, count(*) FILTER (WHERE quote_id IN (SELECT quote_id FROM rej)) AS n_rejected,
       count(DISTINCT trade_date) AS n_dates, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT fetch_id) AS n_fetches
FROM t WHERE symbol IS NOT NULL GROUP BY symbol
"""
