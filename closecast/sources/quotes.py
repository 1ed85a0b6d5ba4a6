"""Reading landed daily quotes for a symbol list and a date range.

This replaces a per-run HTTP download: quotes are landed as files first and
each run reads the symbols and the half-open date range it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions import normalize_symbol, parse_trade_date
from closecast.sources.tables import QUOTE_FEED


def _iso(d) -> str:
    return (d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d))[:10]


def read_landed_quotes(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Landed long quotes in Parquet, CSV or JSON, read with the declared schema."""
    reader = spark.read.format(fmt).schema(QUOTE_FEED)
    if fmt == "csv":
        # Raw texts reach the cleaning chain unchanged, surrounding spaces included.
        reader = (reader.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def scan_quotes(feed: DataFrame, symbols: list[str], start, end) -> DataFrame:
    """Quotes of the requested symbols whose trade date lies in [start, end).

    Requested symbols are normalized; repeats and unknown tickers add
    nothing, and an empty list gives no rows with the usual columns.  One row
    per quote_id.  Besides the exact test, a plain text range on the raw stamp
    is added: every valid stamp starts with its date, so the range is implied
    by the exact test and lets the Parquet reader skip row groups.
    """
    wanted = sorted({s for s in (x.strip().upper() if x is not None else "" for x in symbols) if s})
    start_s, end_s = _iso(start), _iso(end)
    cols = ["quote_id", "fetch_id", "fetched_at", "symbol", "trade_date", "ts", "open", "high", "low", "close", "adj_close", "volume"]
    if not wanted:
        return feed.select(
            "quote_id", "fetch_id", "fetched_at", F.col("symbol"), F.lit(None).cast("date").alias("trade_date"),
            "ts", "open", "high", "low", "close", "adj_close", "volume",
        ).where(F.lit(False))
    pre = feed.where((F.col("ts") >= F.lit(start_s)) & (F.col("ts") < F.lit(end_s)))
    typed = pre.select(
        "quote_id", "fetch_id", "fetched_at",
        normalize_symbol("symbol").alias("symbol"),
        parse_trade_date("ts").alias("trade_date"),
        "ts", "open", "high", "low", "close", "adj_close", "volume",
    )
    hit = typed.where(
        F.col("symbol").isin(wanted)
        & (F.col("trade_date") >= F.lit(start_s).cast("date"))
        & (F.col("trade_date") < F.lit(end_s).cast("date"))
    )
    return hit.dropDuplicates(["quote_id"]).select(*cols)
