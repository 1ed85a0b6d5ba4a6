"""Watchlists: symbol sets with their own run settings.

A watchlist's raw text is parsed once into a clean array of tickers.  The
union of all entries is the symbol set the daily jobs work on; it is reduced
to distinct tickers before any join, so a ticker listed many times or on many
watchlists never multiplies stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions import normalize_symbol, parse_symbol_list
from closecast.operators.split_join import join_split

DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_HORIZON_DAYS = 14

# Rows of watchlists that a task writes on average, in some seconds.
PAIRS_A_TASK = 5_000_000


def parse_watchlists(watchlists: DataFrame, default_lookback: int = DEFAULT_LOOKBACK_DAYS, default_horizon: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """One row per watchlist: parsed ticker array and effective settings."""
    return watchlists.select(
        "watchlist_id",
        parse_symbol_list("symbols_raw").alias("symbols"),
        F.coalesce(F.col("lookback_days"), F.lit(default_lookback)).cast("int").alias("lookback_days"),
        F.coalesce(F.col("horizon_days"), F.lit(default_horizon)).cast("int").alias("horizon_days"),
    )


def watchlist_members(parsed: DataFrame) -> DataFrame:
    """One row per watchlist and distinct ticker, with first position and count."""
    exploded = parsed.select("watchlist_id", F.posexplode("symbols").alias("pos", "symbol"))
    return exploded.groupBy("watchlist_id", "symbol").agg(
        (F.min("pos") + 1).cast("int").alias("position"),
        F.count(F.lit(1)).cast("int").alias("n_times"),
    )


def watched_symbols(parsed: DataFrame) -> DataFrame:
    """Distinct tickers over all watchlists (single column `symbol`)."""
    return parsed.select(F.explode("symbols").alias("symbol")).distinct()


def symbol_set(spark, symbols: list[str]) -> DataFrame:
    """A requested symbol list as a distinct, normalized one-column frame."""
    df = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return df.select(normalize_symbol("symbol").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def restrict_symbols(df: DataFrame, symbols: DataFrame, col: str = "symbol") -> DataFrame:
    """Rows whose symbol is in the set; a repeated entry never repeats rows."""
    return df.join(symbols.select(F.col("symbol").alias(col)).distinct(), col, "left_semi")


def join_members(members: DataFrame, rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows of each watchlist's symbols: every pair of a `members` row and a row of its `symbol`.

    A ticker can stand on most lists; its lists are then spread over many tasks.
    `tasks` fixes how many tasks share the pairs; otherwise Spark chooses.
    """
    return join_split(members, rows, "symbol", "watchlist_id", members.groupBy("symbol").agg(F.count("*").alias("n")), tasks)


def tasks_for_pairs(members: DataFrame, rows: DataFrame) -> int:
    """Enough tasks for `join_members` that each returns PAIRS_A_TASK rows on average, or fewer."""
    lists = members.groupBy("symbol").agg(F.count("*").alias("lists"))
    pairs = rows.groupBy("symbol").agg(F.count("*").alias("n")).join(lists, "symbol").agg(F.sum(F.col("n") * F.col("lists"))).first()[0] or 0
    return max(members.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS_A_TASK))
