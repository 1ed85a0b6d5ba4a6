"""Prices as they were known at a moment: versions of each quote, and backtests that use no later knowledge."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.operators import cleaning
from closecast.operators import forecast as fc
from closecast.plans import sqlparts as _q
from closecast.plans.forecasting import HORIZON, LOOKBACK_DAYS
from closecast.sources.store import checkpoint_base
from closecast.sources.tables import read_table

VALUES = [*cleaning.MEASURES, "volume"]


def versions_of(cleaned: DataFrame) -> DataFrame:
    """Each symbol and date's successive prices with the time span in which they were the latest.

    `cleaned` has one row per fetch, symbol and trade_date.  Of fetches with the
    same stamp the largest fetch_id counts.  A refetch that changes nothing
    starts no version; values that come back after a change do.  Rows are moved
    once, by symbol and date, so a ticker with a long history is spread.
    """
    key = ["symbol", "trade_date"]
    fetches = cleaned.repartition(*key).groupBy(*key, "fetched_at").agg(F.max(F.struct("fetch_id", *VALUES)).alias("_row")).select(*key, "fetched_at", "_row.*")
    order = Window.partitionBy(*key).orderBy("fetched_at")
    values = F.struct(*VALUES)
    before = F.lag(values).over(order)
    # A struct of values is never null itself, so only the first row has none before it.
    started = fetches.withColumn("_starts", before.isNull() | ~before.eqNullSafe(values)).where("_starts")
    return started.select(
        *key, F.row_number().over(order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"), "fetch_id", *VALUES,
    )


def price_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each landed quote, so that prices can be read as known at any moment."""
    return versions_of(cleaning.clean_quote_batches(read_table(spark, base_dir, "quote_feed")))


#: The first day of each month of the year that is tested.
MONTHS_2024 = [dt.date(2024, month, 1) for month in range(1, 13)]


def backtest_versions(versions: DataFrame, runs: Sequence[dt.date], lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Errors of the drift forecasts that each run would have made, against the latest closes.

    A run trains on the versions that were valid just before its day began, and
    on trade dates from `lookback_days` before it.  Each version is copied once
    for each run that knew it; fits are then combined before they are moved.
    `naive_mae` is the error of repeating the last known close.
    """
    known = F.filter(F.array(*(F.lit(r) for r in runs)), lambda day: (
        (F.col("valid_from") < day.cast("timestamp_ntz")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day.cast("timestamp_ntz")))
        & (F.col("trade_date") < day) & (F.col("trade_date") >= F.date_sub(day, lookback_days))
    ))
    training = versions.select("symbol", "trade_date", "close", F.explode(known).alias("as_of")).withColumn("series", F.struct("as_of", "symbol"))
    fit = fc.fit_drift(fc.series_summary(training, "series"), "series")
    fit = fit.withColumns({"known_date": F.col("last_date"), "known_close": F.col("last_close")})
    predicted = fc.drift_horizon(fit, horizon, "daily", "series").select("series.*", "known_date", "known_close", "ts", "forecast")
    actual = versions.where("valid_to is null").select("symbol", F.col("trade_date").alias("ts"), "close")
    return predicted.join(actual, ["symbol", "ts"]).groupBy("as_of", "symbol", F.col("known_date").alias("last_date")).agg(
        F.count("*").alias("n_scored"),
        F.avg(F.abs(F.col("forecast") - F.col("close"))).alias("mae"),
        F.avg(F.abs(F.col("known_close") - F.col("close"))).alias("naive_mae"),
    )


def backtest_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly drift backtests on prices as known at the time, so that later revisions can't flatter them."""
    checkpoint_base(spark)
    versions = price_versions(spark, base_dir).select("symbol", "trade_date", "valid_from", "valid_to", "close").checkpoint()
    return backtest_versions(versions, MONTHS_2024)


# -- DuckDB statements of what each query returns -------------------------------------------

_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in VALUES)

PRICE_VERSIONS_SQL = f"""
WITH f AS (SELECT * FROM ({_q.CLEAN_FEED}) QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, fetched_at ORDER BY fetch_id DESC) = 1),
s AS (SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS starts FROM f WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY fetched_at))
SELECT symbol, trade_date, CAST(row_number() OVER v AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       fetch_id, {", ".join(VALUES)}
FROM s WHERE starts WINDOW v AS (PARTITION BY symbol, trade_date ORDER BY fetched_at)
"""

BACKTEST_AS_KNOWN_SQL = f"""
WITH c AS MATERIALIZED ({_q.CLEAN_FEED}),
r AS (SELECT CAST(g AS DATE) AS as_of FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(g)),
k AS (SELECT as_of, symbol, trade_date, arg_max(close, (fetched_at, fetch_id)) AS close FROM c JOIN r
      ON fetched_at < as_of AND trade_date < as_of AND trade_date >= as_of - {LOOKBACK_DAYS} GROUP BY ALL),
f AS ({_q.fit("SELECT * FROM k", series="as_of, symbol")}),
a AS (SELECT symbol, trade_date, arg_max(close, (fetched_at, fetch_id)) AS close FROM c GROUP BY ALL)
SELECT as_of, f.symbol, last_date, count(*) AS n_scored,
       avg(abs(last_close + slope * CAST(trade_date - last_date AS DOUBLE) - close)) AS mae, avg(abs(last_close - close)) AS naive_mae
FROM f JOIN a ON a.symbol = f.symbol AND a.trade_date > f.last_date AND a.trade_date <= f.last_date + {HORIZON} GROUP BY ALL
"""
