"""Queries over the stored layers: windows, ordering, watchlists, constraints, accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.operators import quality
from closecast.operators import watchlists as wl
from closecast.operators.sequence import sequence_rows
from closecast.plans import sqlparts as _q
from closecast.sources.tables import FORECAST_KEY, FORECAST_REQUIRED, PRICE_KEY, PRICE_REQUIRED, read_table


def lookback_prices(spark: SparkSession, base_dir: str, as_of="2024-12-31", days: int = 30) -> DataFrame:
    """Stored prices on or after as_of minus `days` calendar days (no upper bound)."""
    prices = read_table(spark, base_dir, "stock_prices")
    return prices.where(F.col("trade_date") >= F.date_sub(F.lit(str(as_of)[:10]).cast("date"), int(days)))


def usable_closes(prices: DataFrame) -> DataFrame:
    """One close per symbol and trade_date: only finite ones count, and of a date stored twice the latest load."""
    finite = prices.where("close is not null and not isnan(close) and abs(close) < double('infinity')")
    return finite.groupBy("symbol", "trade_date").agg(F.max_by("close", F.struct("load_ts", "close")).alias("close"))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return of each stored date against the nearest earlier one, the basis for watching volatility.

    Dates are made unique first, so a symbol's window is bounded by the calendar.
    """
    closes = usable_closes(read_table(spark, base_dir, "stock_prices"))
    dates = Window.partitionBy("symbol").orderBy("trade_date")
    before = closes.withColumn("prev_date", F.lag("trade_date").over(dates)).withColumn("prev_close", F.lag("close").over(dates))
    change = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return before.where("prev_date is not null").withColumn("daily_return", change)


#: Returns that a day's volatility is measured over: those of a trading month.
VOLATILITY_ROWS = 21


def volatility(returns: DataFrame, rows: int = VOLATILITY_ROWS) -> DataFrame:
    """Each return against the standard deviation of the `rows` returns before it.

    `returns` has one row per symbol and trade_date; null returns don't count.
    Rows are counted, not days, so gaps don't shorten the frame, and dates with
    fewer earlier returns are left out.  `score` is null where the earlier
    returns are all equal.
    """
    before = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-rows, -1)
    value = F.col("daily_return")
    # Rounding could leave a little where equal returns have no deviation.
    deviation = F.when(F.min(value).over(before) == F.max(value).over(before), 0.0).otherwise(F.stddev_samp(value).over(before))
    framed = returns.where(value.isNotNull()).select(
        "symbol", "trade_date", "daily_return", deviation.alias("volatility"), F.count(value).over(before).alias("_earlier")
    )
    return framed.where(F.col("_earlier") == rows).drop("_earlier").withColumn("score", F.when(F.col("volatility") != 0, value / F.col("volatility")))


def volatility_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each day's return was against the symbol's volatility over the trading month before."""
    return volatility(daily_returns(spark, base_dir))


def sort_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices numbered in order of symbol, trade_date, load_ts, close (nulls first).

    The position is computed without a single-task global window: rows are
    range-partitioned on the ordering, numbered within each partition and
    offset by the row counts of the partitions before it.
    """
    prices = read_table(spark, base_dir, "stock_prices")
    order = [F.col("symbol").asc_nulls_first(), F.col("trade_date").asc_nulls_first(),
             F.col("load_ts").asc_nulls_first(), F.col("close").asc_nulls_first()]
    numbered = sequence_rows(prices, order, seq_col="position")
    return numbered.select("position", "trade_date", "symbol", "open", "high", "low", "close", "adj_close", "volume", "load_ts")


def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays inside each symbol's stored history that have no stored price.

    One row per symbol and missing Monday-to-Friday date strictly between the
    symbol's first and last stored dates, exchange holidays included
    (`backfill_price_gaps` leaves those out).  It tells a refetch what to request.  Each
    symbol's calendar is expanded only between its own end points, so the
    work grows with the stored span, and the anti-join runs on (symbol, date).
    """
    prices = read_table(spark, base_dir, "stock_prices").select("symbol", "trade_date").where(F.col("trade_date").isNotNull())
    span = prices.groupBy("symbol").agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    days = span.where(F.datediff("_last", "_first") > 1).select(
        "symbol", F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("trade_date")
    )
    weekdays = days.where(F.weekday("trade_date") < 5)
    return weekdays.join(prices.distinct(), ["symbol", "trade_date"], "left_anti")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return wl.parse_watchlists(read_table(spark, base_dir, "watchlists"))


def parse_watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watchlist's clean ticker list with its effective lookback and horizon."""
    return _parsed(spark, base_dir)


def watchlist_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per watchlist and distinct ticker, with first position and count."""
    return wl.watchlist_members(_parsed(spark, base_dir))


def unmatched_watchlist_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist entries with no stored price at all."""
    members = wl.watchlist_members(_parsed(spark, base_dir))
    stored = read_table(spark, base_dir, "stock_prices").select("symbol").distinct()
    return members.join(stored, "symbol", "left_anti").select("watchlist_id", "symbol")


def watchlist_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prices of symbols on any watchlist, each stored row once."""
    prices = read_table(spark, base_dir, "stock_prices")
    return wl.restrict_symbols(prices, wl.watched_symbols(_parsed(spark, base_dir)))


def price_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required-column and primary-key checks of the stored price table."""
    prices = read_table(spark, base_dir, "stock_prices")
    return quality.constraint_report(prices, not_null=PRICE_REQUIRED, key=PRICE_KEY)


def forecast_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required-column, horizon-range and primary-key checks of the forecast history."""
    fc = read_table(spark, base_dir, "price_forecasts")
    return quality.constraint_report(fc, not_null=FORECAST_REQUIRED, key=FORECAST_KEY, ranges={"horizon_d": (1, 99999)})


def _actuals(prices: DataFrame) -> DataFrame:
    """One usable actual close per (symbol, date): latest load, then larger close."""
    usable = prices.where(F.col("close").isNotNull() & ~F.isnan("close"))
    return usable.groupBy("symbol", "trade_date").agg(
        F.max_by("close", F.struct("load_ts", "close")).alias("actual_close")
    )


def scored_forecasts(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stored forecasts joined with the actual close that later arrived."""
    actual = _actuals(prices).withColumnRenamed("trade_date", "ts")
    j = forecasts.join(actual, ["symbol", "ts"], "inner")
    err = F.col("predicted_close") - F.col("actual_close")
    return j.select(
        "symbol", "ts", "model_name", "trained_at", "predicted_close", "actual_close",
        err.alias("error"),
        F.when(F.col("actual_close") != 0, F.abs(err) / F.abs(F.col("actual_close"))).alias("abs_pct_error"),
        F.datediff(F.col("ts"), F.to_date("trained_at")).cast("int").alias("lead_days"),
    )


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored forecast that has an actual close, with its error and lead time."""
    return scored_forecasts(read_table(spark, base_dir, "stock_prices"), read_table(spark, base_dir, "price_forecasts"))


def forecast_accuracy_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per model and lead time: count, mae, mape and bias."""
    scored = forecast_vs_actual(spark, base_dir)
    return scored.groupBy("model_name", "lead_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("abs_pct_error").alias("mape"),
        F.avg("error").alias("bias"),
    )


def latest_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rows of each symbol and model's most recent training run."""
    fc = read_table(spark, base_dir, "price_forecasts")
    latest = fc.groupBy("symbol", "model_name").agg(F.max("trained_at").alias("trained_at"))
    return fc.join(latest, ["symbol", "model_name", "trained_at"], "left_semi")


# -- DuckDB statements of what each query returns -------------------------------------------

LOOKBACK_PRICES_SQL = "SELECT * FROM stock_prices WHERE trade_date >= DATE '2024-12-01'"

SORT_PRICES_SQL = """
SELECT row_number() OVER (ORDER BY symbol NULLS FIRST, trade_date NULLS FIRST, load_ts NULLS FIRST, close NULLS FIRST) AS position, *
FROM stock_prices
"""

PARSE_WATCHLISTS_SQL = _q.parsed_watchlists()

WATCHLIST_MEMBERS_SQL = f"""
SELECT watchlist_id, symbol, CAST(min(pos) AS INTEGER) AS position, CAST(count(*) AS INTEGER) AS n_times
FROM (SELECT watchlist_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS pos FROM ({_q.parsed_watchlists()}))
GROUP BY watchlist_id, symbol
"""

UNMATCHED_WATCHLIST_SYMBOLS_SQL = f"""
SELECT watchlist_id, symbol FROM ({WATCHLIST_MEMBERS_SQL}) m
WHERE symbol NOT IN (SELECT symbol FROM stock_prices)
"""

WATCHLIST_PRICES_SQL = f"SELECT * FROM stock_prices WHERE symbol IN ({_q.watched_symbols()})"

PRICE_CONSTRAINT_REPORT_SQL = """
SELECT 'not_null:trade_date' AS check_name, count(*) FILTER (WHERE trade_date IS NULL) AS violations,
       count(*) FILTER (WHERE trade_date IS NULL) AS rows_involved FROM stock_prices
UNION ALL
SELECT 'not_null:symbol', count(*) FILTER (WHERE symbol IS NULL), count(*) FILTER (WHERE symbol IS NULL) FROM stock_prices
UNION ALL
SELECT 'key:symbol,trade_date', count(*), coalesce(sum(n), 0)
FROM (SELECT symbol, trade_date, count(*) AS n FROM stock_prices GROUP BY ALL HAVING count(*) > 1)
"""

FORECAST_CONSTRAINT_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'not_null:{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS violations, count(*) FILTER (WHERE {c} IS NULL) AS rows_involved FROM price_forecasts"
     for c in ("symbol", "ts", "predicted_close", "model_name", "trained_at", "horizon_d")]
    + ["SELECT 'range:horizon_d', count(*) FILTER (WHERE horizon_d < 1 OR horizon_d > 99999), count(*) FILTER (WHERE horizon_d < 1 OR horizon_d > 99999) FROM price_forecasts",
       "SELECT 'key:symbol,ts,model_name', count(*), coalesce(sum(n), 0) FROM (SELECT symbol, ts, model_name, count(*) AS n FROM price_forecasts GROUP BY ALL HAVING count(*) > 1)"]
)

FORECAST_VS_ACTUAL_SQL = f"""
WITH a AS (
  SELECT symbol, trade_date, arg_max(close, (load_ts, close)) AS actual_close
  FROM stock_prices WHERE close IS NOT NULL AND NOT {_q.non_finite('close')} GROUP BY symbol, trade_date)
SELECT f.symbol, f.ts, f.model_name, f.trained_at, f.predicted_close, a.actual_close,
       f.predicted_close - a.actual_close AS error,
       CASE WHEN a.actual_close <> 0 THEN abs(f.predicted_close - a.actual_close) / abs(a.actual_close) END AS abs_pct_error,
       CAST(f.ts - CAST(f.trained_at AS DATE) AS INTEGER) AS lead_days
FROM price_forecasts f JOIN a ON a.symbol = f.symbol AND a.trade_date = f.ts
"""

FORECAST_ACCURACY_BY_LEAD_SQL = f"""
SELECT model_name, lead_days, count(*) AS n, avg(abs(error)) AS mae, avg(abs_pct_error) AS mape, avg(error) AS bias
FROM ({FORECAST_VS_ACTUAL_SQL}) GROUP BY model_name, lead_days
"""

LATEST_FORECAST_RUN_SQL = """
SELECT * FROM price_forecasts f
WHERE trained_at = (SELECT max(trained_at) FROM price_forecasts g WHERE g.symbol = f.symbol AND g.model_name = f.model_name)
"""

PRICE_GAPS_SQL = """
WITH s AS (SELECT symbol, min(trade_date) AS first_d, max(trade_date) AS last_d FROM stock_prices
           WHERE trade_date IS NOT NULL GROUP BY symbol),
d AS (SELECT symbol, CAST(g AS DATE) AS trade_date FROM s,
      generate_series(s.first_d + 1, s.last_d - 1, INTERVAL 1 DAY) t(g) WHERE s.last_d - s.first_d > 1)
SELECT symbol, trade_date FROM d
WHERE isodow(trade_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.symbol = d.symbol AND p.trade_date = d.trade_date)
"""

USABLE_CLOSES_SQL = f"""
SELECT symbol, trade_date, close FROM stock_prices WHERE close IS NOT NULL AND NOT {_q.non_finite('close')}
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC) = 1
"""

DAILY_RETURNS_SQL = f"""
WITH c AS ({USABLE_CLOSES_SQL}),
p AS (SELECT *, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close FROM c WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return FROM p WHERE prev_date IS NOT NULL
"""

VOLATILITY_MONITOR_SQL = f"""
WITH r AS (SELECT symbol, trade_date, daily_return FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL),
v AS (SELECT *, count(*) OVER w AS earlier, CASE WHEN min(daily_return) OVER w = max(daily_return) OVER w THEN 0 ELSE stddev_samp(daily_return) OVER w END AS volatility
      FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))
SELECT symbol, trade_date, daily_return, volatility, daily_return / nullif(volatility, 0) AS score FROM v WHERE earlier = 21
"""
