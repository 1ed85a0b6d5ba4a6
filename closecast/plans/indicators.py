"""What charts show beside prices: moving averages, strength, forecast ranges and watchlists as portfolios."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.operators import forecast as fc
from closecast.operators import watchlists as wl
from closecast.plans import sqlparts as _q
from closecast.plans.forecasting import AS_OF, DRIFT_FORECAST_SQL, FIT_DRIFT_SQL, HORIZON, LOOKBACK_DAYS, training_rows, watched
from closecast.plans.reports import DAILY_RETURNS_SQL, USABLE_CLOSES_SQL, daily_returns, usable_closes
from closecast.sources.tables import read_table

AVERAGE_ROWS = 50
STRENGTH_ROWS = 14


def relative_strength(closes: pd.Series, rows: int = STRENGTH_ROWS) -> pd.Series:
    """The relative strength index of closes in date order, with smoothed gains and losses.

    The first `rows` changes are averaged plainly; each later one then counts
    one part in `rows`.  Null before that, and where no close has changed.
    """
    if len(closes) <= rows:
        return pd.Series(float("nan"), index=closes.index)
    change = closes.diff()

    def smoothed(moves: pd.Series) -> pd.Series:
        seeded = moves.iloc[rows:].copy()
        seeded.iloc[0] = moves.iloc[1 : rows + 1].mean()
        return seeded.ewm(alpha=1 / rows, adjust=False).mean()

    gain, loss = smoothed(change.clip(lower=0)), smoothed(-change.clip(upper=0))
    return (100 * (gain / (gain + loss))).reindex(closes.index)


def indicators(closes: DataFrame, average_rows: int = AVERAGE_ROWS, strength_rows: int = STRENGTH_ROWS) -> DataFrame:
    """Moving average and relative strength index for each row of `closes` (symbol, trade_date, close).

    Dates must be unique within a symbol, which bounds a symbol's rows by the
    calendar.  The index depends on its own value of the day before, which no
    window function can express, so symbols go through pandas one by one; both
    steps share one shuffle.
    """
    frame = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1 - average_rows, 0)
    average = F.when(F.count("close").over(frame) == average_rows, F.avg("close").over(frame))
    averaged = closes.select("symbol", "trade_date", "close", average.alias(f"sma_{average_rows}"))

    def add_strength(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", ignore_index=True)
        return rows.assign(strength=relative_strength(rows["close"], strength_rows))

    return averaged.groupBy("symbol").applyInPandas(
        add_strength, f"symbol string, trade_date date, close double, sma_{average_rows} double, strength double"
    ).withColumnRenamed("strength", f"rsi_{strength_rows}")


def price_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-date moving average and 14-date relative strength index of every stored symbol and date."""
    return indicators(usable_closes(read_table(spark, base_dir, "stock_prices")))


#: Standard deviations on each side that hold 95 of 100 values of a normal distribution.
BAND_WIDTH = 1.96


def drift_bands(rows: DataFrame, horizon: int = HORIZON, width: float = BAND_WIDTH) -> DataFrame:
    """Drift forecasts of the fit series in `rows`, each with the range in which the close should lie.

    The closes' moves off the drift line, for each day that they took, give the
    variance of one day.  It grows with the step, and by the line's own
    uncertainty, which is greater the shorter the history is.  A series of two
    dates lies on its line, so it has no range.  Days are combined before they
    are moved, so a symbol's window is bounded by the lookback.
    """
    days = fc.series_days(rows)
    fit = fc.fit_drift(fc.summarize_days(days))
    dates = Window.partitionBy("symbol").orderBy("trade_date")
    took = F.datediff("trade_date", F.lag("trade_date").over(dates))
    off_line = F.col("_v") - F.lag("_v").over(dates) - F.col("slope") * took
    moves = days.join(fit, "symbol").select(*fit.columns, (off_line * off_line / took).alias("_move"))
    varied = moves.groupBy(*fit.columns).agg((F.sum("_move") / F.nullif(F.count("_move") - 1, F.lit(0))).alias("_variance"))
    stepped = fc.drift_horizon(varied.withColumn("_days", F.datediff("last_date", "first_date")), horizon)
    half = width * F.sqrt(F.col("_variance") * F.col("step") * (1 + F.col("step") / F.col("_days")))
    return stepped.select("symbol", "ts", "step", "forecast", (F.col("forecast") - half).alias("lower"), (F.col("forecast") + half).alias("upper"))


def forecast_bands(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each watched symbol's drift forecast with the range that should hold the close 95 times in 100."""
    return drift_bands(training_rows(read_table(spark, base_dir, "stock_prices"), watched(spark, base_dir), as_of, lookback_days))


def portfolio_index(returns: DataFrame, parsed: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each watchlist as an equally weighted portfolio, from 100 before the first date of its own lookback.

    `parsed` are the lists with their symbols and lookback_days.  Members
    without a return on a day are left out on that day.  A symbol's returns go
    to its lists by the month, and are taken apart once a list's are together.
    """
    until = F.lit(str(as_of)[:10]).cast("date")
    members = parsed.select("watchlist_id", F.explode(F.array_distinct("symbols")).alias("symbol"), "lookback_days")
    recent = returns.where(F.col("daily_return").isNotNull() & (F.col("trade_date") < until)).select("symbol", "trade_date", "daily_return")
    days = recent.groupBy("symbol", F.last_day("trade_date").alias("month_end")).agg(F.collect_list(F.struct("trade_date", "daily_return")).alias("_days"))
    months = days.select("symbol", "month_end", F.col("_days.trade_date").alias("trade_date"), F.col("_days.daily_return").alias("daily_return"))
    since = F.date_sub(until, F.col("lookback_days"))
    held = wl.join_members(members, months).where(F.col("month_end") >= since).repartition("watchlist_id", "month_end")
    held = held.select("watchlist_id", "month_end", "lookback_days", F.inline(F.arrays_zip("trade_date", "daily_return"))).where(F.col("trade_date") >= since)
    daily = held.groupBy("watchlist_id", "month_end", "trade_date").agg(F.count("*").alias("n_symbols"), F.avg("daily_return").alias("portfolio_return"))
    so_far = Window.partitionBy("watchlist_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.drop("month_end").withColumn("index_value", 100 * F.product(1 + F.col("portfolio_return")).over(so_far))


def watchlist_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily return and index value of every watchlist over its own lookback."""
    return portfolio_index(daily_returns(spark, base_dir), wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))


# -- DuckDB statements of what each query returns -------------------------------------------

PRICE_INDICATORS_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (
  SELECT symbol, trade_date, close, row_number() OVER w AS n, close - lag(close) OVER w AS move,
         CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
  FROM ({USABLE_CLOSES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
s AS (
  SELECT symbol, CAST(15 AS BIGINT) AS n, avg(greatest(move, 0)) AS g, avg(greatest(-move, 0)) AS l FROM c WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
  UNION ALL
  SELECT c.symbol, c.n, (13 * g + greatest(move, 0)) / 14, (13 * l + greatest(-move, 0)) / 14 FROM s JOIN c ON c.symbol = s.symbol AND c.n = s.n + 1)
SELECT c.symbol, trade_date, close, sma_50, CASE WHEN g + l > 0 THEN 100 * (g / (g + l)) END AS rsi_14 FROM c LEFT JOIN s USING (symbol, n)
"""

FORECAST_BANDS_SQL = f"""
WITH f AS ({FIT_DRIFT_SQL}),
p AS (SELECT symbol, trade_date - lag(trade_date) OVER w AS d, close - lag(close) OVER w AS rise FROM ({_q.training()}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
v AS (SELECT f.symbol, any_value(last_date - first_date) AS days, sum((rise - slope * d) ** 2 / d) / nullif(count(d) - 1, 0) AS v
      FROM f JOIN p USING (symbol) GROUP BY f.symbol)
SELECT symbol, ts, step, forecast, forecast - 1.96 * sqrt(v * step * (1 + step / days)) AS lower, forecast + 1.96 * sqrt(v * step * (1 + step / days)) AS upper
FROM ({DRIFT_FORECAST_SQL}) JOIN v USING (symbol)
"""

WATCHLIST_INDEX_SQL = f"""
WITH m AS (SELECT DISTINCT watchlist_id, symbol, lookback_days FROM ({_q.parsed_watchlists()}) p, unnest(p.symbols) AS u(symbol)),
d AS (SELECT watchlist_id, trade_date, count(*) AS n_symbols, avg(daily_return) AS portfolio_return
      FROM m JOIN ({DAILY_RETURNS_SQL}) r USING (symbol)
      WHERE daily_return IS NOT NULL AND trade_date < DATE '2025-01-01' AND trade_date >= DATE '2025-01-01' - lookback_days GROUP BY ALL)
SELECT *, 100 * product(1 + portfolio_return) OVER (PARTITION BY watchlist_id ORDER BY trade_date) AS index_value FROM d
"""
