"""Forecasting queries: training input, drift fits, horizons, learned model, backtests.

The training input of a run is the stored prices of the watched symbols
within the lookback window before the as-of date, with a non-null close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import forecast as fc
from closecast.operators import learned
from closecast.operators import publish as pub
from closecast.operators import watchlists as wl
from closecast.plans import sqlparts as _q
from closecast.sources.tables import read_table

AS_OF = "2025-01-01"
LOOKBACK_DAYS = 365
HORIZON = 14


def lookback_cutoff(as_of, days: int):
    """First date of a lookback of `days` calendar days before `as_of`."""
    return F.date_sub(F.lit(str(as_of)[:10]).cast("date"), int(days))


def training_rows(prices: DataFrame, watched: DataFrame, as_of, lookback_days: int, bounded: bool = True) -> DataFrame:
    """Stored rows of watched symbols in [as_of - lookback, as_of) with a close.

    With `bounded` false there is no upper date bound (rows after as_of stay),
    as in the plain training-series projection.  NaN closes are not null and
    stay; the forecaster reports them.
    """
    rows = prices.where(F.col("trade_date") >= lookback_cutoff(as_of, lookback_days))
    if bounded:
        rows = rows.where(F.col("trade_date") < F.lit(str(as_of)[:10]).cast("date"))
    rows = rows.where(F.col("close").isNotNull())
    return wl.restrict_symbols(rows, watched)


def watched(spark: SparkSession, base_dir: str) -> DataFrame:
    return wl.watched_symbols(wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))


def _training(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    prices = read_table(spark, base_dir, "stock_prices")
    return training_rows(prices, watched(spark, base_dir), as_of, lookback_days)


def training_series(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The forecaster's input: (series, midnight ts, close) of watched symbols."""
    prices = read_table(spark, base_dir, "stock_prices")
    rows = training_rows(prices, watched(spark, base_dir), as_of, lookback_days, bounded=False)
    return rows.select(
        F.col("symbol").alias("series"),
        F.col("trade_date").cast("timestamp_ntz").alias("ts"),
        "close",
    )


def unfit_series_report(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Series the run skips, with the first reason that applies."""
    return fc.unfit_series(fc.series_summary(_training(spark, base_dir, as_of, lookback_days)))


def fit_drift(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Drift line of every fit watched series."""
    return fc.fit_drift(fc.series_summary(_training(spark, base_dir, as_of, lookback_days)))


def drift_forecast(spark: SparkSession, base_dir: str, horizon: int = HORIZON, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Drift predictions for the calendar days after each series' last date."""
    fit = fit_drift(spark, base_dir, as_of, lookback_days)
    return fc.drift_horizon(fit, horizon, "daily")


def drift_forecast_weekdays(spark: SparkSession, base_dir: str, horizon: int = HORIZON, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Drift predictions for the next Monday-to-Friday dates of each series."""
    fit = fit_drift(spark, base_dir, as_of, lookback_days)
    return fc.drift_horizon(fit, horizon, "weekdays")


def closes_with_drift_forecast(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Each watched symbol's recent closes followed by its drift forecast (no writes)."""
    prices = read_table(spark, base_dir, "stock_prices")
    symbols = watched(spark, base_dir)
    actual = training_rows(prices, symbols, as_of, lookback_days, bounded=False)
    fit = fc.fit_drift(fc.series_summary(training_rows(prices, symbols, as_of, lookback_days)))
    pred = fc.drift_horizon(fit, horizon, "daily")
    forecast_part = pred.select(
        "symbol", "ts", F.col("forecast").alias("close"), F.lit(pub.FORECAST).alias("source"), F.lit(fc.DRIFT).alias("model_name")
    )
    return pub.tag_actuals(actual).unionByName(forecast_part)


def fit_gbt(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Train the gradient-boosted tree model over all watched series.

    The model is saved under a fresh store, replacing any previous model
    there.  Returns the model's description: one row per feature with its
    importance, plus the number of training examples and trees.
    """
    from closecast.plans.jobs import save_model
    from closecast.sources.store import TableStore, work_root

    rows = _training(spark, base_dir, as_of, lookback_days)
    fitted = learned.fit_gbt(rows, fc.series_summary(rows), horizon)
    save_model(TableStore(spark, work_root(spark, "gbt-model")), fitted)
    return learned.describe(spark, fitted)


def gbt_forecast(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Learned-model predictions for the calendar days after each series' last date."""
    rows = _training(spark, base_dir, as_of, lookback_days)
    summary = fc.series_summary(rows)
    fitted = learned.fit_gbt(rows, summary, horizon)
    return learned.forecast(fitted, rows, summary, horizon)


def backtest_drift(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS, holdout: int = 14) -> DataFrame:
    """Drift errors per series on its last `holdout` dates."""
    return fc.score_drift_holdout(_training(spark, base_dir, as_of, lookback_days), holdout)


def backtest_gbt(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS, holdout: int = 14) -> DataFrame:
    """Learned-model and drift errors side by side on the same holdout."""
    rows = _training(spark, base_dir, as_of, lookback_days)
    return learned.backtest(rows, holdout)


def forecast_per_watchlist(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Drift forecasts of each watchlist's symbols with its own lookback and horizon.

    A fit depends only on (symbol, lookback), so fits are computed once per
    distinct pair and then joined to the watchlists: stored rows are never
    copied per watchlist, however many lists share a ticker.  The longest
    lookback bounds what is read.
    """
    parsed = wl.parse_watchlists(read_table(spark, base_dir, "watchlists"))
    members = parsed.select(
        "watchlist_id", F.explode("symbols").alias("symbol"), "lookback_days", "horizon_days"
    ).where(F.col("horizon_days") >= 1).distinct()
    pairs = members.select("symbol", "lookback_days").distinct()
    prices = read_table(spark, base_dir, "stock_prices")
    as_of_date = F.lit(str(as_of)[:10]).cast("date")
    longest = pairs.agg(F.max("lookback_days")).first()[0] or 0
    recent = prices.where(F.col("close").isNotNull() & (F.col("trade_date") < as_of_date) & (F.col("trade_date") >= F.date_sub(as_of_date, longest)))
    days = (
        fc.series_days(wl.restrict_symbols(recent, pairs.select("symbol").distinct()))
        .join(pairs, "symbol", "inner")
        .where(F.col("trade_date") >= F.date_sub(as_of_date, F.col("lookback_days")))
        .withColumn("series", F.struct("symbol", "lookback_days"))
    )
    fit = fc.fit_drift(fc.summarize_days(days, series_col="series"), series_col="series")
    fit = fit.select("series.symbol", "series.lookback_days", "first_date", "first_close", "last_date", "last_close", "n_points", "slope")
    joined = members.join(fit, ["symbol", "lookback_days"], "inner")
    pred = fc.drift_horizon(joined, 0, "daily", horizon_col="horizon_days")
    return pred.select(
        "watchlist_id", "symbol", "ts", F.col("forecast").alias("predicted_close"), F.col("horizon_days").cast("int").alias("horizon_d")
    )



# -- DuckDB statements of what each query returns -------------------------------------------

_TRAIN = _q.training()

TRAINING_SERIES_SQL = f"""
SELECT symbol AS series, CAST(trade_date AS TIMESTAMP) AS ts, close FROM ({_q.training(bounded=False)})
"""

UNFIT_SERIES_REPORT_SQL = f"SELECT symbol, reason, n_rows FROM ({_q.summary(_TRAIN)}) WHERE reason IS NOT NULL"

FIT_DRIFT_SQL = _q.fit(_TRAIN)

DRIFT_FORECAST_SQL = _q.drift_daily(FIT_DRIFT_SQL)

DRIFT_FORECAST_WEEKDAYS_SQL = _q.drift_weekdays(FIT_DRIFT_SQL)

CLOSES_WITH_DRIFT_FORECAST_SQL = f"""
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name FROM ({_q.training(bounded=False)})
UNION ALL
SELECT symbol, ts, forecast AS close, 'FORECAST' AS source, 'DRIFT' AS model_name FROM ({DRIFT_FORECAST_SQL})
"""

BACKTEST_DRIFT_SQL = f"""
WITH tr AS ({_TRAIN}),
r AS (SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS k,
             count(*) OVER (PARTITION BY symbol) AS nd FROM (SELECT DISTINCT symbol, trade_date FROM tr)),
sp AS (SELECT tr.*, r.k <= 14 AS held FROM tr JOIN r USING (symbol, trade_date) WHERE r.nd >= 16),
f AS ({_q.fit("SELECT * FROM sp WHERE NOT held")})
SELECT sp.symbol, count(*) AS n_holdout,
       avg(abs(f.last_close + f.slope * (sp.trade_date - f.last_date) - sp.close)) AS mae,
       avg(CASE WHEN sp.close <> 0 THEN abs(f.last_close + f.slope * (sp.trade_date - f.last_date) - sp.close) / abs(sp.close) END) AS mape
FROM sp JOIN f USING (symbol)
WHERE sp.held AND NOT {_q.non_finite('sp.close')}
GROUP BY sp.symbol
"""

FORECAST_PER_WATCHLIST_SQL = f"""
WITH m AS (SELECT DISTINCT watchlist_id, symbol, lookback_days, horizon_days
           FROM ({_q.parsed_watchlists()}) p, unnest(p.symbols) AS u(symbol) WHERE horizon_days >= 1),
pairs AS (SELECT DISTINCT symbol, lookback_days FROM m),
rows AS (SELECT s.*, p.lookback_days, (s.symbol, p.lookback_days) AS series FROM stock_prices s JOIN pairs p USING (symbol)
         WHERE s.close IS NOT NULL AND s.trade_date < DATE '2025-01-01' AND s.trade_date >= DATE '2025-01-01' - p.lookback_days),
f AS ({_q.fit("SELECT * FROM rows", series="symbol, lookback_days")})
SELECT m.watchlist_id, m.symbol, CAST(f.last_date + CAST(h AS INTEGER) AS DATE) AS ts,
       f.last_close + f.slope * h AS predicted_close, m.horizon_days AS horizon_d
FROM m JOIN f USING (symbol, lookback_days), range(1, 100000) r(h)
WHERE h <= m.horizon_days
"""
