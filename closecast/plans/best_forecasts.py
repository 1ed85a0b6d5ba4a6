"""Publishing with one model for each symbol: the one whose forecasts have been closest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import publish as pub
from closecast.operators import watchlists as wl
from closecast.operators.quality import assert_clean, constraint_report
from closecast.plans import sqlparts as _q
from closecast.plans.ingest import seeded_store
from closecast.plans.jobs import FORECAST_RUN_TS
from closecast.plans.reports import FORECAST_VS_ACTUAL_SQL, scored_forecasts
from closecast.sources.store import TableStore
from closecast.sources.tables import FINAL_KEY, FINAL_PRICES, read_table


def best_models(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(symbol, model_name, mean_error, n_scored): each symbol's model with the lowest mean absolute error.

    Models none of whose forecasts can be scored yet come last, with a null
    error; of equals, the first name stays.
    """
    scored = scored_forecasts(prices, forecasts).groupBy("symbol", "model_name")
    errors = scored.agg(F.avg(F.abs("error")).alias("mean_error"), F.count(F.lit(1)).alias("n_scored"))
    models = forecasts.select("symbol", "model_name").distinct().join(errors, ["symbol", "model_name"], "left")
    rank = F.struct(F.col("mean_error").isNull(), F.col("mean_error"), F.col("model_name"))
    best = models.groupBy("symbol").agg(F.min_by(F.struct("model_name", "mean_error", F.coalesce("n_scored", F.lit(0)).alias("n_scored")), rank).alias("_best"))
    return best.select("symbol", "_best.*")


def unique_actuals(prices: DataFrame) -> DataFrame:
    """One close for each symbol and date: that of the latest load, then the larger."""
    return prices.groupBy("symbol", "trade_date").agg(F.max_by("close", F.struct("load_ts", "close")).alias("close"))


def unique_forecasts(forecasts: DataFrame) -> DataFrame:
    """One forecast for each symbol, date and model: that of the latest training, then the larger."""
    latest = F.max_by("predicted_close", F.struct("trained_at", "predicted_close"))
    return forecasts.groupBy("symbol", "ts", "model_name").agg(latest.alias("predicted_close"))


def publish_best(store: TableStore, watchlists: DataFrame, run_ts) -> None:
    """Rebuild the final table from actual closes and the best model's forecasts of the watched symbols.

    Its declared key is checked before the write.  `forecast_models` tells which
    model was taken for each symbol, and its mean error.
    """
    symbols = wl.watched_symbols(wl.parse_watchlists(watchlists))
    prices, forecasts = (wl.restrict_symbols(store.read(t), symbols) for t in ("stock_prices", "price_forecasts"))
    best = store.stage("forecast_models", best_models(prices, forecasts))
    chosen = unique_forecasts(forecasts.join(best, ["symbol", "model_name"], "left_semi"))
    final = store.stage("final", pub.stamp(pub.union_actuals_forecasts(unique_actuals(prices), chosen), run_ts).select(*FINAL_PRICES.fieldNames()))
    assert_clean(constraint_report(final, key=FINAL_KEY), "published table")
    store.replace("forecast_models", best)
    store.replace("final_prices_forecast", final)
    for name in ("forecast_models", "final"):
        store.drop_stage(name)


def publish_best_forecasts(spark: SparkSession, base_dir: str, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """The published table with each symbol's most accurate model only, so that no key occurs twice."""
    store = seeded_store(spark, base_dir, "publish-best", ("stock_prices", "price_forecasts"))
    publish_best(store, read_table(spark, base_dir, "watchlists"), run_ts)
    return store.read("final_prices_forecast").select("symbol", "ts", "source", "close", "model_name", "load_ts")


PUBLISH_BEST_FORECASTS_SQL = f"""
WITH w AS ({_q.watched_symbols()}),
e AS (SELECT symbol, model_name, avg(abs(error)) AS mean_error FROM ({FORECAST_VS_ACTUAL_SQL}) GROUP BY symbol, model_name),
m AS (SELECT symbol, model_name FROM (SELECT DISTINCT symbol, model_name FROM price_forecasts) LEFT JOIN e USING (symbol, model_name)
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY mean_error NULLS LAST, model_name) = 1)
SELECT symbol, trade_date AS ts, 'ACTUAL' AS source, close, CAST(NULL AS VARCHAR) AS model_name, TIMESTAMP '{FORECAST_RUN_TS}' AS load_ts
FROM stock_prices WHERE symbol IN (FROM w)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts DESC NULLS LAST, close DESC NULLS LAST) = 1
UNION ALL
SELECT symbol, ts, 'FORECAST', predicted_close, model_name, TIMESTAMP '{FORECAST_RUN_TS}'
FROM price_forecasts JOIN m USING (symbol, model_name) WHERE symbol IN (FROM w)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY trained_at DESC, predicted_close DESC) = 1
"""
