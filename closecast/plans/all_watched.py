"""A forecast for every watched symbol that allows one, and a reason for every other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import forecast as fc
from closecast.operators import learned
from closecast.operators import watchlists as wl
from closecast.plans.forecasting import training_rows
from closecast.plans.ingest import seeded_store
from closecast.plans.jobs import FORECAST_AS_OF, FORECAST_RUN_TS, RunConfig, merge_into_history
from closecast.sources.store import TableStore
from closecast.sources.tables import read_table

#: Dates that a series needs for the tree model; shorter ones get the drift line.
TREE_DATES = 60


def choose_models(symbols: DataFrame, summary: DataFrame, tree_dates: int = TREE_DATES) -> DataFrame:
    """(symbol, n_dates, last_date, model_name, reason) for every symbol: it has a model or a reason."""
    found = symbols.join(summary.withColumn("_known", F.lit(True)), "symbol", "left")
    reason = F.when(F.col("_known").isNull(), "no_training_rows").otherwise(F.col("reason"))
    model = F.when(reason.isNull(), F.when(F.col("n_points") >= tree_dates, learned.GBT).otherwise(fc.DRIFT))
    return found.select("symbol", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_dates"), "last_date", model.alias("model_name"), reason.alias("reason"))


def forecast_watched(store: TableStore, watchlists: DataFrame, cfg: RunConfig) -> DataFrame:
    """Forecast every watched symbol with the model that its history allows, and merge all predictions into the history.

    Returns a row for each watched symbol: its training dates, model or reason,
    and its first and last forecast date with the last prediction.  Nothing is
    written if no series can be forecast.
    """
    symbols = wl.watched_symbols(wl.parse_watchlists(watchlists))
    rows = training_rows(store.read("stock_prices"), symbols, cfg.as_of, cfg.lookback_days)
    summary = store.stage("series_summary", fc.series_summary(rows))
    chosen = store.stage("chosen_models", choose_models(symbols, summary))
    of = lambda model: summary.join(chosen.where(F.col("model_name") == model).select("symbol"), "symbol", "left_semi")
    batch = fc.forecast_rows(fc.drift_horizon(fc.fit_drift(of(fc.DRIFT)), cfg.horizon), fc.DRIFT, cfg.horizon, cfg.run_ts)
    if not of(learned.GBT).isEmpty():
        # All fit series teach the model, also those too short to be forecast by it.
        fitted = learned.fit_gbt(rows, summary, cfg.horizon)
        predicted = learned.forecast(fitted, rows, of(learned.GBT), cfg.horizon)
        batch = batch.unionByName(fc.forecast_rows(predicted, learned.GBT, cfg.horizon, cfg.run_ts))
    batch = store.stage("forecast_batch", batch)
    if not batch.isEmpty():
        merge_into_history(store, batch, cfg.run_ts)
    last = batch.groupBy("symbol").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max_by("predicted_close", "ts").alias("last_forecast"))
    return chosen.join(last, "symbol", "left").select("symbol", "n_dates", "model_name", "reason", "first_ts", "last_ts", "last_forecast")


def forecast_all_watched(spark: SparkSession, base_dir: str, as_of=FORECAST_AS_OF, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """Tree-model forecasts of all watched symbols, drift forecasts of those with a short history, reasons for the rest."""
    store = seeded_store(spark, base_dir, "forecast-all", ("stock_prices", "price_forecasts"))
    return forecast_watched(store, read_table(spark, base_dir, "watchlists"), RunConfig(as_of=as_of, run_ts=run_ts))
