"""The daily jobs: forecast watched symbols, publish actuals with forecasts, run the chain.

Jobs read and write a :class:`TableStore`.  Each write goes through a staged
copy, each job checks its input before writing, and guards skip a stage when
its input is empty, leaving later tables untouched.  Step markers keyed by the
run stamp make the daily chain restartable: rerunning after a stop skips the
steps that completed and gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.functions.trading_days import closed_days
from closecast.operators import cleaning
from closecast.operators import forecast as fc
from closecast.operators import learned
from closecast.operators import publish as pub
from closecast.operators import upsert
from closecast.operators import watchlists as wl
from closecast.operators.quality import ConstraintViolation, assert_clean, constraint_report
from closecast.plans import ingest
from closecast.plans.forecasting import training_rows
from closecast.plans import sqlparts as _q
from closecast.sources.store import TableStore
from closecast.sources.tables import FINAL_PRICES, FORECAST_KEY, FORECAST_REQUIRED, PRICE_FORECASTS, read_table

FORECAST_COLUMNS = [f.name for f in PRICE_FORECASTS.fields]

# Partition column of a month-partitioned forecast history (yyyy-MM of ts).
FORECAST_MONTH = "ts_month"
MONTHLY_FORECASTS = T.StructType(PRICE_FORECASTS.fields + [T.StructField(FORECAST_MONTH, T.StringType(), True)])
FINAL_COLUMNS = [f.name for f in FINAL_PRICES.fields]


@dataclass
class RunConfig:
    """Settings of one daily run; dates are explicit, never the wall clock.

    `calendar` is "daily", "weekdays" or "exchange", which skips the `closed` days too.
    """

    as_of: str
    run_ts: str
    lookback_days: int = 365
    horizon: int = 14
    calendar: str = "daily"
    closed: tuple[dt.date, ...] = ()
    on_error: str = "skip"
    model: str = "drift"


@dataclass
class JobResult:
    status: str
    reason: str = ""
    rows: int = 0
    details: dict = field(default_factory=dict)


def summarize(rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """The summary of each series, with the reason if the run's model can't forecast it."""
    summary = fc.series_summary(rows)
    return learned.with_short_histories(summary) if cfg.model == "gbt" else summary


def forecast_batch(prices: DataFrame, symbols: DataFrame, cfg: RunConfig, store: TableStore | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training rows, unfit report and forecast rows of one run.

    `drift` stays lazy; `gbt` trains its model here (replacing the one kept
    in the store, when given) and predicts calendar days.  Every series with
    training rows is either forecast or in the report.
    """
    rows = training_rows(prices, symbols, cfg.as_of, cfg.lookback_days)
    summary = summarize(rows, cfg)
    if cfg.model == "drift":
        pred = fc.drift_horizon(fc.fit_drift(summary), cfg.horizon, cfg.calendar, closed=cfg.closed)
        batch = fc.forecast_rows(pred, fc.DRIFT, cfg.horizon, cfg.run_ts)
    elif cfg.model == "gbt":
        fitted = learned.fit_gbt(rows, summary, cfg.horizon)
        if store is not None:
            save_model(store, fitted)
        pred = learned.forecast(fitted, rows, summary, cfg.horizon)
        batch = fc.forecast_rows(pred, learned.GBT, cfg.horizon, cfg.run_ts)
    else:
        raise ValueError(f"unknown model {cfg.model!r}; use 'drift' or 'gbt'")
    return rows, fc.unfit_series(summary), batch


def save_model(store: TableStore, fitted: learned.FittedGBT, name: str = "gbt") -> str:
    """Keep the fitted tree model under the store, replacing the previous one."""
    path = f"{store.root}/models/{name}"
    fitted.model.write().overwrite().save(path)
    return path


def merge_into_history(store: TableStore, batch: DataFrame, run_ts) -> None:
    """Merge a forecast batch into the store's price_forecasts via a staged copy."""
    report = constraint_report(
        batch.withColumn("load_ts", F.lit(run_ts).cast("timestamp_ntz")),
        not_null=FORECAST_REQUIRED, key=FORECAST_KEY, ranges={"horizon_d": (1, 99999)},
    )
    assert_clean(report, "forecast batch")
    if store.partitions("price_forecasts") == [FORECAST_MONTH]:
        # Month-partitioned history: rewrite only the forecast months the batch touches.
        monthly = store.read("price_forecasts", schema=MONTHLY_FORECASTS)
        store.replace_partitions("price_forecasts", upsert.merge_touched_months(monthly, batch, run_ts, FORECAST_MONTH), FORECAST_MONTH)
        return
    merged = upsert.merge_forecasts(store.read("price_forecasts"), batch, run_ts)
    store.replace("price_forecasts", merged.select(*FORECAST_COLUMNS))


def train_and_forecast_job(store: TableStore, watchlists: DataFrame, cfg: RunConfig) -> JobResult:
    """Fit drift over watched symbols, forecast and merge into the history.

    Skips (and writes nothing) when the training set is empty or when no
    forecast row results; unfit series are reported and left out, or fail
    the run when `on_error="abort"`.
    """
    symbols = wl.watched_symbols(wl.parse_watchlists(watchlists))
    rows = training_rows(store.read("stock_prices"), symbols, cfg.as_of, cfg.lookback_days)
    key = f"unfit_series_{cfg.as_of}"
    if rows.isEmpty():
        return JobResult("skipped", "no training rows")
    unfit_staged = store.stage(key, fc.unfit_series(summarize(rows, cfg)))
    n_unfit = unfit_staged.count()
    if n_unfit and cfg.on_error == "abort":
        store.drop_stage(key)
        raise ConstraintViolation(f"{n_unfit} series cannot be fit; nothing was written")
    store.replace("unfit_series", unfit_staged)
    store.drop_stage(key)
    _, _, batch = forecast_batch(store.read("stock_prices"), symbols, cfg, store)
    staged = store.stage("forecast_batch", batch)
    if staged.isEmpty():
        store.drop_stage("forecast_batch")
        return JobResult("skipped", "no forecast rows", details={"unfit": n_unfit})
    n = staged.count()
    merge_into_history(store, staged, cfg.run_ts)
    store.drop_stage("forecast_batch")
    return JobResult("merged", rows=n, details={"unfit": n_unfit})


def publish_rows(prices: DataFrame, forecasts: DataFrame, symbols: DataFrame, run_ts) -> DataFrame:
    """Final rows: every stored actual and forecast of the symbols, stamped."""
    final = pub.union_actuals_forecasts(wl.restrict_symbols(prices, symbols), wl.restrict_symbols(forecasts, symbols))
    return pub.stamp(final, run_ts).select(*FINAL_COLUMNS)


def publish_final_job(store: TableStore, watchlists: DataFrame, run_ts) -> JobResult:
    """Rebuild the final table in one staged write; key collisions are reported first."""
    symbols = wl.watched_symbols(wl.parse_watchlists(watchlists))
    final = store.stage("final", publish_rows(store.read("stock_prices"), store.read("price_forecasts"), symbols, run_ts))
    store.replace("final_key_collisions", pub.key_collisions(final))
    store.replace("final_prices_forecast", final)
    store.drop_stage("final")
    return JobResult("published")


LAYER_TABLES = ("stock_prices", "price_forecasts", "final_prices_forecast")


def ensure_layer_tables(store: TableStore) -> None:
    """Create the price, forecast and final tables when absent.

    Prices and forecasts are kept by month, so that a run writes only the months it touches.
    """
    store.ensure("stock_prices", ingest.MONTHLY_PRICES, ingest.MONTH_COLUMN)
    store.ensure("price_forecasts", MONTHLY_FORECASTS, FORECAST_MONTH)
    store.ensure("final_prices_forecast")


def daily_run(store: TableStore, feed: DataFrame, watchlists: DataFrame, cfg: RunConfig) -> JobResult:
    """Ingest landed quotes, forecast watched symbols, then publish; restartable."""
    ensure_layer_tables(store)
    run = f"daily-{cfg.run_ts.replace(' ', 'T').replace(':', '')}"
    if not store.marker(f"{run}-ingest"):
        ingest.ingest_batches(store, cleaning.clean_quote_batches(feed), cfg.run_ts, "fetch_id", report=True)
        store.mark(f"{run}-ingest")
    if not store.marker(f"{run}-forecast"):
        result = train_and_forecast_job(store, watchlists, cfg)
        store.mark(f"{run}-forecast", {"status": result.status, "reason": result.reason})
    status = store.read_marker(f"{run}-forecast") or {}
    if status.get("status") == "skipped":
        return JobResult("skipped", f"forecast skipped: {status.get('reason', '')}")
    if not store.marker(f"{run}-publish"):
        publish_final_job(store, watchlists, cfg.run_ts)
        store.mark(f"{run}-publish")
    return JobResult("done")


# -- registered queries ---------------------------------------------------------------------

FORECAST_AS_OF = "2025-01-01"
FORECAST_RUN_TS = "2025-01-01 06:00:00"


def _store(spark: SparkSession, base_dir: str, name: str) -> TableStore:
    return ingest.seeded_store(spark, base_dir, name, tables=("stock_prices", "price_forecasts"))


def train_and_forecast(spark: SparkSession, base_dir: str, as_of=FORECAST_AS_OF, run_ts=FORECAST_RUN_TS, lookback_days: int = 365, horizon: int = 14) -> DataFrame:
    """Forecast history after one drift run over every watched symbol."""
    store = _store(spark, base_dir, "forecast")
    cfg = RunConfig(as_of=as_of, run_ts=run_ts, lookback_days=lookback_days, horizon=horizon)
    train_and_forecast_job(store, read_table(spark, base_dir, "watchlists"), cfg)
    return store.read("price_forecasts")


def forecast_history_by_month(spark: SparkSession, base_dir: str, as_of=FORECAST_AS_OF, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """The same run on a history kept in forecast-month partitions; months that it doesn't touch keep their files."""
    store = _store(spark, base_dir, "forecast-by-month")
    history = read_table(spark, base_dir, "price_forecasts").withColumn(FORECAST_MONTH, upsert.month_of("ts"))
    store.partition_table("price_forecasts", history, FORECAST_MONTH)
    train_and_forecast_job(store, read_table(spark, base_dir, "watchlists"), RunConfig(as_of=as_of, run_ts=run_ts))
    return store.read("price_forecasts", schema=MONTHLY_FORECASTS).withColumnRenamed(FORECAST_MONTH, "forecast_month")


def forecast_trading_days(spark: SparkSession, base_dir: str, as_of=FORECAST_AS_OF, run_ts=FORECAST_RUN_TS, exchange: str = "XONE") -> DataFrame:
    """Drift forecasts for the next days on which the exchange is open, merged into the history too."""
    store = _store(spark, base_dir, "forecast-trading-days")
    closed = closed_days(read_table(spark, base_dir, "exchange_holidays"), exchange)
    cfg = RunConfig(as_of=as_of, run_ts=run_ts, calendar="exchange", closed=tuple(closed))
    symbols = wl.watched_symbols(wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))
    fit = fc.fit_drift(fc.series_summary(training_rows(store.read("stock_prices"), symbols, cfg.as_of, cfg.lookback_days)))
    predicted = store.stage("trading_day_forecasts", fc.drift_horizon(fit, cfg.horizon, cfg.calendar, closed=cfg.closed))
    merge_into_history(store, fc.forecast_rows(predicted, fc.DRIFT, cfg.horizon, cfg.run_ts), cfg.run_ts)
    return predicted


def merge_forecasts(spark: SparkSession, base_dir: str, as_of=FORECAST_AS_OF, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """Forecast history after merging one run's drift batch (same as a run)."""
    return train_and_forecast(spark, base_dir, as_of, run_ts)


def replay_daily_runs(spark: SparkSession, base_dir: str, first="2024-12-02", last="2024-12-31", lookback_days: int = 365,
                      horizon: int = 14, runs_per_write: int = 10, store: TableStore | None = None) -> DataFrame:
    """Forecast history after one run per day from `first` to `last`, in order.

    The forecasts of all runs are computed together in one distributed pass
    (each stored row joins the runs whose window holds it) and checked once.
    The merges are then applied one run at a time in as-of order; every
    `runs_per_write` runs the history is written through a staged copy (and a
    marker records the last run written), which bounds the plan's lineage and
    lets a stopped replay resume: call it again with the same `store`.  A run
    without rows changes nothing.
    """
    store = store or _store(spark, base_dir, "replay")
    symbols = wl.watched_symbols(wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))
    batches = store.stage("replay_batches", all_run_batches(store.read("stock_prices"), symbols, first, last, lookback_days, horizon))
    report = constraint_report(batches, not_null=FORECAST_REQUIRED, key=("run_date",) + FORECAST_KEY, ranges={"horizon_d": (1, 99999)})
    assert_clean(report, "replayed forecast batches")
    run_dates = sorted(r[0] for r in batches.select("run_date").distinct().collect())
    done = (store.read_marker("replay") or {}).get("last_run")
    history = store.read("price_forecasts")
    pending = 0
    for d in run_dates:
        if done is not None and d.isoformat() <= done:
            continue
        batch = batches.where(F.col("run_date") == F.lit(d)).drop("run_date")
        history = upsert.merge_forecasts(history, batch, f"{d.isoformat()} 06:00:00").select(*FORECAST_COLUMNS)
        pending += 1
        if pending == runs_per_write or d == run_dates[-1]:
            # A stop between these two repeats some merges, which changes nothing.
            store.replace("price_forecasts", history)
            store.mark("replay", {"last_run": d.isoformat()})
            history = store.read("price_forecasts")
            pending = 0
    store.drop_stage("replay_batches")
    return store.read("price_forecasts")


def all_run_batches(prices: DataFrame, symbols: DataFrame, first, last, lookback_days: int, horizon: int) -> DataFrame:
    """Drift forecast rows of every daily run in [first, last], tagged with run_date.

    Stored rows are combined per symbol and date first.  A date d belongs to the
    runs with as_of in (d, d + lookback]; expanding each date to those runs (at
    most the number of runs) lets one aggregation fit every (run, series) pair.
    """
    first_d, last_d = dt.date.fromisoformat(str(first)[:10]), dt.date.fromisoformat(str(last)[:10])
    lo = F.lit(first_d.isoformat()).cast("date")
    hi = F.lit(last_d.isoformat()).cast("date")
    rows = prices.where(
        F.col("close").isNotNull()
        & (F.col("trade_date") >= F.date_sub(lo, int(lookback_days)))
        & (F.col("trade_date") < hi)
    )
    days = fc.series_days(wl.restrict_symbols(rows, symbols))
    start = F.greatest(F.date_add("trade_date", 1), lo)
    end = F.least(F.date_add("trade_date", int(lookback_days)), hi)
    expanded = days.where(start <= end).withColumn("run_date", F.explode(F.sequence(start, end)))
    expanded = expanded.withColumn("series", F.struct("run_date", "symbol"))
    fit = fc.fit_drift(fc.summarize_days(expanded, series_col="series"), series_col="series")
    pred = fc.drift_horizon(fit, horizon, "daily", series_col="series")
    return pred.select(
        F.col("series.symbol").alias("symbol"),
        "ts",
        F.col("forecast").alias("predicted_close"),
        F.lit(fc.DRIFT).alias("model_name"),
        F.concat(F.col("series.run_date").cast("string"), F.lit(" 06:00:00")).cast("timestamp_ntz").alias("trained_at"),
        F.lit(fc.check_horizon(horizon)).cast("int").alias("horizon_d"),
        F.col("series.run_date").alias("run_date"),
    )


def publish_final_prices(spark: SparkSession, base_dir: str, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """The published table rebuilt from stored actuals and forecasts of watched symbols."""
    store = _store(spark, base_dir, "publish")
    publish_final_job(store, read_table(spark, base_dir, "watchlists"), run_ts)
    return store.read("final_prices_forecast")


def final_key_collisions(spark: SparkSession, base_dir: str, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """(symbol, ts, source) keys the published table would hold more than once."""
    symbols = wl.watched_symbols(wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))
    final = publish_rows(read_table(spark, base_dir, "stock_prices"), read_table(spark, base_dir, "price_forecasts"), symbols, run_ts)
    return pub.key_collisions(final)


def final_table_counts(spark: SparkSession, base_dir: str, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """Per symbol of the published table: counts by source, date range and overlap."""
    symbols = wl.watched_symbols(wl.parse_watchlists(read_table(spark, base_dir, "watchlists")))
    final = publish_rows(read_table(spark, base_dir, "stock_prices"), read_table(spark, base_dir, "price_forecasts"), symbols, run_ts)
    return pub.per_symbol_counts(final)


# Symbol set of the sample stacked relation (a repeat and an unknown ticker included).
UNION_SYMBOLS = ["K3VD", "X0001", "Q7RT", "Q7RT"]


def union_actuals_forecasts(spark: SparkSession, base_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Stored actuals and forecasts of a symbol set as one tagged relation."""
    wanted = wl.symbol_set(spark, UNION_SYMBOLS if symbols is None else symbols)
    prices = wl.restrict_symbols(read_table(spark, base_dir, "stock_prices"), wanted)
    forecasts = wl.restrict_symbols(read_table(spark, base_dir, "price_forecasts"), wanted)
    return pub.union_actuals_forecasts(prices, forecasts)


def publish_per_watchlist(spark: SparkSession, base_dir: str, run_ts=FORECAST_RUN_TS) -> DataFrame:
    """Actuals and forecasts of every watchlist's symbols, tagged with the watchlist."""
    store = _store(spark, base_dir, "publish-per-watchlist")
    members = store.stage("members", wl.watchlist_members(wl.parse_watchlists(read_table(spark, base_dir, "watchlists"))).select("watchlist_id", "symbol"))
    stacked = pub.union_actuals_forecasts(store.read("stock_prices"), store.read("price_forecasts"))
    rows = wl.join_members(members, stacked, wl.tasks_for_pairs(members, stacked))
    rows = pub.stamp(rows, run_ts).select("watchlist_id", "symbol", "ts", "close", "source", "model_name", "load_ts")
    store.replace("final_per_watchlist", rows)
    store.drop_stage("members")
    return store.read("final_per_watchlist", schema=None)


DAILY_AS_OF = "2025-01-11"
DAILY_RUN_TS = "2025-01-11 06:00:00"


def daily_price_run(spark: SparkSession, base_dir: str, as_of=DAILY_AS_OF, run_ts=DAILY_RUN_TS) -> DataFrame:
    """Rows of the final table after the whole daily chain (empty when skipped)."""
    store = _store(spark, base_dir, "daily")
    cfg = RunConfig(as_of=as_of, run_ts=run_ts)
    result = daily_run(store, read_table(spark, base_dir, "quote_feed"), read_table(spark, base_dir, "watchlists"), cfg)
    if result.status == "skipped":
        return spark.createDataFrame([], FINAL_PRICES)
    return store.read("final_prices_forecast")


# -- DuckDB statements of what each query returns -------------------------------------------

TRAIN_AND_FORECAST_SQL = _q.merge(_q.drift_batch(FORECAST_AS_OF, FORECAST_RUN_TS), FORECAST_RUN_TS)

FORECAST_HISTORY_BY_MONTH_SQL = f"SELECT *, strftime(ts, '%Y-%m') AS forecast_month FROM ({TRAIN_AND_FORECAST_SQL})"

FORECAST_TRADING_DAYS_SQL = f"""
WITH f AS ({_q.fit(_q.training(FORECAST_AS_OF))}),
d AS (SELECT f.*, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS ts FROM f, range(1, 100) r(k)),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS step FROM d
      WHERE isodow(ts) <= 5 AND ts NOT IN (SELECT holiday_date FROM exchange_holidays WHERE exchange = 'XONE'))
SELECT symbol, ts, CAST(step AS INTEGER) AS step, last_close + slope * CAST(ts - last_date AS DOUBLE) AS forecast FROM o WHERE step <= 14
"""
MERGE_FORECASTS_SQL = TRAIN_AND_FORECAST_SQL

REPLAY_DAILY_RUNS_SQL = f"""
WITH runs AS (SELECT CAST(r AS DATE) AS run_date FROM generate_series(DATE '2024-12-02', DATE '2024-12-31', INTERVAL 1 DAY) g(r)),
rows AS (SELECT s.*, runs.run_date FROM stock_prices s JOIN runs ON s.trade_date >= runs.run_date - 365 AND s.trade_date < runs.run_date
         WHERE s.close IS NOT NULL AND s.symbol IN ({_q.watched_symbols()})),
f AS ({_q.fit("SELECT * FROM rows", series="run_date, symbol")}),
p AS (SELECT run_date, symbol, CAST(last_date + CAST(h AS INTEGER) AS DATE) AS ts, last_close + slope * h AS predicted_close
      FROM f, range(1, 15) r(h)),
b AS (SELECT symbol, ts, arg_max(predicted_close, run_date) AS predicted_close, max(run_date) AS run_date FROM p GROUP BY symbol, ts),
bb AS (SELECT symbol, ts, predicted_close, 'DRIFT' AS model_name, CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOUR AS trained_at,
              CAST(14 AS INTEGER) AS horizon_d FROM b)
SELECT t.symbol, t.ts, t.predicted_close, t.model_name, t.trained_at, t.horizon_d, t.load_ts FROM price_forecasts t
  WHERE NOT EXISTS (SELECT 1 FROM bb WHERE bb.symbol = t.symbol AND bb.ts = t.ts AND bb.model_name = t.model_name)
UNION ALL
SELECT bb.symbol, bb.ts, bb.predicted_close, bb.model_name, bb.trained_at, bb.horizon_d, bb.trained_at FROM bb
  JOIN price_forecasts t ON bb.symbol = t.symbol AND bb.ts = t.ts AND bb.model_name = t.model_name
UNION ALL
SELECT bb.symbol, bb.ts, bb.predicted_close, bb.model_name, bb.trained_at, bb.horizon_d, bb.trained_at FROM bb
  WHERE NOT EXISTS (SELECT 1 FROM price_forecasts t WHERE bb.symbol = t.symbol AND bb.ts = t.ts AND bb.model_name = t.model_name)
"""

PUBLISH_FINAL_PRICES_SQL = _q.final_rows(FORECAST_RUN_TS)

FINAL_KEY_COLLISIONS_SQL = f"""
SELECT symbol, ts, source, count(*) AS n_rows, count(DISTINCT model_name) AS n_models
FROM ({PUBLISH_FINAL_PRICES_SQL}) GROUP BY symbol, ts, source HAVING count(*) > 1
"""

FINAL_TABLE_COUNTS_SQL = f"""
WITH f AS ({PUBLISH_FINAL_PRICES_SQL}),
d AS (SELECT symbol, ts, count(*) FILTER (WHERE source = 'ACTUAL') AS a, count(*) FILTER (WHERE source = 'FORECAST') AS fc FROM f GROUP BY symbol, ts)
SELECT symbol, sum(a) AS n_actual, sum(fc) AS n_forecast, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE a > 0 AND fc > 0) AS n_overlap
FROM d GROUP BY symbol
"""

UNION_ACTUALS_FORECASTS_SQL = """
SELECT symbol, trade_date AS ts, close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name FROM stock_prices
WHERE symbol IN ('K3VD', 'X0001', 'Q7RT')
UNION ALL
SELECT symbol, ts, predicted_close AS close, 'FORECAST' AS source, model_name FROM price_forecasts
WHERE symbol IN ('K3VD', 'X0001', 'Q7RT')
"""

PUBLISH_PER_WATCHLIST_SQL = f"""
WITH m AS (SELECT DISTINCT watchlist_id, symbol FROM ({_q.parsed_watchlists()}) p, unnest(p.symbols) AS u(symbol))
SELECT m.watchlist_id, s.symbol, s.trade_date AS ts, s.close, 'ACTUAL' AS source, CAST(NULL AS VARCHAR) AS model_name,
       TIMESTAMP '{FORECAST_RUN_TS}' AS load_ts FROM m JOIN stock_prices s USING (symbol)
UNION ALL
SELECT m.watchlist_id, f.symbol, f.ts, f.predicted_close, 'FORECAST', f.model_name, TIMESTAMP '{FORECAST_RUN_TS}'
FROM m JOIN price_forecasts f USING (symbol)
"""

_DAILY_PRICES = _q.apply_batches(_q.CLEAN_FEED, "fetch_id", DAILY_RUN_TS)

DAILY_PRICE_RUN_SQL = f"""
WITH sp_new AS ({_DAILY_PRICES}),
fc_new AS ({_q.merge(_q.drift_batch(DAILY_AS_OF, DAILY_RUN_TS, prices="sp_new"), DAILY_RUN_TS)})
{_q.final_rows(DAILY_RUN_TS, prices="sp_new", forecasts="fc_new")}
"""
