"""Gaps, volatility, exchange days and choice of model on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from closecast.functions.trading_days import closed_days, next_trading_days
from closecast.operators import forecast as fc
from closecast.plans import backfill, best_forecasts, ingest, reports
from closecast.sources.store import TableStore
from closecast.sources.tables import PRICE_FORECASTS, QUOTE_FEED, STOCK_PRICES, WATCHLISTS

D = dt.date
LOADED = dt.datetime(2024, 1, 1)


def prices(spark, rows):
    """stock_prices from (date, symbol, close) or (date, symbol, close, load_ts)."""
    return spark.createDataFrame([(d, s, None, None, None, c, None, None, *(more or [LOADED])) for d, s, c, *more in rows], STOCK_PRICES)


def test_volatility_needs_21_earlier_returns(spark):
    def returns(symbol, values, step=1):
        return [(symbol, D(2024, 1, 1) + dt.timedelta(days=step * i), v) for i, v in enumerate(values)]

    zigzag = [0.01, -0.01] * 11
    rows = [*returns("A", zigzag[:21]), *returns("B", zigzag, step=9), *returns("C", [0.1] * 22), *returns("D", [None, *zigzag[:10], None, *zigzag[10:]])]
    got = {r.symbol: r for r in reports.volatility(spark.createDataFrame(rows, "symbol string, trade_date date, daily_return double")).collect()}
    mean = 0.01 / 21
    deviation = math.sqrt((11 * (0.01 - mean) ** 2 + 10 * (0.01 + mean) ** 2) / 20)
    assert set(got) == {"B", "C", "D"}
    for s in "BD":
        assert math.isclose(got[s].volatility, deviation) and math.isclose(got[s].score, -0.01 / deviation)
    assert (got["C"].volatility, got["C"].score) == (0.0, None)


def test_exchange_days_skip_only_their_own_holidays(spark):
    holidays = spark.createDataFrame([(D(2025, 1, 1), "XONE"), (D(2025, 1, 1), "XONE"), (D(2025, 1, 2), "XTWO"), (None, "XONE")], "holiday_date date, exchange string")
    closed = closed_days(holidays, "XONE")
    assert closed == [D(2025, 1, 1)]
    fit = fc.fit_drift(fc.series_summary(prices(spark, [(D(2024, 12, 27), "A", 10.0), (D(2024, 12, 30), "A", 12.0), (D(2024, 12, 31), "A", 14.0)])))
    got = fc.drift_horizon(fit, 3, "exchange", closed=closed).orderBy("step").collect()
    assert [(r.step, r.ts, r.forecast) for r in got] == [(1, D(2025, 1, 2), 16.0), (2, D(2025, 1, 3), 17.0), (3, D(2025, 1, 6), 20.0)]


def test_long_closures_leave_enough_days(spark):
    closed = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    got = spark.range(1).select(next_trading_days(F.lit(D(2024, 12, 31)), F.lit(5), closed)).first()[0]
    assert got == [D(2025, 2, 10) + dt.timedelta(days=i) for i in range(5)]


@pytest.mark.parametrize("monthly", [False, True])
def test_gaps_are_filled_once(spark, tmp_path, monthly):
    store = TableStore(spark, str(tmp_path / "store"))
    # Friday to Friday: Monday has no close, Wednesday is a holiday.
    stored = prices(spark, [(D(2024, 3, 1), "A", 1.0), (D(2024, 3, 4), "A", None), (D(2024, 3, 8), "A", 9.0), (D(2024, 3, 1), "B", 1.0)])
    if monthly:
        store.partition_table("stock_prices", stored.withColumn(ingest.MONTH_COLUMN, F.lit("2024-03")), ingest.MONTH_COLUMN)
    else:
        store.replace("stock_prices", stored)
    quote = lambda i, fetch, ts, close: (i, fetch, dt.datetime(2024, 4, fetch), ts, "a ", None, None, None, close, None, "7")
    feed = spark.createDataFrame([quote(1, 1, "2024-03-05", "5"), quote(2, 2, "2024-03-05", "5.5"), quote(3, 2, "2024-03-04", "4"), quote(4, 2, "2024-03-06", "6"),
                                  quote(5, 3, "2024-03-07", "bad"), quote(6, 3, "2024-03-11", "11")], QUOTE_FEED)
    run = lambda: {(r.symbol, r.trade_date): (r.status, r.fetch_id, r.close, r.volume) for r in backfill.backfill_gaps(store, feed, [D(2024, 3, 6)], "2024-05-01 06:00:00").collect()}
    missing = {("A", D(2024, 3, 7)): ("MISSING", None, None, None)}
    assert run() == {("A", D(2024, 3, 5)): ("FILLED", 2, 5.5, 7)} | missing
    assert run() == missing
    after = store.read("stock_prices", STOCK_PRICES)
    assert after.count() == 5 and after.exceptAll(stored).collect()[0].load_ts == dt.datetime(2024, 5, 1, 6)
    assert [tuple(r) for r in store.read("fetch_requests", schema=None).collect()] == [("A", D(2024, 3, 7))]


def test_best_model_of_each_symbol(spark, tmp_path):
    day, later = D(2024, 3, 4), D(2024, 3, 5)
    forecast = lambda s, ts, close, model, trained=1: (s, ts, close, model, dt.datetime(2024, 2, trained), 7, LOADED)
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("stock_prices", prices(spark, [
        *((day, s, 10.0) for s in "ABC"), (day, "A", 11.0, dt.datetime(2023, 1, 1)), (day, "A", 99.0, None), (later, "A", None), (day, "Z", 1.0),
    ]))
    store.replace("price_forecasts", spark.createDataFrame([
        # Closest on average, though not for its last date.
        forecast("A", day, 12.0, "DRIFT"), forecast("A", day, 9.0, "GBT"), forecast("A", later, 7.0, "GBT", 1), forecast("A", later, 8.0, "GBT", 2), forecast("A", later, 6.0, "GBT", 2),
        # Equally close, and not scored at all.
        forecast("B", day, 9.0, "GBT"), forecast("B", day, 11.0, "DRIFT"), forecast("B", later, 5.0, "ALPHA"),
        # None can be scored.
        forecast("D", day, 3.0, "GBT"), forecast("D", day, 4.0, "DRIFT"), forecast("Z", day, 1.0, "GBT"),
    ], PRICE_FORECASTS))
    lists = spark.createDataFrame([(1, "all", "A,b,C,D", None, None, LOADED)], WATCHLISTS)
    best_forecasts.publish_best(store, lists, "2024-03-06 06:00:00")
    final = {(r.symbol, r.ts, r.source): (r.close, r.model_name) for r in store.read("final_prices_forecast").collect()}
    assert final == {
        ("A", day, "ACTUAL"): (10.0, None), ("A", later, "ACTUAL"): (None, None), ("B", day, "ACTUAL"): (10.0, None), ("C", day, "ACTUAL"): (10.0, None),
        ("A", day, "FORECAST"): (9.0, "GBT"), ("A", later, "FORECAST"): (8.0, "GBT"), ("B", day, "FORECAST"): (11.0, "DRIFT"), ("D", day, "FORECAST"): (4.0, "DRIFT"),
    }
    assert store.read("final_prices_forecast").count() == len(final)
    models = {r.symbol: (r.model_name, r.mean_error, r.n_scored) for r in store.read("forecast_models", schema=None).collect()}
    assert models == {"A": ("GBT", 1.0, 1), "B": ("DRIFT", 1.0, 1), "D": ("DRIFT", None, 0)}


def test_append_touches_no_earlier_file(spark, tmp_path, monkeypatch):
    seed, store = str(tmp_path / "landed.parquet"), TableStore(spark, str(tmp_path / "store"))
    prices(spark, [(D(2024, 3, 1), "A", 1.0)]).write.parquet(seed)
    store.seed("stock_prices", seed)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "landed.parquet").iterdir()}
    batch = prices(spark, [(D(2024, 3, 1), "A", 2.0)]).drop("load_ts")
    for n in (2, 3):
        ingest.add_prices(store, batch, "2024-05-01 06:00:00")
        assert store.read("stock_prices").count() == n
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "_write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ingest.add_prices(store, batch, "2024-05-01 06:00:00")
    assert store.read("stock_prices").count() == 3
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "landed.parquet").iterdir()} == files
