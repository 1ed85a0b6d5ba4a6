"""Queries whose output is not fixed row for row: checked by their rules."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from closecast.plans import downloads, feed, forecasting
from tests.conftest import data_root


def test_gbt_forecast_rules(spark):
    base = os.path.join(data_root(), "sf0.01")
    pred = forecasting.gbt_forecast(spark, base)
    rows = pred.collect()
    fit = {r.symbol: r for r in forecasting.fit_drift(spark, base).collect()}
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append(r)
    assert set(by_symbol) <= set(fit)
    for sym, f in fit.items():
        if f.n_points >= 60:
            assert sym in by_symbol, sym
    for sym, rs in by_symbol.items():
        assert sorted(r.step for r in rs) == list(range(1, 15))
        assert all(math.isfinite(r.forecast) and r.model_name == "GBT" for r in rs)
        assert all((r.ts - fit[sym].last_date).days == r.step for r in rs)
    errs = sorted(abs(r.forecast - fit[r.symbol].last_close) / abs(fit[r.symbol].last_close) for r in rows if r.step == 14)
    assert errs[len(errs) // 2] < 0.5
    again = {(r.symbol, r.ts): r.forecast for r in forecasting.gbt_forecast(spark, base).collect()}
    assert again == {(r.symbol, r.ts): r.forecast for r in rows}


def test_backtest_gbt_reports_both_models(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = forecasting.backtest_gbt(spark, base)
    drift = {r.symbol: r for r in forecasting.backtest_drift(spark, base).collect()}
    got = {r.symbol: r for r in out.collect()}
    assert set(got) == set(drift)
    for sym, r in got.items():
        assert r.n_holdout == drift[sym].n_holdout
        assert math.isclose(r.mae_drift, drift[sym].mae, rel_tol=1e-12)
        assert r.mae_gbt is None or r.mae_gbt >= 0


def test_fit_gbt_describes_model(spark):
    base = os.path.join(data_root(), "sf0.001")
    rows = forecasting.fit_gbt(spark, base).collect()
    assert rows and all(r.n_examples > 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-6)


def test_approx_feed_coverage_accuracy(spark):
    base = os.path.join(data_root(), "sf0.01")
    approx = {r.fetch_date: r for r in feed.approx_feed_coverage(spark, base).collect()}
    from closecast.functions import normalize_symbol, parse_trade_date
    from closecast.sources.tables import read_table

    f = read_table(spark, base, "quote_feed").select(
        F.to_date("fetched_at").alias("d"), "quote_id", normalize_symbol("symbol").alias("s"), parse_trade_date("ts").alias("t"))
    exact = f.groupBy("d").agg(
        F.count_distinct("quote_id").alias("q"), F.count_distinct("s").alias("s"),
        F.count_distinct(F.when(F.col("t").isNotNull() & F.col("s").isNotNull(), F.struct("s", "t"))).alias("k")).collect()
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[e.d]
        assert a.n_rows == e.q
        for est, true in ((a.approx_symbols, e.s), (a.approx_keys, e.k)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_resolve_wide_columns_report(spark):
    base = os.path.join(data_root(), "sf0.001")
    rows = {(r.symbol, r.field): r.source_column for r in downloads.resolve_wide_columns(spark, base).collect()}
    assert len(rows) == 54
    assert rows[("T2HJ", "adj_close")] == "t2hj_adjclose"
    assert rows[("R6GY.B", "adj_close")] is None
    assert rows[("W5CF-P", "volume")] is None
    assert rows[("K3VD", "close")] == "k3vd_close"
    assert all(rows[("X0001", f)] is None for f in ("open", "high", "low", "close", "adj_close", "volume"))


def test_flatten_nested_round_trip(spark):
    base = os.path.join(data_root(), "sf0.001")
    from closecast.sources.tables import read_table

    nested = read_table(spark, base, "nested_quotes")
    flat = downloads.flatten_nested_quotes(spark, base)
    assert flat.count() == nested.count()
    assert "k3vd_close" in flat.columns and "r6gy_b_adj_close" not in flat.columns
    j = nested.select("download_id", "row_no", F.col("k3vd.close").alias("a")).join(
        flat.select("download_id", "row_no", F.col("k3vd_close").alias("b")), ["download_id", "row_no"])
    assert j.where(~F.col("a").eqNullSafe(F.col("b")) & ~(F.isnan("a") & F.isnan("b"))).count() == 0
