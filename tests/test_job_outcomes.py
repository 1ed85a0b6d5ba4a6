"""What jobs do when they are skipped, aborted or stopped, and that no watched symbol is lost."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from closecast.operators.quality import ConstraintViolation
from closecast.plans import all_watched, forecasting, ingest, jobs
from closecast.plans.jobs import RunConfig
from closecast.sources.store import TableStore
from closecast.sources.tables import QUOTE_FEED, STOCK_PRICES, WATCHLISTS, download_schema, read_table
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

RUN = RunConfig(as_of="2024-06-01", run_ts="2024-06-01 06:00:00")


@pytest.fixture
def store(spark, tmp_path):
    made = TableStore(spark, str(tmp_path / "store"))
    jobs.ensure_layer_tables(made)
    return made


def lists(spark, text):
    return spark.createDataFrame([(1, "all", text, None, None, dt.datetime(2024, 1, 1))], WATCHLISTS)


def series(spark, **dates):
    """Prices of symbols with so many dates up to the end of May 2024."""
    rows = [(dt.date(2024, 5, 31) - dt.timedelta(days=i), s, None, None, None, 50.0 + i % 7, None, None, None) for s, n in dates.items() for i in range(n)]
    return spark.createDataFrame(rows, STOCK_PRICES)


def test_a_run_without_prices_is_skipped_and_publishes_nothing(spark, store):
    versions = {t: store.version(t) for t in jobs.LAYER_TABLES}
    none = spark.createDataFrame([], QUOTE_FEED)
    result = jobs.daily_run(store, none, lists(spark, "A,B"), RUN)
    assert (result.status, result.reason) == ("skipped", "forecast skipped: no training rows")
    assert {t: store.version(t) for t in jobs.LAYER_TABLES} == versions
    assert ingest.ingest_prices(store, none, RUN.run_ts).status == "empty"
    assert ingest.ingest_prices(store, none, RUN.run_ts, mode="replace").status == "empty"


def test_unfit_series_are_left_out_or_abort_the_run(spark, store):
    store.replace("stock_prices", series(spark, A=5, B=1))
    strict = RunConfig(as_of=RUN.as_of, run_ts=RUN.run_ts, on_error="abort")
    with pytest.raises(ConstraintViolation):
        jobs.train_and_forecast_job(store, lists(spark, "A,B"), strict)
    assert store.read("price_forecasts").isEmpty() and not store.exists("unfit_series")
    result = jobs.train_and_forecast_job(store, lists(spark, "A,B"), RUN)
    assert (result.status, result.rows, result.details) == ("merged", 14, {"unfit": 1})
    only_unfit = jobs.train_and_forecast_job(store, lists(spark, "B"), RUN)
    assert (only_unfit.status, only_unfit.reason) == ("skipped", "no forecast rows")


def test_the_tree_model_reports_short_histories(spark, store):
    store.replace("stock_prices", series(spark, A=90, B=10, C=1))
    jobs.train_and_forecast_job(store, lists(spark, "A,B,C"), RunConfig(as_of=RUN.as_of, run_ts=RUN.run_ts, model="gbt"))
    assert {r.symbol for r in store.read("price_forecasts").collect()} == {"A"}
    assert {(r.symbol, r.reason) for r in store.read("unfit_series", schema=None).collect()} == {("B", "short_history"), ("C", "too_few_points")}


def test_every_watched_symbol_has_a_model_or_a_reason(spark, store):
    store.replace("stock_prices", series(spark, A=90, B=59, C=1, X=70))
    got = {r.symbol: r for r in all_watched.forecast_watched(store, lists(spark, "A,b,C,D,A"), RUN).collect()}
    assert {s: (r.n_dates, r.model_name, r.reason) for s, r in got.items()} == {
        "A": (90, "GBT", None), "B": (59, "DRIFT", None), "C": (1, None, "too_few_points"), "D": (0, None, "no_training_rows"),
    }
    assert (got["B"].first_ts, got["B"].last_ts) == (dt.date(2024, 6, 1), dt.date(2024, 6, 14)) and math.isfinite(got["A"].last_forecast)
    assert got["C"].last_ts is None and store.read("price_forecasts").count() == 28
    before = store.version("price_forecasts")
    assert all_watched.forecast_watched(store, lists(spark, "D"), RUN).count() == 1
    assert store.version("price_forecasts") == before


def test_watched_forecasts_of_the_sample_tables(spark):
    base = os.path.join(data_root(), "odd")
    rows = all_watched.forecast_all_watched(spark, base).collect()
    unfit = {r.symbol: r.reason for r in forecasting.unfit_series_report(spark, base).collect()}
    drift = {r.symbol: r.forecast for r in forecasting.drift_forecast(spark, base).where("step = 14").collect()}
    assert {r.symbol for r in rows} == {r.symbol for r in forecasting.watched(spark, base).collect()}
    for r in rows:
        assert (r.model_name is None) != (r.reason is None) and (r.last_forecast is None) == (r.model_name is None)
        assert r.reason == unfit.get(r.symbol, None if r.n_dates else "no_training_rows")
        assert r.model_name != "DRIFT" or r.last_forecast == drift[r.symbol]


def test_a_stopped_replay_resumes(spark, tmp_path, monkeypatch):
    base = os.path.join(data_root(), "sf0.001")
    store, marked = ingest.seeded_store(spark, base, "stopped-replay", ("stock_prices", "price_forecasts")), []

    def mark(key, payload):
        marked.append(payload["last_run"])
        if len(marked) == 2:
            raise KeyboardInterrupt
        TableStore.mark(store, key, payload)

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store, "mark", mark)
        jobs.replay_daily_runs(spark, base, store=store)
    version = store.version("price_forecasts")
    got = jobs.replay_daily_runs(spark, base, store=store)
    assert store.version("price_forecasts") == version + 2
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck_for(base), jobs.REPLAY_DAILY_RUNS_SQL, got.columns), "resumed replay")


def test_downloads_with_columns_of_another_type_are_refused(spark, tmp_path):
    wide = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), "2024-01-01", 1.5)], "download_id long, row_no int, fetched_at timestamp_ntz, ts string, aa_close double")
    wide.write.parquet(str(tmp_path / "wide_quotes.parquet"))
    with pytest.raises(ValueError, match="aa_close is double, not string"):
        read_table(spark, str(tmp_path), "wide_quotes")
    with pytest.raises(ValueError, match="aa_close"):
        download_schema("nested_quotes", wide.schema)
    with pytest.raises(ValueError, match="lacks header columns"):
        download_schema("wide_quotes", wide.drop("ts").schema)
