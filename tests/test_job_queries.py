"""Jobs that write through the table store, compared with DuckDB statements of their result."""

from __future__ import annotations

import os

import pytest

from closecast.plans import backfill, best_forecasts, ingest, jobs, reports, service
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "ingest_quote_feed": (ingest.ingest_quote_feed, ingest.INGEST_QUOTE_FEED_SQL),
    "fetch_load_summary": (ingest.fetch_load_summary, ingest.FETCH_LOAD_SUMMARY_SQL),
    "refresh_price_snapshot": (ingest.refresh_price_snapshot, ingest.REFRESH_PRICE_SNAPSHOT_SQL),
    "ingest_watched_window": (ingest.ingest_watched_window, ingest.INGEST_WATCHED_WINDOW_SQL),
    "delete_batch_keys": (ingest.delete_batch_keys, ingest.DELETE_BATCH_KEYS_SQL),
    "upsert_prices": (ingest.upsert_prices, ingest.UPSERT_PRICES_SQL),
    "append_prices": (ingest.append_prices, ingest.APPEND_PRICES_SQL),
    "upsert_prices_by_month": (ingest.upsert_prices_by_month, ingest.UPSERT_PRICES_BY_MONTH_SQL),
    "ingest_wide_quotes": (ingest.ingest_wide_quotes, ingest.INGEST_WIDE_QUOTES_SQL),
    "ingest_nested_quotes": (ingest.ingest_nested_quotes, ingest.INGEST_NESTED_QUOTES_SQL),
    "ingest_service_downloads": (service.ingest_service_downloads, service.INGEST_SERVICE_DOWNLOADS_SQL),
    "daily_returns": (reports.daily_returns, reports.DAILY_RETURNS_SQL),
    "volatility_monitor": (reports.volatility_monitor, reports.VOLATILITY_MONITOR_SQL),
    "backfill_price_gaps": (backfill.backfill_price_gaps, backfill.BACKFILL_PRICE_GAPS_SQL),
    "publish_best_forecasts": (best_forecasts.publish_best_forecasts, best_forecasts.PUBLISH_BEST_FORECASTS_SQL),
    "forecast_trading_days": (jobs.forecast_trading_days, jobs.FORECAST_TRADING_DAYS_SQL),
    "repair_price_keys": (ingest.repair_price_keys, ingest.REPAIR_PRICE_KEYS_SQL),
    "forecast_history_by_month": (jobs.forecast_history_by_month, jobs.FORECAST_HISTORY_BY_MONTH_SQL),
    "train_and_forecast": (jobs.train_and_forecast, jobs.TRAIN_AND_FORECAST_SQL),
    "replay_daily_runs": (jobs.replay_daily_runs, jobs.REPLAY_DAILY_RUNS_SQL),
    "publish_final_prices": (jobs.publish_final_prices, jobs.PUBLISH_FINAL_PRICES_SQL),
    "final_key_collisions": (jobs.final_key_collisions, jobs.FINAL_KEY_COLLISIONS_SQL),
    "final_table_counts": (jobs.final_table_counts, jobs.FINAL_TABLE_COUNTS_SQL),
    "union_actuals_forecasts": (jobs.union_actuals_forecasts, jobs.UNION_ACTUALS_FORECASTS_SQL),
    "publish_per_watchlist": (jobs.publish_per_watchlist, jobs.PUBLISH_PER_WATCHLIST_SQL),
    "daily_price_run": (jobs.daily_price_run, jobs.DAILY_PRICE_RUN_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    base = os.path.join(data_root(), scale)
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duck(duck_for(base), sql, df.columns)
    assert_same_rows(got, want, f"{name}@{scale}")
