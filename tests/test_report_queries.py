"""Stored-layer, watchlist, forecasting and download queries compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from closecast.plans import downloads, forecasting, indicators, reports, versions
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_duck, rows_of_spark

CASES = {
    "lookback_prices": (reports.lookback_prices, reports.LOOKBACK_PRICES_SQL),
    "price_gaps": (reports.price_gaps, reports.PRICE_GAPS_SQL),
    "sort_prices": (reports.sort_prices, reports.SORT_PRICES_SQL),
    "parse_watchlists": (reports.parse_watchlists, reports.PARSE_WATCHLISTS_SQL),
    "watchlist_members": (reports.watchlist_members, reports.WATCHLIST_MEMBERS_SQL),
    "unmatched_watchlist_symbols": (reports.unmatched_watchlist_symbols, reports.UNMATCHED_WATCHLIST_SYMBOLS_SQL),
    "watchlist_prices": (reports.watchlist_prices, reports.WATCHLIST_PRICES_SQL),
    "price_constraint_report": (reports.price_constraint_report, reports.PRICE_CONSTRAINT_REPORT_SQL),
    "forecast_constraint_report": (reports.forecast_constraint_report, reports.FORECAST_CONSTRAINT_REPORT_SQL),
    "forecast_vs_actual": (reports.forecast_vs_actual, reports.FORECAST_VS_ACTUAL_SQL),
    "forecast_accuracy_by_lead": (reports.forecast_accuracy_by_lead, reports.FORECAST_ACCURACY_BY_LEAD_SQL),
    "latest_forecast_run": (reports.latest_forecast_run, reports.LATEST_FORECAST_RUN_SQL),
    "unpivot_wide_quotes": (downloads.unpivot_wide_quotes, downloads.UNPIVOT_WIDE_QUOTES_SQL),
    "training_series": (forecasting.training_series, forecasting.TRAINING_SERIES_SQL),
    "unfit_series_report": (forecasting.unfit_series_report, forecasting.UNFIT_SERIES_REPORT_SQL),
    "fit_drift": (forecasting.fit_drift, forecasting.FIT_DRIFT_SQL),
    "drift_forecast": (forecasting.drift_forecast, forecasting.DRIFT_FORECAST_SQL),
    "drift_forecast_weekdays": (forecasting.drift_forecast_weekdays, forecasting.DRIFT_FORECAST_WEEKDAYS_SQL),
    "closes_with_drift_forecast": (forecasting.closes_with_drift_forecast, forecasting.CLOSES_WITH_DRIFT_FORECAST_SQL),
    "backtest_drift": (forecasting.backtest_drift, forecasting.BACKTEST_DRIFT_SQL),
    "forecast_per_watchlist": (forecasting.forecast_per_watchlist, forecasting.FORECAST_PER_WATCHLIST_SQL),
    "price_indicators": (indicators.price_indicators, indicators.PRICE_INDICATORS_SQL),
    "forecast_bands": (indicators.forecast_bands, indicators.FORECAST_BANDS_SQL),
    "watchlist_index": (indicators.watchlist_index, indicators.WATCHLIST_INDEX_SQL),
    "price_versions": (versions.price_versions, versions.PRICE_VERSIONS_SQL),
    "backtest_as_known": (versions.backtest_as_known, versions.BACKTEST_AS_KNOWN_SQL),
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
