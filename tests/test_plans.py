"""Physical-plan checks: filters reach the scan, columns are pruned, no Python UDFs."""

from __future__ import annotations

import os
import re

from closecast.operators import cleaning
from closecast.plans import feed, forecasting, ingest, reports, versions
from closecast.sources.tables import QUOTE_FEED
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_filters_reach_the_scan(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(forecasting.training_series(spark, base))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "stock_prices" in line][0]
    assert "GreaterThanOrEqual(trade_date" in scan and "IsNotNull(close)" in scan
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:double>" in scan


def test_batch_window_filter_reaches_the_feed_scan(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(ingest.delete_batch_keys(spark, base))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "quote_feed" in line][0]
    assert "GreaterThanOrEqual(fetched_at" in scan and "LessThan(fetched_at" in scan
    assert "open:" not in scan and "volume:" not in scan


def test_no_python_udfs_in_main_queries(spark):
    base = os.path.join(data_root(), "sf0.001")
    for fn in (feed.clean_quote_batches, feed.quote_revisions, forecasting.closes_with_drift_forecast,
               forecasting.forecast_per_watchlist, reports.forecast_vs_actual, reports.sort_prices):
        plan = _plan(fn(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_parsing_is_compiled_by_the_jvm(spark, tmp_path, capsys):
    """Methods of over 8,000 bytes are interpreted for every row."""
    path = str(tmp_path / "quotes")
    spark.createDataFrame([], QUOTE_FEED).write.parquet(path)
    cleaning.typed_feed_quotes(spark.read.schema(QUOTE_FEED).parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def _quotes(spark, n: int):
    """Made-up quotes of one fetch."""
    return spark.range(n).selectExpr("id quote_id", "1L fetch_id", "timestamp_ntz'2024-04-01 21:00:00' fetched_at", "'2024-03-05' ts", "concat('T', id) symbol",
                                     "'1' open", "'1' high", "'1' low", "'1' close", "string(null) adj_close", "'5' volume")


def test_a_growing_feed_is_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "QUOTES_A_TASK", 10)
    assert cleaning.quotes_by_batch(_quotes(spark, 200)).rdd.getNumPartitions() == 20
    assert cleaning.quotes_by_batch(_quotes(spark, 401)).rdd.getNumPartitions() == 41


def test_choosing_first_quotes_is_shared_by_more_tasks_as_the_feed_grows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "QUOTES_A_TASK", 10)
    assert cleaning.dedupe_report(_quotes(spark, 200)).rdd.getNumPartitions() == 20


def test_symbol_profile_is_shared_by_more_tasks_as_the_feed_grows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cleaning, "QUOTES_A_TASK", 10)
    _quotes(spark, 200).write.parquet(str(tmp_path / "quote_feed.parquet"))
    assert re.search(r"Exchange hashpartitioning\(fetch_id#\d+L?, symbol#\d+, 20\)", _plan(feed.feed_symbol_profile(spark, str(tmp_path))))


def test_cleaning_sorts_quotes_once(spark):
    plan = _plan(cleaning.clean_quote_batches(_quotes(spark, 5)))
    assert len(re.findall(r"(?<!\w)Sort \[", plan)) == 1


def test_versions_are_moved_once(spark):
    cleaned = cleaning.clean_quote_batches(_quotes(spark, 5)).localCheckpoint()
    assert _plan(versions.versions_of(cleaned)).count("Exchange ") == 1
