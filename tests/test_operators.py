"""Hand-worked cases for the operators, on small frames the tests build."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from closecast.functions import parse_symbol_list, parse_volume
from closecast.operators import cleaning, forecast, upsert
from closecast.operators import publish as pub
from closecast.operators import watchlists as wl
from closecast.operators.sequence import sequence_rows
from closecast.plans.forecasting import training_rows
from closecast.plans.ingest import clean_download_batches, typed_wide_rows
from closecast.sources.quotes import scan_quotes
from closecast.sources.tables import QUOTE_FEED, STOCK_PRICES

D = dt.date
RUN = "2025-01-01 06:00:00"


def test_dirty_wide_download_gives_seven_rows(spark):
    # A wide download with bad stamps, bad numbers, a duplicate date and gaps.
    cols = "download_id bigint, row_no int, fetched_at timestamp_ntz, ts string, aaa_close string, aaa_adj_close string, aaa_volume string, bbb_close string, bbb_adj_close string, ccc_close string, ccc_adj_close string"
    at = dt.datetime(2025, 1, 7, 22)
    rows = [
        (1, 1, at, "2025-01-02 23:30:00-05:00", "10", "9.5", "100", "20", None, "30", None),
        (1, 2, at, "2025-01-03 09:30:00-05:00", "11", None, "n/a", "21", None, None, "29"),
        (1, 3, at, "2025-01-03 16:00:00-05:00", "12", "11.5", "300", "22", None, "31", None),
        (1, 4, at, "not-a-date", "13", "12.5", "400", "23", "22.5", "32", None),
        (1, 5, at, "2025-01-06 16:00:00-05:00", "bad", "13.5", "500", "24", None, None, None),
    ]
    wide = spark.createDataFrame(rows, cols)
    out = clean_download_batches(typed_wide_rows(wide, [" aaa ", "BBB", "CCC", "DDD"]))
    got = sorted((r.symbol, r.trade_date, r.close, r.adj_close, r.volume) for r in out.collect())
    assert got == [
        ("AAA", D(2025, 1, 2), 10.0, 9.5, 100),
        ("AAA", D(2025, 1, 3), 11.0, None, None),
        ("BBB", D(2025, 1, 2), 20.0, 20.0, None),
        ("BBB", D(2025, 1, 3), 21.0, 21.0, None),
        ("BBB", D(2025, 1, 6), 24.0, 24.0, None),
        ("CCC", D(2025, 1, 2), 30.0, None, None),
        ("CCC", D(2025, 1, 3), 31.0, None, None),
    ]
    assert all(r.open is None and r.high is None and r.low is None for r in out.collect())


def test_symbol_lists_and_volumes(spark):
    df = spark.createDataFrame([('["A","B"]',), ("A, B,,",), ("[]",)], "raw string")
    got = [r.s for r in df.select(parse_symbol_list("raw").alias("s")).collect()]
    assert got == [["A", "B"], ["A", "B"], []]
    vols = spark.createDataFrame([("100.0",), ("1.5",), ("n/a",)], "v string")
    assert [r.v for r in vols.select(parse_volume("v").alias("v")).collect()] == [100, None, None]


def test_empty_scan_keeps_columns(spark):
    feed = spark.createDataFrame([], QUOTE_FEED)
    out = scan_quotes(feed, [], "2024-01-01", "2024-07-01")
    assert out.count() == 0
    assert "trade_date" in out.columns and "quote_id" in out.columns


def _prices(spark, rows):
    return spark.createDataFrame(rows, STOCK_PRICES)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    old = dt.datetime(2024, 12, 1, 6)
    target = _prices(spark, [
        (D(2025, 1, 1), "A", None, None, None, 10.0, None, 100, old),
        (D(2025, 1, 2), "A", None, None, None, 11.0, None, 100, old),
    ])
    batch = _prices(spark, [
        (D(2025, 1, 2), "A", None, None, None, 12.0, None, None, None),
        (D(2025, 1, 3), "A", None, None, None, 13.0, None, None, None),
    ]).drop("load_ts")
    once = upsert.upsert_replace(target, batch, RUN)
    got = sorted((r.trade_date.day, r.close, r.volume, r.load_ts) for r in once.collect())
    assert got == [(1, 10.0, 100, old), (2, 12.0, None, dt.datetime(2025, 1, 1, 6)), (3, 13.0, None, dt.datetime(2025, 1, 1, 6))]
    twice = upsert.upsert_replace(once, batch, RUN)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_merge_keeps_other_models_and_is_idempotent(spark):
    schema = "symbol string, ts date, predicted_close double, model_name string, trained_at timestamp_ntz, horizon_d int, load_ts timestamp_ntz"
    t0 = dt.datetime(2024, 12, 1, 6)
    target = spark.createDataFrame([
        ("A", D(2025, 1, 1), 10.0, "M", t0, 14, t0),
        ("A", D(2025, 1, 2), 11.0, "M", t0, 14, t0),
        ("A", D(2025, 1, 2), 50.0, "N", t0, 14, t0),
    ], schema)
    batch = spark.createDataFrame([
        ("A", D(2025, 1, 2), 12.0, "M", dt.datetime(2025, 1, 1, 6), 3),
        ("A", D(2025, 1, 3), 13.0, "M", dt.datetime(2025, 1, 1, 6), 3),
    ], "symbol string, ts date, predicted_close double, model_name string, trained_at timestamp_ntz, horizon_d int")
    once = upsert.merge_forecasts(target, batch, RUN)
    assert sorted(r.predicted_close for r in once.collect()) == [10.0, 12.0, 13.0, 50.0]
    twice = upsert.merge_forecasts(once, batch, RUN)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_repeated_symbols_never_repeat_rows(spark):
    prices = _prices(spark, [(D(2025, 1, 1), "A", None, None, None, 1.0, None, None, None)])
    wanted = wl.symbol_set(spark, ["A", "A", " a "])
    assert wl.restrict_symbols(prices, wanted).count() == 1


def test_lookback_keeps_cutoff_day(spark):
    prices = _prices(spark, [
        (D(2025, 1, 2), "A", None, None, None, 1.0, None, None, None),
        (D(2025, 1, 3), "A", None, None, None, 2.0, None, None, None),
    ])
    rows = training_rows(prices, wl.symbol_set(spark, ["A"]), "2025-01-10", 7, bounded=False)
    assert [r.trade_date for r in rows.collect()] == [D(2025, 1, 3)]


@pytest.fixture
def line(spark):
    # Closes 10, 12, 14 on 1-3 January 2025, plus a one-point series.
    return spark.createDataFrame([
        ("L", D(2025, 1, 1), 10.0), ("L", D(2025, 1, 2), 12.0), ("L", D(2025, 1, 3), 14.0), ("S", D(2025, 1, 3), 5.0),
    ], "symbol string, trade_date date, close double")


def test_drift_daily_and_weekdays(spark, line):
    summary = forecast.series_summary(line)
    fit = forecast.fit_drift(summary)
    daily = sorted((r.ts, r.step, r.forecast) for r in forecast.drift_horizon(fit, 2, "daily").collect())
    assert daily == [(D(2025, 1, 4), 1, 16.0), (D(2025, 1, 5), 2, 18.0)]
    week = sorted((r.ts, r.forecast) for r in forecast.drift_horizon(fit, 2, "weekdays").collect())
    assert week == [(D(2025, 1, 6), 20.0), (D(2025, 1, 7), 22.0)]
    unfit = forecast.unfit_series(summary).collect()
    assert [(r.symbol, r.reason, r.n_rows) for r in unfit] == [("S", "too_few_points", 1)]
    with pytest.raises(ValueError):
        forecast.drift_horizon(fit, 0)


def test_weekday_steps_skip_weekends(spark):
    days = [(D(2025, 1, 3) + dt.timedelta(days=i),) for i in range(7)]
    df = spark.createDataFrame(days, "d date").withColumn("step", F.lit(1))
    got = {r.d: r.n for r in df.select("d", forecast.next_weekday(F.col("d"), F.col("step")).alias("n")).collect()}
    for d, n in got.items():
        assert n > d and n.weekday() < 5
        assert all((d + dt.timedelta(days=k)).weekday() >= 5 for k in range(1, (n - d).days))


def test_horizon_on_every_row(spark, line):
    fit = forecast.fit_drift(forecast.series_summary(line))
    rows = forecast.forecast_rows(forecast.drift_horizon(fit, 3), "DRIFT", 3, RUN).collect()
    assert len(rows) == 3 and {r.horizon_d for r in rows} == {3}


def test_union_keeps_both_kinds_on_one_date(spark):
    prices = _prices(spark, [(D(2025, 1, 2), "A", None, None, None, 1.0, None, None, None)])
    fc = spark.createDataFrame([("A", D(2025, 1, 2), 2.0, "DRIFT")], "symbol string, ts date, predicted_close double, model_name string")
    rows = sorted((r.source, r.model_name) for r in pub.union_actuals_forecasts(prices, fc).collect())
    assert rows == [("ACTUAL", None), ("FORECAST", "DRIFT")]


def test_cleaning_ignores_partitioning(spark):
    # Made-up feed rows: one fetch with a repeated delivery and a duplicate date.
    at = dt.datetime(2024, 3, 1, 22)
    rows = [
        (1, 7, at, "2024-02-01 00:00:00-05:00", " k3vd", "1", "2", "0.5", "1.5", None, "10"),
        (1, 7, at, "2024-02-01 00:00:00-05:00", " k3vd", "1", "2", "0.5", "1.5", None, "10"),
        (2, 7, at, "2024-02-01 09:30:00-05:00", "K3VD", "1", "2", "0.5", "1.7", None, "10"),
        (3, 7, at, "2024-02-02", "K3VD ", "1", "2", "0.5", "n/a", "1.0", "10.5"),
        (4, 7, at, "2024-02-30", "K3VD", "1", "2", "0.5", "1.9", None, "10"),
    ]
    feed = spark.createDataFrame(rows, QUOTE_FEED)
    a = sorted(map(tuple, cleaning.clean_quote_batches(feed).collect()))
    b = sorted(map(tuple, cleaning.clean_quote_batches(feed.repartition(3)).collect()))
    assert a == b and len(a) == 1 and a[0][4] == 1
    rejects = {r.quote_id: r.reason for r in cleaning.rejected_quotes(feed.repartition(2)).collect()}
    assert rejects == {2: "duplicate", 3: "no_close", 4: "bad_date"}


def test_sequence_rows_matches_global_numbering(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.random(), rnd.randint(-3, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "b int, x double, v int").repartition(4)
    out = sequence_rows(df, ["b", "x"], value_col="v", partitions=5).collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    running = 0
    want = {}
    for i, r in enumerate(ordered, 1):
        running += r[2]
        want[(r[0], r[1])] = (i, running)
    assert {(r.b, r.x): (r.seq, r.running_total) for r in out} == want


def test_ingest_into_month_partitions_matches_flat_ingest(spark, tmp_path):
    from closecast.operators.upsert import month_of
    from closecast.plans.ingest import MONTH_COLUMN, ingest_batches
    from closecast.sources.store import TableStore

    old = dt.datetime(2024, 1, 5, 6)
    stored = _prices(spark, [
        (D(2024, 1, 2), "A", None, None, None, 1.0, None, 5, old),
        (D(2024, 1, 2), "A", None, None, None, 1.1, None, 5, old),
        (D(2024, 2, 1), "A", None, None, None, 2.0, None, 5, old),
        (D(2024, 3, 1), "B", None, None, None, 3.0, None, 5, old),
    ])
    at1, at2 = dt.datetime(2024, 2, 2, 22), dt.datetime(2024, 2, 3, 22)
    cleaned = spark.createDataFrame([
        (1, at1, "A", D(2024, 1, 2), 1, None, None, None, 9.0, 9.0, None),
        (2, at2, "A", D(2024, 1, 2), 2, None, None, None, 8.0, 8.0, 7),
        (2, at2, "C", D(2024, 2, 2), 3, None, None, None, 4.0, 4.0, 7),
    ], "fetch_id bigint, fetched_at timestamp_ntz, symbol string, trade_date date, quote_id bigint, open double, high double, low double, close double, adj_close double, volume bigint")
    flat = TableStore(spark, str(tmp_path / "flat"))
    flat.replace("stock_prices", stored)
    ingest_batches(flat, cleaned, RUN, "fetch_id", report=False)
    monthly = TableStore(spark, str(tmp_path / "monthly"))
    monthly.partition_table("stock_prices", stored.withColumn(MONTH_COLUMN, month_of("trade_date")), MONTH_COLUMN)
    march = sorted(os.listdir(tmp_path / "monthly" / "stock_prices" / "partitioned" / f"{MONTH_COLUMN}=2024-03"))
    ingest_batches(monthly, cleaned, RUN, "fetch_id", report=False)
    a = sorted(map(tuple, flat.read("stock_prices").collect()))
    b = sorted(map(tuple, monthly.read("stock_prices").drop(MONTH_COLUMN).collect()))
    assert a == b and len(a) == 4
    assert sorted(os.listdir(tmp_path / "monthly" / "stock_prices" / "partitioned" / f"{MONTH_COLUMN}=2024-03")) == march


def test_daily_forecast_job_with_tree_model(spark, tmp_path):
    from closecast.plans.jobs import RunConfig, train_and_forecast_job
    from closecast.sources.store import TableStore

    # Made-up prices: two symbols with 80 weekdays of smooth closes, one watchlist.
    rows = []
    for k, sym in enumerate(["AA", "BB"]):
        d, n = D(2024, 1, 1), 0
        while n < 80:
            if d.weekday() < 5:
                rows.append((d, sym, None, None, None, 50.0 + k + 0.1 * n, None, None, None))
                n += 1
            d += dt.timedelta(days=1)
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("stock_prices", _prices(spark, rows))
    watch = spark.createDataFrame([(1, "w", '["aa", "BB"]', None, None, dt.datetime(2024, 1, 1))],
                                  "watchlist_id bigint, name string, symbols_raw string, lookback_days int, horizon_days int, updated_at timestamp_ntz")
    cfg = RunConfig(as_of="2024-06-01", run_ts="2024-06-01 06:00:00", model="gbt")
    result = train_and_forecast_job(store, watch, cfg)
    assert result.status == "merged"
    out = store.read("price_forecasts").collect()
    assert len(out) == 28 and {r.model_name for r in out} == {"GBT"} and {r.horizon_d for r in out} == {14}
    assert os.path.isdir(tmp_path / "store" / "models" / "gbt")


def test_landed_quotes_in_csv_and_json_read_like_parquet(spark, tmp_path):
    from closecast.sources.quotes import read_landed_quotes

    at = dt.datetime(2024, 3, 1, 22)
    # Made-up landed quotes with text measures, including junk values.
    rows = [(1, 7, at, "2024-02-01 00:00:00-05:00", " k3vd", "1", "2", "0.5", "1.5", None, "10"),
            (2, 7, at, "not-a-date", "Q7RT", "n/a", "", "-", "$1", "1,2", "1.5")]
    df = spark.createDataFrame(rows, QUOTE_FEED)
    df.write.parquet(str(tmp_path / "p"))
    (df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / "c")))
    df.write.json(str(tmp_path / "j"))
    want = sorted(map(tuple, read_landed_quotes(spark, str(tmp_path / "p")).collect()))
    got_json = sorted(map(tuple, read_landed_quotes(spark, str(tmp_path / "j"), "json").collect()))
    assert got_json == want
    # CSV cannot tell an empty text from a missing one; everything else round-trips.
    got_csv = sorted(map(tuple, read_landed_quotes(spark, str(tmp_path / "c"), "csv").collect()))
    assert [r[:6] for r in got_csv] == [r[:6] for r in want]
    cleaned = cleaning.clean_quote_batches(read_landed_quotes(spark, str(tmp_path / "j"), "json")).collect()
    assert [(r.symbol, r.trade_date, r.close) for r in cleaned] == [("K3VD", D(2024, 2, 1), 1.5)]


def test_layer_tables_are_created_once(spark, tmp_path):
    from closecast.plans.jobs import LAYER_TABLES, ensure_layer_tables
    from closecast.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "s"))
    ensure_layer_tables(store)
    first = {t: store.location(t) for t in LAYER_TABLES}
    ensure_layer_tables(store)
    assert {t: store.location(t) for t in LAYER_TABLES} == first
    assert all(store.read(t).count() == 0 for t in LAYER_TABLES)


def test_merge_into_month_partitioned_history_matches_flat(spark, tmp_path):
    from closecast.operators.upsert import month_of
    from closecast.plans.jobs import FORECAST_MONTH, merge_into_history
    from closecast.sources.store import TableStore

    schema = "symbol string, ts date, predicted_close double, model_name string, trained_at timestamp_ntz, horizon_d int, load_ts timestamp_ntz"
    t0 = dt.datetime(2024, 11, 1, 6)
    history = spark.createDataFrame([
        ("A", D(2024, 11, 20), 1.0, "DRIFT", t0, 14, t0),
        ("A", D(2024, 12, 2), 2.0, "DRIFT", t0, 14, t0),
        ("A", D(2024, 12, 2), 3.0, "GBT", t0, 14, t0),
    ], schema)
    batch = spark.createDataFrame([
        ("A", D(2024, 12, 2), 5.0, "DRIFT", dt.datetime(2024, 12, 1, 6), 14),
        ("A", D(2025, 1, 3), 6.0, "DRIFT", dt.datetime(2024, 12, 1, 6), 14),
    ], "symbol string, ts date, predicted_close double, model_name string, trained_at timestamp_ntz, horizon_d int")
    flat = TableStore(spark, str(tmp_path / "flat"))
    flat.replace("price_forecasts", history)
    merge_into_history(flat, batch, "2024-12-01 06:00:00")
    monthly = TableStore(spark, str(tmp_path / "monthly"))
    monthly.partition_table("price_forecasts", history.withColumn(FORECAST_MONTH, month_of("ts")), FORECAST_MONTH)
    november = tmp_path / "monthly" / "price_forecasts" / "partitioned" / f"{FORECAST_MONTH}=2024-11"
    before = sorted(os.listdir(november))
    merge_into_history(monthly, batch, "2024-12-01 06:00:00")
    a = sorted(map(tuple, flat.read("price_forecasts").collect()))
    b = sorted(map(tuple, monthly.read("price_forecasts").drop(FORECAST_MONTH).collect()))
    assert a == b and len(a) == 4
    assert sorted(os.listdir(november)) == before


def test_quarantine_keeps_raw_texts(spark, tmp_path):
    from closecast.plans.feed import quarantine_rejects
    from closecast.sources.store import TableStore

    at = dt.datetime(2024, 3, 1, 22)
    # Made-up feed rows with junk texts that must reach the quarantine unchanged.
    rows = [(1, 7, at, "2024-02-01", " k3vd", "1", "2", "0.5", "1.5", None, "10"),
            (2, 7, at, "#VALUE!", "Q7RT", "n/a", "", "-", "$1", "1,2", "1.5"),
            (3, 7, at, "2024-02-01", "\t", "1", "1", "1", "1", "1", "1")]
    feed = spark.createDataFrame(rows, QUOTE_FEED)
    out = {r.quote_id: r for r in quarantine_rejects(TableStore(spark, str(tmp_path / "q")), feed).collect()}
    assert set(out) == {2, 3}
    assert (out[2].reason, out[2].ts, out[2].close, out[2].adj_close, out[2].volume) == ("bad_date", "#VALUE!", "$1", "1,2", "1.5")
    assert (out[3].reason, out[3].symbol) == ("no_symbol", "\t")


def test_year_zero_is_not_a_trade_date(spark):
    from closecast.functions import parse_trade_date

    df = spark.createDataFrame([("0000-01-01",), ("0001-01-01",), ("0000-00-00",)], "v string")
    assert [r.d for r in df.select(parse_trade_date("v").alias("d")).collect()] == [None, D(1, 1, 1), None]


def test_ingest_prices_modes_and_layouts(spark, tmp_path):
    from closecast.plans.ingest import ingest_prices
    from closecast.sources.store import TableStore

    at = dt.datetime(2024, 3, 1, 22)
    # Made-up landed quotes for two symbols over three days.
    feed = spark.createDataFrame([
        (1, 7, at, "2024-02-01", "AA", None, None, None, "1.0", None, "5"),
        (2, 7, at, "2024-02-02", "AA", None, None, None, "2.0", None, "5"),
        (3, 7, at, "2024-02-02", "BB", None, None, None, "3.0", None, "5"),
    ], QUOTE_FEED)
    old = dt.datetime(2024, 1, 1)
    stored = _prices(spark, [(D(2024, 1, 5), "CC", None, None, None, 9.0, None, None, old)])
    store = TableStore(spark, str(tmp_path / "u"))
    store.replace("stock_prices", stored)
    res = ingest_prices(store, feed, RUN, symbols=["aa"], window=("2024-02-02", "2024-03-01"))
    assert res.rows_loaded == 1
    assert sorted((r.symbol, r.trade_date.day) for r in store.read("stock_prices").collect()) == [("AA", 2), ("CC", 5)]
    res = ingest_prices(store, feed, RUN, mode="replace")
    assert sorted((r.symbol, r.trade_date.day) for r in store.read("stock_prices").collect()) == [("AA", 1), ("AA", 2), ("BB", 2)]
    wide = spark.createDataFrame([(1, 1, at, "2024-02-05", "4.0")], "download_id bigint, row_no int, fetched_at timestamp_ntz, ts string, aa_close string")
    ingest_prices(store, wide, RUN, layout="wide", symbols=["AA"])
    got = {(r.symbol, r.trade_date.day): r.adj_close for r in store.read("stock_prices").collect()}
    assert got[("AA", 5)] == 4.0 and len(got) == 4
    with pytest.raises(ValueError):
        ingest_prices(store, wide, RUN, layout="wide")


def test_tree_model_tolerates_zero_closes(spark):
    from closecast.operators import learned

    # Made-up series: one with two zero closes, one smooth, 70 days each.
    rows = []
    for n in range(70):
        day = D(2024, 1, 1) + dt.timedelta(days=n)
        rows.append(("Z", day, 0.0 if n in (30, 31) else 10.0 + n * 0.1))
        rows.append(("Y", day, 20.0 + n * 0.05))
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    summary = forecast.series_summary(df)
    fitted = learned.fit_gbt(df, summary, 14)
    out = learned.forecast(fitted, df, summary, 14).collect()
    assert len(out) == 28 and all(math.isfinite(r.forecast) for r in out)


def test_only_repeated_quotes_are_compared_whole(spark, monkeypatch):
    """Made-up quotes: copies go, rows that merely share an id stay, and other rows take no part in the comparison."""
    import datetime as dt

    from closecast.operators import cleaning
    from closecast.sources.tables import QUOTE_FEED

    def quote(i, close):
        return (i, 1, dt.datetime(2024, 4, 1), "2024-03-05", "abc", None, None, None, close, None, "5")

    feed = spark.createDataFrame([quote(1, "1"), quote(2, "2"), quote(2, "2"), quote(3, "3"), quote(3, "4"), quote(None, "5"), quote(None, "5")], QUOTE_FEED)
    compared = []
    whole = cleaning.distinct_quotes
    monkeypatch.setattr(cleaning, "distinct_quotes", lambda rows: compared.append(rows.count()) or whole(rows))
    for most in (cleaning.MAX_REPEATED_IDS, 1):
        monkeypatch.setattr(cleaning, "MAX_REPEATED_IDS", most)
        got = cleaning.without_copies(feed).select("quote_id", "close").collect()
        assert sorted(map(tuple, got), key=str) == sorted([(1, "1"), (2, "2"), (3, "3"), (3, "4"), (None, "5")], key=str)
    assert compared == [6, 7]


def test_plain_volumes_skip_the_exact_steps(spark):
    """Plainly written whole numbers are read by one pattern and give what the exact steps give."""
    from closecast.functions import numbers

    texts = ["0", "007", "123", "123.", "123.000", "999999999999999999", "9223372036854775807", "1.5", "12e1", "+5", "1,000", "", None, "5\n"]
    want = [0, 7, 123, 123, 123, 999999999999999999, 9223372036854775807, None, 120, 5, None, None, None, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, v string")
    plain = rows.select("n", numbers.parse_volume("v").alias("v"), F.col("v").rlike(numbers.PLAIN_WHOLE_PATTERN).alias("plain")).orderBy("n").collect()
    assert [r.v for r in plain] == want
    assert [r.n for r in plain if r.plain] == [0, 1, 2, 3, 4, 5]


def test_returns_go_to_watchlists_by_the_month(spark):
    """Made-up returns: a list gets one row for each symbol and month, and only months that its lookback reaches."""
    from closecast.plans.indicators import portfolio_index

    days = [dt.date(2024, 11, 1) + dt.timedelta(days=i) for i in range(61)]
    returns = spark.createDataFrame([(s, d, r) for s, r in (("A", 0.1), ("B", 0.3)) for d in days], "symbol string, trade_date date, daily_return double")
    lists = spark.createDataFrame([(1, ["A", "B", "A"], 20), (2, ["A"], 400)], "watchlist_id long, symbols array<string>, lookback_days int")
    index = portfolio_index(returns, lists)
    plan = index._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(watchlist_id" in line]
    assert moved and not any("trade_date" in line for line in moved)
    got = {(r.watchlist_id, r.trade_date): r for r in index.collect()}
    assert sorted(got) == [(1, d) for d in days if d >= dt.date(2024, 12, 12)] + [(2, d) for d in days]
    assert all(r.n_symbols == 3 - r.watchlist_id for r in got.values())
    assert math.isclose(got[1, days[-1]].index_value, 100 * 1.2 ** 20) and math.isclose(got[2, days[0]].index_value, 110)
