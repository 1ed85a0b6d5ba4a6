"""Small files and parsers in the cases that only a stop or odd text brings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closecast.functions.dates import parse_trade_date
from closecast.functions.numbers import parse_price
from closecast.functions.symbols import parse_symbol_list
from closecast.operators import learned
from closecast.operators.quality import ConstraintViolation
from closecast.plans import ingest, jobs
from closecast.sources import TableStore


def test_a_stop_before_the_rename_keeps_the_old_table(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(3))
    fs = store._fs()[1]

    class Stopped:
        def __getattr__(self, name):
            if name == "rename":
                raise KeyboardInterrupt
            return getattr(fs, name)

    monkeypatch.setattr(store, "_jvm_fs", (store._fs()[0], Stopped()))
    with pytest.raises(KeyboardInterrupt):
        store.replace("numbers", spark.range(5))
    again = TableStore(spark, str(tmp_path))
    assert again.read("numbers", spark.range(1).schema).count() == 3
    again.replace("numbers", spark.range(5))
    assert again.read("numbers", spark.range(1).schema).count() == 5


def test_a_stop_while_months_are_replaced_keeps_all_old_ones(spark, tmp_path, monkeypatch):
    rows = lambda n, *months: spark.createDataFrame([(n, m) for m in months], "n int, month string")
    store = TableStore(spark, str(tmp_path))
    store.partition_table("numbers", rows(1, "2024-01", "2024-02", "2024-03"), "month")

    def stopped(path, text):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_write_text", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.replace_partitions("numbers", rows(2, "2024-01", "2024-02"), "month")
    again = TableStore(spark, str(tmp_path))
    contents = lambda: {(r["month"], r["n"]) for r in again.read("numbers", rows(1, "").schema).collect()}
    assert contents() == {("2024-01", 1), ("2024-02", 1), ("2024-03", 1)}
    again.replace_partitions("numbers", rows(3, "2024-02", "2024-04"), "month")
    assert contents() == {("2024-01", 1), ("2024-02", 3), ("2024-03", 1), ("2024-04", 3)}


def test_a_replaced_price_table_stays_stored_by_month(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    jobs.ensure_layer_tables(store)
    assert store.read("stock_prices").count() == 0
    quotes = spark.createDataFrame(
        [(1, 1, "2024-01-05", "A", "1.5"), (2, 1, "2024-02-05", "A", "2.5")], "quote_id long, fetch_id long, ts string, symbol string, close string"
    ).selectExpr("*", "timestamp_ntz'2024-03-01' as fetched_at", *(f"cast(null as string) as {c}" for c in ("open", "high", "low", "adj_close", "volume")))
    for mode in ("replace", "upsert"):
        ingest.ingest_prices(store, quotes, "2024-03-01", mode=mode)
        assert store.partitions("stock_prices") == [ingest.MONTH_COLUMN]
        assert sorted(r["close"] for r in store.read("stock_prices").collect()) == [1.5, 2.5]


def test_text_after_the_value_is_not_ignored(spark):
    row = spark.range(1).select(
        parse_trade_date(F.lit("2024-01-05\n")).alias("date"),
        parse_price(F.lit("1.5\n")).alias("price"),
        parse_symbol_list(F.lit('["A"],B')).alias("mixed"),
        parse_symbol_list(F.lit(' ["a", null, "b"] ')).alias("plain"),
    ).first()
    assert row["date"] is None and row["price"] is None
    assert row["mixed"] == ['["A"]', "B"] and row["plain"] == ["A", "B"]


@pytest.mark.parametrize("zero", [-1, -2, -3, -6, -11, -21])
def test_a_zero_close_leaves_usable_features(spark, zero):
    rows = [("A", i, 0.0 if i == 60 + zero else 10.0 + i) for i in range(60)]
    frame = spark.createDataFrame(rows, "symbol string, i int, close double").select("symbol", F.date_add(F.lit("2024-01-01"), F.col("i")).alias("trade_date"), "close")
    assert learned._usable(learned.origin_features(frame)).count() == 60 - learned.MIN_HISTORY + 1


def test_one_ticker_download_with_plain_names_loads(spark, tmp_path):
    saved = spark.createDataFrame(
        [(1, 0, "2024-01-05", 1.0, 2.0, 1.0, 1.5, 1.4, 10.0)],
        "download_id long, row_no int, ts string, Open double, High double, Low double, Close double, `Adj Close` double, Volume double",
    ).withColumn("fetched_at", F.lit("2024-01-06").cast("timestamp_ntz"))
    store = TableStore(spark, str(tmp_path))
    assert ingest.ingest_prices(store, saved, "2024-01-06", layout="nested", symbols=["aapl"]).rows_loaded == 1
    row = store.read("stock_prices").first()
    assert (row["symbol"], row["close"], row["adj_close"], row["volume"]) == ("AAPL", 1.5, 1.4, 10)


def test_a_batch_that_holds_a_key_twice_is_refused(spark):
    twice = spark.sql("select 'A' as symbol, date'2024-01-05' as trade_date from range(2)")
    ingest.check_batch(twice, key=())
    with pytest.raises(ConstraintViolation):
        ingest.check_batch(twice)
