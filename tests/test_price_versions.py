"""Versions, backtests as known, indicators, forecast ranges and portfolios on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from closecast.plans import indicators, versions
from closecast.sources.tables import STOCK_PRICES

D = dt.date
FETCHED = "fetch_id long, fetched_at timestamp_ntz, symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume long"


def fetched(spark, rows):
    """Cleaned fetches from (fetch_id, fetched_at, trade_date, close, volume) of one symbol."""
    return spark.createDataFrame([(i, at, "A", day, None, None, None, close, None, volume) for i, at, day, close, volume in rows], FETCHED)


def test_versions_start_where_a_value_changes(spark):
    at, day = (lambda n: dt.datetime(2024, 2, n)), D(2024, 1, 2)
    rows = [(1, at(1), day, 5.0, None), (2, at(2), day, 5.0, None), (3, at(3), day, 5.0, 7), (5, at(4), day, 6.0, 7), (4, at(4), day, 9.0, 7), (6, at(5), day, 5.0, 7)]
    got = versions.versions_of(fetched(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetch_id, r.close, r.volume) for r in got] == [
        (1, 1, 3, 1, 5.0, None), (2, 3, 4, 3, 5.0, 7), (3, 4, 5, 5, 6.0, 7), (4, 5, None, 6, 5.0, 7),
    ]


def test_later_fetches_leave_predictions_alone(spark):
    midnight = dt.datetime(2024, 2, 1)
    early = [(1, dt.datetime(2024, 1, 20), D(2024, 1, 10), 10.0, None), (1, dt.datetime(2024, 1, 20), D(2024, 1, 12), 14.0, None)]
    # The line is at 16 on the 13th.  What comes at midnight of the run isn't known to it.
    late = [(2, midnight, D(2024, 1, 13), 15.0, None), (2, midnight, D(2024, 1, 12), 90.0, None)]
    score = lambda rows: [tuple(r) for r in versions.backtest_versions(versions.versions_of(fetched(spark, rows)), [D(2024, 2, 1)]).collect()]
    assert score(early) == []
    assert score(early + late) == [(D(2024, 2, 1), "A", D(2024, 1, 12), 1, 1.0, 1.0)]


def test_strength_of_known_moves(spark):
    # 14 changes: seven rises of 2, seven falls of 1; then a rise of 3.
    closes = [100.0]
    for n in range(14):
        closes.append(closes[-1] + (2 if n % 2 == 0 else -1))
    closes.append(closes[-1] + 3)
    rows = [(s, D(2024, 1, 1) + dt.timedelta(days=3 * i), c * scale) for s, scale in (("A", 1), ("B", 2)) for i, c in enumerate(closes)]
    rows += [("FLAT", D(2024, 1, 1) + dt.timedelta(days=i), 4.0) for i in range(50)] + [("ONE", D(2024, 1, 1), 1.0)]
    got = indicators.indicators(spark.createDataFrame(rows, "symbol string, trade_date date, close double"))
    by = {s: [(r.sma_50, r.rsi_14) for r in got.where(F.col("symbol") == s).orderBy("trade_date").collect()] for s in ("A", "B", "FLAT", "ONE")}
    assert by["A"][:14] == [(None, None)] * 14
    gain, loss = (13 * 1.0 + 3) / 14, 13 * 0.5 / 14
    for s in "AB":
        assert math.isclose(by[s][14][1], 100 * 2 / 3) and math.isclose(by[s][15][1], 100 * gain / (gain + loss))
    assert by["FLAT"] == [(None, None)] * 49 + [(4.0, None)] and by["ONE"] == [(None, None)]


def test_range_of_a_forecast(spark):
    closes = {"A": [10.0, 13.0, 14.0], "TWO": [1.0, 2.0], "LINE": [1.0, 2.0, 3.0], "NAN": [1.0, float("nan"), 3.0]}
    rows = [(D(2024, 1, 1 + i), s, None, None, None, c, None, None, None) for s, values in closes.items() for i, c in enumerate(values)]
    got = {r.symbol: r for r in indicators.drift_bands(spark.createDataFrame(rows, STOCK_PRICES), 1).collect()}
    assert set(got) == {"A", "TWO", "LINE"}
    assert (got["A"].ts, got["A"].forecast, round(got["A"].lower, 3), round(got["A"].upper, 3)) == (D(2024, 1, 4), 16.0, 12.605, 19.395)
    assert (got["TWO"].lower, got["TWO"].upper) == (None, None)
    assert (got["LINE"].lower, got["LINE"].upper) == (4.0, 4.0)


def test_portfolio_takes_members_that_have_a_return(spark):
    returns = spark.createDataFrame(
        [("A", D(2024, 12, 2), 0.1), ("A", D(2024, 12, 3), 0.2), ("B", D(2024, 12, 3), 0.4), ("B", D(2024, 12, 2), None), ("A", D(2025, 1, 1), 9.0), ("A", D(2024, 11, 1), 9.0)],
        "symbol string, trade_date date, daily_return double")
    parsed = spark.createDataFrame([(1, ["B", "A", "A"], 40), (2, ["B"], 40), (3, [], 40), (4, ["Z"], 40)], "watchlist_id long, symbols array<string>, lookback_days int")
    got = sorted((r[0], r[1].day, r[2], round(r[3], 9), round(r[4], 9)) for r in indicators.portfolio_index(returns, parsed).collect())
    assert got == [(1, 2, 1, 0.1, 110.0), (1, 3, 2, 0.3, 143.0), (2, 3, 1, 0.4, 140.0)]
