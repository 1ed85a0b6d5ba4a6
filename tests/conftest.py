"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor subfolders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="closecast-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("closecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


TABLES = ("quote_feed", "single_downloads", "multi_downloads", "wide_quotes", "nested_quotes", "watchlists", "stock_prices", "price_forecasts", "exchange_holidays")


def duck_for(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm_value(x) for x in v))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (6, v)
    return (7, str(v))


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.toLocalIterator():
        out.append(tuple(_norm_value(r[c]) for c in cols))
    return sorted(out)


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    out = []
    for r in data:
        out.append(tuple(_norm_value(r[i].tolist() if hasattr(r[i], "tolist") else r[i]) for i in idx))
    return sorted(out)


def assert_same_rows(spark_rows, duck_rows, label: str):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    for a, b in zip(spark_rows, duck_rows):
        if a != b:
            raise AssertionError(f"{label}: first difference\n got      {a}\n expected {b}")
