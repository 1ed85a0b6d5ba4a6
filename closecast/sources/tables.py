"""Declared schemas of the landed and stored tables, and typed readers.

Tables are read with their declared schema, never inferred, so a file that
drifts from its declared layout fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUOTE_FEED = _struct(
    ("quote_id", _L), ("fetch_id", _L), ("fetched_at", _TS), ("ts", _S), ("symbol", _S),
    ("open", _S), ("high", _S), ("low", _S), ("close", _S), ("adj_close", _S), ("volume", _S),
)

STOCK_PRICES = _struct(
    ("trade_date", _DATE), ("symbol", _S), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("adj_close", _D), ("volume", _L), ("load_ts", _TS),
)

PRICE_FORECASTS = _struct(
    ("symbol", _S), ("ts", _DATE), ("predicted_close", _D), ("model_name", _S),
    ("trained_at", _TS), ("horizon_d", _I), ("load_ts", _TS),
)

FINAL_PRICES = _struct(
    ("symbol", _S), ("ts", _DATE), ("close", _D), ("source", _S), ("model_name", _S), ("load_ts", _TS),
)

WATCHLISTS = _struct(
    ("watchlist_id", _L), ("name", _S), ("symbols_raw", _S), ("lookback_days", _I),
    ("horizon_days", _I), ("updated_at", _TS),
)

EXCHANGE_HOLIDAYS = _struct(("holiday_date", _DATE), ("exchange", _S))

# Wide and nested downloads carry columns (or a struct) per ticker, so which
# columns there are depends on the tickers of a download.  The fixed part and
# the type of ticker columns are declared; their names are resolved while
# building the plan.
DOWNLOAD_HEADER = _struct(("download_id", _L), ("row_no", _I), ("fetched_at", _TS), ("ts", _S))

SCHEMAS: dict[str, T.StructType] = {
    "quote_feed": QUOTE_FEED,
    "stock_prices": STOCK_PRICES,
    "price_forecasts": PRICE_FORECASTS,
    "final_prices_forecast": FINAL_PRICES,
    "watchlists": WATCHLISTS,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
}

# Declared keys and required columns of the stored layers.
PRICE_KEY = ("symbol", "trade_date")
PRICE_REQUIRED = ("trade_date", "symbol")
FORECAST_KEY = ("symbol", "ts", "model_name")
FORECAST_REQUIRED = ("symbol", "ts", "predicted_close", "model_name", "trained_at", "horizon_d")
FINAL_KEY = ("symbol", "ts", "source")


def download_schema(name: str, stored: T.StructType) -> T.StructType:
    """The declared schema of wide or nested downloads with the columns of one stored table.

    Ticker columns of wide downloads are texts, those of nested ones structs of
    numbers.  A missing header column or one of another type is an error.
    """
    header = {f.name: f.dataType for f in DOWNLOAD_HEADER.fields}
    missing = [c for c in header if c not in stored.names]
    if missing:
        raise ValueError(f"{name} lacks header columns {missing}")

    def declared(field: T.StructField) -> T.DataType:
        if field.name in header:
            return header[field.name]
        if name == "wide_quotes":
            return _S
        return _struct(*((n, _D) for n in getattr(field.dataType, "names", ["close"])))

    schema = _struct(*((f.name, declared(f)) for f in stored.fields))
    wrong = [f"{a.name} is {a.dataType.simpleString()}, not {b.dataType.simpleString()}" for a, b in zip(stored.fields, schema.fields) if a.dataType.simpleString() != b.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} has columns of another type than declared: {'; '.join(wrong)}")
    return schema


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as `<name>.parquet` under a folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table under `base_dir` with its declared schema.

    Wide and nested downloads, whose columns depend on their tickers, are read
    with what is declared of those.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    return spark.read.schema(download_schema(name, df.schema)).parquet(path) if name in ("wide_quotes", "nested_quotes") else df


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
