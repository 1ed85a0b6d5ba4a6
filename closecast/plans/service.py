"""Saved downloads of the quote service, in its own column names, into the stored price table.

A download of one ticker has plain columns (`Open`, `Adj Close`), one of several
tickers has a set for each (`K3VD_Open`).  Saved files write spaces as they are
or as `_`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.functions import normalize_symbol
from closecast.operators import reshape
from closecast.plans import sqlparts as _q
from closecast.plans.ingest import (
    DOWNLOAD_TICKERS, RUN_TS, clean_download_batches, ingest_batches, seeded_store, typed_nested_rows, typed_number_rows,
)
from closecast.sources.tables import DOWNLOAD_HEADER, table_path


def read_service_download(spark: SparkSession, path: str) -> DataFrame:
    """Saved downloads with declared types: the header, the ticker if there is one, and numbers."""
    declared = {f.name: f for f in [*DOWNLOAD_HEADER.fields, T.StructField("ticker", T.StringType())]}
    names = spark.read.parquet(path).columns
    return spark.read.schema(T.StructType([declared.get(n, T.StructField(n, T.DoubleType())) for n in names])).parquet(path)


def typed_single_rows(single: DataFrame) -> DataFrame:
    """Quotes of downloads of one ticker each, which the row names, as typed long rows."""
    plain = reshape.plain_names(single)
    missing = [F.lit(None).cast("double").alias(f) for f in reshape.FIELDS if f not in plain.columns]
    return typed_number_rows(plain.select("*", F.col("ticker").alias("raw_symbol"), normalize_symbol("ticker").alias("symbol"), *missing))


def ingest_service_downloads(spark: SparkSession, base_dir: str, run_ts=RUN_TS, symbols: list[str] | None = None) -> DataFrame:
    """Saved downloads of one ticker and of several, upserted together into stock_prices in landing order."""
    store = seeded_store(spark, base_dir, "ingest-service")
    single, several = (read_service_download(spark, table_path(base_dir, t)) for t in ("single_downloads", "multi_downloads"))
    cleaned = clean_download_batches(typed_single_rows(single)).unionByName(
        clean_download_batches(typed_nested_rows(several, symbols or DOWNLOAD_TICKERS))
    )
    ingest_batches(store, cleaned, run_ts, "download_id")
    return store.read("stock_prices")


def _quotes_sql(source: str, symbol: str, prefix: str = "", absent: tuple[str, ...] = ()) -> str:
    """Typed rows of one ticker's columns; NaN and infinities count as null."""
    def number(field: str) -> str:
        name = f'"{prefix}{field}"'
        return "CAST(NULL AS DOUBLE)" if field in absent else f"(CASE WHEN NOT {_q.non_finite(name)} THEN {name} END)"

    volume = number("Volume")
    return f"""SELECT download_id, row_no, fetched_at, {_q.trade_date('ts')} AS trade_date, {symbol} AS symbol,
        {number('Open')} AS open, {number('High')} AS high, {number('Low')} AS low, {number('Close')} AS close,
        {number('Adj_Close')} AS adj_close, CASE WHEN floor({volume}) = {volume} THEN CAST({volume} AS BIGINT) END AS volume,
        {number('Adj_Close')} IS NOT NULL AS adj_present FROM {source}"""


_ABSENT = {"R6GY.B": ("Adj_Close",), "W5CF-P": ("Volume",)}
INGEST_SERVICE_DOWNLOADS_SQL = _q.apply_batches(
    _q.cleaned(
        "\nUNION ALL\n".join([
            _quotes_sql("single_downloads", _q.norm("ticker")),
            *(_quotes_sql("multi_downloads", f"'{t}'", t.replace(".", "_").replace("-", "_") + "_", _ABSENT.get(t, ())) for t in DOWNLOAD_TICKERS),
        ]),
        batch="download_id", order="row_no",
    ),
    "download_id", RUN_TS,
)
