"""Queries over wide and nested multi-ticker downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import reshape
from closecast.plans.ingest import DOWNLOAD_TICKERS, wide_unpivot_sql
from closecast.sources.tables import read_table

# Requested symbols of the column-resolution report: the download's tickers
# plus one the download does not carry.
RESOLVE_SYMBOLS = DOWNLOAD_TICKERS + [" x0001"]


def unpivot_wide_quotes(spark: SparkSession, base_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """One raw row per wide-download row and ticker, texts copied unchanged."""
    wide = read_table(spark, base_dir, "wide_quotes")
    return reshape.unpivot_wide(wide, symbols or DOWNLOAD_TICKERS)


def resolve_wide_columns(spark: SparkSession, base_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Which wide-download column supplies each field of each requested symbol."""
    wide = read_table(spark, base_dir, "wide_quotes")
    return reshape.resolution_frame(spark, wide.columns, symbols or RESOLVE_SYMBOLS)


def flatten_nested_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested per-ticker struct columns flattened into `<ticker>_<field>` columns."""
    return reshape.flatten_nested(read_table(spark, base_dir, "nested_quotes"))


# Statement of the unpivot for the columns the wide download is known to have.
UNPIVOT_WIDE_QUOTES_SQL = wide_unpivot_sql(DOWNLOAD_TICKERS)
