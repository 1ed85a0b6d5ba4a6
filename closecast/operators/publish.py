"""Stacking stored actuals and forecasts into the published relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTUAL = "ACTUAL"
FORECAST = "FORECAST"
FINAL_COLUMNS = ("symbol", "ts", "close", "source", "model_name")


def tag_actuals(prices: DataFrame) -> DataFrame:
    """Stored prices as ACTUAL rows: ts = trade_date, no model name."""
    return prices.select(
        "symbol",
        F.col("trade_date").alias("ts"),
        "close",
        F.lit(ACTUAL).alias("source"),
        F.lit(None).cast("string").alias("model_name"),
    )


def tag_forecasts(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts as FORECAST rows: close = predicted_close."""
    return forecasts.select(
        "symbol",
        "ts",
        F.col("predicted_close").alias("close"),
        F.lit(FORECAST).alias("source"),
        "model_name",
    )


def union_actuals_forecasts(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union-all of actual and forecast rows; one date may carry both kinds."""
    return tag_actuals(prices).unionByName(tag_forecasts(forecasts))


def stamp(df: DataFrame, run_ts, col: str = "load_ts") -> DataFrame:
    return df.withColumn(col, F.lit(run_ts).cast("timestamp_ntz"))


def key_collisions(final: DataFrame) -> DataFrame:
    """(symbol, ts, source) keys occurring more than once, with model count."""
    return (
        final.groupBy("symbol", "ts", "source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("model_name").alias("n_models"))
        .where(F.col("n_rows") > 1)
    )


def per_symbol_counts(final: DataFrame) -> DataFrame:
    """Per symbol: actual and forecast rows, date range and dates carrying both."""
    per_day = final.groupBy("symbol", "ts").agg(
        F.count_if(F.col("source") == ACTUAL).alias("_a"),
        F.count_if(F.col("source") == FORECAST).alias("_f"),
    )
    return per_day.groupBy("symbol").agg(
        F.sum("_a").alias("n_actual"),
        F.sum("_f").alias("n_forecast"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if((F.col("_a") > 0) & (F.col("_f") > 0)).alias("n_overlap"),
    )
