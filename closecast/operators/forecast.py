"""Per-series drift forecasting over many series at once.

The forecaster is the random walk with drift: the straight line from a
series' first to its last close in the training window, extended past the
last date.  Elapsed calendar days define the slope, so gaps are allowed.

Everything is two aggregations: one per (series, date) and one per series.
Both combine map-side, so a series with very many rows is reduced on every
executor before its single summary row is shuffled; no series is ever
collected into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.trading_days import next_trading_days

DRIFT = "DRIFT"

# Reasons a series cannot be fit, in the order they are tested.
UNFIT_REASONS = ("too_few_points", "repeated_date", "non_finite_close")


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def series_days(rows: DataFrame, series_col: str = "symbol", date_col: str = "trade_date", value_col: str = "close") -> DataFrame:
    """One row per series and date with what `summarize_days` needs of its stored rows."""
    return rows.groupBy(series_col, date_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(_non_finite(F.col(value_col)).cast("int")).alias("_bad"),
        F.max(value_col).alias("_v"),
    )


def summarize_days(days: DataFrame, series_col: str = "symbol", date_col: str = "trade_date") -> DataFrame:
    """Per series: row and date counts, quality flags, end points and unfit reason.

    Columns: series_col, n_rows, n_points (distinct dates), first_date,
    first_close, last_date, last_close, reason (null when the series can be
    fit).  End points are only meaningful for fit series (dates are unique).
    """
    s = days.groupBy(series_col).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_points"),
        F.max("_n").alias("_max_n"),
        F.max("_bad").alias("_any_bad"),
        F.min(date_col).alias("first_date"),
        F.min_by("_v", F.col(date_col)).alias("first_close"),
        F.max(date_col).alias("last_date"),
        F.max_by("_v", F.col(date_col)).alias("last_close"),
    )
    reason = (
        F.when(F.col("n_points") < 2, F.lit("too_few_points"))
        .when(F.col("_max_n") > 1, F.lit("repeated_date"))
        .when(F.col("_any_bad") > 0, F.lit("non_finite_close"))
    )
    return s.withColumn("reason", reason).drop("_max_n", "_any_bad")


def series_summary(rows: DataFrame, series_col: str = "symbol", date_col: str = "trade_date", value_col: str = "close") -> DataFrame:
    """The summary of each series' stored rows (see `summarize_days`)."""
    return summarize_days(series_days(rows, series_col, date_col, value_col), series_col, date_col)


def unfit_series(summary: DataFrame, series_col: str = "symbol") -> DataFrame:
    """Series the forecaster skips, with the first reason that applies."""
    return summary.where(F.col("reason").isNotNull()).select(series_col, "reason", "n_rows")


def fit_drift(summary: DataFrame, series_col: str = "symbol") -> DataFrame:
    """Drift line of every fit series: end points, point count and slope per day."""
    fit = summary.where(F.col("reason").isNull())
    days = F.datediff(F.col("last_date"), F.col("first_date"))
    return fit.select(
        series_col, "first_date", "first_close", "last_date", "last_close",
        F.col("n_points").cast("bigint").alias("n_points"),
        ((F.col("last_close") - F.col("first_close")) / days).alias("slope"),
    )


def check_horizon(horizon: int) -> int:
    """A horizon is a whole number of periods from 1 to 99999."""
    h = int(horizon)
    if h < 1 or h > 99999 or h != horizon:
        raise ValueError(f"forecast horizon must be a whole number from 1 to 99999, got {horizon!r}")
    return h


def next_weekday(date_col: Column, step: Column) -> Column:
    """The step-th Monday-to-Friday date after a date (weekends roll to Monday)."""
    wd = F.weekday(date_col)
    k = F.least(wd, F.lit(4)) + step
    return F.date_add(date_col, (-wd + F.lit(7) * F.floor(k / 5) + k % 5).cast("int"))


def drift_horizon(fit: DataFrame, horizon: int, calendar: str = "daily", series_col: str = "symbol", horizon_col: str | None = None,
                  closed: Sequence[dt.date] = ()) -> DataFrame:
    """Future (series, ts, step, forecast) rows of fitted drift lines.

    `calendar="daily"` predicts the calendar days after the last date;
    `"weekdays"` predicts Monday-to-Friday dates (holidays are not skipped), and
    `"exchange"` those of them that aren't among the `closed` days.
    The forecast is last_close + slope * elapsed days, neither rounded nor
    clamped.  With `horizon_col`, each row's own horizon is used instead.
    """
    if horizon_col is None:
        n = F.lit(check_horizon(horizon))
    else:
        n = F.col(horizon_col)
    if calendar == "exchange":
        days = next_trading_days(F.col("last_date"), n, closed)
        stepped = fit.select("*", F.posexplode(days).alias("step", "_day")).withColumn("step", F.col("step") + 1)
    else:
        stepped = fit.withColumn("step", F.explode(F.sequence(F.lit(1), n)))
    if calendar == "daily":
        ts = F.date_add(F.col("last_date"), F.col("step"))
        forecast = F.col("last_close") + F.col("slope") * F.col("step")
    elif calendar in ("weekdays", "exchange"):
        ts = F.col("_day") if calendar == "exchange" else next_weekday(F.col("last_date"), F.col("step"))
        forecast = F.col("last_close") + F.col("slope") * F.datediff(ts, F.col("last_date"))
    else:
        raise ValueError(f"unknown calendar {calendar!r}; use 'daily', 'weekdays' or 'exchange'")
    keep = [c for c in fit.columns if c not in ("first_date", "first_close", "last_date", "last_close", "n_points", "slope")]
    return stepped.select(*keep, ts.alias("ts"), F.col("step").cast("int").alias("step"), forecast.alias("forecast"))


def forecast_rows(pred: DataFrame, model_name: str, horizon: int, run_ts, series_col: str = "symbol") -> DataFrame:
    """Shape predictions for the forecast history.

    horizon_d is the requested horizon on every row (not the step number);
    trained_at is the run stamp.  No interval is stored.
    """
    return pred.select(
        F.col(series_col).cast("string").alias("symbol"),
        F.col("ts").cast("date").alias("ts"),
        F.col("forecast").cast("double").alias("predicted_close"),
        F.lit(model_name).alias("model_name"),
        F.lit(run_ts).cast("timestamp_ntz").alias("trained_at"),
        F.lit(check_horizon(horizon)).cast("int").alias("horizon_d"),
    )


def holdout_split(rows: DataFrame, holdout: int = 14, min_dates: int | None = None, series_col: str = "symbol", date_col: str = "trade_date") -> DataFrame:
    """Mark each row as training or held out: the last `holdout` distinct dates.

    Only series with at least `min_dates` distinct dates (default holdout + 2)
    are kept.  The ranking runs over distinct (series, date) pairs, whose
    number per series is bounded by the calendar.
    """
    min_dates = holdout + 2 if min_dates is None else min_dates
    days = rows.select(series_col, date_col).distinct()
    w = Window.partitionBy(series_col)
    ranked = days.withColumn("_from_end", F.row_number().over(w.orderBy(F.col(date_col).desc()))).withColumn(
        "_n_dates", F.count(F.lit(1)).over(w)
    )
    ranked = ranked.where(F.col("_n_dates") >= min_dates).select(
        series_col, date_col, (F.col("_from_end") <= holdout).alias("held_out")
    )
    return rows.join(ranked, [series_col, date_col], "inner")


def score_drift_holdout(rows: DataFrame, holdout: int = 14, series_col: str = "symbol") -> DataFrame:
    """Per series: drift fit on all but the last `holdout` dates, scored on them.

    A series whose remaining rows are unfit is omitted.  Held-out rows with a
    null or non-finite close are ignored.  mape skips zero actuals and is
    null when none remain.
    """
    split = holdout_split(rows, holdout, series_col=series_col)
    fit = fit_drift(series_summary(split.where(~F.col("held_out")), series_col), series_col)
    test = split.where(F.col("held_out") & F.col("close").isNotNull() & ~_non_finite(F.col("close")))
    scored = test.join(fit.select(series_col, "last_date", "last_close", "slope"), series_col, "inner").select(
        series_col,
        F.col("trade_date"),
        F.col("close").alias("actual"),
        (F.col("last_close") + F.col("slope") * F.datediff(F.col("trade_date"), F.col("last_date"))).alias("predicted"),
    )
    return error_summary(scored, series_col)


def error_summary(scored: DataFrame, series_col: str = "symbol") -> DataFrame:
    """n_holdout, mean absolute error and mean absolute percentage error per series."""
    err = F.abs(F.col("predicted") - F.col("actual"))
    return scored.groupBy(series_col).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, err / F.abs(F.col("actual")))).alias("mape"),
    )
