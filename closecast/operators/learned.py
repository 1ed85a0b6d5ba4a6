"""A learned forecaster: one gradient-boosted tree model over all series.

Trees cannot extrapolate a price level, so the model predicts the relative
change of the close from a forecast origin, and the level is restored per
series.  Each training example is (origin row, step h): features describe
the series up to and including the origin only (lagged returns, distance
from trailing means, recent volatility, weekdays), and the label is the
change to the close h calendar days later, where that day traded.  With the
step as a feature, one model and one `transform` cover the whole horizon.

Examples are built with windows over each series' own dates (bounded by the
calendar, not by the table) and one equi-join on (series, target date); no
pairs are enumerated.  Training uses Spark MLlib's GBTRegressor with a fixed
seed, so a run over the same rows gives the same predictions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.numbers import nan_to_null
from closecast.operators import forecast as fc
from closecast.sources.store import checkpoint_base

GBT = "GBT"
LAGS = (1, 2, 5, 10, 20)
MEANS = (5, 20)
FEATURES = tuple(f"ret_{k}" for k in LAGS) + tuple(f"dev_{k}" for k in MEANS) + ("vol_10", "origin_weekday", "target_weekday", "step")
MIN_HISTORY = max(LAGS) + 1
SEED = 42
# Boosting rounds and the share of each tree's prediction that is added.
MAX_ITER, STEP_SIZE = 30, 0.1


@dataclass
class FittedGBT:
    model: PipelineModel
    n_examples: int
    max_step: int


def origin_features(rows: DataFrame, series_col: str = "symbol", date_col: str = "trade_date", value_col: str = "close") -> DataFrame:
    """Per row: features from the series' own history up to that row.

    Rows with too little history get null features and are not used as
    origins.  Only fit series should be passed (one row per date).
    """
    w = Window.partitionBy(series_col).orderBy(date_col)
    c = F.col(value_col)
    cols = {}
    # A ratio to a zero close has no value; it counts as no change, so the series keeps its rows.
    for k in LAGS:
        cols[f"ret_{k}"] = F.try_divide(c, F.lag(c, k).over(w)) - 1
    for k in MEANS:
        cols[f"dev_{k}"] = F.try_divide(c, F.avg(c).over(w.rowsBetween(-(k - 1), 0))) - 1
    daily = F.try_divide(c, F.lag(c, 1).over(w)) - 1
    out = rows.select(series_col, date_col, value_col).withColumn("_daily", daily)
    for name, expr in cols.items():
        out = out.withColumn(name, expr)
    out = out.withColumn("vol_10", F.stddev_samp("_daily").over(w.rowsBetween(-9, 0)))
    out = out.withColumn("_n", F.row_number().over(w))
    complete = F.col("_n") >= MIN_HISTORY
    for name in list(cols) + ["vol_10"]:
        out = out.withColumn(name, F.when(complete, F.coalesce(nan_to_null(name), F.lit(0.0))))
    return out.withColumn("origin_weekday", F.weekday(date_col).cast("double")).drop("_daily", "_n")


def _usable(df: DataFrame) -> DataFrame:
    cond = None
    for name in FEATURES:
        if name in ("step", "target_weekday"):
            continue
        term = F.col(name).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def with_short_histories(summary: DataFrame, fewest: int = MIN_HISTORY) -> DataFrame:
    """A series summary that also calls series unfit whose dates are too few for this model."""
    return summary.withColumn("reason", F.coalesce("reason", F.when(F.col("n_points") < fewest, "short_history")))


def training_examples(rows: DataFrame, steps: Iterable[int], series_col: str = "symbol") -> DataFrame:
    """(origin, step) examples with the relative change to the target-day close."""
    feats = _usable(origin_features(rows, series_col))
    stepped = feats.withColumn("step", F.explode(F.array(*(F.lit(int(s)) for s in steps))))
    stepped = stepped.withColumn("_target_date", F.date_add("trade_date", F.col("step")))
    targets = rows.select(series_col, F.col("trade_date").alias("_target_date"), F.col("close").alias("_target_close"))
    ex = stepped.join(targets, [series_col, "_target_date"], "inner")
    ex = ex.withColumn("label", F.try_divide(F.col("_target_close"), F.col("close")) - 1)
    ex = ex.withColumn("target_weekday", F.weekday("_target_date").cast("double"))
    return ex.withColumn("step", F.col("step").cast("double")).where(~F.isnan("label") & F.col("label").isNotNull())


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=MAX_ITER, maxDepth=4, stepSize=STEP_SIZE, seed=SEED, maxBins=32)
    return Pipeline(stages=[assembler, gbt])


def fit_gbt(rows: DataFrame, summary: DataFrame, horizon: int, series_col: str = "symbol", later_steps: Iterable[int] = ()) -> FittedGBT:
    """Train one model over all fit series on steps 1..horizon, and on single later steps if asked."""
    steps = sorted({*range(1, int(horizon) + 1), *later_steps})
    fit_rows = rows.join(summary.where(F.col("reason").isNull()).select(series_col), series_col, "left_semi")
    examples = training_examples(fit_rows, steps, series_col).select(*FEATURES, "label")
    checkpoint_base(rows.sparkSession)
    examples = examples.checkpoint(eager=True)
    n = examples.count()
    if n == 0:
        raise ValueError("no training examples: every series is too short for the learned model")
    model = _pipeline().fit(examples)
    return FittedGBT(model=model, n_examples=n, max_step=steps[-1])


def forecast(fitted: FittedGBT, rows: DataFrame, summary: DataFrame, horizon: int, series_col: str = "symbol") -> DataFrame:
    """Predict `horizon` calendar days after each fit series' last date.

    Only series with a full feature history at their last date get rows;
    forecasts use no row after that date.
    """
    h = fc.check_horizon(horizon)
    fit = summary.where(F.col("reason").isNull()).select(series_col, "last_date")
    fit_rows = rows.join(fit.select(series_col), series_col, "left_semi")
    feats = _usable(origin_features(fit_rows, series_col))
    last = feats.join(fit, [series_col], "inner").where(F.col("trade_date") == F.col("last_date"))
    stepped = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h))))
    stepped = stepped.withColumn("ts", F.date_add("trade_date", F.col("step")))
    stepped = stepped.withColumn("target_weekday", F.weekday("ts").cast("double")).withColumn("step", F.col("step").cast("double"))
    pred = fitted.model.transform(stepped)
    return pred.select(
        series_col,
        "ts",
        F.col("step").cast("int").alias("step"),
        (F.col("close") * (F.lit(1.0) + F.col("prediction"))).alias("forecast"),
        F.lit(GBT).alias("model_name"),
    )


def describe(spark, fitted: FittedGBT) -> DataFrame:
    """Feature importances of a fitted model with its training size."""
    gbt_model = fitted.model.stages[-1]
    imp = gbt_model.featureImportances.toArray().tolist()
    rows = [(name, float(v), fitted.n_examples, gbt_model.getNumTrees, fitted.max_step) for name, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, n_examples bigint, n_trees int, max_step int")


def backtest(rows: DataFrame, holdout: int = 14, series_col: str = "symbol") -> DataFrame:
    """Learned-model and drift errors per series on the last `holdout` dates.

    The model is trained on the non-held-out rows of every series; each
    held-out date is predicted from the series' last training row with
    step = days since that row.  Beyond `holdout` days only steps that occur
    are trained on, so one ticker's long suspension adds few examples.
    """
    split = fc.holdout_split(rows, holdout, series_col=series_col)
    train = split.where(~F.col("held_out")).drop("held_out")
    summary = fc.series_summary(train, series_col)
    fit = summary.where(F.col("reason").isNull()).select(series_col, "last_date", "last_close")
    test = split.where(F.col("held_out") & F.col("close").isNotNull() & ~F.isnan("close")).join(fit, series_col, "inner")
    test = test.withColumn("step", F.datediff("trade_date", "last_date"))
    steps = [r["step"] for r in test.select("step").distinct().collect()]
    drift = fc.score_drift_holdout(rows, holdout, series_col).select(
        series_col, "n_holdout", F.col("mae").alias("mae_drift"), F.col("mape").alias("mape_drift")
    )
    if not steps:
        return drift.withColumn("mae_gbt", F.lit(None).cast("double")).withColumn("mape_gbt", F.lit(None).cast("double"))
    fitted = fit_gbt(train, summary, holdout, series_col, steps)
    feats = _usable(origin_features(train.join(fit.select(series_col), series_col, "left_semi"), series_col))
    origin = feats.join(fit.select(series_col, "last_date"), series_col).where(F.col("trade_date") == F.col("last_date"))
    origin = origin.select(series_col, *[c for c in FEATURES if c not in ("step", "target_weekday")], F.col("close").alias("origin_close"))
    cases = test.select(series_col, F.col("trade_date").alias("target_date"), F.col("close").alias("actual"), F.col("step").cast("double").alias("step"))
    cases = cases.join(origin, series_col, "inner").withColumn("target_weekday", F.weekday("target_date").cast("double"))
    scored = fitted.model.transform(cases).select(
        series_col, "actual", (F.col("origin_close") * (F.lit(1.0) + F.col("prediction"))).alias("predicted")
    )
    gbt = fc.error_summary(scored, series_col).select(series_col, F.col("mae").alias("mae_gbt"), F.col("mape").alias("mape_gbt"))
    return drift.join(gbt, series_col, "left")
