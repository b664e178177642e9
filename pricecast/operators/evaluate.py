"""Splits, accuracy metrics, champion choice and leaderboards.

Predictions come in long form ``series_id, period, split, model, price,
prediction``, whichever predictor produced them. All metrics are one grouped
aggregate per series and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"

# Stand-in predictors, in their tie-breaking order.
BASELINE_MODELS = ("last_price", "mean_3", "seasonal_12")

METRIC_COLUMNS = (
    "train_mape", "mape", "rmse", "r2", "mae", "residual_std", "bias", "n_holdout", "n_zero",
)


def chronological_split(panel: DataFrame, test_size: float = 0.2, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Add ``split``: the first floor(n × (1 − test_size)) rows of a series train."""
    w = Window.partitionBy(*keys).orderBy("period")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n.cast("double") * F.lit(1.0 - test_size))
    return panel.withColumn(
        "split", F.when(F.row_number().over(w) <= cut, F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))
    )


def baseline_predictions(split_panel: DataFrame) -> DataFrame:
    """Wide table with the three stand-in predictions of every panel row.

    ``last_price`` is the previous row's price, ``mean_3`` the mean of the
    previous three rows (at least two needed) and ``seasonal_12`` the price
    twelve rows earlier.
    """
    w = Window.partitionBy("series_id").orderBy("period")
    prev3 = w.rowsBetween(-3, -1)
    mean_3 = F.when(F.count("price").over(prev3) >= 2, F.avg("price").over(prev3))
    return split_panel.select(
        "series_id",
        "period",
        "split",
        "price",
        F.lag("price", 1).over(w).alias("last_price"),
        mean_3.alias("mean_3"),
        F.lag("price", 12).over(w).alias("seasonal_12"),
    )


def to_long(wide: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot one prediction column per model into ``model, prediction``."""
    return wide.unpivot(
        ["series_id", "period", "split", "price"], list(models), "model", "prediction"
    )


def model_rank(models: Sequence[str]) -> Column:
    """Position of ``model`` in ``models`` (for tie-breaking)."""
    expr = F.lit(len(models))
    for i, m in reversed(list(enumerate(models))):
        expr = F.when(F.col("model") == m, F.lit(i)).otherwise(expr)
    return expr


def evaluate_models(long_predictions: DataFrame) -> DataFrame:
    """Training MAPE and holdout MAPE, RMSE, R², MAE, residual spread and bias.

    Rows with a null prediction are skipped. Zero actuals are left out of
    MAPE only and counted in ``n_zero``. R² is null when the holdout actuals
    do not vary.
    """
    scored = F.col("prediction").isNotNull()
    y, yhat = F.col("price"), F.col("prediction")
    err = y - yhat
    ape = F.when(y != 0, F.abs(err) / F.abs(y))
    train = scored & (F.col("split") == TRAIN)
    hold = scored & (F.col("split") == HOLDOUT)
    m = long_predictions.groupBy("series_id", "model").agg(
        (100 * F.avg(F.when(train, ape))).alias("train_mape"),
        (100 * F.avg(F.when(hold, ape))).alias("mape"),
        F.sqrt(F.avg(F.when(hold, err * err))).alias("rmse"),
        F.sum(F.when(hold, err * err)).alias("_sse"),
        (F.var_pop(F.when(hold, y)) * F.count_if(hold)).alias("_sst"),
        F.avg(F.when(hold, F.abs(err))).alias("mae"),
        F.stddev_pop(F.when(hold, err)).alias("residual_std"),
        F.avg(F.when(hold, err)).alias("bias"),
        F.count_if(hold).alias("n_holdout"),
        F.count_if(hold & (y == 0)).alias("n_zero"),
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.nullif(F.col("_sst"), F.lit(0.0)))
    return m.select(
        "series_id", "model", "train_mape", "mape", "rmse", r2.alias("r2"), "mae",
        "residual_std", "bias", "n_holdout", "n_zero",
    )


def residual_stats(long_predictions: DataFrame) -> DataFrame:
    """Population spread, mean and count of holdout residuals per series and model."""
    hold = (F.col("split") == HOLDOUT) & F.col("prediction").isNotNull()
    err = F.col("price") - F.col("prediction")
    return long_predictions.groupBy("series_id", "model").agg(
        F.stddev_pop(F.when(hold, err)).alias("residual_std"),
        F.avg(F.when(hold, err)).alias("bias"),
        F.count_if(hold).alias("n"),
    )


def absolute_errors(long_predictions: DataFrame) -> DataFrame:
    """|price − prediction| for every scored holdout row."""
    return long_predictions.filter(
        (F.col("split") == HOLDOUT) & F.col("prediction").isNotNull()
    ).select(
        "series_id", "model", "period", "price", "prediction",
        F.abs(F.col("price") - F.col("prediction")).alias("abs_error"),
    )


def champion_flags(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add ``champion``: lowest holdout MAPE among models with R² > 0.

    Without any positive R² every model is a candidate. Null MAPE sorts
    last; ties go to the earlier model in ``models``.
    """
    w = Window.partitionBy("series_id").orderBy(
        F.coalesce(F.col("r2") > 0, F.lit(False)).desc(),
        F.col("mape").asc_nulls_last(),
        model_rank(models),
    )
    return metrics.withColumn("champion", F.row_number().over(w) == 1)


def pick_champion(metrics: DataFrame, models: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """One row per series: the champion model with its MAPE and R²."""
    return (
        champion_flags(metrics, models)
        .filter("champion")
        .select("series_id", F.col("model").alias("champion"), "mape", "r2")
    )


def grade_models(metrics: DataFrame, champions: DataFrame) -> DataFrame:
    """Label each model champion, excellent (R² > 0.8), good (> 0.6) or fair."""
    joined = metrics.join(champions.select("series_id", "champion"), "series_id", "left")
    grade = (
        F.when(F.col("model") == F.col("champion"), F.lit("champion"))
        .when(F.col("r2") > 0.8, F.lit("excellent"))
        .when(F.col("r2") > 0.6, F.lit("good"))
        .otherwise(F.lit("fair"))
    )
    return joined.select("series_id", "model", grade.alias("grade"))


def model_leaderboard(
    metrics: DataFrame,
    champions: DataFrame,
    models: Sequence[str] = BASELINE_MODELS,
    scaled: Sequence[str] = (),
) -> DataFrame:
    """Rounded metrics per model with champion and scaling flags and a position.

    The champion is first; the others follow by rounded MAPE (nulls last),
    then by model order.
    """
    joined = metrics.join(
        champions.select("series_id", F.col("champion").alias("_champ")), "series_id", "left"
    )
    is_champ = F.coalesce(F.col("model") == F.col("_champ"), F.lit(False))
    rounded = joined.select(
        "series_id",
        "model",
        F.round("mape", 2).alias("mape"),
        F.round("rmse", 2).alias("rmse"),
        F.round("r2", 3).alias("r2"),
        F.round("mae", 2).alias("mae"),
        F.round("residual_std", 2).alias("residual_std"),
        F.col("model").isin(*scaled).alias("scaled") if scaled else F.lit(False).alias("scaled"),
        is_champ.alias("champion"),
    )
    w = Window.partitionBy("series_id").orderBy(
        F.col("champion").desc(), F.col("mape").asc_nulls_last(), model_rank(models)
    )
    return rounded.withColumn("position", F.row_number().over(w)).select(
        "series_id", "model", "position", "mape", "rmse", "r2", "mae", "residual_std", "scaled", "champion"
    )


def compare_predictions(wide: DataFrame, models: Sequence[str] = BASELINE_MODELS) -> DataFrame:
    """One row per holdout month with the actual price and every model's prediction."""
    return wide.filter(F.col("split") == HOLDOUT).select(
        "series_id", "period", F.col("price").alias("actual"), *models
    )
