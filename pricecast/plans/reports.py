"""Reports on trained models and what follows from their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.evaluate import HOLDOUT, model_leaderboard
from pricecast.plans.training import LINEAR_MODELS, MODELS, TrainedModels


def champion_predictions(trained: TrainedModels) -> DataFrame:
    """The stored predictions of each series' champion."""
    return trained.predictions.join(trained.metrics.filter("champion").select("series_id", "model"), ["series_id", "model"], "left_semi")


def trained_leaderboard(trained: TrainedModels) -> DataFrame:
    """Rounded metrics of every trained model per series, ranked and graded."""
    champions = trained.metrics.filter("champion").select("series_id", F.col("model").alias("champion"))
    board = model_leaderboard(trained.metrics, champions, MODELS, LINEAR_MODELS)
    grade = F.when(F.col("champion"), "champion").when(F.col("r2") > 0.8, "excellent").when(F.col("r2") > 0.6, "good").otherwise("fair")
    return board.withColumn("grade", grade)


def holdout_comparison(trained: TrainedModels) -> DataFrame:
    """One row per holdout month: the actual price, and each model's prediction and absolute error.

    Both columns of a model that failed to fit are null.
    """
    held = trained.predictions.filter(F.col("split") == HOLDOUT)
    own = [F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in MODELS]
    wide = held.groupBy("series_id", "period").agg(F.first("price").alias("actual"), *own)
    columns = [c for m in MODELS for c in (F.col(m), F.abs(F.col("actual") - F.col(m)).alias(f"{m}_error"))]
    return wide.select("series_id", "period", "actual", *columns)


def insights_with_models(insights: DataFrame, trained: TrainedModels, table: DataFrame) -> DataFrame:
    """Market insights with each series' best model, its holdout metrics and the training counts."""
    best = trained.metrics.filter("champion").select("series_id", F.col("model").alias("best_model"), "mape", "r2", "rmse", "mae")
    fitted = trained.metrics.groupBy("series_id").agg(F.countDistinct("model").cast("int").alias("models_trained"))
    sizes = table.groupBy("series_id").agg(F.count(F.lit(1)).alias("dataset_size"))
    joined = insights.join(best, "series_id", "left").join(fitted, "series_id", "left").join(sizes, "series_id", "left")
    return joined.fillna(0, ["models_trained", "dataset_size"]).select(
        *insights.columns, "best_model", "mape", "r2", "rmse", "mae", "models_trained",
        F.lit(len(trained.state.features)).alias("features_used"), "dataset_size",
    )


def insight_records(rows: DataFrame) -> DataFrame:
    """``insights_with_models`` in the form it is published in: one record per series, the model block nested."""
    block = ("best_model", "mape", "r2", "rmse", "mae", "models_trained", "features_used", "dataset_size")
    return rows.select(*[c for c in rows.columns if c not in block], F.struct(*block).alias("model"))


def plan_purchases(panel: DataFrame, forecast: DataFrame) -> DataFrame:
    """For each forecast month, the month up to then in which it is cheapest to buy, and what that saves.

    Buying now costs the latest panel price. Of equally cheap months the latest is taken. ``firm`` tells whether the saving is
    larger than the forecast's stated uncertainty. Storage and finance are not counted.
    """
    now = panel.groupBy("series_id").agg(F.max("period").alias("period"), F.max_by("price", "period").alias("price"))
    now = now.select("series_id", F.lit(0).alias("step"), "period", "price", F.col("price").alias("lower"), F.col("price").alias("upper"))
    ahead = forecast.select("series_id", "step", "period", F.col("prediction").alias("price"), "lower", "upper")
    upto = Window.partitionBy("series_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = now.union(ahead.join(now, "series_id", "left_semi"))
    cheapest = F.min(F.struct("price", (-F.col("step")).alias("later"), "period", "upper")).over(upto)
    planned = months.withColumn("buy", cheapest).filter("step > 0")
    saving = F.when(F.col("price") > 0, 100 * (F.col("price") - F.col("buy.price")) / F.col("price"))
    return planned.select(
        "series_id", F.col("period").alias("need_period"), F.col("price").alias("need_price"),
        F.col("buy.period").alias("buy_period"), F.col("buy.price").alias("buy_price"),
        saving.alias("saving_pct"), (F.col("buy.upper") < F.col("lower")).alias("firm"),
    )
