"""A stand-in forecaster and what is built on its forecasts.

The stand-in predicts each month as the mean of the three values before it,
feeding its own predictions back in. It needs no fitted state, so intervals,
timelines, exports and rolling-origin backtests can be computed and checked
without training a model. Each series' recursion is a chain of column
expressions on its last three prices: one row per series in, one row per
step out.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import add_periods, month_label
from pricecast.operators.insights import recent_history

MAX_HORIZON = 12
Z_95 = 1.96


def _with_recursion(df: DataFrame, a: str, b: str, c: str, steps: int, prefix: str = "_p") -> tuple[DataFrame, list[str]]:
    """Add ``steps`` columns of the mean-of-three recursion from a, b, c (oldest first).

    Each step is its own projection, so every expression refers to columns
    of the previous one and stays small.
    """
    names = [a, b, c]
    for s in range(1, steps + 1):
        name = f"{prefix}{s}"
        df = df.withColumn(name, (F.col(names[-3]) + F.col(names[-2]) + F.col(names[-1])) / 3)
        names.append(name)
    return df, names[3:]


def _steps_array(preds: list[Column]) -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("step"), p.alias("prediction")) for i, p in enumerate(preds)])


def baseline_forecast(panel: DataFrame, horizon: int = MAX_HORIZON) -> DataFrame:
    """``series_id, step, period, prediction`` for steps 1..horizon.

    Series with fewer than three panel rows are absent.
    """
    w = Window.partitionBy("series_id").orderBy("period")
    last = panel.select(
        "series_id",
        "period",
        F.lag("price", 2).over(w).alias("_a"),
        F.lag("price", 1).over(w).alias("_b"),
        F.col("price").alias("_c"),
        F.row_number().over(w.orderBy(F.col("period").desc())).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("_n"),
    ).filter((F.col("_rn") == 1) & (F.col("_n") >= 3))
    last, names = _with_recursion(last, "_a", "_b", "_c", horizon)
    preds = [F.col(n) for n in names]
    out = last.select("series_id", "period", F.explode(_steps_array(preds)).alias("_s"))
    return out.select(
        "series_id",
        F.col("_s.step").alias("step"),
        add_periods("period", F.col("_s.step")).alias("period"),
        F.col("_s.prediction").alias("prediction"),
    )


def prediction_interval(forecast: DataFrame, residuals: DataFrame, z: float = Z_95) -> DataFrame:
    """Bounds prediction ∓ z × residual_std × √step and confidence 100 / √step.

    ``residuals`` has ``series_id, residual_std`` (one row per series); bounds
    are null where the spread is unknown.
    """
    joined = forecast.join(residuals.select("series_id", "residual_std"), "series_id", "left")
    half = F.lit(z) * F.col("residual_std") * F.sqrt(F.col("step").cast("double"))
    return joined.select(
        "series_id",
        "step",
        "period",
        "prediction",
        (F.col("prediction") - half).alias("lower"),
        (F.col("prediction") + half).alias("upper"),
        (F.lit(100.0) / F.sqrt(F.col("step").cast("double"))).alias("confidence"),
    )


def change_vs_latest(forecast: DataFrame, panel: DataFrame) -> DataFrame:
    """Percent gap between each forecast step and the series' latest price."""
    latest = panel.groupBy("series_id").agg(F.max_by("price", "period").alias("latest_price"))
    joined = forecast.join(latest, "series_id")
    change = F.try_divide(
        100 * (F.col("prediction") - F.col("latest_price")), F.nullif(F.col("latest_price"), F.lit(0.0))
    )
    return joined.select("series_id", "step", "prediction", "latest_price", change.alias("change_pct"))


def forecast_timeline(panel: DataFrame, forecast: DataFrame, rows: int = 60) -> DataFrame:
    """Recent actual months and forecast months of each series, tagged by origin."""
    history = recent_history(panel, rows).select(
        "series_id", "period", F.lit("history").alias("origin"), F.col("price").alias("actual")
    )
    ahead = forecast.select(
        "series_id", "period", F.lit("forecast").alias("origin"), "prediction", "lower", "upper"
    )
    out = history.unionByName(ahead, allowMissingColumns=True)
    return out.select("series_id", "period", "origin", "actual", "prediction", "lower", "upper")


def report_records(forecast: DataFrame) -> DataFrame:
    """Display form of forecast rows: ISO period, 'MMM-yy' label, rounded values."""
    return forecast.select(
        "series_id",
        "step",
        F.date_format("period", "yyyy-MM-dd").alias("period"),
        month_label("period").alias("label"),
        F.round("prediction", 2).alias("prediction"),
        F.round("lower", 2).alias("lower"),
        F.round("upper", 2).alias("upper"),
        F.round("confidence", 1).alias("confidence"),
    )


def export_records(records: DataFrame, folder: str) -> str:
    """Write records as JSON lines (one object per line) under ``folder``."""
    records.write.mode("overwrite").json(folder)
    return folder


def backtest_rolling_origin(panel: DataFrame, max_h: int = 3, first_origin: int = 24) -> DataFrame:
    """Rolling-origin error of the stand-in recursion per series and horizon.

    Every row from ``first_origin`` (1-based) to the second-to-last is an
    origin; from it the recursion on rows up to the origin predicts the next
    ``max_h`` rows. Only pairs whose target row exists count.
    """
    w = Window.partitionBy("series_id").orderBy("period")
    base = panel.select(
        "series_id",
        F.row_number().over(w).alias("_o"),
        F.lag("price", 2).over(w).alias("_a"),
        F.lag("price", 1).over(w).alias("_b"),
        F.col("price").alias("_c"),
        *[F.lead("price", h).over(w).alias(f"_y{h}") for h in range(1, max_h + 1)],
    ).filter(F.col("_o") >= first_origin)
    base, names = _with_recursion(base, "_a", "_b", "_c", max_h)
    preds = [F.col(n) for n in names]
    pairs = base.select(
        "series_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(h).alias("h"), F.col(f"_y{h}").alias("actual"), preds[h - 1].alias("prediction"))
                for h in range(1, max_h + 1)
            ])
        ).alias("_p"),
    ).select("series_id", "_p.h", "_p.actual", "_p.prediction").filter(F.col("actual").isNotNull())
    err = F.abs(F.col("actual") - F.col("prediction"))
    return pairs.groupBy("series_id", "h").agg(
        F.avg(err).alias("mae"),
        (100 * F.avg(F.when(F.col("actual") != 0, err / F.abs(F.col("actual"))))).alias("mape"),
        F.count(F.lit(1)).alias("n"),
    )


