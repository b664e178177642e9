"""Model features over the monthly panel.

Every frame here counts panel rows, not calendar months: a series with
empty months lags across them. Trailing frames exclude the current row.
All windows share one partitioning (``series_id``) and one ordering
(``period``), so Spark evaluates them in a single sort per series; a series
holds one row per month, so a window partition is bounded by the calendar,
whatever the number of quotes behind it.

Series with 12 rows or fewer get null lag, trailing-window, return and trend
columns, and series with 3 rows or fewer null FX means, keeping one schema
for all series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import clip

LAGS = (1, 2, 3, 6, 12)
WINDOWS = (3, 6, 12)
RETURN_PERIODS = (1, 3, 12)
HARVEST_MONTHS = (3, 4, 5, 6)
PLANTING_MONTHS = (9, 10, 11, 12)
RETURN_CAP = 0.5
FX_RETURN_CAP = 0.3
TREND_CAP = 0.3
VOL_RATIO_MAX = 5.0
LONG_SERIES = 12
FX_MEAN_MIN_ROWS = 3

# The forty candidate features, in the order feature selection walks them.
FEATURE_ORDER = (
    "price_volatility", "fx", "fx_volatility",
    "year", "month", "quarter",
    "month_sin", "month_cos", "quarter_sin", "quarter_cos",
    "t", "t_norm",
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12",
    "ma_3", "std_3", "position_3",
    "ma_6", "std_6", "position_6",
    "ma_12", "std_12", "position_12",
    "return_1", "return_3", "return_12", "momentum",
    "fx_return", "fx_ma", "fx_ratio", "fx_ratio_ma",
    "vol_ma", "vol_ratio", "trend", "bull",
    "harvest", "planting",
)

# Features that read the row's own price, volatility or exchange rate.
CURRENT_MONTH = (
    "price_volatility", "fx", "fx_volatility", "position_3", "position_6", "position_12",
    "return_1", "return_3", "return_12", "momentum",
    "fx_return", "fx_ratio", "vol_ratio", "bull",
)

# Panel columns computed but kept out of the model.
WITHHELD = ("n_quotes", "price_range", "price_iqr", "fx_range")


def series_window(keys: tuple[str, ...] = ("series_id",)) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def _prev(w: Window, rows: int) -> Window:
    return w.rowsBetween(-rows, -1)


def _min_count(w: int) -> int:
    return max(2, w // 3)


def _row_position(keys, t_col, n_col):
    w = series_window(keys)
    t = (F.row_number().over(w) - 1) if t_col is None else F.col(t_col)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if n_col is None else F.col(n_col)
    return t, n


def calendar_columns(period: Column) -> list[Column]:
    month = F.month(period)
    quarter = F.quarter(period)
    return [
        F.year(period).alias("year"),
        month.alias("month"),
        quarter.alias("quarter"),
        F.sin(2 * math.pi * month / 12).alias("month_sin"),
        F.cos(2 * math.pi * month / 12).alias("month_cos"),
        F.sin(2 * math.pi * quarter / 4).alias("quarter_sin"),
        F.cos(2 * math.pi * quarter / 4).alias("quarter_cos"),
    ]


def season_columns(period: Column) -> list[Column]:
    month = F.month(period)
    return [
        month.isin(*HARVEST_MONTHS).cast("int").alias("harvest"),
        month.isin(*PLANTING_MONTHS).cast("int").alias("planting"),
    ]


def add_features(
    panel: DataFrame,
    keys: tuple[str, ...] = ("series_id",),
    t_col: str | None = None,
    n_col: str | None = None,
    causal: bool = False,
) -> DataFrame:
    """Add the forty candidate features to every panel row.

    ``keys`` partition the series (add a scenario key to score what-if rows
    side by side). ``t_col`` and ``n_col`` supply a row's position and its
    series' length when the frame holds only part of a series. With
    ``causal`` every feature that reads the current month (``CURRENT_MONTH``)
    has the previous row's value, so no feature of a row depends on that row's
    values or later ones; lags and trailing windows are the same in both modes.
    """
    w = series_window(keys)
    t, n = _row_position(keys, t_col, n_col)
    base = panel.withColumn("_t", t.cast("int")).withColumn("_n", n.cast("bigint"))
    src = {"price": "_p", "price_volatility": "_pv", "fx": "_fx", "fx_volatility": "_fxv"}
    for c, alias in src.items():
        base = base.withColumn(alias, F.col(c))

    p, pv, fx = F.col("_p"), F.col("_pv"), F.col("_fx")
    long_series = F.col("_n") > LONG_SERIES
    fx_ok = F.col("_n") > FX_MEAN_MIN_ROWS

    def gated(c: Column, gate: Column = long_series) -> Column:
        return F.when(gate, c)

    layer1: list[Column] = list(calendar_columns(F.col("period")))
    layer1 += [F.col("_t").alias("t"), (F.col("_t") / F.col("_n")).alias("t_norm")]
    layer1 += [gated(F.lag(p, k).over(w)).alias(f"lag_{k}") for k in LAGS]
    for win in WINDOWS:
        frame = _prev(w, win)
        enough = F.count(p).over(frame) >= _min_count(win)
        lo, hi = F.min(p).over(frame), F.max(p).over(frame)
        position = F.when(enough & (hi != lo), (p - lo) / (hi - lo)).otherwise(F.lit(0.5))
        layer1 += [
            gated(F.when(enough, F.avg(p).over(frame))).alias(f"ma_{win}"),
            gated(F.when(enough, F.stddev_samp(p).over(frame))).alias(f"std_{win}"),
            gated(position).alias(f"position_{win}"),
        ]
    for k in RETURN_PERIODS:
        base_k = F.lag(p, k).over(w)
        ret = (
            F.when(base_k.isNull(), F.lit(0.0))
            .when(base_k == 0, F.signum(p) * RETURN_CAP)
            .otherwise(clip(p / base_k - 1, -RETURN_CAP, RETURN_CAP))
        )
        layer1.append(gated(ret).alias(f"return_{k}"))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    layer1 += [
        F.last(fx, ignorenulls=True).over(running).alias("_fx_filled"),
        F.last(F.try_divide(p, F.nullif(fx, F.lit(0.0))), ignorenulls=True)
        .over(running)
        .alias("fx_ratio"),
        F.avg(pv).over(_prev(w, 3)).alias("vol_ma"),
        gated(F.avg(fx).over(_prev(w, 3)), fx_ok).alias("fx_ma"),
        *season_columns(F.col("period")),
    ]
    base = base.select(*base.columns, *layer1)

    prev_fx = F.lag("_fx_filled", 1).over(w)
    filled = F.col("_fx_filled")
    fx_return = F.when(prev_fx.isNull() | (prev_fx == 0) | filled.isNull(), F.lit(0.0)).otherwise(
        clip(filled / prev_fx - 1, -FX_RETURN_CAP, FX_RETURN_CAP)
    )
    ma3, ma12, vol_ma = F.col("ma_3"), F.col("ma_12"), F.col("vol_ma")
    momentum = F.when(ma3.isNull() | (ma3 == 0), F.lit(0.0)).otherwise(
        clip(p / ma3 - 1, -RETURN_CAP, RETURN_CAP)
    )
    vol_ratio = F.when(vol_ma.isNull() | (vol_ma == 0) | pv.isNull(), F.lit(1.0)).otherwise(
        clip(pv / vol_ma, 0.0, VOL_RATIO_MAX)
    )
    trend = F.when(ma3.isNull() | (ma3 == 0) | ma12.isNull() | (ma12 == 0), F.lit(0.0)).otherwise(
        clip(ma3 / ma12 - 1, -TREND_CAP, TREND_CAP)
    )
    bull = F.when(p > ma12, F.lit(1)).otherwise(F.lit(0))
    layer2 = base.select(
        *base.columns,
        gated(momentum).alias("momentum"),
        fx_return.alias("fx_return"),
        gated(F.avg("fx_ratio").over(_prev(w, 3)), fx_ok).alias("fx_ratio_ma"),
        vol_ratio.alias("vol_ratio"),
        gated(trend).alias("trend"),
        gated(bull).alias("bull"),
    )
    cols = [*panel.columns, *(f for f in FEATURE_ORDER if f not in panel.columns)]
    shifted = CURRENT_MONTH if causal else ()
    return layer2.select(*[F.lag(c, 1).over(w).alias(c) if c in shifted else F.col(c) for c in cols])


def calendar_features(panel: DataFrame) -> DataFrame:
    """Calendar, cyclical, season and time-index columns of each panel row."""
    w = series_window()
    t = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    return panel.select(
        "series_id",
        "period",
        *calendar_columns(F.col("period")),
        t.cast("int").alias("t"),
        (t / n).alias("t_norm"),
        *season_columns(F.col("period")),
    )


def feature_slice(panel: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``series_id, period`` and the named features of :func:`add_features`."""
    return add_features(panel).select("series_id", "period", *names)
