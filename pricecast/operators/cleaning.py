"""Cleaning of panels and training tables: infinities, outliers, gaps.

Statistics are taken per series (or per series and split) with window
aggregates over a series partition; a series holds one row per month, so
each partition is small whatever the quote volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import clip, finite_or_null

WINSOR_LO = 0.001
WINSOR_HI = 0.999

PANEL_MEASURES = (
    "price_volatility", "price_range", "price_iqr", "n_quotes", "fx", "fx_volatility", "fx_range",
)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal")
    return [
        f.name
        for f in df.schema.fields
        if f.name not in exclude and f.dataType.simpleString().split("(")[0] in numeric
    ]


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    kind: str | None = None,
) -> DataFrame:
    """Keep columns by name, by exclusion or by kind ('numeric' or 'text'), in schema order."""
    cols = list(df.columns) if names is None else [c for c in df.columns if c in names]
    if kind == "numeric":
        cols = [c for c in cols if c in numeric_columns(df)]
    elif kind == "text":
        cols = [c for c in cols if dict(df.dtypes)[c] == "string"]
    return df.select(*[c for c in cols if c not in exclude])


def null_non_finite(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN and ±inf into null in the given (default: all double) columns."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")
    }
    return df.select(
        *[finite_or_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def winsorize(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("series_id",),
    lo: float = WINSOR_LO,
    hi: float = WINSOR_HI,
    stats_from: str | None = None,
) -> DataFrame:
    """Clamp each column to its own per-group ``lo`` and ``hi`` quantiles.

    Quantiles interpolate linearly between order statistics and skip nulls;
    nulls stay null. Columns are cast to double. With ``stats_from`` (a
    boolean column name) only rows where it is true feed the quantiles.
    """
    part = Window.partitionBy(*keys)
    out = []
    for c in df.columns:
        if c in cols:
            x = F.col(c).cast("double")
            src = x if stats_from is None else F.when(F.col(stats_from), x)
            q = F.percentile(src, F.array(F.lit(lo), F.lit(hi))).over(part)
            out.append(clip(x, q[0], q[1]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_median(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("series_id",),
    stats_from: str | None = None,
) -> DataFrame:
    """Fill nulls with the group's interpolated median of that column.

    A column with no value in a group stays null there.
    """
    part = Window.partitionBy(*keys)
    out = []
    for c in df.columns:
        if c in cols:
            src = F.col(c) if stats_from is None else F.when(F.col(stats_from), F.col(c))
            med = F.percentile(src, F.lit(0.5)).over(part)
            out.append(F.coalesce(F.col(c), med).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_forward_backward(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("series_id",),
    order: str = "period",
    backward: bool = True,
) -> DataFrame:
    """Forward-fill each column in time, then back-fill leading gaps unless ``backward`` is off."""
    w = Window.partitionBy(*keys).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    out = []
    for c in df.columns:
        if c in cols:
            filled = F.last(c, ignorenulls=True).over(before)
            if backward:
                filled = F.coalesce(filled, F.first(c, ignorenulls=True).over(after))
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null; keep all others with repeats."""
    return df.dropna(how="all")


def impute_from_stats(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls from a one-row statistics table (such as training medians).

    ``stats`` has one column per name in ``cols``; it is a single row, so it
    is broadcast to every task.
    """
    s = stats.select(*[F.col(c).alias(f"_stat_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(s))
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_stat_{c}")).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )
