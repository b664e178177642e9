"""Per-series insights over quotes and monthly panels.

Inputs here are already rolled up to one row per series and month (or to a
single row per series), so windows over a series partition stay small
whatever the number of quotes behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import month_end
from pricecast.operators.resample import month_calendar

PANEL_VALUE_COLUMNS = (
    "series_id", "period", "price", "price_volatility", "price_range", "price_iqr",
    "n_quotes", "fx", "fx_volatility", "fx_range",
)


def _w(desc: bool = False) -> Window:
    order = F.col("period").desc() if desc else F.col("period").asc()
    return Window.partitionBy("series_id").orderBy(order)


def pearson(y: str, x: str):
    """Pearson r over complete pairs; null with fewer than two or a constant side."""
    return F.try_divide(F.covar_samp(y, x), F.stddev_samp(y) * F.stddev_samp(x))


def first_last_year_change(dense: DataFrame, k: int = 12) -> DataFrame:
    """Mean of the first and last ``k`` calendar months of each series, and % change."""
    ranked = dense.withColumn("_a", F.row_number().over(_w())).withColumn(
        "_d", F.row_number().over(_w(desc=True))
    )
    out = ranked.groupBy("series_id").agg(
        F.avg(F.when(F.col("_a") <= k, F.col("mean_price"))).alias("first_mean"),
        F.avg(F.when(F.col("_d") <= k, F.col("mean_price"))).alias("last_mean"),
    )
    return out.withColumn(
        "change_pct",
        F.try_divide(100 * (F.col("last_mean") - F.col("first_mean")), F.nullif(F.col("first_mean"), F.lit(0.0))),
    )


def seasonal_profile(quotes: DataFrame) -> DataFrame:
    """Mean raw quote price per series and calendar month of the year."""
    return (
        quotes.filter(F.col("date").isNotNull() & F.col("price").isNotNull())
        .groupBy("series_id", F.month("date").alias("month"))
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("n_quotes"))
    )


def seasonal_extremes(profile: DataFrame) -> DataFrame:
    """Dearest and cheapest calendar month per series; the earliest wins ties."""
    out = profile.groupBy("series_id").agg(
        F.max_by(F.struct("month", "mean_price"), F.struct(F.col("mean_price"), -F.col("month"))).alias("_hi"),
        F.min_by(F.struct("month", "mean_price"), F.struct(F.col("mean_price"), F.col("month"))).alias("_lo"),
    )
    return out.select(
        "series_id",
        F.col("_hi.month").alias("dearest_month"),
        F.col("_hi.mean_price").alias("dearest_price"),
        F.col("_lo.month").alias("cheapest_month"),
        F.col("_lo.mean_price").alias("cheapest_price"),
    )


def linear_trend(dense: DataFrame) -> DataFrame:
    """OLS slope of monthly means against 0..n-1 over non-empty months."""
    filled = dense.filter(F.col("mean_price").isNotNull())
    numbered = filled.withColumn("_x", (F.row_number().over(_w()) - 1).cast("double"))
    out = numbered.groupBy("series_id").agg(
        F.regr_slope("mean_price", "_x").alias("_slope"), F.count(F.lit(1)).alias("n_months")
    )
    return out.select(
        "series_id", F.when(F.col("n_months") >= 2, F.col("_slope")).alias("slope"), "n_months"
    )


def align_series(dense: DataFrame, monthly: DataFrame, value: str) -> DataFrame:
    """Pair each series' monthly mean with a monthly covariate; keep months where both exist."""
    return dense.filter(F.col("mean_price").isNotNull()).join(
        monthly.filter(F.col(value).isNotNull()), "period"
    )


def pair_correlation(dense: DataFrame, fx_monthly: DataFrame, cpi: DataFrame) -> DataFrame:
    """Pearson r of monthly mean price with monthly FX and with the CPI level.

    ``fx_monthly`` is ``period, rate`` (monthly mean of daily rates) and
    ``cpi`` is ``period, cpi``; both have one row per month.
    """
    fx = align_series(dense, fx_monthly, "rate").groupBy("series_id").agg(
        pearson("mean_price", "rate").alias("fx_corr"), F.count(F.lit(1)).alias("n_fx_months")
    )
    cp = align_series(dense, cpi.select("period", "cpi"), "cpi").groupBy("series_id").agg(
        pearson("mean_price", "cpi").alias("cpi_corr"), F.count(F.lit(1)).alias("n_cpi_months")
    )
    series = dense.select("series_id").distinct()
    return series.join(fx, "series_id", "left").join(cp, "series_id", "left").select(
        "series_id",
        "fx_corr",
        F.coalesce(F.col("n_fx_months"), F.lit(0).cast("bigint")).alias("n_fx_months"),
        "cpi_corr",
        F.coalesce(F.col("n_cpi_months"), F.lit(0).cast("bigint")).alias("n_cpi_months"),
    )


def pair_regression(dense: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """OLS line of monthly mean price on monthly FX per series."""
    pairs = align_series(dense, fx_monthly, "rate")
    fit = pairs.groupBy("series_id").agg(
        F.regr_slope("mean_price", "rate").alias("_s"),
        F.regr_intercept("mean_price", "rate").alias("_i"),
        F.var_pop("rate").alias("_v"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_v") > 0)
    fit = fit.select(
        "series_id",
        F.when(ok, F.col("_s")).alias("slope"),
        F.when(ok, F.col("_i")).alias("intercept"),
        "n_pairs",
    )
    series = dense.select("series_id").distinct()
    return series.join(fit, "series_id", "left").select(
        "series_id", "slope", "intercept",
        F.coalesce(F.col("n_pairs"), F.lit(0).cast("bigint")).alias("n_pairs"),
    )


def smoothed_volatility(quotes: DataFrame, w: int = 3) -> DataFrame:
    """Within-month sample spread on the dense calendar and its ``w``-month mean.

    The mean covers this month and the ``w - 1`` calendar rows before it and
    needs all of them.
    """
    valid = quotes.filter(F.col("price").isNotNull() & F.col("date").isNotNull())
    monthly = valid.groupBy("series_id", month_end("date").alias("period")).agg(
        F.stddev_samp("price").alias("month_std")
    )
    spans = monthly.groupBy("series_id").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    dense = month_calendar(spans).join(monthly, ["series_id", "period"], "left")
    frame = _w().rowsBetween(-(w - 1), 0)
    smoothed = F.when(F.count("month_std").over(frame) == w, F.avg("month_std").over(frame))
    return dense.select("series_id", "period", "month_std", smoothed.alias("smoothed"))


def real_price_panel(panel: DataFrame, cpi: DataFrame) -> DataFrame:
    """Prices deflated by the index (base 100) and converted to dollars."""
    joined = panel.join(cpi.select("period", "cpi"), "period", "left")
    return joined.select(
        "series_id",
        "period",
        "price",
        "cpi",
        F.try_divide(F.col("price") * 100, F.col("cpi")).alias("real_price"),
        F.try_divide(F.col("price"), F.nullif(F.col("fx"), F.lit(0.0))).alias("usd_price"),
    )


def market_basis(quotes: DataFrame, panel: DataFrame) -> DataFrame:
    """Each market's monthly median against the series' all-market median."""
    per_market = (
        quotes.filter(F.col("market").isNotNull())
        .groupBy("series_id", "market", month_end("date").alias("period"))
        .agg(F.percentile("price", F.lit(0.5)).alias("market_price"), F.count(F.lit(1)).alias("n_quotes"))
    )
    joined = per_market.join(
        panel.select("series_id", "period", F.col("price").alias("_panel")), ["series_id", "period"]
    )
    basis = F.col("market_price") - F.col("_panel")
    return joined.select(
        "series_id",
        "market",
        "period",
        "market_price",
        basis.alias("basis"),
        F.try_divide(100 * basis, F.nullif(F.col("_panel"), F.lit(0.0))).alias("basis_pct"),
        "n_quotes",
    )


def return_volatility(panel: DataFrame) -> DataFrame:
    """100 × sample spread of uncapped row-to-row returns, and the latest price."""
    prev = F.lag("price", 1).over(_w())
    ret = F.try_divide(F.col("price"), F.nullif(prev, F.lit(0.0))) - 1
    out = panel.select("series_id", "period", "price", ret.alias("_r")).groupBy("series_id").agg(
        F.stddev_samp("_r").alias("_sd"), F.max_by("price", "period").alias("latest_price")
    )
    return out.select("series_id", (100 * F.col("_sd")).alias("volatility_pct"), "latest_price")


def data_diagnostics(panel: DataFrame) -> DataFrame:
    """Rows, span, null cells over the panel columns, and price mean and spread."""
    missing = sum(F.col(c).isNull().cast("bigint") for c in PANEL_VALUE_COLUMNS)
    return panel.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum(missing).alias("n_missing"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"),
    )


def alert_level(change_pct, threshold_pct: float):
    return (
        F.when(change_pct > threshold_pct, F.lit("warning"))
        .when(change_pct < -threshold_pct, F.lit("alert"))
    )


def change_columns(price, previous, threshold_pct: float):
    change = F.try_divide(100 * (price - previous), F.nullif(previous, F.lit(0.0)))
    return [change.alias("change_pct"), alert_level(change, threshold_pct).alias("level")]


def price_alerts(panel: DataFrame, threshold_pct: float = 3.0) -> DataFrame:
    """Latest monthly move of each series with two or more rows, flagged past a threshold."""
    ranked = panel.select(
        "series_id",
        "period",
        "price",
        F.lag("price", 1).over(_w()).alias("previous_price"),
        F.row_number().over(_w(desc=True)).alias("_rn"),
    ).filter((F.col("_rn") == 1) & F.col("previous_price").isNotNull())
    # A first row has no previous row; a null previous price otherwise means
    # a null panel price, which the panel never holds.
    return ranked.select(
        "series_id", "period", "price", "previous_price",
        *change_columns(F.col("price"), F.col("previous_price"), threshold_pct),
    )


def recent_history(panel: DataFrame, rows: int = 60) -> DataFrame:
    """The last ``rows`` panel rows of each series."""
    return (
        panel.withColumn("_rn", F.row_number().over(_w(desc=True)))
        .filter(F.col("_rn") <= rows)
        .drop("_rn")
    )


def last_months(panel: DataFrame, months: int = 60) -> DataFrame:
    """Rows later than the month end ``months`` calendar months before the series' last."""
    last = F.max("period").over(Window.partitionBy("series_id"))
    marked = panel.withColumn("_cut", F.last_day(F.add_months(last, -months)))
    return marked.filter(F.col("period") > F.col("_cut")).drop("_cut")


def market_insights(
    quotes: DataFrame,
    trend: DataFrame,
    extremes: DataFrame,
    correlations: DataFrame,
) -> DataFrame:
    """One insight row per series: trend, spread, seasonal extremes, correlations."""
    spread = quotes.groupBy("series_id").agg(F.stddev_samp("price").alias("price_std"))
    return (
        spread.join(trend.select("series_id", F.col("slope").alias("trend_slope")), "series_id", "left")
        .join(extremes.select("series_id", "dearest_month", "cheapest_month"), "series_id", "left")
        .join(correlations.select("series_id", "fx_corr", "cpi_corr"), "series_id", "left")
        .select("series_id", "trend_slope", "price_std", "dearest_month", "cheapest_month", "fx_corr", "cpi_corr")
    )
