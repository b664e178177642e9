"""Monthly roll-ups of quotes and covariates, and dense month calendars.

Periods are month ends. Roll-ups are hash aggregates with a map-side partial
step, so each task ships one buffer per series and month, not its rows.
Exact percentiles keep one count per distinct price in their buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import month_end
from pricecast.operators.quantiles import exact_quantiles

def quartiles():
    """The 25th, 50th and 75th percentile fractions as an array column."""
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))

PANEL_COLUMNS = (
    "series_id", "period", "price", "price_volatility", "price_range", "price_iqr",
    "n_quotes", "fx", "fx_volatility", "fx_range",
)


def month_calendar(spans: DataFrame, start: str = "first", end: str = "last") -> DataFrame:
    """Every month end between ``start`` and ``end`` (both month ends) of each row.

    Other columns of ``spans`` are kept as keys. The output grows with the
    number of months spanned, never with the number of quotes.
    """
    keys = [c for c in spans.columns if c not in (start, end)]
    months = F.sequence(
        F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"), F.expr("INTERVAL 1 MONTH")
    )
    return spans.select(*keys, F.explode(months).alias("_m")).select(
        *keys, F.last_day("_m").alias("period")
    )


def monthly_price_bars(quotes: DataFrame, min_count: int = 1, quantile_method: str = "buffer") -> DataFrame:
    """Per series and month: median level, mean, spread, extremes, quartiles, count.

    ``price`` is the interpolated median; ``price_volatility`` is the sample
    standard deviation (0 for one quote). Months with fewer than
    ``min_count`` quotes are left out. Quartiles are exact either way:
    ``"buffer"`` uses Spark's percentile (one count per distinct price of a
    month, in one buffer), ``"select"`` uses order-statistic selection, for
    months too large for one buffer.
    """
    valid = quotes.filter(F.col("price").isNotNull() & F.col("date").isNotNull()).withColumn(
        "period", month_end("date")
    )
    moments = [
        F.avg("price").alias("price_mean"),
        F.stddev_samp("price").alias("_sd"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.count("price").alias("n_quotes"),
    ]
    if quantile_method == "select":
        q = exact_quantiles(valid, ["series_id", "period"], "price", (0.25, 0.5, 0.75))
        bars = valid.groupBy("series_id", "period").agg(*moments).join(
            q.select("series_id", "period", F.array("q0", "q1", "q2").alias("_q")), ["series_id", "period"]
        )
    else:
        bars = valid.groupBy("series_id", "period").agg(F.percentile("price", quartiles()).alias("_q"), *moments)
    return bars.filter(F.col("n_quotes") >= min_count).select(
        "series_id",
        "period",
        F.col("_q")[1].alias("price"),
        "price_mean",
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("price_volatility"),
        "price_min",
        "price_max",
        F.col("_q")[0].alias("price_q25"),
        F.col("_q")[2].alias("price_q75"),
        (F.col("price_max") - F.col("price_min")).alias("price_range"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("price_iqr"),
        "n_quotes",
    )


def approx_monthly_bars(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`monthly_price_bars` but with quartiles of bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so a month of
    any size fits in memory; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the month's count.
    """
    return (
        quotes.filter(F.col("price").isNotNull() & F.col("date").isNotNull())
        .groupBy("series_id", month_end("date").alias("period"))
        .agg(
            F.percentile_approx("price", quartiles(), accuracy).alias("_q"),
            F.avg("price").alias("price_mean"),
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
            F.count("price").alias("n_quotes"),
        )
        .select(
            "series_id",
            "period",
            F.col("_q")[1].alias("price"),
            F.col("_q")[0].alias("price_q25"),
            F.col("_q")[2].alias("price_q75"),
            "price_mean",
            "price_min",
            "price_max",
            "n_quotes",
        )
    )


def monthly_covariate_bars(rates: DataFrame, value: str = "rate") -> DataFrame:
    """Monthly level, volatility and range of a daily covariate, gap-free.

    The level is the month's last non-null value; volatility is the sample
    standard deviation of non-null values (0 with fewer than two); range is
    max minus min (null with none). Months inside the span without values
    get a null level, volatility 0 and a null range.
    """
    by_month = rates.groupBy(month_end("date").alias("period")).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("date"))).alias("fx"),
        F.stddev_samp(value).alias("_sd"),
        (F.max(value) - F.min(value)).alias("fx_range"),
    )
    span = rates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = month_calendar(span)
    return calendar.join(by_month, "period", "left").select(
        "period",
        "fx",
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("fx_volatility"),
        "fx_range",
    )


def resample_mean(quotes: DataFrame, value: str = "price") -> DataFrame:
    """Monthly mean per series on a dense month-end calendar.

    Empty months inside each series' span are kept with a null mean and a
    count of 0.
    """
    valid = quotes.filter(F.col(value).isNotNull() & F.col("date").isNotNull())
    monthly = valid.groupBy("series_id", month_end("date").alias("period")).agg(
        F.avg(value).alias("mean_price"), F.count(value).alias("n_quotes")
    )
    spans = monthly.groupBy("series_id").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    dense = month_calendar(spans)
    return dense.join(monthly, ["series_id", "period"], "left").select(
        "series_id",
        "period",
        "mean_price",
        F.coalesce(F.col("n_quotes"), F.lit(0).cast("bigint")).alias("n_quotes"),
    )


def monthly_mean_covariate(rates: DataFrame, value: str = "rate") -> DataFrame:
    """Mean of a daily covariate's non-null values per month end."""
    return rates.groupBy(month_end("date").alias("period")).agg(F.avg(value).alias(value))


def build_monthly_panel(quotes: DataFrame, fx_bars: DataFrame | None = None) -> DataFrame:
    """One row per series and quoted month with price statistics and FX attached.

    Months without an FX row get null FX columns. The FX side has one row per
    calendar month, so its size is bounded by the calendar span.
    """
    bars = monthly_price_bars(quotes).select(
        "series_id", "period", "price", "price_volatility", "price_range", "price_iqr", "n_quotes"
    )
    if fx_bars is None:
        return bars.select(
            *bars.columns,
            F.lit(None).cast("double").alias("fx"),
            F.lit(None).cast("double").alias("fx_volatility"),
            F.lit(None).cast("double").alias("fx_range"),
        )
    return attach_covariate(bars, fx_bars).select(*PANEL_COLUMNS)


def attach_covariate(bars: DataFrame, covariate_bars: DataFrame) -> DataFrame:
    """Add a monthly covariate's columns to each month; unmatched months get nulls.

    The covariate side has one row per calendar month, so Spark broadcasts
    it when its measured size is small.
    """
    return bars.join(covariate_bars, "period", "left")
