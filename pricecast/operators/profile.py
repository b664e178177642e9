"""Profiles of raw and clean tables: sizes, summaries, frequencies, quality.

Every statistic is a grouped aggregate with a map-side partial step. Wide
tables are unpivoted to ``(column_name, value)`` first, so one aggregate
covers all columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import month_end
from pricecast.operators.quantiles import exact_quantiles

def quartiles():
    """The 25th, 50th and 75th percentile fractions as an array column."""
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: rows, columns, column names and fully blank rows."""
    rows = []
    for name, df in tables.items():
        blank = F.lit(True)
        for c in df.columns:
            blank = blank & F.col(c).isNull()
        rows.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(blank).alias("n_blank_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).alias("n_columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
                "n_blank_rows",
            )
        )
    return _union_all(rows)


def _long_numeric(tables: Mapping[str, DataFrame], kind: str = "double") -> DataFrame:
    frames = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == kind]
        if not cols:
            continue
        frames.append(
            df.select(*[F.col(c).cast("double") for c in cols])
            .unpivot([], cols, "column_name", "value")
            .select(F.lit(name).alias("table_name"), "column_name", "value")
        )
    return _union_all(frames)


def describe_numeric(tables: Mapping[str, DataFrame], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every double column.

    Quartiles are exact interpolated percentiles computed by order-statistic
    selection, so no task holds a whole column; with ``approx`` they are
    values of the column whose rank error is at most 1/``accuracy`` of the
    count, from a fixed-size sketch.
    """
    longf = _long_numeric(tables)
    keys = ["table_name", "column_name"]
    moments = longf.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.percentile_approx("value", quartiles(), accuracy).alias("_q")] if approx else []),
    )
    if approx:
        q = [F.col("_q")[i] for i in range(3)]
        joined = moments
    else:
        exact = exact_quantiles(longf, keys, "value", (0.25, 0.5, 0.75), accuracy).drop("n")
        joined = moments.join(exact, keys, "left")
        q = [F.col("q0"), F.col("q1"), F.col("q2")]
    return joined.select(
        *keys, "n", "mean", "std", "min",
        q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), "max",
    )


def top_values(tables: Mapping[str, Sequence[str]], frames: Mapping[str, DataFrame], k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-null values of each named text column.

    Ties in count go to the smaller value in code-point order.
    """
    parts = []
    for name, cols in tables.items():
        df = frames[name]
        parts.append(
            df.select(*cols)
            .unpivot([], list(cols), "column_name", "value")
            .select(F.lit(name).alias("table_name"), "column_name", "value")
        )
    counts = (
        _union_all(parts)
        .filter(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("table_name", "column_name", "rank", "value", "n")
    )


def distinct_markets(quotes: DataFrame) -> DataFrame:
    """Each series' markets with quote counts; a null market is its own row."""
    return quotes.groupBy("series_id", "market").agg(F.count(F.lit(1)).alias("n_quotes"))


def market_stats(quotes: DataFrame) -> DataFrame:
    """Count, mean and sample spread of price per series and non-null market."""
    return (
        quotes.filter(F.col("market").isNotNull())
        .groupBy("series_id", "market")
        .agg(
            F.count(F.lit(1)).alias("n_quotes"),
            F.avg("price").alias("mean_price"),
            F.stddev_samp("price").alias("std_price"),
        )
    )


def price_histogram(quotes: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram per series from min to max, empty bins kept.

    A flat series is widened by 0.5 each way. The last bin also holds the
    maximum.
    """
    priced = quotes.filter(F.col("price").isNotNull())
    span = priced.groupBy("series_id").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    flat = F.col("_lo") == F.col("_hi")
    span = span.select(
        "series_id",
        F.when(flat, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(flat, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = priced.select("series_id", "price").join(span, "series_id")
    # The division can land a value on an edge just across it; compare with
    # the edges themselves so a value at lo + i·w falls in bin i.
    raw_idx = F.floor((F.col("price") - F.col("lo")) / F.col("w"))
    idx = (
        F.when(F.col("price") < F.col("lo") + raw_idx * F.col("w"), raw_idx - 1)
        .when(F.col("price") >= F.col("lo") + (raw_idx + 1) * F.col("w"), raw_idx + 1)
        .otherwise(raw_idx)
    )
    idx = F.least(idx, F.lit(bins - 1))
    counts = binned.groupBy("series_id", idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = span.select("series_id", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["series_id", "bin"], "left").select(
        "series_id",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
    )


def filter_ceiling(df: DataFrame, col: str = "price", ceiling: float = 500.0) -> DataFrame:
    """Keep rows whose ``col`` is at most ``ceiling``."""
    return df.filter(F.col(col) <= ceiling)


def box_stats(quotes: DataFrame, ceiling: float = 500.0, by: str = "market") -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per series and market.

    Quotes above ``ceiling`` or without a market are left out. The quartiles
    are exact; a further pass over the quotes, joined to the small per-group
    table, finds whiskers and outliers.
    """
    kept = filter_ceiling(quotes.filter(F.col(by).isNotNull()), "price", ceiling).select(
        "series_id", by, "price"
    )
    # A single market can hold a large share of all quotes, so quartiles
    # come from order-statistic selection rather than one buffer per group.
    q = exact_quantiles(kept, ["series_id", by], "price", (0.25, 0.5, 0.75)).select(
        "series_id", by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    p = F.col("price")
    marks = kept.join(q, ["series_id", by]).groupBy("series_id", by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(p >= lo_fence, p)).alias("lower_whisker"),
        F.max(F.when(p <= hi_fence, p)).alias("upper_whisker"),
        F.count_if((p < lo_fence) | (p > hi_fence)).alias("n_outliers"),
    )
    return marks.select(
        "series_id", by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def latest_snapshot(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Latest quote, all-time range and count per series, with the latest FX.

    The latest quote has the greatest date, then the greatest market (null
    lowest), then the greatest price.
    """
    order = F.struct("date", "market", "price")
    per_series = quotes.groupBy("series_id").agg(
        F.max_by(F.struct("date", "price"), order).alias("_last"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n_quotes"),
    )
    last_fx = rates.agg(
        F.max_by(F.col("rate"), F.when(F.col("rate").isNotNull(), F.col("date"))).alias("last_fx")
    )
    # ``last_fx`` is a global aggregate: exactly one row.
    return per_series.crossJoin(F.broadcast(last_fx)).select(
        "series_id",
        F.col("_last.date").alias("last_date"),
        F.col("_last.price").alias("last_price"),
        "min_price",
        "max_price",
        "n_quotes",
        "last_fx",
    )


def quote_quality_report(judged: DataFrame) -> DataFrame:
    """Per delivered file: counted rows, faults by kind and rows kept."""
    empty = F.col("series_id").isNull() | (F.col("series_id") == "")
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("n_bad_date"),
        F.count_if(F.col("price").isNull()).alias("n_bad_price"),
        F.count_if(F.col("market").isNull()).alias("n_null_market"),
        F.count_if(empty).alias("n_empty_product"),
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
    )


def duplicate_quote_report(quotes: DataFrame) -> DataFrame:
    """Groups of equal series, market, date and price posted under several ids."""
    return (
        quotes.groupBy("series_id", "market", "date", "price")
        .agg(F.count_distinct("quote_id").alias("n_ids"), F.min("quote_id").alias("first_quote_id"))
        .filter(F.col("n_ids") >= 2)
    )


def late_arrival_report(quotes: DataFrame) -> DataFrame:
    """Per series and month: quotes, those received after the month closed, max delay."""
    period = month_end("date")
    closes = F.date_add(period, 1).cast("timestamp_ntz")
    received = F.col("received_at").cast("timestamp_ntz")
    return quotes.groupBy("series_id", period.alias("period")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_if(received >= closes).alias("n_late"),
        F.max(F.datediff(F.to_date(received), F.col("date"))).alias("max_delay_days"),
    )


def approx_market_counts(quotes: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Distinct markets per series and month from a theta sketch.

    The sketch is exact while a month has fewer than 2**``lg_nom_entries``
    markets and keeps a fixed size beyond, merging map-side like any other
    partial aggregate. Sketches skip empty text, so every market gets a prefix.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "market"), lg_nom_entries)
    return quotes.groupBy("series_id", month_end("date").alias("period")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        sketch.alias("_sk"),
    ).select(
        "series_id",
        "period",
        F.coalesce(F.theta_sketch_estimate("_sk"), F.lit(0)).cast("bigint").alias("n_markets"),
        "n_quotes",
    )
