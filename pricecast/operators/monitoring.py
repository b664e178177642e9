"""Checks that tell when prices, features or models need a second look."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import add_periods, month_end
from pricecast.operators.evaluate import HOLDOUT, TRAIN, chronological_split
from pricecast.operators.features import FEATURE_ORDER, add_features
from pricecast.operators.joins import bounded_broadcast
from pricecast.operators.resample import monthly_price_bars, quartiles
from pricecast.sources.quotes import type_quotes
from pricecast.sources.storage import checkpointed

CALENDAR = ("year", "month", "quarter", "month_sin", "month_cos", "quarter_sin", "quarter_cos", "t", "t_norm", "harvest", "planting")
#: Features that follow the market, and so can drift.
MARKET_FEATURES = tuple(c for c in FEATURE_ORDER if c not in CALENDAR)


def price_revisions(raw: DataFrame) -> DataFrame:
    """Each monthly price as it stood when the month closed, and as it is now.

    A delivered quote stands until a later delivery of the same quote. It counts for the closing price of its month if it stood at
    midnight after the month's last day. So a correction that moves a quote to another month, or makes it unreadable, leaves
    the closing price as it was. A month without quotes in one version has a null price and count 0 there.
    """
    # One shuffle by quote serves both the removal of repeated deliveries and the order of the others.
    typed = type_quotes(raw, keep_raw=False).repartition("quote_id").dropDuplicates(["quote_id", "received_at"])
    received = F.col("received_at").cast("timestamp_ntz")
    after = F.lead(received).over(Window.partitionBy("quote_id").orderBy("received_at"))
    closed = F.date_add(month_end("date"), 1).cast("timestamp_ntz")
    standing = typed.withColumn("_until", after).filter("series_id != '' and date is not null and price is not null")
    standing = standing.select(
        "series_id", "date", "price", F.col("_until").isNull().alias("_final"),
        ((received < closed) & (F.col("_until").isNull() | (F.col("_until") >= closed))).alias("_closing"),
    )

    def bars(which: str) -> DataFrame:
        found = monthly_price_bars(standing.filter(f"_{which}"))
        return found.select("series_id", "period", F.col("price").alias(f"{which}_price"), F.col("n_quotes").alias(f"n_{which}"))

    both = bars("closing").join(bars("final"), ["series_id", "period"], "full")
    change = F.try_divide(100 * (F.col("final_price") - F.col("closing_price")), F.nullif(F.col("closing_price"), F.lit(0.0)))
    zero = F.lit(0).cast("bigint")
    return both.select(
        "series_id", "period", "closing_price", F.coalesce("n_closing", zero).alias("n_closing"),
        "final_price", F.coalesce("n_final", zero).alias("n_final"), change.alias("revision_pct"),
    )


def price_outliers(quotes: DataFrame, fence: float = 1.5) -> DataFrame:
    """Clean quotes more than ``fence`` interquartile ranges outside the quartiles of their series and month."""
    dated = quotes.withColumn("_period", month_end("date"))
    # One row per series and month, with one count per distinct price in memory.
    q = dated.groupBy("series_id", "_period").agg(F.percentile("price", quartiles()).alias("_q"))
    margin = fence * (F.col("_q")[2] - F.col("_q")[0])
    bounds = checkpointed(q.select(
        "series_id", "_period", F.col("_q")[1].alias("_median"),
        (F.col("_q")[0] - margin).alias("lower"), (F.col("_q")[2] + margin).alias("upper"),
    ))
    far = dated.join(bounded_broadcast(bounds), ["series_id", "_period"]).filter("price < lower or price > upper")
    times = F.try_divide("price", F.nullif(F.col("_median"), F.lit(0.0)))
    return far.select("quote_id", "series_id", "market", "date", "price", "lower", "upper", times.alias("times_median"))


def feature_drift(panel: DataFrame) -> DataFrame:
    """How far the holdout months' values of each market feature lie from the training months'.

    ``distance`` is the largest gap between the shares of both periods' values that lie at or below one value: 0 for equal
    distributions, 1 for ranges that do not meet. A series has one row per month, so a window holds as many values.
    """
    split = chronological_split(panel).select("series_id", "period", "split")
    feats = add_features(panel).select("series_id", "period", *[F.col(c).cast("double").alias(c) for c in MARKET_FEATURES])
    values = feats.join(split, ["series_id", "period"]).unpivot(["series_id", "split"], list(MARKET_FEATURES), "feature", "value")
    own = Window.partitionBy("series_id", "feature")
    train, hold = (F.when(F.col("split") == part, F.col("value")) for part in (TRAIN, HOLDOUT))
    upto = own.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.abs(F.try_divide(F.count(train).over(upto), F.count(train).over(own)) - F.try_divide(F.count(hold).over(upto), F.count(hold).over(own)))
    return values.withColumn("_gap", gap).groupBy("series_id", "feature").agg(
        F.count(train).alias("n_train"), F.count(hold).alias("n_holdout"),
        F.percentile(train, F.lit(0.5)).alias("train_median"), F.percentile(hold, F.lit(0.5)).alias("holdout_median"),
        F.max("_gap").alias("distance"),
    )


def series_checks(panel: DataFrame, champion_predictions: DataFrame, limit_pct: float = 15.0, months: int = 12) -> DataFrame:
    """One row per series with what is wrong with it: missed predictions, poor accuracy, a new regime, missing months.

    ``champion_predictions`` has ``series_id, period, split, price, prediction`` of each series' champion.
    """
    newest = Window.partitionBy("series_id").orderBy(F.col("period").desc())
    error = 100 * F.abs(F.col("price") - F.col("prediction")) / F.abs(F.nullif(F.col("price"), F.lit(0.0)))
    held = champion_predictions.filter(F.col("split") == HOLDOUT).select("series_id", error.alias("_e"), F.row_number().over(newest).alias("_back"))
    accuracy = held.filter(F.col("_back") <= months).groupBy("series_id").agg(
        F.max(F.when(F.col("_back") == 1, F.col("_e"))).alias("deviation_pct"), F.avg("_e").alias("recent_mape")
    )
    regime = add_features(panel).select("series_id", "period", "bull", F.row_number().over(newest).alias("_back"))
    before, now = (F.max(F.when(F.col("_back") == i, F.col("bull"))) for i in (2, 1))
    regime = regime.filter("_back <= 2").groupBy("series_id").agg((before != now).alias("regime_changed"))
    # A global aggregate: exactly one row.
    latest = panel.agg(F.last_day(F.add_months(F.max("period"), -months)).alias("_start"))
    recent = panel.crossJoin(F.broadcast(latest)).groupBy("series_id").agg((months - F.count_if(F.col("period") > F.col("_start"))).cast("int").alias("missing_months"))
    alerts = F.array(
        F.when(F.col("deviation_pct") > limit_pct, "deviation"), F.when(F.col("recent_mape") > limit_pct, "accuracy"),
        F.when(F.col("regime_changed"), "regime"), F.when(F.col("missing_months") > 0, "data"),
    )
    return recent.join(accuracy, "series_id", "left").join(regime, "series_id", "left").select(
        "series_id", "deviation_pct", "recent_mape", "regime_changed", "missing_months", F.array_compact(alerts).alias("alerts")
    )


def price_risk(panel: DataFrame, longest: int = 12) -> DataFrame:
    """By how much each series rose within 1 to ``longest`` calendar months in the past, in pesos and dollars.

    Only months that both have a price are compared; gaps are neither filled nor skipped.
    """
    prices = panel.select("series_id", "period", F.col("price").alias("ars"), F.try_divide("price", F.nullif(F.col("fx"), F.lit(0.0))).alias("usd"))
    prices = prices.unpivot(["series_id", "period"], ["ars", "usd"], "currency", "price").filter("price is not null")
    earlier = prices.withColumn("months", F.explode(F.sequence(F.lit(1), F.lit(longest)))).select(
        "series_id", "currency", "months", F.col("period").alias("_from"), F.col("price").alias("_base"), add_periods("period", F.col("months")).alias("period")
    )
    pairs = earlier.filter("_base != 0").join(prices, ["series_id", "currency", "period"])
    pairs = pairs.withColumn("_pct", 100 * (F.col("price") - F.col("_base")) / F.col("_base"))
    return pairs.groupBy("series_id", "currency", "months").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("_pct", F.lit(0.5)).alias("median_pct"), F.percentile("_pct", F.lit(0.95)).alias("p95_pct"),
        F.max("_pct").alias("worst_pct"), F.min_by("_from", F.struct(-F.col("_pct"), "_from")).alias("worst_from"),
        (100 * F.count_if(F.col("_pct") > 0) / F.count(F.lit(1))).alias("share_up_pct"),
    )
