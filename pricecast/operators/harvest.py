"""Harvests beside the dollar prices of the months after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.functions.columns import month_end
from pricecast.operators.joins import bounded_broadcast
from pricecast.operators.names import plain_name

SEASON = r"^\s*(\d{4})/(?:\d{2})?(\d{2})\s*$"
#: A harvest is sold from March of the season's second year to the next February.
MONTHS_BEFORE_SALE = 2


def season_start(text: str) -> Column:
    """First year of a season such as 2019/20 or 2019/2020; null unless its two years follow each other."""
    first, second = (F.regexp_extract(text, SEASON, i).try_cast("int") for i in (1, 2))
    whole = F.regexp_extract(text, r"/(\d{4})\s*$", 1).try_cast("int")
    return F.when(((first + 1) % 100 == second) & (F.coalesce(whole, first + 1) == first + 1), first)


def first_word(text: str) -> Column:
    return F.regexp_extract(text, r"^[\p{L}\p{N}]*", 0)


def harvests(crop_stats: DataFrame) -> DataFrame:
    """Production and yield of every crop and season: ``crop, year, production_t, yield_kg_ha``."""
    both = F.col("produccion_t").isNotNull() & F.col("sup_cosechada_ha").isNotNull()
    named = crop_stats.withColumns({"crop": plain_name("cultivo"), "year": season_start("campania")})
    sums = named.filter((F.col("crop") != "") & F.col("year").isNotNull()).groupBy("crop", "year").agg(
        F.sum("produccion_t").alias("production_t"),
        F.sum(F.when(both, F.col("produccion_t"))).alias("_tons"),
        F.sum(F.when(both, F.col("sup_cosechada_ha"))).alias("_area"),
    )
    return sums.select("crop", "year", "production_t", F.try_divide(1000 * F.col("_tons"), "_area").alias("yield_kg_ha"))


def prices_after_harvest(clean: DataFrame, fx_bars: DataFrame, crops: DataFrame) -> DataFrame:
    """Median dollar price and number of quotes per crop and season: ``crop, year, usd_price, n_quotes``.

    A series belongs to the crop whose words its name begins with.
    """
    series = clean.select("series_id").distinct().withColumn("_name", plain_name("series_id"))
    own = series.withColumn("_word", first_word("_name")).join(crops.withColumn("_word", first_word("crop")), "_word")
    after = F.expr("substring(_name, length(crop) + 1)")
    own = own.filter(F.startswith("_name", "crop") & ~after.rlike(r"^[\p{L}\p{N}]")).select("series_id", "crop")
    rates = fx_bars.filter("fx <> 0").select(F.col("period").alias("_month"), "fx")
    sold = clean.join(bounded_broadcast(own), "series_id").withColumn("_month", month_end("date")).join(bounded_broadcast(rates), "_month")
    year = F.year(F.add_months("date", -MONTHS_BEFORE_SALE)) - 1
    return sold.groupBy("crop", year.alias("year")).agg(F.median(F.col("price") / F.col("fx")).alias("usd_price"), F.count("*").alias("n_quotes"))


def harvest_and_prices(crop_stats: DataFrame, clean: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Every crop and season with its harvest, the prices after it, and both changes from the season before.

    Seasons without quotes have no price and 0 quotes. A change is null where the season before is
    missing, or has no value or 0.
    """
    crops = harvests(crop_stats)
    prices = prices_after_harvest(clean, fx_bars, crops.select("crop").distinct())
    seasons = W.partitionBy("crop").orderBy("year")
    follows = F.lag("year").over(seasons) == F.col("year") - 1

    def change(value: str) -> Column:
        before = F.when(follows, F.lag(value).over(seasons))
        return F.try_divide(100 * (F.col(value) - before), before)

    label = F.format_string("%d/%02d", "year", (F.col("year") + 1) % 100)
    return crops.join(prices, ["crop", "year"], "left").select(
        "crop", label.alias("season"), "production_t", "yield_kg_ha", "usd_price", F.coalesce("n_quotes", F.lit(0)).cast("long").alias("n_quotes"),
        change("production_t").alias("production_change_pct"), change("usd_price").alias("price_change_pct"),
    )
