"""Find units of text that occur again further on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names a row of documents: its id (null first) and a hash, which tells apart rows that share an id.
ROW = ["id", "version"]
#: The copies of one unit are spread over so many tasks.
SPREAD = 16


def identified(docs: DataFrame, *more: Column) -> DataFrame:
    """``text`` and ``more`` of every row with the columns of ``ROW``. Rows equal in doc_id and text count as one."""
    first = F.lit(-(1 << 63))
    version = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.hash("text").cast("long"))
    return docs.select("text", *more, F.coalesce("doc_id", first).alias("id"), version.alias("version"))


def first_places(units: DataFrame, keys: list[str], place: list[str]) -> DataFrame:
    """For every unit the earliest place it stands at, and how many copies there are."""
    return units.groupBy(*keys).agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("copies"))


def later_copies(units: DataFrame, keys: list[str], place: list[str], firsts: DataFrame | None = None) -> DataFrame:
    """The rows of ``units`` with an equal row at an earlier place, and that place as ``first``.

    Copies are counted before they are shuffled, and the copies of a frequent unit are looked up in parts.
    ``firsts`` is what ``first_places`` gives for the units, if known already.
    """
    if firsts is None:
        firsts = first_places(units, keys, place)
    firsts = firsts.where("copies > 1")
    spread = firsts.select(*keys, "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    parts = units.withColumn("part", F.pmod(F.hash(*place), F.lit(SPREAD)))
    return parts.join(spread, [*keys, "part"]).where(F.struct(*place) != F.col("first")).drop("part")
