"""Mix sources to target weights by repeating documents a random number of times.

A source's mean repetition rate is its target volume over the volume it has. How
often a document comes is drawn from a Poisson distribution with that mean, by
inverting its cumulative distribution at a number hashed from the document and
a seed: a retried task draws the same number, and no count has to be agreed on
between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricecast.operators.joins import bounded_broadcast
from pricecast.sources.storage import checkpointed


def source_volumes(docs: DataFrame) -> DataFrame:
    """Characters per source (null is a source of its own): columns source, volume."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("volume"))


def tempered_weights(volumes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that grow more slowly than the sources: volume to the power ``exponent``."""
    return volumes.select("source", F.pow("volume", F.lit(exponent)).alias("weight"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """For each source (``of``) and its mean ``rate``, P(count <= k) for k = 0, 1, ... as the array ``table``.

    A table ends where the rest is below the resolution of a double. Both sums run along k, so the work grows with the rate.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    steps = rates.select("of", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = W.partitionBy("of").orderBy("k").rowsBetween(W.unboundedPreceding, W.currentRow)
    log_p = F.sum(F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log(F.col("rate") / F.col("k")))).over(upto)
    below = steps.withColumn("log_p", log_p).withColumn("below", F.sum(F.exp("log_p")).over(upto))
    return below.groupBy("of").agg(F.sort_array(F.collect_list("below")).alias("table"))


def how_many_reach(table: Column, drawn: Column) -> Column:
    """How many entries of the sorted ``table`` are at most ``drawn``, found by halving."""
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(25))])

    def stride(found: Column, size: Column) -> Column:
        return F.when(F.get(table, found + size - 1) <= drawn, found + size).otherwise(found)

    return F.aggregate(strides, F.lit(0), stride)


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from ``columns`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None, seed: int = 7) -> DataFrame:
    """Repeat or leave out documents so that sources hold ``weights`` shares of the text, in random order.

    ``docs`` has doc_id, text and source; all its columns are returned, then
    ``copy`` (from 0) and ``shuffle_key``, by which every partition is sorted;
    columns of these names are replaced. ``weights`` has source and weight, by default
    ``tempered_weights``; sources without a positive weight are left out. ``total`` is
    the number of characters to aim for, by default what ``docs`` holds. Rows equal in
    doc_id, text and source get equal counts. Null texts have no volume and follow the
    rate of their source; a source without any text is taken once.
    """
    volumes = checkpointed(source_volumes(docs))
    weights = tempered_weights(volumes) if weights is None else weights.select("source", "weight")
    known = (
        volumes.alias("v").join(weights.alias("w"), F.col("v.source").eqNullSafe(F.col("w.source")))
        .where("weight > 0 or volume = 0").select("v.source", "volume", "weight")
    )
    if total is None:
        total = volumes.agg(F.sum("volume")).first()[0]
    all_weight = known.agg(F.sum("weight")).first()[0]
    share = F.col("weight") / F.lit(float(all_weight or 1))
    rate = F.when(F.col("volume") > 0, F.lit(float(total or 0)) * share / F.col("volume")).otherwise(F.lit(1.0))
    tables = bounded_broadcast(checkpointed(poisson_tables(known.select(F.col("source").alias("of"), rate.alias("rate")))))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ("copy", "shuffle_key")]).alias("doc"))
    doc = F.col("doc")
    drawn = uniform(seed, doc["doc_id"], doc["text"], doc["source"])
    copies = (
        rows.join(tables, doc["source"].eqNullSafe(F.col("of")))
        .select("doc", "table", drawn.alias("drawn"))
        .select("doc", how_many_reach(F.col("table"), F.col("drawn")).alias("n"))
        .where("n > 0")
        .select("doc", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    )
    key = F.xxhash64(F.lit(seed + 1), doc["doc_id"], doc["text"], "copy")
    return (
        copies.select("doc.*", "copy", key.alias("shuffle_key"))
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )
