"""Exact, linearly interpolated quantiles for groups of any size.

Spark's exact ``percentile`` keeps one count per distinct value of a group
in a single buffer, which suits groups such as a series-month but not a
whole column of a large table. This operator selects the needed order
statistics instead:

1. One aggregate per group gives its count and, from a quantile sketch, a
   value bracket around each target rank: values below the bracket are
   fewer than the rank, values up to its top are at least as many.
2. A second pass counts, per group, the values below each bracket and
   counts each distinct value inside it. A bracket holds about
   ``8 / accuracy`` of the group's values.
3. A running count over each bracket's distinct values finds the two order
   statistics around the rank, which are then interpolated.

Only the brackets are ever sorted, so no task holds more than a small,
fixed share of any group. Groups of at most ``accuracy`` values use their
whole range as the bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.joins import bounded_broadcast
from pricecast.sources.storage import checkpointed


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """``keys`` plus ``n`` and one column ``q<i>`` per probability.

    Nulls are skipped; groups without values are absent.
    """
    keys = list(keys)
    margin = 4.0 / accuracy
    valid = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    sketch = F.percentile_approx("_v", F.array(*[F.lit(x) for x in lows + highs]), accuracy)
    stats = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), sketch.alias("_a")
    )
    small = F.col("_n") <= accuracy
    k = len(probs)
    stats = stats.select(
        *keys,
        "_n",
        *[F.when(small, F.col("_min")).otherwise(F.col("_a")[i]).alias(f"_lo{i}") for i in range(k)],
        *[F.when(small, F.col("_max")).otherwise(F.col("_a")[k + i]).alias(f"_hi{i}") for i in range(k)],
    )
    # With few groups the brackets go to the rows, not the rows to the groups, some of which hold most rows.
    stats = checkpointed(stats)
    joined = valid.join(bounded_broadcast(stats), keys)
    below = joined.groupBy(*keys).agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_b{i}") for i in range(k)]
    )
    marks = F.array(*[
        F.when((F.col("_v") >= F.col(f"_lo{i}")) & (F.col("_v") <= F.col(f"_hi{i}")), F.lit(i))
        for i in range(k)
    ])
    inside = (
        joined.select(*keys, "_v", F.explode(marks).alias("_i"))
        .filter(F.col("_i").isNotNull())
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_cum", F.sum("_c").over(running))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    base = ranked.join(below.join(stats.select(*keys, "_n"), keys), keys)
    b_i = F.element_at(F.array(*[F.col(f"_b{i}") for i in range(k)]), F.col("_i") + 1)
    h = (F.col("_n") - 1).cast("double") * F.element_at(probs_col, F.col("_i") + 1)
    lower_rank = F.floor(h) + 1
    upper_rank = F.least(lower_rank + 1, F.col("_n"))
    pos = b_i + F.col("_cum")
    picked = base.groupBy(*keys, "_i", "_n").agg(
        F.min(F.when(pos >= lower_rank, F.col("_v"))).alias("_x1"),
        F.min(F.when(pos >= upper_rank, F.col("_v"))).alias("_x2"),
        F.first(h - F.floor(h)).alias("_f"),
    )
    value_i = F.col("_x1") + F.col("_f") * (F.col("_x2") - F.col("_x1"))
    return picked.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_i") == i, value_i)).alias(f"q{i}") for i in range(k)],
    )
