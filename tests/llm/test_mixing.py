"""Poisson tables and their lookup against plain Python."""

from __future__ import annotations

import math
import time

from pyspark.sql import functions as F

from pricecast.llm.mixing import how_many_reach, poisson_tables


def test_tables_and_lookup(spark):
    rates = {"a": 0.3, "b": 7.5, None: 900.0}
    tables = poisson_tables(spark.createDataFrame(list(rates.items()), "of string, rate double")).cache()
    for r in tables.collect():
        rate, total = rates[r["of"]], 0.0
        for k, below in enumerate(r["table"]):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            assert abs(below - total) < 1e-9
        assert total > 1 - 1e-9
    draws = [0.0, 0.2, 0.5, 0.740818, 0.7409, 0.999, 1 - 2**-53]
    found = tables.select("table", F.explode(F.array(*map(F.lit, draws))).alias("u")).select("*", how_many_reach(F.col("table"), F.col("u")).alias("n"))
    for r in found.collect():
        assert r["n"] == sum(below <= r["u"] for below in r["table"])


def test_high_rates_take_no_quadratic_time(spark):
    start = time.monotonic()
    table = poisson_tables(spark.createDataFrame([("a", 1e6)], "of string, rate double")).first()["table"]
    assert abs(table[1_000_000] - 0.5) < 1e-3 and time.monotonic() - start < 40
