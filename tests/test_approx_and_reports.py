"""Approximate aggregates stay within their stated error; composed reports agree with parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricecast.operators import insights, profile
from pricecast.plans import jobs
from pricecast.plans.inputs import Inputs


def test_market_counts_exact_when_small(spark, small_dir):
    approx = jobs.approx_market_counts(spark, small_dir)
    clean = Inputs(spark, small_dir).clean
    exact = clean.groupBy("series_id", F.last_day("date").alias("period")).agg(
        F.count_distinct("market").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["series_id", "period"]).collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert r["n_quotes"] == r["n"]
        if r["exact"] < 10:
            assert r["n_markets"] == r["exact"]
        else:
            assert abs(r["n_markets"] - r["exact"]) <= 0.25 * r["exact"]


def test_approx_bars_rank_error(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    approx = {(r["series_id"], r["period"]): r for r in jobs.approx_monthly_bars(spark, odd_dir).collect()}
    values = (
        inputs.clean.groupBy("series_id", F.last_day("date").alias("period"))
        .agg(F.sort_array(F.collect_list("price")).alias("v"))
        .collect()
    )
    assert len(values) == len(approx)
    for r in values:
        v, a = r["v"], approx[(r["series_id"], r["period"])]
        n = len(v)
        assert a["n_quotes"] == n and a["price_min"] == v[0] and a["price_max"] == v[-1]
        for p, name in ((0.25, "price_q25"), (0.5, "price"), (0.75, "price_q75")):
            ranks = [i + 1 for i, x in enumerate(v) if x == a[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_describe_approx_matches_exact_moments(spark, odd_dir):
    exact = {(r["table_name"], r["column_name"]): r for r in jobs.describe_numeric(spark, odd_dir).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in jobs.describe_numeric_approx(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["n"] == e["n"] and a["min"] == e["min"] and a["max"] == e["max"]
        if e["n"]:
            assert e["min"] <= a["median"] <= e["max"]


def test_table_overview_counts(spark, odd_dir):
    rows = {r["table_name"]: r for r in jobs.table_overview(spark, odd_dir).collect()}
    climate = Inputs(spark, odd_dir).raw("climate_normals")
    assert rows["climate_normals"]["n_rows"] == climate.count()
    assert rows["climate_normals"]["n_blank_rows"] == climate.count() - climate.dropna(how="all").count()
    assert rows["climate_normals"]["column_names"] == climate.columns
    assert rows["market_quotes"]["n_columns"] == 7


def test_market_insights_agree_with_sources(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    ins = {r["series_id"]: r for r in jobs.market_insights(spark, small_dir).collect()}
    trend = {r["series_id"]: r["slope"] for r in insights.linear_trend(inputs.dense).collect()}
    corr = {r["series_id"]: r for r in insights.pair_correlation(inputs.dense, inputs.fx_monthly, inputs.cpi).collect()}
    assert set(ins) == {r["series_id"] for r in inputs.clean.select("series_id").distinct().collect()}
    for s, r in ins.items():
        for got, want in ((r["trend_slope"], trend.get(s)), (r["fx_corr"], corr[s]["fx_corr"])):
            assert (got is None and want is None) or got == pytest.approx(want, rel=1e-12)


def test_box_stats_whiskers_inside_fences(spark, odd_dir):
    for r in profile.box_stats(Inputs(spark, odd_dir).clean, ceiling=1e9).collect():
        iqr = r["q3"] - r["q1"]
        assert r["lower_whisker"] >= r["q1"] - 1.5 * iqr - 1e-9
        assert r["upper_whisker"] <= r["q3"] + 1.5 * iqr + 1e-9
        assert r["lower_whisker"] <= r["upper_whisker"]
