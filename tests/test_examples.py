"""Hand-worked cases for parsing, roll-ups, features, metrics and intervals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecast.operators.profile import approx_market_counts
from pricecast.sources.quotes import product_matches
from pricecast.functions.columns import normalize_text, parse_board_date, parse_board_price
from pricecast.operators import evaluate, features, insights, resample
from pricecast.plans import baseline

D = dt.date


def _panel(spark, prices, fx=None, series="s", start=D(2020, 1, 31)):
    rows = []
    for i, p in enumerate(prices):
        period = resample_month(start, i)
        rows.append((series, period, float(p) if p is not None else None, 1.0, 0.0, 0.0, 1,
                     None if fx is None else (float(fx[i]) if fx[i] is not None else None), 0.0, 0.0))
    schema = ("series_id string, period date, price double, price_volatility double, price_range double, "
              "price_iqr double, n_quotes bigint, fx double, fx_volatility double, fx_range double")
    return spark.createDataFrame(rows, schema)


def resample_month(start: dt.date, k: int) -> dt.date:
    y, m = start.year, start.month + k
    y += (m - 1) // 12
    m = (m - 1) % 12 + 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_board_dates(spark):
    texts = ["05-03-98", "05-03-68", "05-03-69", "5-3-2070", "31-02-2020", "Fecha", " 1-1-10 ", "2019-12-26", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_board_date("t").alias("d")).collect()]
    assert got == [D(1998, 3, 5), D(2068, 3, 5), D(1969, 3, 5), D(2070, 3, 5), None, None, D(2010, 1, 1), None, None, None]


def test_board_prices(spark):
    texts = ["U$S 182,50", "-7", "1.234", "s/c", "1.234,50", "91835,64 $/t", "", None, "a fijar, sin precio"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(parse_board_price("t").alias("p")).collect()]
    assert got == [182.5, 7.0, 1.234, None, None, 91835.64, None, None, None]


def test_product_names(spark):
    df = spark.createDataFrame([("  MAIZ   duro ",), ("Maíz",), ("\tSoja\n",), ("   ",)], "t string")
    got = [r["n"] for r in df.select(normalize_text("t").alias("n")).collect()]
    assert got == ["maiz duro", "maíz", "soja", ""]


def test_monthly_bars_example(spark):
    rows = [("s", "m", D(2020, 1, d), p) for d, p in ((1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0))]
    rows.append(("s", "m", D(2020, 2, 1), 5.0))
    quotes = spark.createDataFrame(rows, "series_id string, market string, date date, price double")
    bars = {r["period"]: r for r in resample.monthly_price_bars(quotes).collect()}
    jan = bars[D(2020, 1, 31)]
    assert jan["price"] == 2.5 and jan["price_range"] == 9 and jan["price_iqr"] == 3 and jan["n_quotes"] == 4
    assert jan["price_volatility"] == pytest.approx(4.0825, abs=1e-4)
    feb = bars[D(2020, 2, 29)]
    assert (feb["price"], feb["price_volatility"], feb["price_range"], feb["price_iqr"]) == (5, 0, 0, 0)


def test_covariate_bars_example(spark):
    rates = spark.createDataFrame(
        [(D(2020, 1, 2), 4.0), (D(2020, 1, 3), 6.0), (D(2020, 1, 6), None), (D(2020, 3, 2), 7.0)],
        "date date, rate double",
    )
    bars = {r["period"]: r for r in resample.monthly_covariate_bars(rates).collect()}
    assert bars[D(2020, 1, 31)]["fx"] == 6.0
    assert bars[D(2020, 1, 31)]["fx_volatility"] == pytest.approx(1.4142, abs=1e-4)
    assert bars[D(2020, 1, 31)]["fx_range"] == 2.0
    gap = bars[D(2020, 2, 29)]
    assert gap["fx"] is None and gap["fx_volatility"] == 0 and gap["fx_range"] is None


def test_trailing_and_returns_example(spark):
    prices = [10, 10, 20, 40, 10] + [10] * 9
    out = features.add_features(_panel(spark, prices)).orderBy("period").collect()
    assert [r["ma_3"] for r in out[:5]] == [None, None, 10.0, pytest.approx(13.3333, abs=1e-4), pytest.approx(23.3333, abs=1e-4)]
    assert [r["position_3"] for r in out[:5]] == [0.5, 0.5, 0.5, 3.0, 0.0]
    assert [r["return_1"] for r in out[:5]] == [0.0, 0.0, 0.5, 0.5, -0.5]


def test_short_series_gets_null_window_columns(spark):
    out = features.add_features(_panel(spark, [10, 11, 12, 13])).collect()
    for r in out:
        assert r["lag_1"] is None and r["ma_3"] is None and r["trend"] is None and r["bull"] is None


def test_fx_return_example(spark):
    fx = [100, None, 110, 200] + [200] * 10
    out = features.add_features(_panel(spark, [1.0] * 14, fx)).orderBy("period").collect()
    assert [r["fx_return"] for r in out[:4]] == [0.0, 0.0, pytest.approx(0.1), 0.3]


def test_causal_features_ignore_the_current_row(spark):
    base = [10.0 + (i % 5) for i in range(20)]
    changed = list(base)
    changed[15] = 999.0
    a = features.add_features(_panel(spark, base), causal=True).orderBy("period").collect()[15]
    b = features.add_features(_panel(spark, changed), causal=True).orderBy("period").collect()[15]
    for name in features.FEATURE_ORDER:
        assert a[name] == b[name], name


def test_causal_mode_keeps_lags_and_trailing_windows(spark):
    panel = _panel(spark, [10.0 + (i % 5) for i in range(20)])
    rows = {mode: features.add_features(panel, causal=mode).orderBy("period").collect() for mode in (False, True)}
    for name in features.FEATURE_ORDER:
        source = 14 if name in features.CURRENT_MONTH else 15
        assert rows[True][15][name] == rows[False][source][name], name


def test_accented_patterns_ignore_case(spark):
    df = spark.createDataFrame([("MAÍZ",), (None,)], "producto string")
    found = df.select(product_matches(df["producto"], "maíz")).collect()
    assert [r[0] for r in found] == [True, False]


def test_empty_market_counts_as_one(spark):
    rows = [("s", D(2020, 1, 1), m) for m in ("", "a", "b", None)]
    quotes = spark.createDataFrame(rows, "series_id string, date date, market string")
    assert approx_market_counts(quotes).first()["n_markets"] == 3


def test_split_of_83_rows(spark):
    split = evaluate.chronological_split(_panel(spark, list(range(1, 84))))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 66, "holdout": 17}


def test_metrics_example(spark):
    rows = [("s", D(2020, 1, 31), "holdout", 100.0, "m", 110.0), ("s", D(2020, 2, 29), "holdout", 200.0, "m", 180.0)]
    long = spark.createDataFrame(rows, "series_id string, period date, split string, price double, model string, prediction double")
    m = evaluate.evaluate_models(long).first()
    assert m["mape"] == pytest.approx(10) and m["mae"] == pytest.approx(15)
    assert m["rmse"] == pytest.approx(15.8114, abs=1e-4) and m["r2"] == pytest.approx(0.9)
    assert m["residual_std"] == pytest.approx(15) and m["bias"] == pytest.approx(5)


def test_champion_rule(spark):
    rows = [("s", "a", 5.0, -0.1), ("s", "b", 8.0, 0.4), ("t", "a", 5.0, -0.1), ("t", "b", 8.0, 0.0)]
    metrics = spark.createDataFrame(rows, "series_id string, model string, mape double, r2 double")
    got = {r["series_id"]: r["champion"] for r in evaluate.pick_champion(metrics, ["a", "b"]).collect()}
    assert got == {"s": "b", "t": "a"}


def test_interval_example(spark):
    fc = spark.createDataFrame([("s", 4, D(2020, 5, 31), 200.0)], "series_id string, step int, period date, prediction double")
    res = spark.createDataFrame([("s", 10.0)], "series_id string, residual_std double")
    r = baseline.prediction_interval(fc, res).first()
    assert r["lower"] == pytest.approx(160.8) and r["upper"] == pytest.approx(239.2) and r["confidence"] == 50


def test_price_alert_levels(spark):
    levels = []
    for last in (104.0, 96.0, 102.0):
        panel = _panel(spark, [100.0, last])
        levels.append(insights.price_alerts(panel).first()["level"])
    assert levels == ["warning", "alert", None]


def test_standin_forecast_recursion(spark):
    out = baseline.baseline_forecast(_panel(spark, [3.0, 6.0, 9.0]), 3).orderBy("step").collect()
    p1 = 6.0
    p2 = (6.0 + 9.0 + p1) / 3
    p3 = (9.0 + p1 + p2) / 3
    assert [r["prediction"] for r in out] == [p1, p2, p3]
    assert [r["period"] for r in out] == [D(2020, 4, 30), D(2020, 5, 31), D(2020, 6, 30)]


def test_histogram_keeps_empty_bins_and_max(spark):
    quotes = spark.createDataFrame([("s", 0.0), ("s", 10.0), ("t", 5.0)], "series_id string, price double")
    from pricecast.operators.profile import price_histogram

    h = {(r["series_id"], r["bin"]): r["n"] for r in price_histogram(quotes, 5).collect()}
    assert h[("s", 0)] == 1 and h[("s", 4)] == 1 and h[("s", 2)] == 0
    assert sum(v for (s, _), v in h.items() if s == "t") == 1 and len(h) == 10


def test_guarded_clip_keeps_nulls(spark):
    from pricecast.functions.columns import clip

    df = spark.createDataFrame([(None,), (-3.0,), (3.0,), (0.2,)], "x double")
    got = [r["c"] for r in df.select(clip(F.col("x"), -1.0, 1.0).alias("c")).collect()]
    assert got == [None, -1.0, 1.0, 0.2]


def test_month_steps_do_not_drift(spark):
    from pricecast.functions.columns import add_periods

    df = spark.createDataFrame([(D(2023, 1, 31),)], "d date")
    got = df.select(*[add_periods("d", k).alias(f"p{k}") for k in (1, 2, 13)]).first()
    assert list(got) == [D(2023, 2, 28), D(2023, 3, 31), D(2024, 2, 29)]


def test_select_columns_by_kind(spark):
    from pricecast.operators.cleaning import select_columns

    df = spark.createDataFrame([("a", 1, 2.0, "b")], "s string, i int, x double, t string")
    assert select_columns(df, kind="numeric").columns == ["i", "x"]
    assert select_columns(df, kind="text", exclude=("t",)).columns == ["s"]
    assert select_columns(df, names=["x", "s"]).columns == ["s", "x"]


def test_sort_by_time_puts_undated_last(spark):
    from pricecast.sources.quotes import sort_by_time

    df = spark.createDataFrame([("s", None), ("s", D(2020, 1, 1)), ("r", D(2021, 1, 1))], "series_id string, date date")
    assert [(r[0], r[1]) for r in sort_by_time(df).collect()] == [("r", D(2021, 1, 1)), ("s", D(2020, 1, 1)), ("s", None)]
