"""Data and model checks on small made-up rows and against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pricecast.operators import monitoring
from pricecast.operators.evaluate import chronological_split
from pricecast.operators.features import add_features
from pricecast.plans.inputs import Inputs

D, TS = dt.date, dt.datetime
RAW = "quote_id long, fecha string, mercado string, producto string, precio string, source_file string, received_at timestamp_ntz"


def test_corrections_after_a_month_closed_show_as_revisions(spark):
    # Made-up deliveries: 1 is corrected in February, 2 moves from January to February, 3 comes late, 4 becomes unreadable.
    rows = [
        (1, "05-01-24", "100", TS(2024, 1, 11)), (1, "05-01-24", "120", TS(2024, 2, 3)), (1, "05-01-24", "120", TS(2024, 2, 3)),
        (2, "06-01-24", "200", TS(2024, 1, 12)), (2, "06-02-24", "200", TS(2024, 2, 12)),
        (3, "07-03-24", "50", TS(2024, 4, 1)),
        (4, "07-05-24", "70", TS(2024, 5, 31, 23)), (4, "07-05-24", "s/c", TS(2024, 6, 1)),
    ]
    raw = spark.createDataFrame([(i, day, "Rosario", "Maiz", price, "f", at) for i, day, price, at in rows], RAW)
    found = {r["period"].month: tuple(r)[2:] for r in monitoring.price_revisions(raw).collect()}
    assert found == {
        1: (150.0, 2, 120.0, 1, -20.0), 2: (200.0, 1, 200.0, 1, 0.0), 3: (None, 0, 50.0, 1, None), 5: (70.0, 1, None, 0, None),
    }


def test_outliers_are_listed_with_their_bounds(spark):
    prices = [10.0, 11.0, 12.0, 13.0, 120.0]
    quotes = spark.createDataFrame([(i, "maiz", None, D(2024, 1, 5 + i), p) for i, p in enumerate(prices)],
        "quote_id long, series_id string, market string, date date, price double")
    assert [tuple(r)[4:] for r in monitoring.price_outliers(quotes).collect()] == [(120.0, 8.0, 16.0, 10.0)]


def test_drift_matches_numpy(spark, small_dir):
    panel = Inputs(spark, small_dir).panel
    values = add_features(panel).join(chronological_split(panel).select("series_id", "period", "split"), ["series_id", "period"]).toPandas()
    found = {(r["series_id"], r["feature"]): r for r in monitoring.feature_drift(panel).collect()}
    assert len(monitoring.MARKET_FEATURES) == 29 and len(found) == 29 * values["series_id"].nunique()
    for (series, feature), r in found.items():
        own = values[values["series_id"] == series]
        a, b = (own.loc[own["split"] == s, feature].dropna().astype(float).to_numpy() for s in ("train", "holdout"))
        assert (r["n_train"], r["n_holdout"]) == (len(a), len(b))
        if not len(a) or not len(b):
            assert r["distance"] is None
            continue
        at = np.concatenate([a, b])
        gap = np.abs((a[None, :] <= at[:, None]).mean(axis=1) - (b[None, :] <= at[:, None]).mean(axis=1)).max()
        assert r["distance"] == pytest.approx(gap, abs=1e-12) and r["train_median"] == pytest.approx(np.median(a))


def test_series_checks(spark):
    months = [D(2023 + i // 12, i % 12 + 1, 28) for i in range(24)]
    panel = [("good", m, 100.0, 1.0, 5.0, 0.1) for m in months] + [("gone", m, 100.0, 1.0, 5.0, 0.1) for m in months[:10]]
    panel = spark.createDataFrame(panel, "series_id string, period date, price double, price_volatility double, fx double, fx_volatility double")
    guesses = [("good", m, "holdout", 100.0, 110.0) for m in months[-4:]] + [("gone", months[8], "holdout", 0.0, 1.0), ("gone", months[9], "holdout", 100.0, 150.0)]
    guesses = spark.createDataFrame(guesses, "series_id string, period date, split string, price double, prediction double")
    found = {r["series_id"]: tuple(r)[1:] for r in monitoring.series_checks(panel, guesses).collect()}
    assert found["good"] == (pytest.approx(10.0), pytest.approx(10.0), False, 0, [])
    assert found["gone"] == (50.0, 50.0, None, 12, ["deviation", "accuracy", "data"])
