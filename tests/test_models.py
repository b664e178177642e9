"""Model fits meet their optimality conditions; forecasts and scenarios follow fixed models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pricecast.plans import training
from pricecast.plans.training import FittedState, TrainedModels

D = dt.date


def _planted(spark, n=400, k=5, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k)) * np.array([1.0, 2.0, 0.5, 3.0, 1.0])
    y = 50 + x @ np.array([3.0, -2.0, 0.0, 0.7, 0.05]) + rng.normal(scale=2.0, size=n)
    rows = [(float(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"f{j}" for j in range(k)]
    df = spark.createDataFrame(rows, ["price", *cols])
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df), x, y


@pytest.mark.parametrize("name", ["ridge", "lasso", "elastic_net"])
def test_linear_fits_meet_optimality(spark, name):
    data, x, y = _planted(spark)
    n = len(y)
    model = training.make_estimator(name, float(np.std(y)), n).fit(data)
    w = model.coefficients.toArray()
    r = y - x @ w - model.intercept
    assert abs(r.sum()) <= 1e-6 * np.abs(y).sum()  # unpenalised intercept
    if name == "ridge":
        grad = -2 * x.T @ r + 2 * training.RIDGE_ALPHA * w
        scale = np.max(np.abs(2 * x.T @ r)) + np.max(np.abs(2 * training.RIDGE_ALPHA * w))
        assert np.max(np.abs(grad)) <= 1e-6 * scale
        return
    l1 = 1.0 if name == "lasso" else 0.5
    l2 = 0.0 if name == "lasso" else 0.5
    g = -(x.T @ r) / n + l2 * w
    scale = max(np.max(np.abs(g)), l1)
    for gj, wj in zip(g, w):
        if wj != 0:
            assert abs(gj + l1 * np.sign(wj)) <= 1e-6 * scale
        else:
            assert abs(gj) <= l1 * (1 + 1e-6)


def _fixed_linear(spark, feature: str, slope: float, intercept: float):
    """A linear model fitted without penalty to rows lying exactly on a line."""
    xs = np.linspace(-1, 1, 41) if feature.startswith("return") else np.linspace(0, 200, 41)
    rows = [(float(intercept + slope * v), float(v)) for v in xs]
    df = VectorAssembler(inputCols=[feature], outputCol="features").transform(
        spark.createDataFrame(rows, ["price", feature])
    )
    model = LinearRegression(labelCol="price", regParam=0.0, solver="normal").fit(df)
    state = FittedState([feature], {feature: 0.0}, {feature: (0.0, 1.0)})
    metrics = spark.createDataFrame(
        [("s", "ridge", None, 1.0, 1.0, 0.5, 1.0, 10.0, 0.0, 5, True, True)],
        "series_id string, model string, train_mape double, mape double, rmse double, r2 double, mae double, "
        "residual_std double, bias double, n_holdout bigint, scaled boolean, champion boolean",
    )
    return TrainedModels({"ridge": model}, state, metrics, None)


def _history(spark, last_price: float, last=D(2023, 1, 31), n=14):
    rows = []
    y, m = last.year, last.month
    for i in range(n):
        mm = m - (n - 1 - i)
        yy = y + (mm - 1) // 12
        mm = (mm - 1) % 12 + 1
        end = (dt.date(yy + (mm == 12), mm % 12 + 1, 1) - dt.timedelta(days=1))
        rows.append(("s", end, last_price if i == n - 1 else 80.0 + i, 1.0, 5.0, 0.1))
    return spark.createDataFrame(
        rows, "series_id string, period date, price double, price_volatility double, fx double, fx_volatility double"
    )


def test_feature_selection_prunes_correlated_and_flat(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    rows = [(float(2 * a[i] + rng.normal()), float(a[i]), float(a[i] * 1.001 + 1e-4 * i), 1.0, float(rng.normal()))
            for i in range(300)]
    df = spark.createDataFrame(rows, ["price", "a", "b", "flat", "c"])
    sel = training.select_features(df, ["a", "b", "flat", "c"], k=20)
    assert sel.after_variance == ["a", "b", "c"]
    assert sel.selected == ["a", "c"]


def test_tree_models_beat_series_means(spark):
    rng = np.random.default_rng(3)
    rows = []
    for s in range(6):
        level = 100 * (s + 1)
        prev = level
        for t in range(60):
            price = level + 0.8 * (prev - level) + 10 * np.sin(t / 3) + rng.normal(scale=2)
            rows.append((f"s{s}", t, "train" if t < 48 else "holdout", float(price), float(prev)))
            prev = price
    df = spark.createDataFrame(rows, "series_id string, t int, split string, price double, lag_1 double")
    x = VectorAssembler(inputCols=["lag_1"], outputCol="features").transform(df)
    train = x.filter("split = 'train'")
    means = {r["series_id"]: r["m"] for r in train.groupBy("series_id").agg(F.avg("price").alias("m")).collect()}
    hold = x.filter("split = 'holdout'")
    base = np.mean([abs(r["price"] - means[r["series_id"]]) for r in hold.collect()])
    for name in ("random_forest", "boosted_trees", "stochastic_boosting"):
        est = training.make_estimator(name)
        pred = est.fit(train).transform(hold).collect()
        mae = np.mean([abs(r["price"] - r["prediction"]) for r in pred])
        assert np.isfinite(mae) and mae < base, name


def test_failing_model_is_reported_and_skipped(spark, small_dir):
    from pricecast.plans.inputs import Inputs

    table = training.build_training_table(Inputs(spark, small_dir).panel).cache()
    trained = training.train_models(table, models=["ridge", "no_such_model"])
    assert set(trained.models) == {"ridge"}
    assert "no_such_model" in trained.failures
    rows = trained.metrics.collect()
    assert rows and {r["model"] for r in rows} == {"ridge"} and all(r["champion"] for r in rows)


def test_penalised_fits_are_optimal_on_the_training_table(spark, small_dir):
    """The conditions are checked on the rows themselves, with sums of their own."""
    from pricecast.plans.inputs import Inputs

    folder = small_dir.replace("sf0.001", "sf0.01")
    table = training.build_training_table(Inputs(spark, folder).panel)
    trained = training.train_models(table.filter("split = 'train'"), models=["lasso", "elastic_net"])
    assert not trained.failures
    rows = training.reclean_by_split(table, training.FEATURE_ORDER).filter("split = 'train'")
    data = np.array(
        [(*r["features"], r["price"]) for r in training.design(rows, trained.state, scaled=True).select("features", "price").collect()]
    )
    x, y = data[:, :-1], data[:, -1]
    for name, l1, l2 in (("lasso", 1.0, 0.0), ("elastic_net", 0.5, 0.5)):
        model = trained.models[name]
        w = model.coefficients.toArray()
        residual = y - x @ w - model.intercept
        slope = -((x - x.mean(axis=0)).T @ residual) / len(y) + l2 * w
        off = np.where(w != 0, np.abs(slope + l1 * np.sign(w)), np.maximum(np.abs(slope) - l1, 0))
        assert np.any(w != 0) and off.max() <= 1e-6 * l1, (name, off.max())
        assert abs(residual.mean()) <= 1e-9 * np.abs(y).max()


def _gappy_history(spark):
    """Made-up series: gaps between months, a rate that is missing for long, and one series shorter than a year."""
    rng = np.random.default_rng(4)
    rows = []
    for name, n in (("long", 40), ("no_rate_lately", 30), ("short", 7), ("never_a_rate", 15)):
        months = sorted(rng.choice(70, n, replace=False))
        for i, m in enumerate(months):
            end = dt.date(2015 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)
            fx = None if name == "never_a_rate" or (name == "no_rate_lately" and i > 10) else float(5 + i)
            rows.append((name, end, float(rng.uniform(50, 150)), float(rng.uniform(1, 9)), fx, 0.1, "train" if i < 0.8 * n else "holdout"))
    return spark.createDataFrame(
        rows, "series_id string, period date, price double, price_volatility double, fx double, fx_volatility double, split string"
    )
