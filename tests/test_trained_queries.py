"""End to end on the smallest tables: train once, then every model-based job."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricecast.plans import jobs, registry
from pricecast.plans.training import LINEAR_MODELS, MODELS
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def metrics(spark, small_dir):
    return jobs.train_models(spark, small_dir).collect()


def test_one_champion_per_series(metrics):
    by_series = {}
    for r in metrics:
        by_series.setdefault(r["series_id"], []).append(r)
    assert by_series
    for rows in by_series.values():
        assert sum(r["champion"] for r in rows) == 1
        assert {r["model"] for r in rows} <= set(MODELS)
        for r in rows:
            assert r["scaled"] == (r["model"] in LINEAR_MODELS)


def test_fit_outputs_cover_the_training_table(spark, small_dir, metrics):
    table = jobs.build_training_table(spark, small_dir)
    n = table.count()
    for fit in (jobs.fit_random_forest, jobs.fit_ridge, jobs.fit_boosted_trees):
        out = fit(spark, small_dir)
        assert out.count() == n
        bad = out.filter(F.col("prediction").isNull() | F.isnan("prediction")).count()
        assert bad == 0


@pytest.mark.parametrize("name", ["elastic_net", "random_forest"])
def test_a_single_model_is_trained_without_the_others(spark, small_dir, monkeypatch, name):
    train, asked = registry.train_models, []

    def noted(table, models=MODELS, **more):
        asked.append(list(models))
        return train(table, models, **more)

    monkeypatch.setattr(registry, "latest_run", lambda *_: None)
    monkeypatch.setattr(registry, "train_models", noted)
    found = getattr(jobs, f"fit_{name}")(spark, small_dir)
    assert asked == [[name]]
    assert found.count() == jobs.build_training_table(spark, small_dir).count()


def test_reports_take_the_panel_from_the_training_run(spark, small_dir, metrics):
    panel = registry.trained_panel(spark, small_dir)
    assert_same_rows(panel, jobs.build_monthly_panel(spark, small_dir).toPandas(), ["series_id", "period"])
    files = jobs.model_report(spark, small_dir).inputFiles()
    assert files and not any("market_quotes" in f for f in files)


def test_importances(spark, small_dir, metrics):
    imp = jobs.feature_importance(spark, small_dir).collect()
    for model in ("random_forest", "boosted_trees", "stochastic_boosting"):
        vals = [r["importance"] for r in imp if r["model"] == model]
        assert vals and math.isclose(sum(vals), 1.0, rel_tol=1e-9) and min(vals) >= 0
    top = jobs.top_importances(spark, small_dir).collect()
    assert 0 < len(top) <= 15
    assert sorted(r["rank"] for r in top) == list(range(1, len(top) + 1))


def test_forecast_and_reports(spark, small_dir, metrics):
    series = {r["series_id"] for r in metrics}
    fc = jobs.forecast_recursive(spark, small_dir, 3).collect()
    assert {(r["series_id"], r["step"]) for r in fc} == {(s, k) for s in series for k in (1, 2, 3)}
    for r in fc:
        assert r["lower"] <= r["prediction"] <= r["upper"] or r["lower"] is None
    report = jobs.model_report(spark, small_dir).collect()
    assert {r["series_id"] for r in report} == series
    hist = jobs.score_history(spark, small_dir).collect()
    assert hist and all(r["predicted"] is not None for r in hist)


def test_scenarios_and_requests(spark, small_dir, metrics):
    res = jobs.score_scenarios(spark, small_dir).collect()
    assert res and all(r["lower"] <= r["prediction"] <= r["upper"] for r in res)
    answers = jobs.serve_forecast_requests(spark, small_dir).collect()
    statuses = {r["status"] for r in answers}
    assert statuses <= {"ok", "bad_horizon", "unknown_series"}
    for r in answers:
        if r["status"] != "ok":
            assert r["step"] is None and r["prediction"] is None


def test_leaderboard_and_comparison_agree_with_the_metrics(spark, small_dir, metrics):
    board = jobs.trained_leaderboard(spark, small_dir).collect()
    assert len(board) == len(metrics)
    for series in {r["series_id"] for r in board}:
        own = sorted((r for r in board if r["series_id"] == series), key=lambda r: r["position"])
        assert [r["position"] for r in own] == list(range(1, len(own) + 1))
        assert own[0]["champion"] and own[0]["grade"] == "champion" and not any(r["champion"] for r in own[1:])
        mapes = [r["mape"] for r in own[1:] if r["mape"] is not None]
        assert mapes == sorted(mapes)
    compared = jobs.trained_holdout_comparison(spark, small_dir).toPandas().groupby("series_id")
    for r in metrics:
        mean_error = compared[f"{r['model']}_error"].mean()[r["series_id"]]
        assert math.isclose(mean_error, r["mae"], rel_tol=1e-9)


def test_published_insights_name_each_champion(spark, small_dir, metrics):
    champions = {r["series_id"]: (r["model"], r["mape"]) for r in metrics if r["champion"]}
    rows = jobs.publish_insights(spark, small_dir).collect()
    assert {r["series_id"]: (r["best_model"], r["mape"]) for r in rows if r["best_model"]} == champions
    assert all(r["models_trained"] == len(MODELS) and r["features_used"] > 0 and r["dataset_size"] > 0 for r in rows)


def test_coverage_counts_every_origin(spark, small_dir, metrics):
    held = {r["series_id"]: r["n_holdout"] for r in metrics}
    found = jobs.forecast_coverage(spark, small_dir).collect()
    for r in found:
        assert 0 <= r["n_covered"] <= r["n"] <= held[r["series_id"]]
        assert math.isclose(r["coverage_pct"], 100 * r["n_covered"] / r["n"])
    assert {r["series_id"] for r in found} <= set(held)


def test_purchases_never_cost_more_than_waiting(spark, small_dir, metrics):
    rows = jobs.plan_purchases(spark, small_dir).orderBy("series_id", "need_period").collect()
    assert len(rows) == 12 * len({r["series_id"] for r in metrics})
    for before, r in zip([None, *rows], rows):
        assert r["buy_price"] <= r["need_price"] and r["buy_period"] <= r["need_period"]
        assert r["saving_pct"] >= 0 if r["need_price"] > 0 else r["saving_pct"] is None
        if before and before["series_id"] == r["series_id"]:
            assert r["buy_price"] <= before["buy_price"]
