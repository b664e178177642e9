"""Properties: results ignore row order and partitioning; series do not affect each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricecast.operators.features import add_features
from pricecast.operators.resample import build_monthly_panel, monthly_covariate_bars
from pricecast.sources.covariates import ingest_fx_rates
from pricecast.sources.quotes import clean_quotes
from pricecast.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_panel_ignores_row_order_and_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "market_quotes")
    fx = monthly_covariate_bars(ingest_fx_rates(read_table(spark, odd_dir, "fx_rates")))
    expected = build_monthly_panel(clean_quotes(raw), fx).toPandas()
    shuffled = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(5))
    got = build_monthly_panel(clean_quotes(shuffled), fx)
    assert_same_rows(got, expected, ["series_id", "period"], rel=1e-12, abs_tol=1e-9)


def test_one_series_never_changes_another(spark, small_dir):
    raw = read_table(spark, small_dir, "market_quotes")
    fx = monthly_covariate_bars(ingest_fx_rates(read_table(spark, small_dir, "fx_rates")))
    panel = build_monthly_panel(clean_quotes(raw), fx).cache()
    target = panel.select("series_id").distinct().orderBy("series_id").first()["series_id"]
    together = add_features(panel).filter(F.col("series_id") == target).toPandas()
    alone = add_features(panel.filter(F.col("series_id") == target))
    assert_same_rows(alone, together, ["period"], rel=0, abs_tol=0)
