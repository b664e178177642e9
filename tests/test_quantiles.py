"""Order-statistic selection gives the same quantiles as interpolating over sorted values."""

from __future__ import annotations

import numpy as np
import pytest

from pricecast.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_selection_matches_sorted_interpolation(spark, accuracy):
    rng = np.random.default_rng(8)
    rows = []
    # Group a: many values with heavy repeats; b: constant; c: tiny; d: one value.
    rows += [("a", float(v)) for v in np.round(rng.normal(100, 30, 25000), 1)]
    rows += [("b", 7.0)] * 3000
    rows += [("c", 1.0), ("c", 2.0), ("c", 3.0), ("c", 10.0), ("c", None)]
    rows += [("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.001, 0.25, 0.5, 0.75, 0.999)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12), (g, p)


def test_monthly_bars_same_with_either_quantile_method(spark, odd_dir):
    from pricecast.operators.resample import monthly_price_bars
    from pricecast.plans.inputs import Inputs
    from tests.conftest import assert_same_rows

    clean = Inputs(spark, odd_dir).clean
    expected = monthly_price_bars(clean).toPandas()
    assert_same_rows(monthly_price_bars(clean, quantile_method="select"), expected, ["series_id", "period"], 1e-12, 1e-9)
