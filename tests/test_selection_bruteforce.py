"""Feature selection agrees with a numpy version on the pooled train rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricecast.operators.features import FEATURE_ORDER
from pricecast.plans import training
from pricecast.plans.inputs import Inputs


def _numpy_selection(rows, names, k=20):
    data = {n: np.array([r[n] for r in rows], dtype=float) for n in ["price", *names]}
    var = {}
    for n in names:
        x = data[n][~np.isnan(data[n])]
        var[n] = np.var(x, ddof=1) if len(x) > 1 else None
    kept = [n for n in names if var[n] is not None and var[n] >= 0.01]
    cols = [*kept, "price"]
    mat = np.column_stack([data[c] for c in cols])
    mat = mat[~np.isnan(mat).any(axis=1)]
    corr = np.corrcoef(mat, rowvar=False)
    after = [c for i, c in enumerate(kept) if all(abs(corr[i][j]) <= 0.95 for j in range(i) if not np.isnan(corr[i][j]))]
    if len(after) <= k:
        return kept, after
    r = {c: corr[kept.index(c)][len(kept)] for c in after}
    f = {c: (r[c] ** 2 / (1 - r[c] ** 2) if abs(r[c]) < 1 else np.inf) for c in after}
    best = sorted(after, key=lambda c: (-f[c], after.index(c)))[:k]
    return kept, [c for c in after if c in best]


def test_selection_matches_numpy(spark, small_dir):
    table = training.build_training_table(Inputs(spark, small_dir).panel)
    train = training.reclean_by_split(table, FEATURE_ORDER).filter(F.col("split") == "train").cache()
    sel = training.select_features(train.select("price", *FEATURE_ORDER))
    rows = [r.asDict() for r in train.select("price", *FEATURE_ORDER).collect()]
    for r in rows:
        for k, v in r.items():
            r[k] = np.nan if v is None else v
    kept, selected = _numpy_selection(rows, list(FEATURE_ORDER))
    assert sel.after_variance == kept
    assert sel.selected == selected


def test_f_scores_count_complete_rows_only(spark):
    x, y = np.array([1.0, 2.0, 3.0, 4.0, 5.0]), np.array([2.0, 1.0, 4.0, 3.0, 6.0])
    rows = [*zip(y.tolist(), x.tolist()), (9.0, None), (7.0, None)]
    found = training.select_features(spark.createDataFrame(rows, "price double, x double"), ["x"])
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert np.isclose(found.f_score["x"], r2 * (len(x) - 2) / (1 - r2))
