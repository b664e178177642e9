"""Training tables, feature selection and the six pooled regressors.

The training table is built per series (roll-up, features, cleaning), then
feature selection, scaling and model fits run pooled over the train rows of
all series passed in. Every model is scored on every row, and metrics and
the champion are computed per series. Only statistics sized by the number of
features (variances, a correlation matrix, medians) reach the driver.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import cleaning
from pricecast.operators.evaluate import TRAIN, champion_flags, chronological_split, evaluate_models
from pricecast.operators.features import FEATURE_ORDER, add_features
from pricecast.operators.quantiles import exact_quantiles
from pricecast.plans.linear import LinearModel, PenalisedRegression
from pricecast.sources.storage import checkpointed

MODELS = ("random_forest", "boosted_trees", "ridge", "lasso", "elastic_net", "stochastic_boosting")
LINEAR_MODELS = ("ridge", "lasso", "elastic_net")
SEED = 42

VARIANCE_THRESHOLD = 0.01
CORRELATION_THRESHOLD = 0.95
MAX_FEATURES = 20

RIDGE_ALPHA = 10.0
LASSO_ALPHA = 1.0
ELASTIC_ALPHA = 1.0
ELASTIC_L1_RATIO = 0.5

TRAIN_FLAG = "_is_train"

METRIC_OUTPUT = (
    "series_id", "model", "train_mape", "mape", "rmse", "r2", "mae", "residual_std", "bias",
    "n_holdout", "scaled", "champion",
)


# --- training table ----------------------------------------------------------------


def build_training_table(
    panel: DataFrame, causal: bool = False, test_size: float = 0.2
) -> DataFrame:
    """Model-ready table: ``series_id, period, split, price`` and the forty features.

    In order: features, withheld columns dropped, infinities nulled, per
    series winsorizing and median fill, forward and backward fill, and rows
    without a target dropped. With ``causal`` the features are leak-free and
    the cleaning statistics come from train rows only.
    """
    split = chronological_split(panel, test_size).withColumn(TRAIN_FLAG, F.col("split") == TRAIN)
    feats = add_features(split, causal=causal)
    table = feats.select("series_id", "period", "split", TRAIN_FLAG, "price", *FEATURE_ORDER)
    table = cleaning.null_non_finite(table, ["price", *FEATURE_ORDER])
    stats_from = TRAIN_FLAG if causal else None
    table = cleaning.winsorize(table, FEATURE_ORDER, stats_from=stats_from)
    table = cleaning.impute_median(table, FEATURE_ORDER, stats_from=stats_from)
    # Leak-free features take nothing from later months; scoring fills what is left from train medians.
    table = cleaning.fill_forward_backward(table, FEATURE_ORDER, backward=not causal)
    return table.filter(F.col("price").isNotNull())


def reclean_by_split(table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Winsorize and median-fill again within each series and split."""
    keys = ("series_id", "split")
    return cleaning.impute_median(cleaning.winsorize(table, cols, keys=keys), cols, keys=keys)


# --- feature selection -----------------------------------------------------------------


@dataclass
class Selection:
    """Outcome of feature selection, one entry per candidate in order."""

    candidates: list[str]
    variance: dict[str, float | None]
    after_variance: list[str]
    max_corr: dict[str, float | None]
    after_correlation: list[str]
    f_score: dict[str, float | None]
    selected: list[str]

    def to_rows(self) -> list[tuple]:
        rows = []
        for i, f in enumerate(self.candidates):
            rows.append((
                i + 1, f, self.variance.get(f), f in self.after_variance,
                self.max_corr.get(f), f in self.after_correlation, self.f_score.get(f),
                f in self.selected,
            ))
        return rows


SELECTION_SCHEMA = (
    "position int, feature string, variance double, passes_variance boolean, "
    "max_abs_corr_earlier double, passes_correlation boolean, f_score double, selected boolean"
)


def _nan_to_none(x: float | None) -> float | None:
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def select_features(
    train: DataFrame,
    candidates: Sequence[str] = FEATURE_ORDER,
    target: str = "price",
    var_threshold: float = VARIANCE_THRESHOLD,
    corr_threshold: float = CORRELATION_THRESHOLD,
    k: int = MAX_FEATURES,
) -> Selection:
    """Variance filter, then correlation pruning, then the k best F scores.

    A feature is pruned when its |r| with any earlier variance survivor
    exceeds the threshold, even if that one is pruned too. With more than k
    left, the k with the highest F = r²(n − 2)/(1 − r²) against the target
    are kept in candidate order.
    """
    candidates = list(candidates)
    stats = train.agg(*[F.var_samp(c).alias(f"v_{i}") for i, c in enumerate(candidates)]).first()
    variance = {c: _nan_to_none(stats[f"v_{i}"]) for i, c in enumerate(candidates)}
    kept = [c for c in candidates if variance[c] is not None and variance[c] >= var_threshold]
    if not kept:
        return Selection(candidates, variance, [], {}, [], {}, [])

    cols = [*kept, target]
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="skip").transform(
        train.select(*[F.col(c).cast("double") for c in cols])
    )
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    # Correlations leave out rows with a gap, and so does their number of rows.
    n = vec.count()
    size = len(kept)

    def r(i: int, j: int) -> float | None:
        return _nan_to_none(float(matrix[i][j]))

    max_corr: dict[str, float | None] = {}
    after_corr = []
    for i, c in enumerate(kept):
        earlier = [abs(v) for v in (r(i, j) for j in range(i)) if v is not None]
        max_corr[c] = max(earlier) if earlier else None
        if not earlier or max(earlier) <= corr_threshold:
            after_corr.append(c)

    f_score: dict[str, float | None] = {}
    for i, c in enumerate(kept):
        rt = r(i, size)
        if rt is None:
            f_score[c] = None
        elif rt * rt >= 1.0:
            f_score[c] = math.inf
        else:
            f_score[c] = rt * rt * (n - 2) / (1 - rt * rt)
    if len(after_corr) > k:
        order = sorted(
            after_corr,
            key=lambda c: (-(f_score[c] if f_score[c] is not None else -1.0), after_corr.index(c)),
        )
        best = set(order[:k])
        selected = [c for c in after_corr if c in best]
    else:
        selected = list(after_corr)
    return Selection(candidates, variance, kept, max_corr, after_corr, f_score, selected)


# --- scaling -----------------------------------------------------------------------------


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact interpolated quantiles of each whole column, none of which is held by one task.

    Columns without values are absent.
    """
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    found = exact_quantiles(typed.unpivot([], list(cols), "column", "value"), ["column"], "value", probs)
    return {r["column"]: [r[f"q{i}"] for i in range(len(probs))] for r in found.collect()}


def robust_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Median and IQR of each column over ``train`` (an IQR of 0 counts as 1)."""
    quartiles = column_quantiles(train, cols, (0.25, 0.5, 0.75)) if cols else {}
    return {c: (quartiles[c][1], (quartiles[c][2] - quartiles[c][0]) or 1.0) if c in quartiles else (None, 1.0) for c in cols}


def apply_robust_scale(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    """(x − median) / IQR for the columns in ``stats``; nulls stay null."""
    return df.select(*[
        ((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
        if c in stats and stats[c][0] is not None else F.col(c)
        for c in df.columns
    ])


def robust_scale_panel(panel: DataFrame, cols: Sequence[str], test_size: float = 0.2) -> DataFrame:
    """Panel columns centred and scaled by pooled train-row medians and IQRs."""
    split = chronological_split(panel, test_size)
    typed = split.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in split.columns])
    stats = robust_stats(typed.filter(F.col("split") == TRAIN), cols)
    return apply_robust_scale(typed, stats).select("series_id", "period", *cols)


# --- models --------------------------------------------------------------------------------


def make_estimator(name: str, label_std: float = 1.0, n_train: int = 1, gbt_rounds: int = 200):
    common = dict(featuresCol="features", labelCol="price", predictionCol="prediction")
    if name == "random_forest":
        return RandomForestRegressor(
            numTrees=200, maxDepth=8, minInstancesPerNode=5, featureSubsetStrategy="sqrt",
            seed=SEED, **common,
        )
    if name == "boosted_trees":
        return GBTRegressor(
            maxIter=gbt_rounds, maxDepth=6, stepSize=0.05, minInstancesPerNode=10, maxBins=255,
            seed=SEED, **common,
        )
    if name == "stochastic_boosting":
        return GBTRegressor(
            maxIter=gbt_rounds, maxDepth=6, stepSize=0.05, subsamplingRate=0.8,
            minInstancesPerNode=10, featureSubsetStrategy="0.8", maxBins=255, seed=SEED, **common,
        )
    if name == "lasso":
        return PenalisedRegression(LASSO_ALPHA, 0.0)
    if name == "elastic_net":
        return PenalisedRegression(ELASTIC_ALPHA * ELASTIC_L1_RATIO, ELASTIC_ALPHA * (1 - ELASTIC_L1_RATIO))
    if name != "ridge":
        raise ValueError(f"unknown model {name!r}")
    # MLlib minimises (1/2n)·SSE + λ/2·‖w‖² on a label that it scales by its standard deviation, so that
    # SSE + alpha·‖w‖² takes λ = alpha/n times that deviation.
    return LinearRegression(
        fitIntercept=True, standardization=False, solver="normal", regParam=label_std * RIDGE_ALPHA / n_train, **common
    )


MODEL_CLASSES = {
    "random_forest": RandomForestRegressionModel,
    "boosted_trees": GBTRegressionModel,
    "stochastic_boosting": GBTRegressionModel,
    "ridge": LinearRegressionModel,
    "lasso": LinearModel,
    "elastic_net": LinearModel,
}


@dataclass
class FittedState:
    """What scoring needs besides the models: features, medians, scaler."""

    features: list[str]
    medians: dict[str, float | None]
    scaler: dict[str, tuple[float | None, float]]
    causal: bool = False

    def to_json(self) -> str:
        return json.dumps({
            "features": self.features, "medians": self.medians,
            "scaler": {k: list(v) for k, v in self.scaler.items()}, "causal": self.causal,
        })

    @classmethod
    def from_json(cls, text: str) -> FittedState:
        d = json.loads(text)
        return cls(d["features"], d["medians"], {k: tuple(v) for k, v in d["scaler"].items()}, d["causal"])


@dataclass
class TrainedModels:
    """Fitted models with their state, metrics and long predictions."""

    models: dict
    state: FittedState
    metrics: DataFrame
    predictions: DataFrame
    failures: dict[str, str] = field(default_factory=dict)
    selection: Selection | None = None


def fill_from_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill remaining gaps from pooled training medians (a constant per column)."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c)
        if c in medians and medians[c] is not None else F.col(c)
        for c in df.columns
    ])


def pooled_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    medians = column_quantiles(train, cols, (0.5,)) if cols else {}
    return {c: _nan_to_none(medians[c][0]) if c in medians else None for c in cols}


def design(df: DataFrame, state: FittedState, scaled: bool) -> DataFrame:
    """Rows ready for a model: gaps filled, optionally scaled, features assembled."""
    filled = fill_from_medians(cleaning.null_non_finite(df, state.features), state.medians)
    if scaled:
        filled = apply_robust_scale(filled, state.scaler)
    return VectorAssembler(inputCols=state.features, outputCol="features", handleInvalid="keep").transform(filled)


def score(models: dict, state: FittedState, rows: DataFrame, model_col: str | None = None) -> DataFrame:
    """Predict ``rows`` with every model, or with the model named in ``model_col``.

    Returns ``rows`` plus ``model`` and ``prediction``.
    """
    parts = []
    for name, model in models.items():
        subset = rows if model_col is None else rows.filter(F.col(model_col) == name)
        x = design(subset, state, name in LINEAR_MODELS)
        pred = model.transform(x).select(*[F.col(c) for c in rows.columns if c != "model"], F.lit(name).alias("model"), "prediction")
        parts.append(pred)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_models(
    table: DataFrame,
    models: Sequence[str] = MODELS,
    gbt_rounds: int = 200,
    causal: bool = False,
) -> TrainedModels:
    """Select features, fit the regressors pooled on train rows, score per series.

    A model that fails to fit is left out and its error recorded in
    ``failures``. ``table`` should be persisted by the caller; it is read by
    every fit.
    """
    base_cols = ["series_id", "period", "split", "price"]
    cleaned = table if causal else reclean_by_split(table, FEATURE_ORDER)
    cleaned = checkpointed(cleaned)
    train = cleaned.filter(F.col("split") == TRAIN)
    present = [c for c in FEATURE_ORDER]
    selection = select_features(train.select("price", *present), present)
    feats = selection.selected
    medians = pooled_medians(train, feats)
    scaler = robust_stats(fill_from_medians(train.select(*feats), medians), feats)
    state = FittedState(feats, medians, scaler, causal)

    label_stats = train.agg(F.stddev_pop("price").alias("sd"), F.count(F.lit(1)).alias("n")).first()
    label_std, n_train = float(label_stats["sd"] or 0.0), int(label_stats["n"])

    rows = cleaned.select(*base_cols, *feats)
    train_rows = rows.filter(F.col("split") == TRAIN)

    def fit(name: str):
        est = make_estimator(name, label_std, n_train, gbt_rounds)
        return est.fit(design(train_rows, state, name in LINEAR_MODELS))

    # The fits are independent Spark jobs on small pooled data; submitting
    # them together keeps the cluster busy while each waits on its own
    # short stages.
    fitted, failures = {}, {}
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        futures = {name: pool.submit(fit, name) for name in models}
    for name in models:
        try:
            fitted[name] = futures[name].result()
        except Exception as exc:  # a model that fails is reported and skipped
            failures[name] = f"{type(exc).__name__}: {exc}"
    if not fitted:
        raise RuntimeError(f"no model could be fitted: {failures}")
    predictions = score(fitted, state, rows).select(*base_cols, "model", "prediction")
    metrics = model_metrics(predictions, list(fitted))
    return TrainedModels(fitted, state, metrics, predictions, failures, selection)


def model_metrics(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Per series and model: evaluation metrics, scaling flag and champion."""
    m = evaluate_models(predictions).withColumn("scaled", F.col("model").isin(*LINEAR_MODELS))
    return champion_flags(m, [n for n in MODELS if n in models]).select(*METRIC_OUTPUT)


def feature_importance(trained: TrainedModels) -> list[tuple[str, str, float, int]]:
    """(model, feature, importance, rank) for every fitted model and feature.

    Tree models report their normalised split importance; linear models the
    absolute coefficient on the scaled feature. Rank is by importance
    descending, ties by candidate position.
    """
    rows = []
    feats = trained.state.features
    for name, model in trained.models.items():
        if name in LINEAR_MODELS:
            values = [abs(float(v)) for v in model.coefficients.toArray()]
        else:
            values = [float(v) for v in model.featureImportances.toArray()]
        order = sorted(range(len(feats)), key=lambda i: (-values[i], FEATURE_ORDER.index(feats[i])))
        rank = {i: r + 1 for r, i in enumerate(order)}
        rows += [(name, feats[i], values[i], rank[i]) for i in range(len(feats))]
    return rows


IMPORTANCE_SCHEMA = "model string, feature string, importance double, rank int"


def save_trained(trained: TrainedModels, folder: str) -> None:
    """Save every model, the fitted state, failures, metrics and predictions under the new ``folder``."""
    spark = trained.metrics.sparkSession
    for name, model in trained.models.items():
        model.save(f"{folder}/models/{name}")
    spark.createDataFrame([(trained.state.to_json(), json.dumps(trained.failures))], "state string, failures string") \
        .coalesce(1).write.json(f"{folder}/state")
    spark.createDataFrame(sorted(trained.failures.items()), "model string, error string").write.parquet(f"{folder}/failures")
    # Metrics are taken from the saved predictions, so that every row is scored once.
    trained.predictions.write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    model_metrics(predictions, list(trained.models)).write.parquet(f"{folder}/metrics")


def load_trained(spark: SparkSession, folder: str, only: Sequence[str] | None = None) -> TrainedModels:
    """Load what :func:`save_trained` wrote (all models, or those in ``only``)."""
    meta = spark.read.json(f"{folder}/state").first()
    state = FittedState.from_json(meta["state"])
    failures = json.loads(meta["failures"])
    metrics = spark.read.parquet(f"{folder}/metrics")
    names = [n for n in MODELS if n not in failures and (only is None or n in only)]
    models = {n: MODEL_CLASSES[n].load(f"{folder}/models/{n}") for n in names}
    predictions = spark.read.parquet(f"{folder}/predictions")
    return TrainedModels(models, state, metrics, predictions, failures)


