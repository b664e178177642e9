"""Linear regression with L1 and L2 penalties, solved to its optimality conditions.

The rows are read twice, for means and for products of centred columns. What reaches the driver is one number per pair of
features, whatever the number of rows; the solution is found from these alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SWEEPS = 2000
TOLERANCE = 1e-7


@dataclass
class LinearModel:
    """A fitted linear function of the vector column ``features``."""

    coefficients: DenseVector
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients])
        terms = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
        return rows.withColumn("prediction", F.aggregate(terms, F.lit(float(self.intercept)), lambda total, term: total + term))

    def save(self, path: str) -> None:
        row = ([float(w) for w in self.coefficients], float(self.intercept))
        SparkSession.active().createDataFrame([row], "coefficients array<double>, intercept double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> LinearModel:
        row = SparkSession.active().read.parquet(path).first()
        return cls(Vectors.dense(row["coefficients"]), row["intercept"])


def centred_products(rows: DataFrame, means: list[float]) -> tuple[np.ndarray, int]:
    """Sums of products of every two columns of the array ``x``, less their means, and the number of rows."""
    size = len(means)

    def partial(batches):
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - means
            total, n = total + x.T @ x, n + len(x)
        yield pa.RecordBatch.from_pydict({"i": list(range(size * size + 1)), "value": [*total.ravel().tolist(), float(n)]})

    sums = rows.select("x").mapInArrow(partial, "i long, value double").groupBy("i").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in sums.orderBy("i").collect()])
    return values[:-1].reshape(size, size), int(values[-1])


def violation(gram: np.ndarray, target: np.ndarray, w: np.ndarray, l1: float, l2: float) -> float:
    """By how much the optimality conditions of ``solve`` are missed, relative to the L1 weight."""
    slope = gram @ w - target + l2 * w
    off = np.where(w != 0, np.abs(slope + l1 * np.sign(w)), np.maximum(np.abs(slope) - l1, 0))
    return float(np.max(off, initial=0)) / l1


def solve(gram: np.ndarray, target: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The w that minimises w'Gw / 2 - t'w + l1·‖w‖₁ + l2/2·‖w‖², with a positive ``l1``.

    Coordinate descent finds which weights are zero and the signs of the others; with these known the optimum is the solution
    of linear equations, which is taken as soon as it meets the conditions.
    """
    w = np.zeros(len(target))
    diagonal = np.diag(gram) + l2
    for _ in range(MAX_SWEEPS):
        for j in np.flatnonzero(diagonal > 0):
            rest = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(rest) * max(abs(rest) - l1, 0.0) / diagonal[j]
        used = np.flatnonzero(w)
        exact = np.zeros(len(w))
        exact[used] = np.linalg.lstsq(gram[np.ix_(used, used)] + l2 * np.eye(len(used)), target[used] - l1 * np.sign(w[used]))[0]
        if np.array_equal(np.sign(exact), np.sign(w)) and violation(gram, target, exact, l1, l2) <= TOLERANCE:
            return exact
        if violation(gram, target, w, l1, l2) <= TOLERANCE:
            return w
    raise ArithmeticError(f"no optimum within {MAX_SWEEPS} sweeps")


@dataclass
class PenalisedRegression:
    """Minimises (1/2n)·SSE + l1·‖w‖₁ + l2/2·‖w‖² with a free intercept."""

    l1: float
    l2: float

    def fit(self, rows: DataFrame) -> LinearModel:
        """Fit the column ``price`` to the vector column ``features``; rows without a price are left out."""
        x = F.concat(vector_to_array("features"), F.array(F.col("price").cast("double")))
        rows = rows.where("price is not null").select(x.alias("x"))
        size = len(rows.first()["x"])
        means = list(rows.agg(*[F.avg(F.col("x")[i]) for i in range(size)]).first())
        products, n = centred_products(rows, means)
        w = solve(products[:-1, :-1] / n, products[:-1, -1] / n, self.l1, self.l2)
        return LinearModel(Vectors.dense(w), means[-1] - float(w @ means[:-1]))
