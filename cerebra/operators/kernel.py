"""Support vector regression with a Gaussian kernel, on all rows of a distributed table.

The regressor minimizes ||f||^2 / 2 + C * sum(max(0, |y - f(x) - b| - epsilon)),
with f in the function space of exp(-gamma * ||x - x'||^2).  The exact f has a
term for every training row.  Here f is a sum over landmarks, rows that lie far
from each other, and is fitted to all rows.  Landmarks are doubled until that
hardly changes the predictions; ``distance`` reports the last change.

Each step sums gradient and curvature over the rows in an Arrow-batched
stage, so no more than a few matrices of landmarks x landmarks reach Spark's driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cerebra.operators.models import SVR_C, SVR_EPSILON, rbf_gamma
from cerebra.session import new_work_dir

# Landmarks are chosen among this many rows, which also measure how much predictions change.
SAMPLE_ROWS = 5_000
FIRST_LANDMARKS = 128
MAX_LANDMARKS = 2048
# Doubling stops when predictions change by less than this part of the label's standard deviation.
TOLERANCE = 0.05
# The loss is smoothed over these widths, one after the other, in standard deviations of the label.
WIDTHS = [1.0, 0.3, 0.1, 0.03]
STEPS = 40
ROWS_PER_TASK = 2_000


def _rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d, 0.0))


def spread_out(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct rows, each as far as possible from those before it."""
    chosen, nearest = [0], ((rows - rows[0]) ** 2).sum(1)
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(1))
    return rows[chosen]


class KernelSVRModel:
    """A fitted regressor: f(x) = sum(weights * K(x, landmarks)) + intercept."""

    def __init__(self, features: list[str], gamma: float, landmarks: np.ndarray, weights: np.ndarray, intercept: float,
                 distance: float | None = None) -> None:
        self.features, self.gamma, self.landmarks = list(features), gamma, landmarks
        self.weights, self.intercept, self.distance = weights, intercept, distance

    def values(self, x: np.ndarray) -> np.ndarray:
        return _rbf(x, self.landmarks, self.gamma) @ self.weights + self.intercept

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``prediction`` for each row."""
        feats, model = self.features, self
        # A new schema: StructType.add would change the input frame's own schema object.
        schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in frames:
                yield pdf.assign(prediction=model.values(pdf[feats].to_numpy(dtype=np.float64)))

        return df.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON lines, a line for the settings and one for each landmark."""
        head = {"kernel_svr": self.features, "gamma": self.gamma, "intercept": self.intercept, "distance": self.distance}
        lines = [head, *({"at": a, "weight": w} for a, w in zip(self.landmarks.tolist(), self.weights.tolist()))]
        spark.createDataFrame([(i, json.dumps(line)) for i, line in enumerate(lines)], "line int, value string").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> KernelSVRModel:
        head, *rows = (json.loads(r["value"]) for r in spark.read.parquet(path).orderBy("line").collect())
        return KernelSVRModel(head["kernel_svr"], head["gamma"], np.array([r["at"] for r in rows]),
                              np.array([r["weight"] for r in rows]), head["intercept"], head["distance"])


class _Basis:
    """Functions spanned by landmarks, in coordinates whose squared length is the function's norm; the intercept comes last."""

    def __init__(self, landmarks: np.ndarray, gamma: float) -> None:
        values, vectors = np.linalg.eigh(_rbf(landmarks, landmarks, gamma))
        kept = values > 1e-10 * values.max()
        self.landmarks, self.gamma = landmarks, gamma
        self.to_weights = vectors[:, kept] / np.sqrt(values[kept])
        self.from_weights = (vectors[:, kept] * np.sqrt(values[kept])).T
        self.size = int(kept.sum()) + 1

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([_rbf(x, self.landmarks, self.gamma) @ self.to_weights, np.ones((len(x), 1))])


def _sums(p: np.ndarray, y: np.ndarray, theta: np.ndarray, width: float, epsilon: float) -> np.ndarray:
    """Loss, its gradient and its curvature over some rows; the loss is quadratic for the first ``width`` beyond epsilon."""
    r = y - p @ theta
    over = np.maximum(np.abs(r) - epsilon, 0.0)
    bent = (over > 0) & (over < width)
    loss = np.where(over < width, over ** 2 / (2 * width), over - width / 2).sum()
    gradient = -p.T @ (np.minimum(over / width, 1.0) * np.sign(r))
    return np.concatenate([[loss], gradient, (p[bent].T @ p[bent]).ravel() / width])


def _minimize(total: Callable[[np.ndarray, float], np.ndarray], theta: np.ndarray, c: float, widths: list[float]) -> np.ndarray:
    """Newton steps with ever narrower smoothing; ``total`` gives the ``_sums`` of all rows."""
    n = len(theta)
    norm = np.ones(n)
    norm[-1] = 0.0  # the intercept is free

    def at(theta: np.ndarray, width: float) -> tuple[float, np.ndarray, np.ndarray]:
        v = total(theta, width)
        return (0.5 * (norm * theta) @ theta + c * v[0], norm * theta + c * v[1:n + 1],
                np.diag(norm + 1e-9) + c * v[n + 1:].reshape(n, n))

    for width in widths:
        value, gradient, curvature = at(theta, width)
        for _ in range(STEPS):
            step = np.linalg.solve(curvature, gradient)
            expected = float(gradient @ step)
            if expected < 1e-4 * max(1.0, abs(value)):
                break
            size = 1.0
            while True:
                found = at(theta - size * step, width)
                if found[0] <= value - 1e-4 * size * expected or size < 1e-6:
                    break
                size /= 4
            theta, (value, gradient, curvature) = theta - size * step, found
    return theta


class KernelSVR:
    """Settings of the regressor; ``fit`` returns a ``KernelSVRModel``."""

    def __init__(self, features: list[str], label: str = "label", seed: int = 42, c: float = SVR_C, epsilon: float = SVR_EPSILON,
                 tolerance: float = TOLERANCE, max_landmarks: int = MAX_LANDMARKS) -> None:
        self.features, self.label, self.seed, self.c, self.epsilon = list(features), label, seed, c, epsilon
        self.tolerance, self.max_landmarks = tolerance, max_landmarks

    def fit(self, train: DataFrame) -> KernelSVRModel:
        """Fit to all rows of ``train``.  With a ``row_id`` the result does not depend on partitioning, but for rounding."""
        feats, c, epsilon = self.features, self.c, self.epsilon
        spark = train.sparkSession
        key = [F.col("row_id").cast("string")] if "row_id" in train.columns else [F.col(f) for f in feats]
        data = train.select(*(F.col(f).cast("double").alias(f) for f in feats), F.col(self.label).cast("double").alias("_y"),
                            F.xxhash64(F.lit(self.seed), *key).alias("_order"))
        folder = new_work_dir(spark, "kernel-rows")
        data.repartition(max(1, math.ceil(data.count() / ROWS_PER_TASK)), "_order").write.parquet(folder)
        data = spark.read.parquet(folder)
        n, spread = data.agg(F.count("*"), F.stddev_pop("_y")).first()
        if not n:
            raise ValueError("no training rows")
        gamma, spread = rbf_gamma(data, feats), spread or 1.0
        sample = np.array(data.orderBy("_order", *feats).limit(SAMPLE_ROWS).select(*feats, "_y").collect(), dtype=np.float64)
        x, y = sample[:, :-1], sample[:, -1]
        landmarks = spread_out(x, self.max_landmarks)
        widths = [w * spread for w in WIDTHS]

        def total(basis: _Basis) -> Callable[[np.ndarray, float], np.ndarray]:
            def over_rows(theta: np.ndarray, width: float) -> np.ndarray:
                def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                    found = sum(_sums(basis.rows(f[feats].to_numpy()), f["_y"].to_numpy(), theta, width, epsilon) for f in frames if len(f))
                    if isinstance(found, np.ndarray):
                        yield pd.DataFrame({"v": [found.tobytes()]})

                def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                    found = sum(np.frombuffer(v) for f in frames for v in f["v"])
                    if isinstance(found, np.ndarray):
                        yield pd.DataFrame({"v": [found.tobytes()]})

                parts = data.mapInPandas(part, "v binary")
                if n > 8 * ROWS_PER_TASK:
                    parts = parts.repartition(8).mapInPandas(merged, "v binary")
                return sum(np.frombuffer(r["v"]) for r in parts.collect())

            return over_rows

        size, before, model = min(FIRST_LANDMARKS, len(landmarks)), None, None
        while True:
            basis = _Basis(landmarks[:size], gamma)
            known = np.zeros(0) if model is None else model.weights
            theta = np.append(basis.from_weights @ np.pad(known, (0, size - len(known))), y.mean() if model is None else model.intercept)
            if model is None or n == len(x):
                # A start from the sample, each of whose rows stands for n / len(x) rows.
                p = basis.rows(x)
                theta = _minimize(lambda t, w: _sums(p, y, t, w, epsilon), theta, c * n / len(x), widths)
            theta = _minimize(total(basis), theta, c, widths[-2:])
            model = KernelSVRModel(feats, gamma, basis.landmarks, basis.to_weights @ theta[:-1], float(theta[-1]))
            now = model.values(x)
            if before is not None:
                model.distance = float(np.sqrt(np.mean((now - before) ** 2)) / spread)
            if size == len(landmarks) or (before is not None and model.distance < self.tolerance):
                return model
            before, size = now, min(2 * size, len(landmarks))
