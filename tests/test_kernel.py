"""The kernel regressor against the exact solution over all training rows."""

import numpy as np
import pandas as pd
import pytest

from cerebra.operators import models as M
from cerebra.operators.kernel import KernelSVR
from cerebra.plans import regression as R
from cerebra.sources.tables import read_table

C, EPSILON = 2.0, 0.05


def exact(x, y):
    """f(x) + b at any points, by coordinate pairs of the dual problem over the whole kernel matrix."""
    gamma = 1 / (x.shape[1] * x.var())

    def kernel(a, b):
        return np.exp(-gamma * ((a[:, None] - b[None]) ** 2).sum(2))

    k, alpha = kernel(x, x), np.zeros(len(x))
    r = y.copy()  # label minus f
    for _ in range(200_000):
        # How much the objective rises if one coefficient grows and another one falls.
        up = np.where(alpha < C, r - np.where(alpha >= 0, EPSILON, -EPSILON), -np.inf)
        down = np.where(alpha > -C, r + np.where(alpha <= 0, EPSILON, -EPSILON), np.inf)
        i, j = up.argmax(), down.argmin()
        if up[i] - down[j] < 1e-4:
            break
        step = (up[i] - down[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        limits = [C - alpha[i], alpha[j] + C] + ([-alpha[i]] if alpha[i] < 0 else []) + ([alpha[j]] if alpha[j] > 0 else [])
        step = min(step, *limits)
        alpha[i] += step
        alpha[j] -= step
        r -= step * (k[:, i] - k[:, j])
    b = (up.max() + down.min()) / 2
    return lambda at: kernel(at, x) @ alpha + b


def _frame(spark, x, y):
    names = [f"x{i}" for i in range(x.shape[1])]
    pdf = pd.DataFrame(x, columns=names).assign(label=y, row_id=range(len(y)))
    return spark.createDataFrame(pdf).repartition(5), names


def test_predictions_stay_close_to_the_exact_solution(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_t(4, size=(500, 5))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] + rng.normal(size=500) * 0.5
    train, names = _frame(spark, x[:400], y[:400])
    test, _ = _frame(spark, x[400:], y[400:])
    model = KernelSVR(names).fit(train)
    got = model.transform(test).orderBy("row_id").toPandas()["prediction"]
    want = exact(x[:400], y[:400])(x[400:])
    distance = np.sqrt(np.mean((got - want) ** 2)) / y[400:].std()
    assert distance < 0.05 and distance < model.distance + 0.02
    again = KernelSVR(names).fit(train.repartition(2)).transform(test).orderBy("row_id").toPandas()["prediction"]
    np.testing.assert_allclose(got, again, atol=1e-6)


def test_constant_label_and_single_row(spark):
    train, names = _frame(spark, np.random.default_rng(2).normal(size=(40, 2)), np.full(40, 3.0))
    assert [r.prediction for r in KernelSVR(names).fit(train).transform(train).collect()] == pytest.approx([3.0] * 40, abs=0.06)
    train, names = _frame(spark, np.zeros((1, 2)), np.ones(1))
    assert KernelSVR(names).fit(train).transform(train).first()["prediction"] == pytest.approx(1.0, abs=0.06)


def test_holdout_reports_and_saves_a_model_that_predicts_the_same(spark, sf, tmp_path):
    import json

    features, targets = (read_table(spark, sf, t) for t in ("feature_windows", "window_targets"))
    pred = R.svr_holdout(features, targets, str(tmp_path / "out")).toPandas().set_index("row_id").sort_index()
    train, test, cols = (t.toPandas() if hasattr(t, "toPandas") else t for t in R.standardized_holdout(features, targets))
    want = exact(train[cols].to_numpy(), train["label"].to_numpy())(test.sort_values("row_id")[cols].to_numpy())
    assert np.sqrt(np.mean((pred["y_pred"] - want) ** 2)) < 0.1 * pred["y_true"].std()
    report = json.loads(spark.read.text(str(tmp_path / "out" / "metrics")).first()[0])
    assert report["test_r2"] > 0.2 and report["distance_from_exact"] < 0.1
    reloaded = M.load_model(str(tmp_path / "out" / "model")).transform(spark.createDataFrame(test)).toPandas().set_index("row_id")
    np.testing.assert_allclose(reloaded["prediction"].sort_index(), pred["y_pred"], atol=1e-9)
