"""Keyless CSV exports: pairing by file and row, holdout and fold-wise evaluation."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from cerebra.functions.columns import FEATURES
from cerebra.plans import exports as X
from cerebra.sources.csv import parse_csv_files


def _files(spark, files):
    return spark.createDataFrame([(p, None if c is None else c.encode()) for p, c in files.items()], "path string, content binary")


def _exports(with_subject=True):
    """Files of unequal length; labels follow the features closely."""
    rng = np.random.default_rng(2)
    files, rows = {}, []
    for i, n in enumerate([150, 2, 61]):
        x = pd.DataFrame({"subject": [f"S{j // 9 + i * 3:02d}" for j in range(n)], "window_idx": range(n),
                          **{c: rng.normal(size=n).round(6) for c in FEATURES}})
        y = pd.DataFrame({"composite": x["beta_power"] * 2 - x["alpha_power"], "n_raters": 1})
        x.loc[5:6, "theta_power"] = np.nan
        y.loc[8:9, "composite"] = np.nan
        if not with_subject:
            x = x.drop(columns="subject")
        files |= {f"e/a/features/p{i}.csv": x.to_csv(index=False), f"e/a/labels/p{i}.csv": y.to_csv(index=False)}
        rows.append(x.assign(path=f"e/a/features/p{i}.csv", row_number=range(1, n + 1), label=y["composite"]))
    return files, pd.concat(rows)


def test_parsing_numbers_rows_as_they_stand(spark):
    rows = parse_csv_files(_files(spark, {
        "a": 'x,y\n1,"two\nlines"\n,\n3,4\n', "b": "only,header\n", "c": None, "d": "", "e": "x,y\n1,2\n1,2,3\n"})).collect()
    got = {(r.path, r.row_number): r.cells for r in rows if not r.error}
    assert got["a", 1] == {"x": "1", "y": "two\nlines"} and got["a", 2] == {"x": None, "y": None} and got["a", 3]["y"] == "4"
    assert {p for p, _ in got} <= {"a", "e"}
    assert [r.path for r in rows if r.error] == ["e"]


def test_files_that_do_not_pair_are_left_out_and_named(spark):
    files, rows = _exports()
    files |= {"e/b/features/p0.csv": "subject,alpha_power\nS1,1\n", "e/a/features/short.csv": files["e/a/features/p0.csv"],
              "e/a/labels/short.csv": "composite\n1\n", "readme.txt": "no export"}
    paired, cols, problems = X.pair_exports(_files(spark, files))
    assert cols == sorted(FEATURES)
    assert {r.path: r.reason for r in problems.collect()} == {
        "e/b/features/p0.csv": "no partner", **dict.fromkeys(["e/a/features/short.csv", "e/a/labels/short.csv"], "150 feature rows, 1 label rows")}
    want = rows.dropna().set_index(["path", "row_number"])["label"]
    got = paired.select("path", "row_number", "label").toPandas().set_index(["path", "row_number"])["label"]
    assert len(got) == len(want)
    np.testing.assert_allclose(got.sort_index(), want.sort_index(), rtol=1e-12)


@pytest.mark.parametrize("with_subject, grouped", [(True, True), (True, False), (False, True)])
def test_holdout(spark, tmp_path, with_subject, grouped):
    files, rows = _exports(with_subject)
    pred = X.holdout_eval_exports(_files(spark, files), str(tmp_path / "out"), "elastic_net", grouped).toPandas()
    kept = rows.dropna()
    if with_subject and grouped:
        held = set(pred["subject"])
        assert len(held) == math.ceil(0.2 * kept["subject"].nunique())
        assert len(pred) == kept["subject"].isin(held).sum()
    else:
        assert len(pred) == math.ceil(0.2 * len(kept))
    assert np.corrcoef(pred["y_true"], pred["y_pred"])[0, 1] > 0.99
    report = json.loads(spark.read.text(str(tmp_path / "out" / "metrics")).first()[0])
    assert report["model_params"]["alpha"] == 0.01 and report["params"]["grouped"] == (with_subject and grouped)


@pytest.mark.parametrize("aligned", [True, False])
def test_foldwise_targets(spark, tmp_path, aligned):
    files, rows = _exports()
    got = X.foldwise_exports(_files(spark, files), str(tmp_path / "out"), "elastic_net", aligned).toPandas()
    rows = rows.dropna(subset=FEATURES).merge(got, on=["path", "row_number"])
    assert len(rows) == len(got) and got.groupby("subject")["fold"].nunique().max() == 1
    signs = np.array([1.0 if aligned or c in ("beta_power", "beta_rel_power") else -1.0 for c in FEATURES])
    x = rows[FEATURES].to_numpy() * signs
    for fold in range(1, 6):
        test = (rows["fold"] == fold).to_numpy()
        want = ((x[test] - x[~test].mean(0)) / x[~test].std(0)).mean(1)
        np.testing.assert_allclose(rows["y_true"][test], want, atol=1e-9)


def test_missing_feature_is_named(spark, tmp_path):
    files = {"e/a/features/p.csv": "subject,alpha_power\nS1,1\n"}
    with pytest.raises(ValueError, match="theta_rel_power"):
        X.foldwise_exports(_files(spark, files), str(tmp_path / "out"))
