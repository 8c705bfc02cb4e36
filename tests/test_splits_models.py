"""Splits, fold statistics, metrics and the elastic net against direct computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from cerebra import jobs
from cerebra.functions.columns import DIRECTION, FEATURES
from cerebra.operators import models as M
from cerebra.operators import splits as S


def _features_pd(folder):
    df = pd.read_parquet(os.path.join(folder, "feature_windows.parquet"))
    return df.drop_duplicates("row_id").reset_index(drop=True)


def _greedy(counts, k):
    order = sorted(counts.items(), key=lambda t: (t[1], t[0]), reverse=True)
    loads = [0] * k
    out = {}
    for subject, n in order:
        f = min(range(k), key=lambda i: (loads[i], i))
        out[subject] = f + 1
        loads[f] += n
    return out


def test_group_kfold_follows_the_greedy_rule(spark, sf):
    got = jobs.group_kfold_assign(spark, sf).toPandas()
    rows = _features_pd(sf).dropna(subset=["subject"])
    want = _greedy(rows.groupby("subject").size().to_dict(), 5)
    assert len(got) == len(rows) and got["row_id"].is_unique
    assert dict(zip(got["subject"], got["fold"])) == want
    assert got.groupby("subject")["fold"].nunique().max() == 1


def test_too_few_groups_is_an_error(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "row_id bigint, subject string")
    with pytest.raises(ValueError):
        S.group_kfold_assign(df, "row_id", "subject", 5)


def test_shuffled_folds_sizes_and_layout_independence(spark, sf):
    a = jobs.shuffled_kfold_assign(spark, sf).toPandas()
    n = len(_features_pd(sf))
    sizes = a.groupby("fold").size().sort_index().tolist()
    assert sizes == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet")).repartition(13, "window_idx")
    b = S.shuffled_kfold_assign(rows, "row_id", 5, 42).toPandas()
    assert dict(zip(a["row_id"], a["fold"])) == dict(zip(b["row_id"], b["fold"]))


def test_holdout_sizes(spark, sf):
    rows = _features_pd(sf)
    g = rows["subject"].dropna().nunique()
    split = jobs.group_holdout_split(spark, sf).toPandas()
    test_subjects = split.loc[split["is_test"], "subject"]
    assert test_subjects.isna().sum() == 0
    assert test_subjects.nunique() == math.ceil(0.2 * g)
    assert split.groupby("subject")["is_test"].nunique().max() == 1
    rand = jobs.random_holdout_split(spark, sf).toPandas()
    assert rand["is_test"].sum() == math.ceil(0.2 * len(rows))


def test_fold_scaler_stats_ignore_test_rows(spark, sf):
    stats = jobs.fold_scaler_stats(spark, sf).toPandas()
    folds = jobs.group_kfold_assign(spark, sf).toPandas()[["row_id", "fold"]]
    rows = _features_pd(sf).merge(folds, on="row_id")
    for f in range(1, 6):
        train = rows[rows["fold"] != f]
        for c in FEATURES:
            v = train[c].astype(float).dropna() * DIRECTION[c]
            got = stats[(stats["fold"] == f) & (stats["feature"] == c)].iloc[0]
            assert got["n"] == len(v)
            assert got["mean"] == pytest.approx(v.mean(), rel=1e-9, abs=1e-18)
            assert got["sd"] == pytest.approx(v.std(ddof=0), rel=1e-6, abs=1e-18)


def _composite_rows(folder):
    df = _features_pd(folder)
    z = pd.DataFrame({"row_id": df["row_id"]})
    for c in FEATURES:
        v = df[c].astype(float) * DIRECTION[c]
        sd = v.std(ddof=0)
        z[c] = (v - v.mean()) / (sd if sd > 0 else 1.0)
    z["composite"] = z[FEATURES].mean(axis=1, skipna=True)
    return z


def test_composite_dataset_matches_pandas(spark, sf):
    got = jobs.composite_dataset(spark, sf).toPandas().set_index("row_id").sort_index()
    want = _composite_rows(sf).set_index("row_id").sort_index()
    assert list(got.index) == list(want.index)
    for c in FEATURES + ["composite"]:
        np.testing.assert_allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9, atol=1e-12)


def _elastic_net_cd(X, y, alpha=0.01, l1_ratio=0.2, tol=1e-15, max_iter=200_000):
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(p)
    r = yc.copy()
    sq = (Xc ** 2).sum(0)
    l1, l2 = alpha * l1_ratio * n, alpha * (1 - l1_ratio) * n
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            rho = Xc[:, j] @ r + sq[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sq[j] + l2)
            if new != w[j]:
                r -= Xc[:, j] * (new - w[j])
                biggest = max(biggest, abs(new - w[j]))
                w[j] = new
        if biggest < tol:
            break
    return w, ym - xm @ w


def test_elastic_net_is_the_unique_minimizer(spark, sf):
    got = {r["term"]: r["coefficient"] for r in jobs.elastic_net_fit(spark, sf).collect()}
    rows = _composite_rows(sf).dropna()
    w, b = _elastic_net_cd(rows[FEATURES].to_numpy(float), rows["composite"].to_numpy(float))
    for name, value in list(zip(FEATURES, w)) + [("intercept", b)]:
        assert abs(got[name] - value) <= 1e-6 or abs(got[name] - value) <= 1e-4 * abs(value), name


@pytest.mark.parametrize("pairs,mse,r2", [
    ([(1.0, 1.0), (1.0, 1.0)], 0.0, 1.0),
    ([(1.0, 2.0), (1.0, 0.0)], 1.0, 0.0),
    ([(0.0, 0.0), (2.0, 1.0)], 0.5, 0.5),
])
def test_metrics_guards(spark, pairs, mse, r2):
    df = spark.createDataFrame(pairs, "y_true double, y_pred double")
    row = M.regression_metrics(df).first()
    assert row["n_test"] == len(pairs)
    assert row["mse"] == pytest.approx(mse)
    assert row["r2"] == pytest.approx(r2)


def test_fold_summary_uses_population_sd(spark):
    df = spark.createDataFrame([(1, 1.0, 0.5), (2, 3.0, 0.7)], "fold int, mse double, r2 double")
    row = M.summarize_folds(df).first()
    assert row["folds"] == 2
    assert row["mse_mean"] == pytest.approx(2.0) and row["mse_std"] == pytest.approx(1.0)
    assert row["r2_std"] == pytest.approx(0.1)


def test_foldwise_cv_with_the_kernel_model(spark, sf):
    from cerebra.plans import regression as R

    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet"))
    got = R.foldwise_cv(rows, "svr").collect()
    complete = _features_pd(sf).dropna(subset=FEATURES)
    assert [r["fold"] for r in got] == [1, 2, 3, 4, 5]
    assert sum(r["n_test"] for r in got) == complete["subject"].notna().sum()
    assert all(r["r2"] > 0.5 for r in got)


def test_unknown_model_is_an_error(spark, sf):
    from cerebra.plans import regression as R

    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet"))
    with pytest.raises(ValueError):
        R.foldwise_cv(rows, "knn")


def test_feature_table_pivot_matches_pandas(spark, sf):
    got = jobs.feature_table_pivot(spark, sf).toPandas().set_index(["subject", "file"]).sort_index()
    rows = pd.read_parquet(os.path.join(sf, "feature_windows.parquet")).drop_duplicates()
    rows = rows.dropna(subset=["subject", "file"]).sort_values("row_id")
    first = rows.drop_duplicates(["subject", "file", "window_idx"], keep="first")
    fields = [("alpha", "alpha_power"), ("beta", "beta_power"), ("theta", "theta_power"),
              ("alpha_beta", "alpha_beta_ratio"), ("theta_beta", "theta_beta_ratio")]
    n = int(rows["window_idx"].max())
    assert list(got.columns) == [f"Window{i}_{s}" for i in range(1, n + 1) for s, _ in fields]
    want = first.pivot(index=["subject", "file"], columns="window_idx")
    assert list(got.index) == list(want.index)
    for i in range(1, n + 1):
        for suffix, src in fields:
            np.testing.assert_allclose(got[f"Window{i}_{suffix}"].to_numpy(float),
                                       want[(src, i)].to_numpy(float), rtol=1e-12, equal_nan=True)


def test_pivoted_and_conflicting_rows_make_up_the_input(spark, sf, tmp_path):
    wide = jobs.feature_table_pivot(spark, sf, str(tmp_path / "conflicts")).toPandas().set_index(["subject", "file"])
    lost = spark.read.parquet(str(tmp_path / "conflicts")).toPandas()
    rows = pd.read_parquet(os.path.join(sf, "feature_windows.parquet")).drop_duplicates().dropna(subset=["subject", "file"])
    assert len(lost) > 0 and set(lost["row_id"]) < set(rows["row_id"])
    pivoted = rows[~rows["row_id"].isin(lost["row_id"])]
    assert len(pivoted) + len(lost) == len(rows)
    assert not pivoted.duplicated(["subject", "file", "window_idx"]).any()
    for r in pivoted.itertuples():
        np.testing.assert_equal(float(wide.at[(r.subject, r.file), f"Window{r.window_idx}_alpha"]), float(r.alpha_power))


def test_one_row_fills_all_columns_of_a_window(spark):
    from cerebra.operators import tables as T

    ddl = ("row_id long, subject string, file string, window_idx int, alpha_power double, beta_power double, theta_power double, "
           "alpha_beta_ratio double, theta_beta_ratio double")
    rows = spark.createDataFrame([(1, "s", "f", 1, 1.0, 9.0, None, 1.0, 9.0), (1, "s", "f", 1, 2.0, 3.0, 4.0, 5.0, 6.0)], ddl)
    assert tuple(T.feature_table_pivot(rows).first()) == ("s", "f", 1.0, 9.0, None, 1.0, 9.0)
    assert [r.alpha_power for r in T.window_conflicts(rows).collect()] == [2.0]


def test_approx_quantiles_within_rank_error(spark, sf):
    got = jobs.approx_feature_quantiles(spark, sf).collect()
    rows = _features_pd(sf)
    assert len(got) == 8 * 9
    for r in got:
        v = np.sort(rows[r["feature"]].dropna().to_numpy(float))
        n = len(v)
        lo, hi = np.searchsorted(v, r["value"], "left"), np.searchsorted(v, r["value"], "right")
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["feature"], r["q"])


def test_approx_distinct_within_five_percent(spark, sf):
    import duckdb

    got = {r["site"]: r for r in jobs.approx_distinct_subjects(spark, sf).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH m AS (SELECT session_id, lower(trim(arg_max(site, uploaded_at))) AS site
                   FROM read_parquet('{sf}/recording_sessions.parquet') GROUP BY session_id)
        SELECT site, count(*), count(DISTINCT subject), count(DISTINCT s.session_id)
        FROM read_parquet('{sf}/eeg_samples.parquet') s JOIN m USING (session_id) GROUP BY site""").fetchall()
    assert set(got) == {e[0] for e in exact}
    for site, rows, subjects, recordings in exact:
        assert got[site]["rows"] == rows
        assert abs(got[site]["subjects"] - subjects) <= 0.05 * subjects
        assert abs(got[site]["recordings"] - recordings) <= 0.05 * recordings


def test_forest_importances_and_reload(spark, sf, tmp_path):
    from cerebra.plans import regression as R

    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet"))
    path = str(tmp_path / "forest")
    got = R.random_forest_fit(rows, model_path=path).collect()
    assert sorted(r["feature"] for r in got) == sorted(FEATURES)
    assert all(r["importance"] >= 0 for r in got)
    assert sum(r["importance"] for r in got) == pytest.approx(1.0)
    assert [r["rank"] for r in got] == list(range(1, 9))
    assert [r["importance"] for r in got] == sorted((r["importance"] for r in got), reverse=True)
    data = R.composite_training_rows(rows)
    def scores(frame):
        pred = M.predict(M.load_model(path), frame, ["row_id"], label="composite")
        return {r["row_id"]: r["y_pred"] for r in pred.collect()}

    a, b = scores(data), scores(data.repartition(5))
    assert a == b
    y = {r["row_id"]: r["composite"] for r in data.collect()}
    ids = sorted(a)
    assert np.corrcoef([a[i] for i in ids], [y[i] for i in ids])[0, 1] > 0.9


def test_label_regression_predicts_the_independent_label(spark, sf):
    got = jobs.label_regression_holdout(spark, sf, "elastic_net")
    row = M.regression_metrics(got).first()
    assert row["r2"] > 0.2
    feats = _features_pd(sf).dropna(subset=FEATURES)
    labels = pd.read_parquet(os.path.join(sf, "window_targets.parquet"))
    paired = feats.merge(labels, on="row_id")
    split = jobs.group_holdout_split(spark, sf).toPandas()
    test_ids = set(split.loc[split["is_test"], "row_id"]) & set(paired["row_id"])
    assert {r["row_id"] for r in got.select("row_id").collect()} == test_ids
    y = dict(zip(paired["row_id"], paired["composite"]))
    assert all(r["y_true"] == y[r["row_id"]] for r in got.collect())


def test_composite_dataset_written_as_x_and_y(spark, sf, tmp_path):
    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet"))
    M.write_composite_dataset(rows, str(tmp_path))
    x = spark.read.parquet(str(tmp_path / "X"))
    y = spark.read.parquet(str(tmp_path / "y"))
    assert x.columns == ["row_id", "subject", "file", "window_idx", *FEATURES]
    assert y.columns == ["row_id", "composite"]
    joined = x.join(y, "row_id").toPandas().set_index("row_id").sort_index()
    want = jobs.composite_dataset(spark, sf).toPandas().set_index("row_id").sort_index()
    assert list(joined.index) == list(want.index)
    np.testing.assert_allclose(joined["composite"].to_numpy(float), want["composite"].to_numpy(float),
                               rtol=1e-12, equal_nan=True)


def test_missing_feature_columns_are_named(spark, sf):
    from cerebra.plans import regression as R

    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet")).drop("beta_power", "theta_rel_power")
    with pytest.raises(ValueError, match="beta_power, theta_rel_power"):
        R.foldwise_cv(rows, "elastic_net")


def test_ambiguous_pairs_are_an_error(spark):
    from cerebra.plans import regression as R

    cols = ", ".join(f"{c} double" for c in FEATURES)
    feats = spark.createDataFrame(
        [(1, "a", "a_2.edf", 1, *[1.0] * 8), (1, "a", "a_2.edf", 1, *[2.0] * 8)],
        f"row_id bigint, subject string, file string, window_idx int, {cols}")
    labels = spark.createDataFrame([(1, 0.5)], "row_id bigint, composite double")
    with pytest.raises(ValueError):
        R.holdout_run(feats, labels, "elastic_net")


def test_holdout_split_is_layout_independent_and_seeded(spark, sf):
    from cerebra.operators.tables import distinct_features

    rows = spark.read.parquet(os.path.join(sf, "feature_windows.parquet"))
    a = {r["row_id"]: r["is_test"] for r in S.group_holdout_split(distinct_features(rows), "row_id", "subject").collect()}
    moved = distinct_features(rows.repartition(11, "file"))
    b = {r["row_id"]: r["is_test"] for r in S.group_holdout_split(moved, "row_id", "subject").collect()}
    c = {r["row_id"]: r["is_test"] for r in S.group_holdout_split(moved, "row_id", "subject", seed=7).collect()}
    assert a == b
    assert a != c and sum(a.values()) > 0 and sum(c.values()) > 0
