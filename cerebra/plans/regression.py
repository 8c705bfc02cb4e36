"""Regression jobs over the window feature table.

* Fold-wise cross-validation: per fold, standardize on the training folds,
  rebuild the composite target from the z-scores, fit and score the test
  fold.  The k standardized copies of the rows are computed in one pass and
  written once, so the k fits read a short lineage.
* Holdout evaluation: hold out whole subjects, cross-validate on the rest,
  fit a final model, score the held-out rows and write the artifacts.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.functions.columns import FEATURES, META_COLUMNS
from cerebra.operators import models as M
from cerebra.operators import splits as S
from cerebra.operators.tables import check_unique_pairs, distinct_features, require_features
from cerebra.session import new_work_dir


def complete_rows(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Distinct feature rows with every feature present."""
    require_features(features, cols)
    rows = distinct_features(features)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def _materialize(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write a frame below the checkpoint folder, in a folder for each value of ``by``, and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.parquet(path)


# Fits submitted to the cluster at the same time by the cross-validation jobs.
PARALLEL_FITS = 6


def in_parallel(fn, items: list, workers: int = PARALLEL_FITS) -> list:
    """``[fn(x) for x in items]`` with the calls running in driver threads.

    Each call submits its own Spark jobs (a model fit is a series of small
    jobs), so independent fits overlap on the executors instead of leaving
    them idle between iterations.  Results keep the order of ``items``.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def assign_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Subject folds when rows carry subjects, otherwise shuffled row folds."""
    has_groups = "subject" in rows.columns and rows.filter(F.col("subject").isNotNull()).limit(1).count() > 0
    if has_groups:
        return S.group_kfold_assign(rows, "row_id", "subject", k)
    return S.shuffled_kfold_assign(rows, "row_id", k, seed)


def foldwise_standardized(features: DataFrame, k: int = 5, seed: int = 42, aligned: bool = False) -> DataFrame:
    """k standardized copies of the kept rows with the fold-specific composite."""
    rows = complete_rows(features)
    folds = _materialize(assign_folds(rows, k, seed), "folds")
    stats = M.fold_scaler_stats(rows, folds, aligned=aligned)
    return M.fold_standardized_rows(rows, folds, stats, aligned=aligned)


def foldwise_run(features: DataFrame, model: str = "rf", k: int = 5, seed: int = 42, aligned: bool = False,
                 **fit_args) -> tuple[DataFrame, DataFrame]:
    """(per-fold metrics, test predictions) of fold-wise cross-validation.

    ``aligned`` says that each feature already grows with concentration, so that no sign is changed.
    """
    if model not in M.MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}")
    std = _materialize(foldwise_standardized(features, k, seed, aligned), "fold-rows", ("fold",))
    folds = [r[0] for r in std.select("fold").distinct().orderBy("fold").collect()]

    def fold_predictions(f: int) -> DataFrame:
        part = std.filter(F.col("fold") == f)
        fitted = M.fit_model(part.filter(~F.col("is_test")), model, label="composite", seed=seed, **fit_args)
        return M.predict(fitted, part.filter("is_test"), ["row_id", "fold"], label="composite")

    preds = in_parallel(fold_predictions, folds)
    pred = preds[0]
    for p in preds[1:]:
        pred = pred.unionByName(p)
    pred = _materialize(pred, "fold-predictions")
    return M.regression_metrics(pred, ["fold"]), pred


def foldwise_cv(features: DataFrame, model: str = "rf", k: int = 5, seed: int = 42, **fit_args) -> DataFrame:
    return foldwise_run(features, model, k, seed, **fit_args)[0].orderBy("fold")


def foldwise_predictions(features: DataFrame, model: str = "rf", k: int = 5, seed: int = 42, **fit_args) -> DataFrame:
    pred = foldwise_run(features, model, k, seed, **fit_args)[1]
    return pred.select("row_id", F.col("fold").cast("int"), "y_true", "y_pred")


def write_foldwise_outputs(features: DataFrame, out_dir: str, model: str = "rf", k: int = 5, seed: int = 42,
                           **run_args) -> dict:
    """Fold metrics and predictions as CSV, and the JSON run report; no model is saved."""
    return write_fold_report(*foldwise_run(features, model, k, seed, **run_args), out_dir, model)


def write_fold_report(metrics: DataFrame, pred: DataFrame, out_dir: str, model: str) -> dict:
    """Results of ``foldwise_run`` as CSV tables and a JSON report."""
    metrics.orderBy("fold").write.mode("overwrite").csv(f"{out_dir}/cv_fold_metrics", header=True)
    pred.write.mode("overwrite").csv(f"{out_dir}/cv_predictions", header=True)
    summary = M.summarize_folds(metrics).first().asDict()
    report = {"mode": "foldwise", "model": model, "model_params": M.model_params(model), "cv": summary,
              "note": "target is the mean of the fold's standardized inputs"}
    write_json(pred.sparkSession, report, f"{out_dir}/metrics")
    return report


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write a report as one JSON line through Spark."""
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def composite_training_rows(features: DataFrame) -> DataFrame:
    """composite_dataset rows with all features present and a composite."""
    cd = M.composite_dataset(features)
    cond = F.col("composite").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cd.filter(cond)


def elastic_net_fit(features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    fitted = M.fit_model(composite_training_rows(features), "elastic_net", label="composite")
    return spark.createDataFrame(M.coefficients(fitted), "term string, coefficient double")


def random_forest_fit(features: DataFrame, model_path: str | None = None, seed: int = 42) -> DataFrame:
    spark = features.sparkSession
    fitted = M.fit_model(composite_training_rows(features), "rf", label="composite", seed=seed)
    M.save_model(fitted, model_path or new_work_dir(spark, "forest"))
    rows = M.importances(fitted)
    return spark.createDataFrame(rows, "feature string, importance double, rank int").orderBy(F.desc("importance"))


# ---------------------------------------------------------------- holdout

def paired_rows(features: DataFrame, targets: DataFrame) -> tuple[DataFrame, list[str]]:
    """Feature rows with their label; features are every non-key column."""
    check_unique_pairs(features)
    cols = [c for c in features.columns if c not in ("row_id", *META_COLUMNS)]
    rows = distinct_features(features)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    paired = rows.filter(cond).join(targets.select("row_id", F.col("composite").alias("label")), "row_id")
    return paired.withColumns({c: F.col(c).cast("double") for c in cols}), cols


def holdout_run(features: DataFrame, targets: DataFrame, model: str = "rf", test_size: float = 0.2,
                seed: int = 42, k: int = 5, out_dir: str | None = None, grouped: bool = True, **fit_args) -> DataFrame:
    """Scores of ``holdout_rows`` over the feature rows that have a label, in one row."""
    return holdout_rows(*paired_rows(features, targets), model, test_size, seed, k, out_dir, grouped, **fit_args)[0]


def holdout_rows(paired: DataFrame, cols: list[str], model: str = "rf", test_size: float = 0.2, seed: int = 42, k: int = 5,
                 out_dir: str | None = None, grouped: bool = True, **fit_args) -> tuple[DataFrame, DataFrame]:
    """Subject holdout, k-fold CV on the training part, final fit: (scores in one row, test predictions).

    ``paired`` holds row_id, label and the feature columns ``cols``.  Without a
    ``subject`` column, or with ``grouped`` off, the split and the folds are by row.

    With ``out_dir``: the model, test predictions, forest importances and a
    JSON report are written there.
    """
    if model not in M.MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}")
    spark = paired.sparkSession
    grouped = grouped and "subject" in paired.columns
    if grouped:
        split = S.group_holdout_split(paired, "row_id", "subject", test_size, seed)
    else:
        split = S.random_holdout_split(paired, "row_id", test_size, seed)
    data = _materialize(paired.join(split.select("row_id", "is_test"), "row_id"), "holdout-rows")
    train, test = data.filter(~F.col("is_test")), data.filter("is_test")
    if grouped:
        folds = S.group_kfold_assign(train, "row_id", "subject", k)
    else:
        folds = S.shuffled_kfold_assign(train, "row_id", k, seed)
    cv_rows = train.join(folds.select("row_id", "fold"), "row_id")
    cv_rows = _materialize(cv_rows, "holdout-cv-rows")

    def fold_metrics(f: int) -> DataFrame:
        if f == 0:
            return M.fit_model(train, model, features=cols, seed=seed, **fit_args)
        fitted = M.fit_model(cv_rows.filter(F.col("fold") != f), model, features=cols, seed=seed, **fit_args)
        p = M.predict(fitted, cv_rows.filter(F.col("fold") == f), ["row_id"])
        return _materialize(M.regression_metrics(p).withColumn("fold", F.lit(f)), "holdout-cv-fold")

    # The k fold fits and the final fit (task 0) are independent jobs.
    final, *cv_metrics = in_parallel(fold_metrics, list(range(0, k + 1)))
    cv = cv_metrics[0]
    for m in cv_metrics[1:]:
        cv = cv.unionByName(m)
    cv_sum = M.summarize_folds(cv).first()
    pred = _materialize(M.predict(final, test, ["row_id"]), "holdout-predictions")
    test_m = M.regression_metrics(pred).first()
    n_train = train.count()
    row = (model, n_train, test_m["n_test"] or 0, test_m["mse"], test_m["r2"], cv_sum["r2_mean"], cv_sum["r2_std"],
           cv_sum["mse_mean"], cv_sum["mse_std"])
    if out_dir:
        M.save_model(final, f"{out_dir}/model")
        pred.write.mode("overwrite").csv(f"{out_dir}/test_predictions", header=True)
        if model == "rf":
            spark.createDataFrame(M.importances(final, cols), "feature string, importance double, rank int") \
                .orderBy(F.desc("importance")).coalesce(1).write.mode("overwrite").csv(
                    f"{out_dir}/feature_importances", header=True)
        write_json(spark, {
            "mode": "holdout", "model": model, "params": {"test_size": test_size, "seed": seed, "cv_folds": k, "grouped": grouped},
            "model_params": M.model_params(model, **fit_args),
            "test_mse": row[3], "test_r2": row[4],
            "cv": {"cv_folds": k, "r2_mean": row[5], "r2_std": row[6], "mse_mean": row[7], "mse_std": row[8]},
        }, f"{out_dir}/metrics")
    return spark.createDataFrame(
        [row],
        "model string, n_train bigint, n_test bigint, test_mse double, test_r2 double, "
        "cv_r2_mean double, cv_r2_std double, cv_mse_mean double, cv_mse_std double",
    ), pred


def holdout_eval_csv(spark: SparkSession, x_path: str, y_path: str, model: str = "rf", out_dir: str | None = None,
                     **kwargs) -> DataFrame:
    """Holdout evaluation of keyless feature and label CSV files paired row by row."""
    from cerebra.sources.csv import pair_by_position, read_csv_table

    paired = pair_by_position(read_csv_table(spark, x_path), read_csv_table(spark, y_path))
    features = paired.drop("label")
    targets = paired.select("row_id", F.col("label").alias("composite"))
    return holdout_run(features, targets, model, out_dir=out_dir, **kwargs)


def model_batch_scoring(features: DataFrame, model_path: str) -> DataFrame:
    """Predictions of a saved holdout model for every complete feature row."""
    model = M.load_model(model_path)
    cols = [c for c in features.columns if c not in ("row_id", *META_COLUMNS)]
    rows = complete_rows(features, cols).withColumns({c: F.col(c).cast("double") for c in cols})
    return M.predict(model, rows, ["row_id"], label=None)


def standardized_holdout(features: DataFrame, targets: DataFrame, test_size: float = 0.2,
                         seed: int = 42) -> tuple[DataFrame, DataFrame, list[str]]:
    """(training rows, test rows, feature names), standardized by the training rows; subjects are held out whole."""
    paired, cols = paired_rows(features, targets)
    split = S.group_holdout_split(paired, "row_id", "subject", test_size, seed)
    data = _materialize(paired.join(split.select("row_id", "is_test"), "row_id"), "label-rows")
    z = M.standardize_with(data, M.global_stats(data.filter(~F.col("is_test")), cols), cols)
    return z.filter(~F.col("is_test")), z.filter("is_test"), cols


def label_regression_holdout(features: DataFrame, targets: DataFrame, model: str = "rf",
                             test_size: float = 0.2, seed: int = 42, **fit_args) -> DataFrame:
    """Held-out subjects' labels and predictions of a model fitted on standardized training rows."""
    train, test, cols = standardized_holdout(features, targets, test_size, seed)
    return M.predict(M.fit_model(train, model, features=cols, seed=seed, **fit_args), test, ["row_id"])


def svr_holdout(features: DataFrame, targets: DataFrame, out_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Held-out subjects' labels and predictions of the kernel regressor.

    Below ``out_dir`` come the model and a JSON report with test mse and r2 and
    the distance from the exact solution, as ``cerebra.operators.kernel`` measures it.
    """
    train, test, cols = standardized_holdout(features, targets, test_size, seed)
    fitted = M.fit_model(train, "svr", features=cols, seed=seed)
    M.save_model(fitted, f"{out_dir}/model")
    pred = _materialize(M.predict(fitted, test, ["row_id"]), "svr-predictions")
    scores = M.regression_metrics(pred).first()
    write_json(features.sparkSession, {
        "mode": "holdout", "model": "svr", "model_params": M.model_params("svr"), "landmarks": len(fitted.landmarks),
        "distance_from_exact": fitted.distance, "test_mse": scores["mse"], "test_r2": scores["r2"]}, f"{out_dir}/metrics")
    return pred
