"""Evaluating models on CSV exports of features and labels that carry no row key.

Exports lie in folders: row i of ``<batch>/features/<name>.csv`` belongs with
row i of ``<batch>/labels/<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerebra.functions.columns import FEATURES, META_COLUMNS
from cerebra.operators.tables import require_features
from cerebra.plans import regression as rg
from cerebra.session import new_work_dir
from cerebra.sources.csv import parse_csv_files, unpaired_files

EXPORT = r"^(?:(.*)/)?(features|labels)/([^/]+\.csv)$"


def _number(text: Column) -> Column:
    """The number in a text; null where there is none."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def export_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed exports (kind, name, path, row_number, cells), and their files (kind, name, path, n_rows, error).

    ``files`` holds path and content.  ``kind`` is features or labels; partners share ``name``.  Other files are ignored.
    """
    spark = files.sparkSession
    place = [F.regexp_extract("path", EXPORT, 2).alias("kind"),
             F.concat_ws("/", *(F.regexp_extract("path", EXPORT, i) for i in (1, 3))).alias("name"), "path"]
    exports = files.where(F.col("path").rlike(EXPORT))
    folder = new_work_dir(spark, "exports")
    parse_csv_files(exports).select(*place, "row_number", "cells", "error").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    counts = rows.groupBy("path").agg(F.count("row_number").alias("n_rows"), F.max("error").alias("error"))
    catalog = exports.select(*place).join(counts, "path", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    return rows.where("error IS NULL").drop("error"), catalog


def pair_exports(files: DataFrame) -> tuple[DataFrame, list[str], DataFrame]:
    """Feature rows with their label, the names of the features, and the files left out.

    The label is column composite, else the last one; the features are all
    columns but subject, window_idx and file.  Rows with an empty feature or
    label are left out; repeated rows all count.  A file without partner, one
    that cannot be read and a pair of unequal length are left out whole, with
    the reason.
    """
    rows, catalog = export_rows(files)
    x, y = (catalog.where(F.col("kind") == kind) for kind in ("features", "labels"))
    names = F.array_distinct(F.flatten(F.collect_set(F.map_keys("cells"))))
    found = rows.where("kind = 'features'").agg(names.alias("names")).first()["names"]
    cols = sorted(set(found or []) - set(META_COLUMNS))
    wrong = unpaired_files(x, y).select("name", F.when(F.col("x_rows").isNull() | F.col("y_rows").isNull(), "no partner").otherwise(
        F.format_string("%d feature rows, %d label rows", "x_rows", "y_rows")).alias("reason"))
    unread = catalog.where("error IS NOT NULL").groupBy("name").agg(F.min("error").alias("unread"))
    problems = catalog.select("name", "path").join(wrong, "name", "left").join(unread, "name", "left").select(
        "name", "path", F.coalesce(F.concat(F.lit("unreadable: "), "unread"), "reason").alias("reason")).where("reason IS NOT NULL")

    features = rows.where("kind = 'features'").join(problems.select("name").distinct(), "name", "left_anti").select(
        "name", "path", "row_number", F.col("cells")["subject"].alias("subject"), *(_number(F.col("cells")[c]).alias(c) for c in cols))
    label = F.when(F.map_contains_key("cells", "composite"), F.col("cells")["composite"]).otherwise(
        F.element_at(F.map_values("cells"), -1))
    labels = rows.where("kind = 'labels'").select("name", "row_number", _number(label).alias("label"))
    paired = features.join(labels, ["name", "row_number"]).dropna(subset=[*cols, "label"])
    paired = paired.withColumn("row_id", F.concat_ws("#", "path", "row_number")).drop("name")
    return paired if "subject" in (found or []) else paired.drop("subject"), cols, problems.drop("name")


def holdout_eval_exports(files: DataFrame, out_dir: str, model: str = "rf", grouped: bool = True, **fit_args) -> DataFrame:
    """Held-out rows of all paired exports with label and prediction: path, row_number, subject, y_true, y_pred.

    Whole subjects are held out, or rows if there are no subjects or ``grouped``
    is off.  Below ``out_dir`` come the model, the JSON report, a forest's
    importances and ``unpaired_files``, the files left out and why.
    """
    paired, cols, problems = pair_exports(files)
    problems.write.csv(f"{out_dir}/unpaired_files", header=True)
    paired.write.parquet(f"{out_dir}/paired_rows")
    paired = files.sparkSession.read.parquet(f"{out_dir}/paired_rows")
    _, pred = rg.holdout_rows(paired, cols, model, out_dir=out_dir, grouped=grouped, **fit_args)
    subject = F.col("subject") if "subject" in paired.columns else F.lit(None).cast("string").alias("subject")
    return paired.select("row_id", "path", "row_number", subject).join(pred, "row_id").drop("row_id")


def foldwise_exports(files: DataFrame, out_dir: str, model: str = "rf", aligned: bool = True, k: int = 5, **fit_args) -> DataFrame:
    """Fold-wise cross-validation over all feature exports: path, row_number, subject, fold, y_true, y_pred.

    The target is the mean of a row's standardized features.  ``aligned`` says
    that their signs are right already.  Rows with an empty feature, or an empty
    subject where there are subjects, are left out; repeated rows all count.  A
    missing feature column is an error.  Metrics and a JSON report go below ``out_dir``.
    """
    rows, _ = export_rows(files)
    rows = rows.where("kind = 'features'")
    headers = [r[0] for r in rows.select(F.map_keys("cells")).distinct().collect()]  # a few forms of header line
    for header in headers:
        require_features(rows.select(*(F.lit(0).alias(c) for c in header)))
    has_subject = any("subject" in header for header in headers)
    rows = rows.select("path", "row_number", F.concat_ws("#", "path", "row_number").alias("row_id"),
                       F.col("cells")["subject"].alias("subject"), *(_number(F.col("cells")[c]).alias(c) for c in FEATURES))
    if has_subject:
        rows = rows.dropna(subset=["subject"])
    metrics, pred = rg.foldwise_run(rows, model, k, aligned=aligned, **fit_args)
    rg.write_fold_report(metrics, pred, out_dir, model)
    return rows.select("row_id", "path", "row_number", "subject").join(pred, "row_id").select(
        "path", "row_number", "subject", F.col("fold").cast("int").alias("fold"), "y_true", "y_pred")
