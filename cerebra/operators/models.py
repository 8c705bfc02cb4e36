"""Standardization, composite targets, regression models and metrics.

Statistics are Spark aggregations (one pass per fold set, all folds at
once); the elastic net is MLlib's, over an assembled vector column; metrics
are aggregations of (y_true, y_pred).  The forest is in
``cerebra.operators.forest``, the kernel regressor in ``cerebra.operators.kernel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.functions.columns import DIRECTION, FEATURES, row_mean_skip_nulls
from cerebra.operators.forest import ForestModel, fit_forest

MODEL_NAMES = ("rf", "elastic_net", "svr")

# Elastic-net penalty: overall strength alpha and the L1 share l1_ratio.
EN_ALPHA = 0.01
EN_L1_RATIO = 0.2

# Forest settings: 300 bootstrapped trees, every feature tried at each split.
RF_TREES = 300
RF_DEPTH = 10

# Kernel regressor settings: C and epsilon of the epsilon-insensitive loss.
SVR_C = 2.0
SVR_EPSILON = 0.05


# ---------------------------------------------------------------- alignment and scaling

def align_signs(df: DataFrame, features: list[str] = FEATURES, aligned: bool = False) -> DataFrame:
    """Multiply each feature by its direction sign (+1 beta features, -1 the rest), unless they are ``aligned`` already."""
    return df.withColumns({c: F.col(c).cast("double") * F.lit(1.0 if aligned else DIRECTION.get(c, 1.0)) for c in features})


def global_stats(df: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population sd (0 -> 1) of each feature over all rows, nulls ignored.

    One aggregation; 2 numbers per feature reach the driver.
    """
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    out = {}
    for c in features:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        out[c] = (m, 1.0 if (s is None or s == 0.0) else s)
    return out


def standardize_with(df: DataFrame, stats: dict[str, tuple[float, float]], features: list[str] = FEATURES) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in features})


def composite(features: list[str] = FEATURES) -> Column:
    """Mean of a row's non-null standardized features; null when all are null."""
    return row_mean_skip_nulls([F.col(c) for c in features])


def composite_dataset(features_df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Standardized aligned features (statistics over all rows) and the composite target."""
    rows = features_df.dropDuplicates(["row_id"])
    aligned = align_signs(rows, features)
    z = standardize_with(aligned, global_stats(aligned, features), features)
    return z.select("row_id", "subject", "file", "window_idx", *features, composite(features).alias("composite"))


def write_composite_dataset(features_df: DataFrame, out_dir: str, features: list[str] = FEATURES) -> None:
    """Write the standardized features (``X``) and the composite target (``y``) as two tables keyed by row_id.

    The dataset is written once and both tables are projected from that copy,
    so the statistics are computed once and X and y always agree.
    """
    spark = features_df.sparkSession
    composite_dataset(features_df, features).write.mode("overwrite").parquet(f"{out_dir}/dataset")
    data = spark.read.parquet(f"{out_dir}/dataset")
    data.select("row_id", "subject", "file", "window_idx", *features).write.mode("overwrite").parquet(f"{out_dir}/X")
    data.select("row_id", "composite").write.mode("overwrite").parquet(f"{out_dir}/y")


def fold_scaler_stats(rows: DataFrame, folds: DataFrame, features: list[str] = FEATURES, aligned: bool = False) -> DataFrame:
    """Per fold f: n, mean, population sd and scale of each aligned feature over rows not in f.

    Computed from per-fold shifted sums in one aggregation: the totals minus a
    fold's own sums give its training sums.  The shift (the overall mean)
    keeps the variance free of cancellation.
    """
    data = align_signs(rows, features, aligned).join(folds.select("row_id", "fold"), "row_id")
    shift = {c: v[0] for c, v in global_stats(data, features).items()}
    aggs = []
    for c in features:
        d = F.col(c) - F.lit(shift[c] if shift[c] is not None else 0.0)
        aggs += [F.count(c).alias(f"n_{c}"), F.sum(d).alias(f"s_{c}"), F.sum(d * d).alias(f"q_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    per_fold = data.groupBy("fold").agg(*aggs)
    stack = "stack({}, {}) as (feature, n_f, s_f, q_f, lo_f, hi_f)".format(
        len(features), ", ".join(f"'{c}', n_{c}, s_{c}, q_{c}, lo_{c}, hi_{c}" for c in features))
    long = per_fold.selectExpr("fold", stack).withColumn(
        "shift", F.element_at(F.create_map(*[x for c in features for x in (F.lit(c), F.lit(shift[c]))]), F.col("feature")))
    from pyspark.sql import Window

    w = Window.partitionBy("feature")
    before = w.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    after = w.orderBy("fold").rowsBetween(1, Window.unboundedFollowing)
    tot = long.withColumns({
        "n": F.sum("n_f").over(w) - F.col("n_f"),
        "s": F.sum(F.coalesce("s_f", F.lit(0.0))).over(w) - F.coalesce("s_f", F.lit(0.0)),
        "q": F.sum(F.coalesce("q_f", F.lit(0.0))).over(w) - F.coalesce("q_f", F.lit(0.0)),
        "lo": F.least(F.min("lo_f").over(before), F.min("lo_f").over(after)),
        "hi": F.greatest(F.max("hi_f").over(before), F.max("hi_f").over(after)),
    })
    mean_d = F.col("s") / F.col("n")
    var = F.greatest(F.col("q") / F.col("n") - mean_d * mean_d, F.lit(0.0))
    # Differences of sums leave rounding errors; equal extremes show a constant feature exactly.
    sd = F.when(F.col("n") > 0, F.when(F.col("lo") == F.col("hi"), F.lit(0.0)).otherwise(F.sqrt(var)))
    out = tot.select(
        F.col("fold").cast("int").alias("fold"), "feature", F.col("n").cast("long").alias("n"),
        F.when(F.col("n") > 0, F.col("shift") + mean_d).alias("mean"), sd.alias("sd"),
    )
    return out.withColumn("scale", F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")))


def fold_standardized_rows(rows: DataFrame, folds: DataFrame, stats: DataFrame, features: list[str] = FEATURES,
                           aligned: bool = False) -> DataFrame:
    """Every row standardized with every fold's training statistics (k rows per row).

    The statistics table has k x 8 rows; it is pivoted to one row per fold
    (k rows, so its broadcast is bounded by the fold count), each row is
    repeated once per fold number 1..k, and the copies are joined to their
    fold's statistics on the fold number.
    """
    wide = stats.groupBy("fold").agg(*[
        x for c in features for x in (
            F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"m_{c}"),
            F.max(F.when(F.col("feature") == c, F.col("scale"))).alias(f"c_{c}"),
        )
    ])
    k = int(stats.agg(F.max("fold")).first()[0] or 0)
    data = align_signs(rows, features, aligned).join(folds.select("row_id", F.col("fold").alias("own_fold")), "row_id")
    copies = data.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(max(k, 1)))))
    paired = copies.join(F.broadcast(wide), "fold")
    z = paired.withColumns({c: (F.col(c) - F.col(f"m_{c}")) / F.col(f"c_{c}") for c in features})
    return z.select(
        "row_id", F.col("fold").cast("int").alias("fold"), (F.col("own_fold") == F.col("fold")).alias("is_test"),
        *features, composite(features).alias("composite"),
    )


# ---------------------------------------------------------------- models

def elastic_net_params(label_sd: float, alpha: float = EN_ALPHA, l1_ratio: float = EN_L1_RATIO) -> tuple[float, float]:
    """MLlib (regParam, elasticNetParam) for the penalty alpha*rho*|w|_1 + alpha*(1-rho)*|w|^2/2.

    MLlib scales the label by its population sd internally, which rescales
    the L2 term; this conversion undoes that.
    """
    sd = label_sd if label_sd and label_sd > 0 else 1.0
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * sd
    return reg, (alpha * l1_ratio / reg if reg > 0 else 0.0)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features_vec", handleInvalid="error")


def fit_model(train: DataFrame, name: str, label: str = "label", features: list[str] = FEATURES, seed: int = 42,
              rf_trees: int = RF_TREES, rf_depth: int = RF_DEPTH):
    """Fit ``rf``, ``elastic_net`` or ``svr`` on ``train``; returns a model with ``transform``."""
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {', '.join(MODEL_NAMES)}")
    if name == "svr":
        from cerebra.operators.kernel import KernelSVR

        return KernelSVR(features=features, label=label, seed=seed).fit(train)
    if name == "rf":
        return fit_forest(train, features, label, rf_trees, rf_depth, seed)
    sd = train.agg(F.stddev_pop(label)).first()[0] or 0.0
    reg, mix = elastic_net_params(sd)
    est = LinearRegression(
        featuresCol="features_vec", labelCol=label, predictionCol="prediction",
        regParam=reg, elasticNetParam=mix, standardization=False, fitIntercept=True,
        maxIter=10000, tol=1e-12, solver="normal",
    )
    return Pipeline(stages=[_assembler(features), est]).fit(train)


def model_params(name: str, rf_trees: int = RF_TREES, rf_depth: int = RF_DEPTH) -> dict:
    """The settings that ``fit_model`` uses, for reports."""
    return {
        "rf": {"trees": rf_trees, "max_depth": rf_depth, "features_per_split": "all"},
        "elastic_net": {"alpha": EN_ALPHA, "l1_ratio": EN_L1_RATIO},
        "svr": {"kernel": "rbf", "c": SVR_C, "epsilon": SVR_EPSILON},
    }[name]


def predict(model, df: DataFrame, keys: list[str], label: str | None = "label") -> DataFrame:
    """(keys..., y_true, y_pred) for the rows of ``df``."""
    out = model.transform(df)
    cols = [*keys]
    if label is not None:
        cols.append(F.col(label).alias("y_true"))
    return out.select(*cols, F.col("prediction").alias("y_pred"))


def regression_metrics(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_test, mse and r2 (about the test mean; 1 if SSE and SST are 0, 0 if only SST is)."""
    by = by or []
    g = pred.groupBy(*by) if by else pred.groupBy()
    m = g.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("y_true") - F.col("y_pred")) ** 2).alias("mse"),
        F.sum((F.col("y_true") - F.col("y_pred")) ** 2).alias("_sse"),
        (F.var_pop("y_true") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (F.when((F.col("_sst") == 0) & (F.col("_sse") == 0), F.lit(1.0))
          .when(F.col("_sst") == 0, F.lit(0.0))
          .otherwise(1.0 - F.col("_sse") / F.col("_sst")))
    return m.select(*by, F.col("n_test").cast("long"), "mse", r2.alias("r2"))


def coefficients(model: PipelineModel, features: list[str] = FEATURES) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [(f, float(v)) for f, v in zip(features, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]


def importances(model: ForestModel, features: list[str] = FEATURES) -> list[tuple[str, float, int]]:
    """Impurity importances (sum 1), with rank 1 for the largest; ties by name."""
    pairs = sorted(zip(features, [float(x) for x in model.importances]), key=lambda t: (-t[1], t[0]))
    return [(f, v, i + 1) for i, (f, v) in enumerate(pairs)]


def save_model(model, path: str) -> None:
    """Write a fitted model of any kind; ``load_model`` reads it again."""
    spark = SparkSession.active()
    if isinstance(model, PipelineModel):
        kind = "pipeline"
        model.write().overwrite().save(f"{path}/{kind}")
    else:
        kind = "forest" if isinstance(model, ForestModel) else "kernel"
        model.save(spark, f"{path}/{kind}")
    spark.createDataFrame([(kind,)], "kind string").coalesce(1).write.mode("overwrite").json(f"{path}/kind")


def load_model(path: str):
    """The model that ``save_model`` wrote to ``path``."""
    from cerebra.operators.kernel import KernelSVRModel

    spark = SparkSession.active()
    kind = spark.read.schema("kind string").json(f"{path}/kind").first()["kind"]
    if kind == "pipeline":
        return PipelineModel.load(f"{path}/pipeline")
    return (ForestModel if kind == "forest" else KernelSVRModel).load(spark, f"{path}/{kind}")


def summarize_folds(metrics: DataFrame) -> DataFrame:
    """Fold count, and mean and population sd of r2 and mse over folds."""
    return metrics.agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
        F.avg("mse").alias("mse_mean"), F.stddev_pop("mse").alias("mse_std"),
    )


def rbf_gamma(df: DataFrame, features: list[str]) -> float:
    """1 / (n_features * variance of all feature values), as a kernel width."""
    stack = "stack({}, {}) as (v)".format(len(features), ", ".join(f"`{c}`" for c in features))
    var = df.selectExpr(stack).agg(F.var_pop("v")).first()[0]
    return 1.0 / (len(features) * var) if var and var > 0 else 1.0 / len(features)

