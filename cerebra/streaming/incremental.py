"""Incremental upkeep of the long feature table as samples keep arriving.

Each run takes the samples received up to a cut-off, finds the recordings
that gained rows since the last recorded cut-off, recomputes only those
recordings' windows from all their rows, and stores them as a new version
of the feature table keyed by recording.  The cut-off is recorded last: a
run stopped half-way is simply repeated, overwriting its own version, so
no window is lost or duplicated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.functions.columns import is_task_file
from cerebra.operators.spectral import FEATURE_BANDS
from cerebra.plans.features import LONG_COLUMNS, window_features
from cerebra.streaming.samples import _exists


def last_cutoff(spark: SparkSession, progress: str) -> tuple[int, datetime | None]:
    """(next run number, last processed cut-off) from the progress table."""
    if not _exists(spark, progress):
        return 0, None
    row = spark.read.parquet(progress).agg(F.max("run_id").alias("r"), F.max("cutoff").alias("c")).first()
    return (row["r"] + 1 if row["r"] is not None else 0), row["c"]


def update_window_features(samples: DataFrame, cutoff: datetime, table: str, progress: str,
                           bands: list[tuple[str, float, float]] = FEATURE_BANDS) -> int:
    """Bring the feature table up to ``cutoff``; returns the number of recordings recomputed."""
    spark = samples.sparkSession
    run_id, previous = last_cutoff(spark, progress)
    seen = samples.filter(F.col("received_at") <= F.lit(cutoff))
    task = seen.filter((F.col("channel_type") == "eeg") & is_task_file("file_name"))
    fresh = task if previous is None else task.filter(F.col("received_at") > F.lit(previous))
    changed = fresh.select("session_id").distinct()
    n_changed = changed.count()
    if n_changed:
        rows = task.join(changed, "session_id", "left_semi")
        feats = window_features(rows, bands)
        # A marker row per recomputed recording, so a recording whose windows
        # disappear (a new channel that is still short) is replaced, not kept.
        markers = changed.select("session_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                               [("subject", "string"), ("file", "string"), ("window_idx", "int")]],
                                 *[F.lit(None).cast("double").alias(c) for c in LONG_COLUMNS[4:]])
        feats.unionByName(markers).write.mode("overwrite").parquet(f"{table}/run_id={run_id}")
    spark.createDataFrame([(run_id, cutoff)], "run_id int, cutoff timestamp").write.mode("append").parquet(progress)
    return n_changed


def read_window_features(spark: SparkSession, table: str) -> DataFrame:
    """The current feature table: each recording's rows from its newest run."""
    rows = spark.read.parquet(table)
    newest = rows.groupBy("session_id").agg(F.max("run_id").alias("run_id"))
    current = rows.join(newest, ["session_id", "run_id"], "left_semi")
    return current.filter(F.col("window_idx").isNotNull()).select(*LONG_COLUMNS)
