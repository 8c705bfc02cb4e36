"""Train/test splits and cross-validation folds.

Shuffles are "hash order": rows (or groups) are ordered by a seeded 64-bit
hash of their key, then by the key, which does not depend on partitioning or
on the run.  Exact split sizes need a global rank in that order; it is
computed without a single-partition window: rank within hash buckets, plus
the running total of the (bounded, ``n_buckets``-row) bucket counts.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerebra.session import new_work_dir

# Hash buckets used to rank rows in hash order.
N_BUCKETS = 1024

# Group-to-fold assignments written per batch by the greedy fold assignment.
ASSIGN_CHUNK = 100_000


def seeded_hash(key: Column, seed: int) -> Column:
    """Seeded 64-bit hash of a key column (stable across runs and layouts)."""
    return F.xxhash64(F.lit(int(seed)), key.cast("string"))


def hash_rank(df: DataFrame, key: str, seed: int, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Adds ``_rank`` (0-based) of each row in the seeded hash order of ``key``.

    ``key`` must be unique in ``df``.  The order is (hash, key); each bucket
    of the hash's top bits is ranked by its own task, and bucket offsets come
    from a running sum over the ``n_buckets`` bucket counts.
    """
    h = seeded_hash(F.col(key), seed)
    # Unsigned position of the hash, so buckets follow the hash order.
    bucket = F.floor((h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64 / n_buckets)).cast("int")
    rows = df.withColumn("_h", h).withColumn("_b", F.least(F.greatest(bucket, F.lit(0)), F.lit(n_buckets - 1)))
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)) - 1
    ranked = rows.withColumn("_w", within).join(F.broadcast(offsets), "_b")
    return ranked.withColumn("_rank", (F.col("_off") + F.col("_w")).cast("long")).drop("_h", "_b", "_w", "_off")


def shuffled_kfold_assign(rows: DataFrame, key: str = "row_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Folds 1..k of near-equal size in seeded hash order.

    Rank r goes to fold r mod k + 1, so every fold holds floor(n/k) rows and
    the first n mod k folds one more.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = hash_rank(rows.select(key).distinct(), key, seed)
    return ranked.select(key, (F.col("_rank") % k + 1).cast("int").alias("fold"))


def random_holdout_split(rows: DataFrame, key: str = "row_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``ceil(test_size * n)`` rows, first in seeded hash order, are test rows."""
    keys = rows.select(key).distinct()
    n = keys.count()
    n_test = int(math.ceil(test_size * n))
    ranked = hash_rank(keys, key, seed)
    return ranked.select(key, (F.col("_rank") < n_test).alias("is_test"))


def group_holdout_split(rows: DataFrame, key: str = "row_id", group: str = "subject",
                        test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``ceil(test_size * g)`` whole groups, first in seeded hash order, are test.

    Rows with a null group are always training rows.
    """
    groups = rows.select(group).filter(F.col(group).isNotNull()).distinct()
    g = groups.count()
    n_test = int(math.ceil(test_size * g))
    test = hash_rank(groups, group, seed).filter(F.col("_rank") < n_test).select(group).withColumn("_t", F.lit(True))
    out = rows.select(key, group).join(test, group, "left")
    return out.select(key, group, F.coalesce(F.col("_t"), F.lit(False)).alias("is_test"))


def greedy_group_folds(sizes: list[tuple[str, int]], k: int) -> dict[str, int]:
    """Largest group first (ties: greater key first) to the lightest fold (ties: lowest number)."""
    order = sorted(sizes, key=lambda t: (t[1], t[0]), reverse=True)
    heap = [(0, f) for f in range(1, k + 1)]
    heapq.heapify(heap)
    out = {}
    for name, size in order:
        load, fold = heapq.heappop(heap)
        out[name] = fold
        heapq.heappush(heap, (load + size, fold))
    return out


def group_kfold_assign(rows: DataFrame, key: str = "row_id", group: str = "subject", k: int = 5) -> DataFrame:
    """Folds 1..k sharing no group, balanced by greedy assignment of group sizes.

    Rows are counted per group on the cluster; only the per-group summary
    (one small row per group) is ordered and assigned, streamed partition by
    partition in size order; the assignment state is the k fold loads.
    Assignments are written in chunks of ``ASSIGN_CHUNK`` groups below the
    checkpoint folder and joined back, so the driver never holds more than
    one partition of the summary and one chunk.
    """
    spark = rows.sparkSession
    kept = rows.select(key, group).filter(F.col(group).isNotNull())
    sizes = kept.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    n_groups = sizes.count()
    if n_groups < k:
        raise ValueError(f"{n_groups} groups cannot fill {k} folds")
    path = new_work_dir(spark, "group-folds")
    schema = f"`{group}` string, fold int"
    heap = [(0, f) for f in range(1, k + 1)]
    heapq.heapify(heap)
    chunk: list[tuple[str, int]] = []
    for r in sizes.orderBy(F.desc("n"), F.desc(group)).toLocalIterator():
        load, fold = heapq.heappop(heap)
        chunk.append((r[group], fold))
        heapq.heappush(heap, (load + r["n"], fold))
        if len(chunk) >= ASSIGN_CHUNK:
            spark.createDataFrame(chunk, schema).write.mode("append").parquet(path)
            chunk = []
    spark.createDataFrame(chunk, schema).write.mode("append").parquet(path)
    folds = spark.read.parquet(path)
    return kept.join(folds, group).select(key, group, "fold")
