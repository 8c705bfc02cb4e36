"""Regression forest for long tables: trees grow level by level from histograms of binned features.

The training rows are stored once, in blocks of packed arrays.  For each level
of all trees, every task takes one block and some of the trees and sums the
labels of its rows by node, feature and bin; the sums of all blocks give the
splits.  What is exchanged grows with the number of blocks, not of cores, and
only the splits reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cerebra.session import new_work_dir

BINS = 32
BLOCK_ROWS = 4_000_000
# Rows handled at a time, so that their arrays stay in the processor's cache.
SLICE_ROWS = 1 << 15
# Nodes whose sums are added up in one group.
NODES_PER_GROUP = 64

# Labels are whole numbers of at most this size.  A count and a sum of labels then share one number, the sum in the lower
# SUM_BITS bits, as long as the count is at most MOST_ROWS.
LARGEST_LABEL = 1 << 24
SUM_BITS = 44
MOST_ROWS = 1 << 18

# How often a bootstrap sample has a row, for each value of 16 random bits: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _draws(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often the sample of ``tree`` has each row; it depends on the row's key alone."""
    h = (keys ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h >>= np.uint64(48)
    return _DRAWS.take(h.view(np.int64), mode="wrap")


def _pairs(codes: np.ndarray) -> np.ndarray:
    """The bins of every row, two features in one number: a row for each row of the table."""
    if len(codes) % 2:
        codes = np.concatenate([codes, np.zeros_like(codes[:1])])
    return np.ascontiguousarray((codes[::2].astype(np.uint16) * BINS + codes[1::2]).T)


def _node_finder(n_pairs: int, feature: np.ndarray, cut: np.ndarray, depth: int) -> Callable[[np.ndarray, list[np.ndarray]], np.ndarray]:
    """A function of ``_pairs`` and their columns: where each row stands after ``depth`` splits; children of node i are 2i + 1 and 2i + 2.

    Each bin rules out the nodes left of the splits that it passes on the right; a row stands at the first node that none of
    its bins rules out.  This finds the node six levels down, one of 64, a bit each; further levels are passed one by one.
    """
    top = min(depth, 6)
    inner = 2**top - 1
    level = np.frexp(np.arange(1, inner + 1))[1] - 1
    width = 1 << (top - 1 - level)
    first = (np.arange(inner) + 1 - (1 << level)) * 2 * width
    left = ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)) << first.astype(np.uint64)
    right = np.arange(BINS)[:, None] > cut[:inner]
    by_bin = [np.bitwise_or.reduce(np.where(right & (feature[:inner] == f), left, np.uint64(0)), axis=1) for f in range(2 * n_pairs)]
    ruled_out = [(high[:, None] | low).ravel() for high, low in zip(by_bin[::2], by_bin[1::2])]
    column, odd = np.divmod(feature.astype(np.int64), 2)
    mask = np.where(odd, BINS - 1, BINS * (BINS - 1)).astype(np.uint16)
    bound = np.where(odd, cut, cut * BINS).astype(np.uint16)

    def find(pairs: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        if not top:
            return np.zeros(len(pairs), np.int64)
        out = ruled_out[0].take(columns[0], mode="wrap")
        for table, c in zip(ruled_out[1:], columns[1:]):
            out |= table.take(c, mode="wrap")
        # The lowest bit that is not set, from the exponent of a floating point number.
        at = (~out & (out + np.uint64(1))).view(np.int64).astype(np.float64).view(np.int64)
        at >>= 52
        at &= 2047
        at += inner - 1023
        if depth > top:
            flat, start = pairs.ravel(), np.arange(0, pairs.size, n_pairs)
            for _ in range(depth - top):
                bins = flat.take(start + column.take(at, mode="wrap"), mode="wrap")
                bins &= mask.take(at, mode="wrap")
                passed = bins > bound.take(at, mode="wrap")
                at += at
                at += 1
                at += passed
        return at

    return find


def _joined(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (count << SUM_BITS) + total


def _parted(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(counts, sums of labels) that share a number."""
    total = (joined << (64 - SUM_BITS)) >> (64 - SUM_BITS)
    return (joined - total) >> SUM_BITS, total


def _sums(pairs: np.ndarray, labels: np.ndarray, keys: np.ndarray, n_features: int, tree: int, feature: np.ndarray, cut: np.ndarray,
          level: int, slots: np.ndarray) -> np.ndarray:
    """Number and label sum of the tree's sample, by (node, feature, bin), for the nodes of a level that have a slot."""
    n_slots, n_pairs = int(slots.max()) + 1, pairs.shape[1]
    total = np.zeros((2, 2 * n_pairs, n_slots, BINS), np.int64)
    # With few nodes and many rows, two features are counted at once, by both their bins.
    both = n_slots <= min(32, len(labels) // (4 * BINS * BINS))
    joined = np.zeros((n_pairs, n_slots * BINS * BINS) if both else (2 * n_pairs, n_slots * BINS), np.int64)

    def part_sums() -> None:
        if both:
            cells = joined.reshape(n_pairs, n_slots, BINS, BINS)
            single = np.stack([cells.sum(3), cells.sum(2)], axis=1).reshape(total.shape[1:])
        else:
            single = joined.reshape(total.shape[1:])
        count, label_sum = _parted(single)
        total[0] += count
        total[1] += label_sum
        joined[:] = 0

    find, held = _node_finder(n_pairs, feature, cut, level), 0
    for first in range(0, len(labels), SLICE_ROWS):
        part = slice(first, first + SLICE_ROWS)
        draws = _draws(keys[part], tree)
        drawn = np.flatnonzero(draws > 0)
        x = pairs[part].take(drawn, axis=0)
        columns = [c.astype(np.int64) for c in x.T]
        slot = slots.take(find(x, columns) - (2**level - 1))
        if slot.min(initial=0) < 0:
            open_ = np.flatnonzero(slot >= 0)
            drawn, slot, columns = drawn[open_], slot[open_], [c[open_] for c in columns]
        weight = draws.take(drawn).astype(np.int64)
        n = int(weight.sum())
        if held + n > MOST_ROWS:
            part_sums()
            held = 0
        held += n
        weighted = _joined(weight, weight * labels[part].take(drawn))
        slot *= BINS * BINS if both else BINS
        for i, c in enumerate(columns):
            if both:
                np.add.at(joined[i], slot + c, weighted)
            else:
                np.add.at(joined[2 * i], slot + (c >> 5), weighted)
                np.add.at(joined[2 * i + 1], slot + (c & (BINS - 1)), weighted)
    part_sums()
    return total[:, :n_features].transpose(2, 0, 1, 3)


def _packed(sums: np.ndarray) -> bytes:
    """Sums of some nodes in half the space, if they are small enough."""
    count, total = sums[:, 0], sums[:, 1]
    small = count.max() <= MOST_ROWS and np.abs(total).max() <= MOST_ROWS * LARGEST_LABEL
    return (_joined(count, total) if small else sums).tobytes()


def _unpacked(data: pa.Buffer, shape: tuple[int, ...]) -> np.ndarray:
    numbers = np.frombuffer(data, np.int64)
    if len(numbers) == math.prod(shape):
        return numbers.reshape(shape)
    return np.stack(_parted(numbers.reshape(shape[0], *shape[2:])), axis=1)


SPLIT = np.dtype([("node", np.int32), ("feature", np.int16), ("cut", np.int16), ("gain", np.float64), ("left", np.float64),
                  ("right", np.float64), ("n_left", np.float64), ("n_right", np.float64)])


def _splits(nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """For each node that can be split, the split that lowers the squared error most, with the mean labels of both sides."""
    upto = np.cumsum(sums, axis=3).astype(np.float64)
    n, y = upto[:, 0], upto[:, 1]
    n_all, y_all = n[:, :, -1:], y[:, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = y_all**2 / n_all
        gain = y**2 / n + (y_all - y) ** 2 / (n_all - n) - whole
    gain = np.where((n > 0) & (n < n_all) & (gain > 1e-12 * np.abs(whole)), gain, 0.0).reshape(len(nodes), -1)
    best = gain.argmax(1)
    kept = np.flatnonzero(gain[np.arange(len(nodes)), best] > 0)
    feature, cut = np.divmod(best[kept], BINS)
    out = np.zeros(len(kept), SPLIT)
    out["node"], out["feature"], out["cut"], out["gain"] = nodes[kept], feature, cut, gain[kept, best[kept]]
    n_left, y_left = n[kept, feature, cut], y[kept, feature, cut]
    out["n_left"], out["n_right"] = n_left, n_all[kept, feature, 0] - n_left
    out["left"], out["right"] = y_left / n_left, (y_all[kept, feature, 0] - y_left) / out["n_right"]
    return out


def _codes(columns: Iterable[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, a row for each feature; bin b ends with the value edges[b]."""
    columns = [np.asarray(c, np.float64) for c in columns]
    if any(np.isnan(c).any() for c in columns):
        raise ValueError("a feature is null or NaN")
    return np.stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(edges, columns)])


class ForestModel:
    """A fitted forest: the prediction is the mean over all trees of the label in the row's leaf."""

    def __init__(self, features: list[str], edges: list[np.ndarray], feature: np.ndarray, cut: np.ndarray, value: np.ndarray,
                 importances: np.ndarray) -> None:
        self.features, self.edges, self.feature, self.cut = list(features), edges, feature, cut
        self.value, self.importances = value, importances

    def values(self, columns: list[np.ndarray]) -> np.ndarray:
        pairs = _pairs(_codes(columns, self.edges))
        pair_columns = [c.astype(np.int64) for c in pairs.T]
        inner = self.feature.shape[1]
        depth = inner.bit_length()
        total = np.zeros(len(pairs))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            total += value[_node_finder(pairs.shape[1], feature, cut, depth)(pairs, pair_columns) - inner]
        return total / len(self.value)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with a ``prediction`` for each row; a null feature is an error."""
        model = self
        schema = StructType([*df.schema.fields, StructField("prediction", DoubleType())])

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in frames:
                yield pdf.assign(prediction=model.values([pdf[f].to_numpy(np.float64) for f in model.features]))

        return df.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with a row for each feature and each tree."""
        rows = [("feature", i, name, bytearray(e.tobytes()), None, float(v))
                for i, (name, e, v) in enumerate(zip(self.features, self.edges, self.importances))]
        rows += [("tree", i, None, bytearray(v.tobytes()), bytearray(np.stack([f, c]).astype(np.int16).tobytes()), None)
                 for i, (f, c, v) in enumerate(zip(self.feature, self.cut, self.value))]
        spark.createDataFrame(rows, "kind string, i int, name string, numbers binary, splits binary, importance double").coalesce(
            1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        rows = spark.read.parquet(path).orderBy("i").collect()
        features, trees = ([r for r in rows if r["kind"] == kind] for kind in ("feature", "tree"))
        splits = np.stack([np.frombuffer(r["splits"], np.int16).reshape(2, -1) for r in trees])
        return ForestModel([r["name"] for r in features], [np.frombuffer(r["numbers"]) for r in features], splits[:, 0], splits[:, 1],
                           np.stack([np.frombuffer(r["numbers"]) for r in trees]), np.array([r["importance"] for r in features]))


def _stored_blocks(train: DataFrame, features: list[str], label: str, seed: int
                   ) -> tuple[DataFrame, int, float, float, list[np.ndarray]]:
    """(blocks of packed training rows, their number, mean label, unit of the stored labels, upper edges of each feature's bins).

    A stored label is its distance from the mean, rounded to units of 1 / LARGEST_LABEL of the largest distance.
    """
    key = [F.col("row_id").cast("string")] if "row_id" in train.columns else [F.col(f) for f in features]
    data = train.select(*(F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)),
                        F.col(label).cast("double").alias("label"), F.xxhash64(F.lit(seed), *key).alias("key"))
    quantiles = [k / BINS for k in range(1, BINS)]
    n, mean, low, high, *found = data.agg(F.count("*"), F.avg("label"), F.min("label"), F.max("label"), *(
        F.percentile_approx(f"x{i}", quantiles, 10_000) for i in range(len(features)))).first()
    if not n:
        raise ValueError("no training rows")
    edges = [np.unique(np.array(e or [], np.float64)) for e in found]
    unit = max(high - mean, mean - low) / LARGEST_LABEL or 1.0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            parts = _pairs(_codes(columns[:-2], edges)), np.rint((columns[-2] - mean) / unit).astype(np.int32), columns[-1]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["pairs", "labels", "keys"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(v for b in parts for v in b[name].to_pylist())], pa.binary())
                                              for name in ("pairs", "labels", "keys")], ["pairs", "labels", "keys"])

    spark, folder, blocks = train.sparkSession, new_work_dir(train.sparkSession, "forest-rows"), math.ceil(n / BLOCK_ROWS)
    schema = "pairs binary, labels binary, keys binary"
    data.mapInArrow(pack, schema).repartition(blocks).mapInArrow(join, schema).write.parquet(folder)
    return spark.read.parquet(folder), blocks, mean, unit, edges


def fit_forest(train: DataFrame, features: list[str], label: str, trees: int, depth: int, seed: int = 42) -> ForestModel:
    """Fit ``trees`` trees of at most ``depth`` splits to bootstrap samples of all rows, with every feature tried at each split.

    With a ``row_id`` the result does not depend on partitioning, but for rounding of the mean label.
    """
    blocks, n_blocks, mean, unit, edges = _stored_blocks(train, features, label, seed)
    inner, n_features = 2**depth - 1, len(features)
    # Without a split, all rows go left.
    feature, cut = np.zeros((trees, inner), np.int16), np.full((trees, inner), BINS, np.int16)
    value, gains = np.zeros((trees, 2 * inner + 1)), np.zeros((trees, n_features))
    open_ = np.ones((trees, 1), bool)
    shares = min(trees, max(1, 2 * train.sparkSession.sparkContext.defaultParallelism // n_blocks))

    def level_sums(level: int, open_: np.ndarray, merge: bool):
        known = 2**level - 1
        above, cuts = feature[:, :max(known, 1)].copy(), cut[:, :max(known, 1)].copy()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for share, pairs, labels, keys in zip(*(c.to_pylist() for c in b.columns)):
                    labels, keys = np.frombuffer(labels, np.int32), np.frombuffer(keys, np.uint64)
                    pairs = np.frombuffer(pairs, np.uint16).reshape(len(labels), -1)
                    for tree in range(share, trees, shares):
                        nodes = np.flatnonzero(open_[tree])
                        if not len(nodes):
                            continue
                        slots = np.full(2**level, -1)
                        slots[nodes] = np.arange(len(nodes))
                        sums = _sums(pairs, labels, keys, n_features, tree, above[tree], cuts[tree], level, slots)
                        starts = range(0, len(nodes), NODES_PER_GROUP)
                        groups = [slice(s, s + NODES_PER_GROUP) for s in starts]
                        found = [_packed(sums[g]) if merge else _splits(nodes[g], sums[g]).tobytes() for g in groups]
                        yield pa.RecordBatch.from_pydict({
                            "tree": pa.array([tree] * len(groups), pa.int32()), "first": pa.array(starts, pa.int32()),
                            "found": pa.array(found, pa.binary())})

        return run

    def merged(open_: np.ndarray):
        def run(group: pa.Table) -> pa.Table:
            tree, first = group["tree"][0].as_py(), group["first"][0].as_py()
            nodes = np.flatnonzero(open_[tree])[first:first + NODES_PER_GROUP]
            sums = sum(_unpacked(v.as_buffer(), (len(nodes), 2, n_features, BINS)) for v in group["found"])
            found = _splits(nodes, sums).tobytes()
            return pa.table({"tree": pa.array([tree], pa.int32()), "first": pa.array([first], pa.int32()), "found": pa.array([found], pa.binary())})

        return run

    schema = "tree int, first int, found binary"
    dealt = blocks.select(F.lit(0).alias("share"), "pairs", "labels", "keys")
    for share in range(1, shares):
        dealt = dealt.union(blocks.select(F.lit(share), "pairs", "labels", "keys"))
    for level in range(depth):
        found = dealt.mapInArrow(level_sums(level, open_, n_blocks > 1), schema)
        if n_blocks > 1:
            found = found.groupBy("tree", "first").applyInArrow(merged(open_), schema)
        start = 2**level - 1
        open_ = np.zeros((trees, 2 ** (level + 1)), bool)
        value[:, 2 * start + 1:4 * start + 3] = np.repeat(value[:, start:2 * start + 1], 2, axis=1)
        for tree, _, splits in found.collect():
            s = np.frombuffer(splits, SPLIT)
            at = start + s["node"]
            feature[tree, at], cut[tree, at] = s["feature"], s["cut"]
            value[tree, 2 * at + 1], value[tree, 2 * at + 2] = s["left"], s["right"]
            open_[tree, 2 * s["node"]], open_[tree, 2 * s["node"] + 1] = s["n_left"] > 1, s["n_right"] > 1
            np.add.at(gains[tree], s["feature"], s["gain"])
        if not open_.any():
            break
    for level in range(level + 1, depth):
        start = 2**level - 1
        value[:, 2 * start + 1:4 * start + 3] = np.repeat(value[:, start:2 * start + 1], 2, axis=1)

    whole = gains.sum(1, keepdims=True)
    shared = np.divide(gains, whole, out=np.zeros_like(gains), where=whole > 0).sum(0)
    return ForestModel(features, edges, feature, cut, value[:, inner:] * unit + mean, shared / (shared.sum() or 1.0))
