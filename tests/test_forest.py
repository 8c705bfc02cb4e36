"""The regression forest against a plain search for the best split, over one and several blocks of rows."""

import numpy as np
import pytest

from cerebra.operators import forest


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (900, 3)).astype(float)
    y = np.where(x[:, 1] > 6, 5.0 + x[:, 0], x[:, 2] / 4) + rng.normal(0, 0.1, 900)
    return spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                                 "row_id long, a double, b double, c double, label double").repartition(3).cache()


def test_first_split_lowers_the_error_most(spark, rows):
    model = forest.fit_forest(rows, ["a", "b", "c"], "label", 1, 1)
    keyed = rows.selectExpr("*", "xxhash64(42, cast(row_id as string)) AS key").toPandas()
    draws = forest._draws(keyed["key"].to_numpy().view(np.uint64), 0)
    x, y = np.repeat(keyed[["a", "b", "c"]].to_numpy(), draws, axis=0), np.repeat(keyed["label"].to_numpy(), draws)
    error, f, edge = min((sum(((side - side.mean()) ** 2).sum() for side in (y[x[:, f] <= e], y[x[:, f] > e])), f, e)
                         for f in range(3) for e in range(11))
    assert (model.feature[0, 0], model.edges[f][model.cut[0, 0]]) == (f, edge)
    assert model.value[0] == pytest.approx([y[x[:, f] <= edge].mean(), y[x[:, f] > edge].mean()])
    assert 0.9 < draws.mean() < 1.1 and len(y) == draws.sum()


def test_blocks_and_partitions_do_not_change_the_forest(spark, rows, monkeypatch):
    whole = forest.fit_forest(rows, ["a", "b", "c"], "label", 5, 6)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 250)
    dealt = forest.fit_forest(rows.repartition(7), ["a", "b", "c"], "label", 5, 6)
    points = list(rows.select("a", "b", "c").toPandas().to_numpy().T)
    assert dealt.values(points) == pytest.approx(whole.values(points))
    assert dealt.importances == pytest.approx(whole.importances)
    assert np.corrcoef(whole.values(points), rows.select("label").toPandas()["label"])[0, 1] > 0.99


def test_null_features_and_no_rows_are_errors(spark, rows):
    with pytest.raises(ValueError):
        forest.fit_forest(rows.limit(0), ["a", "b", "c"], "label", 2, 2)
    model = forest.fit_forest(rows, ["a", "b", "c"], "label", 2, 2)
    with pytest.raises(Exception, match="null or NaN"):
        model.transform(rows.selectExpr("a", "b", "cast(NULL as double) AS c")).collect()


def test_blocks_share_their_sums_in_half_the_space_and_exactly():
    rng = np.random.default_rng(8)
    codes = rng.integers(0, forest.BINS, (3, 70_000)).astype(np.uint8)
    labels = rng.integers(-forest.LARGEST_LABEL, forest.LARGEST_LABEL + 1, 70_000).astype(np.int32)
    # Rows with equal keys are drawn equally often, here up to eight times each.
    keys = np.repeat(rng.integers(0, 2**63, 7).astype(np.uint64), 10_000)
    tree = max(range(300), key=lambda t: int(forest._draws(keys, t).sum()))
    draws = forest._draws(keys, tree).astype(np.int64)
    for depth in (0, 3, 8):
        inner = 2 ** max(depth, 1) - 1
        feature, cut = rng.integers(0, 3, inner).astype(np.int16), rng.integers(5, forest.BINS + 1, inner).astype(np.int16)
        at = np.zeros(70_000, np.int64)
        for _ in range(depth):
            at = 2 * at + 1 + (codes[feature[at], np.arange(70_000)] > cut[at])
        sums = forest._sums(forest._pairs(codes), labels, keys, 3, tree, feature, cut, depth, np.arange(2**depth))
        for f in range(3):
            cell = (at - 2**depth + 1) * forest.BINS + codes[f]
            for found, weight in zip(sums[:, :, f].transpose(1, 0, 2), (draws, draws * labels)):
                expected = np.zeros(found.size, np.int64)
                np.add.at(expected, cell, weight)
                assert (found.ravel() == expected).all()
        packed = forest._packed(sums)
        assert len(packed) == sums.size * 4
        assert (forest._unpacked(packed, sums.shape) == sums).all()
    large = sums * (1 << 16)
    assert (forest._unpacked(forest._packed(large), sums.shape) == large).all()
