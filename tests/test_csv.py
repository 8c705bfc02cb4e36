"""Reading CSV tables and pairing keyless feature and label tables by position."""

import numpy as np
import pandas as pd
import pytest

from cerebra.sources import csv as C


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_pairing_follows_file_order(spark, tmp_path, small_splits):
    rng = np.random.default_rng(3)
    n = 700
    x = pd.DataFrame({"subject": [f"S{i % 17:03d}" for i in range(n)], "alpha_power": rng.normal(size=n),
                      "beta_power": rng.normal(size=n)})
    y = pd.DataFrame({"other": np.zeros(n), "composite": rng.normal(size=n)})
    x.to_csv(tmp_path / "x.csv", index=False)
    y.to_csv(tmp_path / "y.csv", index=False)
    xs = C.read_csv_table(spark, str(tmp_path / "x.csv"))
    assert xs.rdd.getNumPartitions() > 1
    paired = C.pair_by_position(xs, C.read_csv_table(spark, str(tmp_path / "y.csv"))).toPandas()
    paired = paired.sort_values("row_id", key=lambda c: c.str.split("#").str[1].astype(int)).reset_index(drop=True)
    assert paired["row_id"].tolist() == [f"#{i + 1}" for i in range(n)]
    np.testing.assert_allclose(paired["alpha_power"], x["alpha_power"], rtol=1e-12)
    np.testing.assert_allclose(paired["label"], y["composite"], rtol=1e-12)
    assert paired["subject"].tolist() == x["subject"].tolist()


def test_rows_of_several_files_keep_their_partners(spark, tmp_path, small_splits):
    for side in ("x", "y"):
        (tmp_path / side).mkdir()
    for i, n in enumerate([400, 3, 90, 701, 1]):
        marks = [i * 1000 + j for j in range(n)]
        pd.DataFrame({"mark": marks, "filler": "x" * 30}).to_csv(tmp_path / "x" / f"part-{i}.csv", index=False)
        pd.DataFrame({"composite": marks}).to_csv(tmp_path / "y" / f"part-{i}.csv", index=False)
    paired = C.pair_by_position(*(C.read_csv_table(spark, str(tmp_path / side)) for side in ("x", "y")))
    assert paired.count() == 1195 and paired.where("mark <> label").count() == 0
    assert paired.select("row_id").distinct().count() == 1195


def test_unequal_lengths_are_an_error(spark, tmp_path):
    pd.DataFrame({"a": [1.0, 2.0, 3.0]}).to_csv(tmp_path / "x.csv", index=False)
    pd.DataFrame({"label": [1.0, 2.0]}).to_csv(tmp_path / "y.csv", index=False)
    with pytest.raises(ValueError):
        C.pair_by_position(C.read_csv_table(spark, str(tmp_path / "x.csv")),
                           C.read_csv_table(spark, str(tmp_path / "y.csv")))


def test_schema_or_inference(spark, tmp_path):
    (tmp_path / "s.csv").write_text("Subject,Age\nSubject01,19\nSubject02,\n")
    inferred = C.read_csv_table(spark, str(tmp_path / "s.csv"))
    assert dict(inferred.dtypes) == {"Subject": "string", "Age": "int"}
    typed = C.read_csv_table(spark, str(tmp_path / "s.csv"), "Subject string, Age double")
    assert [r["Age"] for r in typed.orderBy("Subject").collect()] == [19.0, None]


@pytest.mark.parametrize("with_subject", [True, False])
def test_holdout_on_keyless_csv_files(spark, tmp_path, with_subject):
    import math

    from cerebra.operators import models as M
    from cerebra.plans import regression as R

    rng = np.random.default_rng(9)
    n = 400
    x = pd.DataFrame({"f1": rng.normal(size=n), "f2": rng.normal(size=n)})
    if with_subject:
        x.insert(0, "subject", [f"S{i % 23:02d}" for i in range(n)])
    y = pd.DataFrame({"composite": 2 * x["f1"] - x["f2"] + rng.normal(size=n) * 0.01})
    x.to_csv(tmp_path / "x.csv", index=False)
    y.to_csv(tmp_path / "y.csv", index=False)
    out = str(tmp_path / "out")
    row = R.holdout_eval_csv(spark, str(tmp_path / "x.csv"), str(tmp_path / "y.csv"), "elastic_net",
                             out_dir=out).first()
    if with_subject:
        # 23 subjects of 17 or 18 rows: ceil(0.2 * 23) = 5 whole subjects are held out.
        sizes = x.groupby("subject").size()
        assert math.ceil(0.2 * 23) * sizes.min() <= row["n_test"] <= math.ceil(0.2 * 23) * sizes.max()
    else:
        assert row["n_test"] == math.ceil(0.2 * n)
    assert row["n_train"] + row["n_test"] == n
    assert row["test_r2"] > 0.99
    # The saved model reloads and predicts the same values.
    model = M.load_model(f"{out}/model")
    rows = spark.createDataFrame(x[["f1", "f2"]].head(20))
    a = [r["prediction"] for r in model.transform(rows).collect()]
    b = [r["prediction"] for r in M.load_model(f"{out}/model").transform(rows.repartition(3)).collect()]
    assert sorted(a) == pytest.approx(sorted(b), rel=1e-12)
