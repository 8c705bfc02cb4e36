"""Windows without any row, sheets with other column names, features constant over training rows."""

from builders import channel_rows, samples_frame
from cerebra.functions.columns import FEATURES
from cerebra.operators import models, signals


def test_a_window_without_rows_is_still_a_window(spark):
    rows = channel_rows(1, "Subject000001_2.edf", "EEG Fz", "eeg", 10, range(35), drop=range(10, 20))
    got = {r.window_idx: r for r in signals.tumbling_windows(samples_frame(spark, rows), 1.0).collect()}
    assert sorted(got) == [1, 2, 3]
    assert [got[i].complete for i in (1, 2, 3)] == [True, False, True]
    assert got[2].samples == [None] * 10


def test_a_feature_constant_over_training_rows_has_scale_one(spark):
    names = ["row_id", *FEATURES]
    rows = [(i, *(0.1 if i % 2 else 0.1 + i * 1e-3 for _ in FEATURES)) for i in range(40)]
    folds = spark.createDataFrame([(i, 1 if i % 2 == 0 else 2 + i % 3) for i in range(40)], "row_id long, fold int")
    stats = models.fold_scaler_stats(spark.createDataFrame(rows, names), folds).where("fold = 1").collect()
    assert {(r.sd, r.scale) for r in stats} == {(0.0, 1.0)}
