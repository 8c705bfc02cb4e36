"""Subject sheet updates and run counts of the feature job, checked with pandas on its own long table."""

import os

import numpy as np
import pandas as pd
import pytest

from cerebra import jobs


@pytest.fixture(scope="module")
def run(spark, sf):
    long = jobs.window_features(spark, sf).toPandas()
    sheet = pd.read_parquet(os.path.join(sf, "subject_info.parquet"))
    samples = pd.read_parquet(os.path.join(sf, "eeg_samples.parquet"), columns=["session_id", "file_name"])
    return long, sheet, samples


def test_subject_window_scores(spark, sf, run):
    long, sheet, _ = run
    got = jobs.subject_window_scores(spark, sf).toPandas()
    assert len(got) == len(sheet)
    last = long.sort_values(["file", "session_id"]).groupby("subject").tail(1)[["subject", "session_id"]]
    chosen = long.merge(last, on=["subject", "session_id"])
    slots = {s: [np.nan] * 10 for s in chosen["subject"]}
    for r in chosen.itertuples():
        if r.window_idx <= 10:
            slots[r.subject][r.window_idx - 1] = r.theta_beta_ratio
    want = sheet.copy()
    for i, row in want.iterrows():
        if row["subject"] in slots:
            for k in range(10):
                want.at[i, f"window{k + 1}"] = slots[row["subject"]][k]
    key = ["subject", "age", "gender", "recording_year", "n_subtractions", "count_quality"]
    cols = key + [f"window{k}" for k in range(1, 11)]
    g = got[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    w = want[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        if c.startswith("window") or c == "n_subtractions":
            np.testing.assert_allclose(g[c].to_numpy(float), w[c].to_numpy(float), rtol=1e-12, equal_nan=True)
        else:
            assert g[c].fillna(-1).tolist() == w[c].fillna(-1).tolist(), c


def test_run_summary_counts(spark, sf, run):
    long, sheet, samples = run
    row = jobs.run_summary(spark, sf).first()
    task = samples[samples["file_name"].str.lower().str.endswith("_2.edf")]["session_id"].nunique()
    with_windows = long["session_id"].nunique()
    unmatched = long[~long["subject"].isin(set(sheet["subject"]))]["session_id"].nunique()
    updated = sheet["subject"].isin(set(long["subject"])).sum()
    assert (row["task_recordings"], row["long_rows"], row["wide_rows"], row["short_recordings"],
            row["unmatched"], row["updated_lines"]) == (task, len(long), with_windows, task - with_windows,
                                                        unmatched, updated)
