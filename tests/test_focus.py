"""Focus scores: 5 s windows, block Welch, mean band densities, twelve slots in the subject sheet."""

import numpy as np
import pytest

from builders import channel_rows, direct_welch, samples_frame, sine, write_folder
from cerebra import jobs
from cerebra.functions import dsp

EPS = 1e-12
SHEET_DDL = ("subject string, age int, gender string, recording_year int, n_subtractions double, count_quality int, "
             + ", ".join(f"window{i} double" for i in range(1, 11)))


def _window_bands(channels):
    """Per 5 s window: mean densities of theta, alpha, beta and all bins, averaged over channels."""
    per = []
    for x in channels:
        y, fs = dsp.condition(np.asarray(x, float), 256.0, 256.0, 0.5, 45.0)
        n = int(5 * fs)
        rows = []
        for w in range(len(y) // n):
            f, p = direct_welch(y[w * n:(w + 1) * n], fs, 512, 512, 512)
            keep = (f >= 0.5) & (f <= 45.0)
            f, p = f[keep], p[keep]
            band = {b: p[(f >= lo) & (f <= hi)].mean() for b, lo, hi in
                    [("theta", 4, 8), ("alpha", 8, 13), ("beta", 13, 30)]}
            band["total"] = p.mean()
            rows.append(band)
        per.append(rows)
    return [{k: np.mean([c[w][k] for c in per]) for k in per[0][w]} for w in range(len(per[0]))]


@pytest.fixture(scope="module")
def focus_folder(spark, tmp_path_factory):
    rng = np.random.default_rng(21)
    a1 = sine(6, 256, 13, 2e-5) + rng.normal(size=13 * 256) * 1e-6
    a2 = sine(20, 256, 13, 1e-5) + rng.normal(size=13 * 256) * 1e-6
    b1 = sine(10, 256, 11, 3e-5) + rng.normal(size=11 * 256) * 1e-6
    rows = channel_rows(1, "Subject000001_2.edf", "EEG Fz", "eeg", 256.0, a1)
    rows += channel_rows(1, "Subject000001_2.edf", "EEG Cz", "eeg", 256.0, a2)
    rows += channel_rows(3, "Subject000001_b_2.edf", "EEG Fz", "eeg", 256.0, b1)
    rows += channel_rows(2, "Subject000002_2.edf", "EEG Fz", "eeg", 256.0, rng.normal(size=3 * 256))
    old = [float(i) for i in range(1, 11)]
    sheet = spark.createDataFrame([
        ("Subject000001", 19, "F", 2011, 10.0, 1, *old),
        ("Subject000001", 19, "F", 2011, 10.0, 1, *old),
        ("Subject000002", 20, "M", 2012, 5.0, 0, *old),
        ("Subject000009", 21, "F", 2010, 7.0, 1, *old),
    ], SHEET_DDL)
    folder = str(tmp_path_factory.mktemp("focus"))
    write_folder(spark, folder, eeg_samples=samples_frame(spark, rows), subject_info=sheet)
    return folder, {1: _window_bands([a1, a2]), 3: _window_bands([b1])}


def test_focus_metrics_per_window(spark, focus_folder):
    folder, bands = focus_folder
    got = {(r["session_id"], r["window_idx"]): r for r in jobs.focus_metric_scores(spark, folder).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (3, 1), (3, 2)]
    for sid, windows in bands.items():
        for w, b in enumerate(windows, start=1):
            r = got[(sid, w)]
            assert r["theta_beta_ratio"] == pytest.approx(b["theta"] / max(b["beta"], EPS), rel=1e-7)
            assert r["beta_alpha_ratio"] == pytest.approx(b["beta"] / max(b["alpha"], EPS), rel=1e-7)
            assert r["beta_rel_power"] == pytest.approx(b["beta"] / max(b["total"], EPS), rel=1e-7)


@pytest.mark.parametrize("metric", ["theta_beta_ratio", "beta_alpha_ratio", "beta_rel_power", "no_such_metric"])
def test_focus_slots_in_the_sheet(spark, focus_folder, metric):
    folder, bands = focus_folder
    got = jobs.focus_scores(spark, folder, metric).collect()
    assert len(got) == 4
    pick = {"beta_alpha_ratio": lambda b: b["beta"] / max(b["alpha"], EPS),
            "beta_rel_power": lambda b: b["beta"] / max(b["total"], EPS)}.get(
        metric, lambda b: b["theta"] / max(b["beta"], EPS))
    for r in got:
        slots = [r[f"window{i}"] for i in range(1, 13)]
        if r["subject"] == "Subject000001":
            # Its second task file sorts last and wins.
            want = [pick(b) for b in bands[3]]
            assert slots[:2] == pytest.approx(want, rel=1e-7)
            assert slots[2:] == [None] * 10
        elif r["subject"] == "Subject000002":
            assert slots == [None] * 12
        else:
            assert slots == [float(i) for i in range(1, 11)] + [None, None]
