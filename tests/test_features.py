"""The long feature table of built recordings against a NumPy chain and closed forms."""

import numpy as np
import pytest

from builders import channel_rows, direct_welch, samples_frame, sine, trapezoid, write_folder
from cerebra import jobs
from cerebra.functions import dsp

EPS = 1e-12
BANDS = {"delta": (0.5, 4.0), "theta": (4.0, 8.0), "alpha": (8.0, 13.0), "beta": (13.0, 30.0), "gamma": (30.0, 45.0)}


def _fill(x):
    x = np.array(x, dtype=float)
    bad = np.isnan(x)
    if bad.any():
        idx = np.arange(len(x))
        x[bad] = np.interp(idx[bad], idx[~bad], x[~bad])
    return x


def _channel_windows(x, fs):
    """Band powers per 6 s window of one conditioned channel (None where the raw window has a gap)."""
    raw = np.array([np.nan if v is None else v for v in x], dtype=float)
    y, fs_out = dsp.condition(_fill(raw), fs, 256.0, 0.5, 45.0)
    n_raw, n = int(6 * fs), int(6 * fs_out)
    out = []
    for w in range(len(y) // n):
        if w >= len(raw) // n_raw or np.isnan(raw[w * n_raw:(w + 1) * n_raw]).any():
            out.append(None)
            continue
        f, p = direct_welch(y[w * n:(w + 1) * n], fs_out, 256, 128, 256)
        keep = (f >= 0.5) & (f <= 45.0)
        f, p = f[keep], p[keep]
        powers = {b: trapezoid(f[(f >= lo) & (f <= hi)], p[(f >= lo) & (f <= hi)]) for b, (lo, hi) in BANDS.items()}
        powers["total"] = trapezoid(f, p)
        out.append(powers)
    return out


def _expected(recordings):
    rows = {}
    for sid, (file_name, channels) in recordings.items():
        per = [_channel_windows(x, fs) for x, fs in channels]
        for w in range(min(len(p) for p in per)):
            if any(p[w] is None for p in per):
                continue
            avg = {k: np.mean([p[w][k] for p in per]) for k in per[0][w]}
            rows[(sid, w + 1)] = {
                "subject": file_name.split("_")[0], "file": file_name,
                "alpha_power": avg["alpha"], "beta_power": avg["beta"], "theta_power": avg["theta"],
                "alpha_beta_ratio": avg["alpha"] / max(avg["beta"], EPS),
                "theta_beta_ratio": avg["theta"] / max(avg["beta"], EPS),
                "alpha_rel_power": avg["alpha"] / max(avg["total"], EPS),
                "beta_rel_power": avg["beta"] / max(avg["total"], EPS),
                "theta_rel_power": avg["theta"] / max(avg["total"], EPS),
            }
    return rows


@pytest.fixture(scope="module")
def recordings(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    fz1 = sine(10, 256, 13, 2e-5) + rng.normal(size=13 * 256) * 1e-6
    cz1 = sine(6, 500, 13, 1e-5) + sine(20, 500, 13, 5e-6) + rng.normal(size=13 * 500) * 1e-6
    fz3 = list(rng.normal(size=13 * 256) * 1e-5)
    fz3[1700] = None                      # a null in window 2
    cz3 = rng.normal(size=13 * 256) * 1e-5
    rows = channel_rows(1, "Subject000001_2.edf", "EEG Fz", "eeg", 256.0, fz1, repeat={10, 3000})
    rows += channel_rows(1, "Subject000001_2.edf", "EEG Cz", "eeg", 500.0, cz1)
    rows += channel_rows(1, "Subject000001_2.edf", "ECG ECG", "ecg", 256.0, sine(1, 256, 13, 1e-3))
    rows += channel_rows(2, "Subject000002_1.edf", "EEG Fz", "eeg", 256.0, rng.normal(size=13 * 256))
    rows += channel_rows(3, "Subject000003_2.EDF", "EEG Fz", "eeg", 256.0, fz3)
    rows += channel_rows(3, "Subject000003_2.EDF", "EEG Cz", "eeg", 256.0, cz3)
    rows += channel_rows(4, "Subject000004_2.edf", "EEG Fz", "eeg", 256.0, rng.normal(size=4 * 256))
    folder = str(tmp_path_factory.mktemp("features"))
    write_folder(spark, folder, eeg_samples=samples_frame(spark, rows))
    expected = _expected({
        1: ("Subject000001_2.edf", [(fz1, 256.0), (cz1, 500.0)]),
        3: ("Subject000003_2.EDF", [(fz3, 256.0), (cz3, 256.0)]),
    })
    return folder, expected


def test_window_features_match_numpy_chain(spark, recordings):
    folder, expected = recordings
    got = {(r["session_id"], r["window_idx"]): r.asDict() for r in jobs.window_features(spark, folder).collect()}
    # Rest recording 2 and the 4 s recording 4 give no rows; window 2 of recording 3 has a gap.
    assert sorted(got) == sorted(expected) == [(1, 1), (1, 2), (3, 1)]
    for key, want in expected.items():
        for col, value in want.items():
            if isinstance(value, str):
                assert got[key][col] == value
            else:
                assert got[key][col] == pytest.approx(value, rel=1e-7), (key, col)


def test_sine_power_lands_in_its_band(spark, recordings):
    # A sine of amplitude A has mean square A^2 / 2; the 10 Hz channel holds it in alpha.
    folder, _ = recordings
    rows = jobs.channel_window_band_power(spark, folder).filter("session_id = 1 AND channel = 'EEG Fz'").collect()
    power = {(r["window_idx"], r["band"]): r["power"] for r in rows}
    for w in (1, 2):
        assert power[(w, "alpha")] == pytest.approx((2e-5) ** 2 / 2, rel=0.03)
        assert power[(w, "alpha")] > 0.95 * power[(w, "total")]


def test_channel_average_gives_the_long_table(spark, recordings):
    folder, _ = recordings
    per = jobs.channel_window_band_power(spark, folder)
    avg = {(r[0], r[1]): r[2] for r in per.filter("band = 'theta'").groupBy("session_id", "window_idx")
           .avg("power").collect()}
    long = {(r["session_id"], r["window_idx"]): r["theta_power"] for r in jobs.window_features(spark, folder).collect()}
    assert avg.keys() == long.keys()
    for k in long:
        assert avg[k] == pytest.approx(long[k], rel=1e-12)
