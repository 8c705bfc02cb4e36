"""Welch spectra and band powers of raw windows against the defining sums."""

import math

import numpy as np
import pytest

from builders import BAND_ROWS, channel_rows, direct_welch, samples_frame, trapezoid, write_folder
from cerebra import jobs


@pytest.fixture(scope="module")
def raw_folder(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    a = rng.normal(size=13 * 128)          # 128 Hz: two 6 s windows and a tail
    b = rng.normal(size=11 * 250) * 1e-5   # 250 Hz: one 6 s window, two 5 s windows
    c = rng.normal(size=13 * 256)
    rows = channel_rows(1, "Subject000001_2.edf", "EEG Fz", "eeg", 128.0, a, repeat={5, 900})
    rows += channel_rows(1, "Subject000001_2.edf", "EEG Cz", "eeg", 250.0, b)
    # A gap in the second 6 s window of this channel removes that window.
    rows += channel_rows(2, "Subject000002_1.edf", "EEG Pz", "eeg", 256.0, c, drop={2000})
    folder = str(tmp_path_factory.mktemp("raw"))
    write_folder(spark, folder, eeg_samples=samples_frame(spark, rows))
    signals = {(1, "EEG Fz"): (a, 128.0), (1, "EEG Cz"): (b, 250.0), (2, "EEG Pz"): (c, 256.0)}
    return folder, signals


def _expected_psd(signals, window_sec, overlap, skip=()):
    out = {}
    for (sid, ch), (x, fs) in signals.items():
        n = int(math.floor(window_sec * fs))
        seg = int(math.floor(fs)) if overlap else int(math.floor(2 * fs))
        step = seg // 2 if overlap else seg
        nfft = max(1 << (seg - 1).bit_length(), 256) if overlap else seg
        for w in range(len(x) // n):
            if (sid, ch, w + 1) in skip:
                continue
            f, p = direct_welch(x[w * n:(w + 1) * n], fs, seg, step, nfft)
            keep = (f >= 0.5) & (f <= 45.0)
            out[(sid, ch, w + 1)] = (f[keep], p[keep])
    return out


def _got_psd(df):
    got = {}
    for r in df.orderBy("session_id", "channel", "window_idx", "freq").collect():
        got.setdefault((r["session_id"], r["channel"], r["window_idx"]), []).append((r["freq"], r["psd"]))
    return {k: (np.array([a for a, _ in v]), np.array([b for _, b in v])) for k, v in got.items()}


@pytest.mark.parametrize("job,window_sec,overlap", [(jobs.welch_psd, 6.0, True), (jobs.welch_psd_block, 5.0, False)])
def test_welch_matches_direct_sums(spark, raw_folder, job, window_sec, overlap):
    folder, signals = raw_folder
    # Position 2000 is absent: window 2 of that channel at both window lengths.
    want = _expected_psd(signals, window_sec, overlap, {(2, "EEG Pz", 2)})
    got = _got_psd(job(spark, folder))
    assert set(got) == set(want)
    for key, (f, p) in want.items():
        gf, gp = got[key]
        np.testing.assert_allclose(gf, f, rtol=0, atol=1e-12)
        np.testing.assert_allclose(gp, p, rtol=1e-9, atol=0)


def test_band_power_integral_is_the_trapezoid_of_the_bins(spark, raw_folder):
    folder, signals = raw_folder
    want = _expected_psd(signals, 6.0, True, {(2, "EEG Pz", 2)})
    got = {(r["session_id"], r["channel"], r["window_idx"], r["band"]): r["power"]
           for r in jobs.band_power_integral(spark, folder).collect()}
    bands = [(b, lo, hi) for preset, b, lo, hi in BAND_ROWS if preset == "feature"]
    assert len(got) == len(want) * (len(bands) + 1)
    for (sid, ch, w), (f, p) in want.items():
        for name, lo, hi in bands:
            m = (f >= lo) & (f <= hi)
            assert got[(sid, ch, w, name)] == pytest.approx(trapezoid(f[m], p[m]), rel=1e-9, abs=1e-30)
        assert got[(sid, ch, w, "total")] == pytest.approx(trapezoid(f, p), rel=1e-9)


def test_band_power_mean_is_the_mean_density(spark, raw_folder):
    folder, signals = raw_folder
    want = _expected_psd(signals, 5.0, False, {(2, "EEG Pz", 2)})
    got = {(r["session_id"], r["channel"], r["window_idx"], r["band"]): r["power"]
           for r in jobs.band_power_mean(spark, folder).collect()}
    bands = [(b, lo, hi) for preset, b, lo, hi in BAND_ROWS if preset == "focus"]
    for (sid, ch, w), (f, p) in want.items():
        for name, lo, hi in bands:
            m = (f >= lo) & (f <= hi)
            assert got[(sid, ch, w, name)] == pytest.approx(p[m].mean(), rel=1e-9)
        assert got[(sid, ch, w, "total")] == pytest.approx(p.mean(), rel=1e-9)


def test_band_integrals_add_up_to_the_total(spark, raw_folder):
    # At 256 Hz the bins are 1 Hz apart, so 4, 8, 13 and 30 Hz are edge bins of two bands: each
    # closes one band and opens the next, and the five integrals add up to the total exactly.
    folder, _ = raw_folder
    rows = jobs.band_power_integral(spark, folder).filter("session_id = 2").collect()
    per = {}
    for r in rows:
        per.setdefault(r["window_idx"], {})[r["band"]] = r["power"]
    for powers in per.values():
        bands = sum(v for k, v in powers.items() if k != "total")
        assert bands == pytest.approx(powers["total"], rel=1e-9)
