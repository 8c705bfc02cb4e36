"""Closed-form band powers of pure tones and the band-pass kernel's gains at 256 Hz."""

import pytest

from builders import channel_rows, samples_frame, sine, write_folder
from cerebra import jobs
from cerebra.functions import dsp


@pytest.fixture(scope="module")
def tones(spark, tmp_path_factory):
    three = sine(6, 256, 6, 20) + sine(10, 256, 6, 30) + sine(20, 256, 6, 10)
    rows = channel_rows(1, "S1_2.edf", "three", "eeg", 256.0, three)
    rows += channel_rows(1, "S1_2.edf", "edge", "eeg", 256.0, sine(8, 256, 6, 10))
    rows += channel_rows(2, "S2_2.edf", "three", "eeg", 256.0,
                         sine(6, 256, 5, 20) + sine(10, 256, 5, 30) + sine(20, 256, 5, 10))
    folder = str(tmp_path_factory.mktemp("tones"))
    return write_folder(spark, folder, eeg_samples=samples_frame(spark, rows))


def _powers(df, session, channel):
    return {r["band"]: r["power"] for r in df.filter(f"session_id = {session} AND channel = '{channel}'").collect()}


def test_three_tones_integrals(spark, tones):
    p = _powers(jobs.band_power_integral(spark, tones), 1, "three")
    want = {"theta": 200, "alpha": 450, "beta": 50, "delta": 0, "gamma": 0, "total": 700}
    for band, value in want.items():
        assert p[band] == pytest.approx(value, abs=1e-6), band
    assert p["theta"] / p["beta"] == pytest.approx(4.0) and p["alpha"] / p["beta"] == pytest.approx(9.0)


def test_three_tones_mean_densities(spark, tones):
    p = _powers(jobs.band_power_mean(spark, tones), 2, "three")
    want = {"theta": 44.444444, "alpha": 81.818182, "beta": 2.857143, "total": 15.555556}
    for band, value in want.items():
        assert p[band] == pytest.approx(value, abs=1e-6), band


def test_tone_on_a_band_edge_counts_in_both_bands(spark, tones):
    p = _powers(jobs.band_power_integral(spark, tones), 1, "edge")
    assert p["theta"] == pytest.approx(25, abs=1e-6)
    assert p["alpha"] == pytest.approx(25, abs=1e-6)
    assert p["total"] == pytest.approx(50, abs=1e-6)


@pytest.mark.parametrize("freq,gain", [
    (0.0, 0.0), (0.25, 0.4970), (0.5, 0.9962), (10.0, 0.9980), (45.0, 0.9951), (50.625, 0.4994), (60.0, 0.0011),
])
def test_kernel_gains(freq, gain):
    assert dsp.kernel_gain(dsp.bandpass_kernel(256.0), 256.0, freq) == pytest.approx(gain, abs=5e-5)
