"""Conditioning in chunks against conditioning of the whole channel."""

import numpy as np
import pandas as pd
import pytest

from cerebra.functions import dsp
from cerebra.operators import chunks as C
from cerebra.operators import spectral as sp


def _samples(spark, channels):
    """Sample rows of (session, channel, fs, values), some of them twice."""
    frames = []
    for session, channel, fs, x in channels:
        f = pd.DataFrame({"session_id": session, "channel": channel, "channel_type": "eeg", "file_name": "Subject1_2.edf",
                          "fs": float(fs), "sample_idx": np.arange(len(x)), "value": x})
        frames += [f, f.iloc[100:130]]
    return spark.createDataFrame(pd.concat(frames)).repartition(6)


def _signal(n, seed):
    """Noise with the falling spectrum of brain signals."""
    rng = np.random.default_rng(seed)
    spectrum = np.fft.rfft(rng.normal(size=n)) / np.maximum(np.arange(n // 2 + 1), 1) ** 0.5
    return np.fft.irfft(spectrum, n) * 1e-5


def test_chunks_equal_the_whole_channel(spark):
    x = {("a", 256): _signal(30_000, 1), ("b", 500): _signal(50_001, 2), ("c", 128): _signal(15_003, 3), ("d", 500): _signal(9_000, 4)}
    gap = _signal(20_000, 5)
    gap[700] = np.nan
    rows = _samples(spark, [(1, c, fs, v) for (c, fs), v in x.items()] + [(2, "gap", 256, gap)])
    got, gaps = C.conditioned_chunks(rows, chunk=8_000, block=1_000)
    assert [(r.channel, r.n_samples, r.n_missing) for r in gaps.collect()] == [("gap", 20_000, 1)]
    rows = got.collect()
    for (channel, fs), v in x.items():
        want = dsp.condition(v, float(fs), 256.0, 0.5, 45.0)[0]
        mine = sorted((r for r in rows if r.channel == channel), key=lambda r: r.chunk)
        assert [r.chunk for r in mine] == list(range(1, -(-len(want) // 8_000) + 1))
        for r in mine:
            first, end = max((r.chunk - 1) * 8_000 - 845, 0), min(r.chunk * 8_000 + 845, len(want))
            assert (r.first_position, r.n_samples, r.approximate) == (first, end - first, fs != 256 and len(mine) > 1)
            error = np.sqrt(np.mean((np.array(r.samples) - want[first:end]) ** 2))
            if r.approximate:
                assert error < 0.1 * np.sqrt(np.mean(np.diff(want) ** 2))
            else:
                assert error < 1e-9 * np.sqrt(np.mean(want ** 2))


def test_absent_position_leaves_the_channel_out(spark):
    rows = _samples(spark, [(1, "a", 256, _signal(5_000, 1))]).where("sample_idx <> 1500")
    got, gaps = C.conditioned_chunks(rows, block=1_000)
    assert got.count() == 0 and gaps.first()["n_missing"] == 1


def test_slow_channel_is_reported_and_the_others_filtered(spark):
    channels = spark.createDataFrame([(1, "slow", 64.0, 500, 0, [0.0] * 500), (1, "fast", 256.0, 500, 0, [0.0] * 500)],
                                     "session_id long, channel string, fs double, n_samples long, n_missing long, samples array<double>")
    assert [r.channel for r in sp.bandpass_channels(channels).collect()] == ["fast"]
    assert [r.channel for r in sp.channels_too_slow(channels).collect()] == ["slow"]


@pytest.mark.parametrize("n, left, right", [(1, 3, 2), (4, 2, 9), (10, 0, 3)])
def test_odd_reflection(n, left, right):
    x = np.arange(n) ** 2.0
    want = [2 * x[0] - x[-i] if -i < n else 0.0 for i in range(-left, 0)] + list(x) + [
        2 * x[-1] - x[n - 1 - i] if i < n else 0.0 for i in range(1, right + 1)]
    np.testing.assert_array_equal(dsp.odd_reflect_pad(x, left, right), want)
