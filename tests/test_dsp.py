"""Filter and resampler properties that follow from their definitions."""

import numpy as np
import pytest

from builders import sine
from cerebra.functions import dsp


def test_bandpass_kernel_shape_and_gains():
    h = dsp.bandpass_kernel(256.0, 0.5, 45.0)
    # Difference of a 1691-tap high-pass edge and a 75-tap low-pass edge, centred: 1691 taps, symmetric.
    assert len(h) == 1691
    np.testing.assert_allclose(h, h[::-1], atol=1e-15)
    for f in (2.0, 10.0, 30.0):
        assert dsp.kernel_gain(h, 256.0, f) == pytest.approx(1.0, abs=0.01)
    assert dsp.kernel_gain(h, 256.0, 0.0) < 1e-9
    assert dsp.kernel_gain(h, 256.0, 80.0) < 0.01


def test_transition_widths():
    assert dsp.bandpass_transitions(256.0, 0.5, 45.0) == pytest.approx((0.5, 11.25))


def test_zero_phase_keeps_a_passband_sine_in_place():
    fs = 256.0
    x = sine(10, fs, 20, 1.0, 0.3)
    y = dsp.bandpass(x, fs, 0.5, 45.0)
    mid = slice(5 * 256, 15 * 256)
    np.testing.assert_allclose(y[mid], x[mid], atol=0.01)


def test_bandpass_removes_offset_and_high_tone():
    fs = 256.0
    x = 3.0 + sine(100, fs, 20, 1.0)
    y = dsp.bandpass(x, fs, 0.5, 45.0)
    assert np.abs(y[5 * 256:15 * 256]).max() < 0.05


@pytest.mark.parametrize("fs", [128.0, 250.0, 500.0])
def test_resampled_sine_is_the_same_sine(fs):
    x = sine(7, fs, 12, 1.0)
    y = dsp.fourier_resample(x, fs, 256.0)
    assert len(y) == round(256.0 / fs * len(x))
    t = np.arange(len(y)) / 256.0
    mid = slice(256, len(y) - 256)
    np.testing.assert_allclose(y[mid], np.sin(2 * np.pi * 7 * t)[mid], atol=0.02)


def test_resample_at_target_rate_is_identity():
    x = np.random.default_rng(1).normal(size=1000)
    np.testing.assert_array_equal(dsp.fourier_resample(x, 256.0, 256.0), x)


def test_welch_parameters():
    assert dsp.welch_params(256.0, "overlap") == (256, 128, 256)
    assert dsp.welch_params(500.0, "overlap") == (500, 250, 512)
    assert dsp.welch_params(128.0, "overlap") == (128, 64, 256)
    assert dsp.welch_params(256.0, "block") == (512, 512, 512)
