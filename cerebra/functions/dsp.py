"""NumPy signal kernels that run inside Spark tasks.

These are the per-channel numerical steps that have no column-expression
equivalent: Fourier resampling, the zero-phase FIR band-pass and Welch
spectra.  Spark partitions the channels and windows; each function here works
on one NumPy array at a time and is called from ``mapInPandas`` stages in
``cerebra.operators``.
"""

from __future__ import annotations

import math

import numpy as np

# FIR length factor of a Hamming-windowed sinc: taps ~= 3.3 * fs / transition.
HAMMING_LENGTH_FACTOR = 3.3


def next_pow2(n: int) -> int:
    """Smallest power of two >= n (1 for n <= 1)."""
    if n <= 1:
        return 1
    return 1 << (int(n) - 1).bit_length()


def odd_reflect_pad(x: np.ndarray, left: int, right: int) -> np.ndarray:
    """``x`` between its mirror images, turned about the first and last value.

    Only as many values as ``x`` has beside the end are mirrored; zeros fill what is left.
    """
    n = len(x)
    out = np.zeros(left + n + right)
    inner = out[left:left + n]
    inner[:] = x
    if n > 1:
        before, after = min(left, n - 1), min(right, n - 1)
        out[left - before:left] = 2.0 * x[0] - x[1:before + 1][::-1]
        out[left + n:left + n + after] = 2.0 * x[-1] - x[n - 1 - after:n - 1][::-1]
    return out


def resample_length(n: int, fs: float, target: float) -> int:
    """Number of samples after resampling n samples from fs to target."""
    return int(round(target / fs * n))


def resample_grid(n: int, fs: float, target: float) -> tuple[int, int, int, int, int]:
    """How ``fourier_resample`` pads n samples: (left, right, padded length, new length, first kept sample).

    The padded length is the least power of two with room for an eighth of the
    channel, 100 samples at most, on each side.
    """
    padded = next_pow2(n + 2 * min(n // 8, 100))
    left = (padded - n) // 2
    ratio = float(target) / float(fs)
    return left, padded - n - left, padded, max(int(round(ratio * padded)), 1), int(round(ratio * left))


def fourier_resample(x: np.ndarray, fs: float, target: float) -> np.ndarray:
    """FFT resampling of one channel from ``fs`` to ``target`` Hz.

    The channel is padded by odd reflection, its spectrum cut or continued by
    zeros to the new length, and the padding removed again.  A channel already
    at the target rate is returned unchanged.
    """
    x = np.asarray(x, dtype=np.float64)
    if target is None or fs == target or len(x) == 0:
        return x.copy()
    left, right, old, new, first = resample_grid(len(x), fs, target)
    spectrum = np.fft.rfft(odd_reflect_pad(x, left, right))
    half, odd = divmod(min(old, new), 2)
    if old != new and not odd:  # the highest frequency of the shorter signal stands for both signs there
        spectrum[half] *= 2.0 if new < old else 0.5
    return (np.fft.irfft(spectrum, new) * (new / old))[first:first + resample_length(len(x), fs, target)]


# Half width of the interpolation kernel in samples, and its taper.
SINC_SAMPLES = 32
SINC_BETA = 10.0


def interpolate(x: np.ndarray, at: np.ndarray, cutoff: float) -> np.ndarray:
    """Values between samples at the positions ``at``, by a tapered sinc that passes up to ``cutoff`` of the sampling rate.

    ``x`` needs SINC_SAMPLES more samples on both sides of every position.
    """
    out = np.empty(len(at))
    steps = np.arange(-SINC_SAMPLES + 1, SINC_SAMPLES + 1)
    for start in range(0, len(at), 1 << 14):  # pieces that stay in the processor's cache
        t = at[start:start + (1 << 14)]
        near = np.floor(t).astype(np.int64)
        away = (t - near)[:, None] - steps
        taper = np.i0(SINC_BETA * np.sqrt(np.maximum(1 - (away / SINC_SAMPLES) ** 2, 0))) / np.i0(SINC_BETA)
        weights = 2 * cutoff * np.sinc(2 * cutoff * away) * taper
        out[start:start + len(t)] = (x[near[:, None] + steps] * weights).sum(1)
    return out


def _odd_length(value: float) -> int:
    n = int(round(value))
    return n + (1 - n % 2)


def firwin_lowpass(numtaps: int, cutoff: float, fs: float) -> np.ndarray:
    """Hamming-windowed sinc low-pass with unit DC gain."""
    m = np.arange(numtaps) - (numtaps - 1) / 2.0
    fc = cutoff / (fs / 2.0)
    h = fc * np.sinc(fc * m)
    h *= np.hamming(numtaps)
    return h / h.sum()


def bandpass_transitions(fs: float, lo: float, hi: float) -> tuple[float, float]:
    """Automatic transition widths at the low and high edge."""
    l_trans = min(max(lo * 0.25, 2.0), lo)
    h_trans = min(max(hi * 0.25, 2.0), fs / 2.0 - hi)
    return l_trans, h_trans


def bandpass_kernel(fs: float, lo: float = 0.5, hi: float = 45.0) -> np.ndarray:
    """Zero-phase band-pass FIR kernel (odd length, symmetric).

    The kernel is the centred difference of two windowed-sinc low-passes,
    one per edge, each cutting in the middle of its transition band and sized
    ``3.3 * fs / transition`` taps (made odd).  Its length is set by the
    narrower transition.
    """
    l_trans, h_trans = bandpass_transitions(fs, lo, hi)
    if h_trans <= 0:
        raise ValueError(f"high edge {hi} Hz is not below Nyquist at {fs} Hz")
    n = _odd_length(HAMMING_LENGTH_FACTOR * fs / min(l_trans, h_trans))
    h = np.zeros(n)
    for cutoff, trans, sign in ((hi + h_trans / 2.0, h_trans, 1.0), (lo - l_trans / 2.0, l_trans, -1.0)):
        taps = min(_odd_length(HAMMING_LENGTH_FACTOR * fs / trans), n)
        off = (n - taps) // 2
        h[off:n - off] += sign * firwin_lowpass(taps, cutoff, fs)
    return h


def kernel_gain(h: np.ndarray, fs: float, freq: float) -> float:
    """Magnitude of the kernel's frequency response at ``freq`` Hz."""
    m = np.arange(len(h)) - (len(h) - 1) / 2.0
    return float(abs(np.sum(h * np.exp(-2j * np.pi * freq / fs * m))))


def fft_convolve(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Full linear convolution of x and h through the FFT."""
    size = len(x) + len(h) - 1
    nfft = next_pow2(size)
    return np.fft.irfft(np.fft.rfft(x, nfft) * np.fft.rfft(h, nfft), nfft)[:size]


def apply_zero_phase(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Filter once with a symmetric kernel, padding by odd reflection.

    The kernel's delay of ``(len(h) - 1) / 2`` samples is removed, so the
    output has the input's length and no phase shift.
    """
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    if n == 0:
        return np.zeros(0)
    edge = max(min(len(h), n) - 1, 0)
    ext = odd_reflect_pad(x, edge, edge)
    full = fft_convolve(ext, h)
    shift = edge + (len(h) - 1) // 2
    return full[shift:shift + n]


_KERNELS: dict[tuple[float, float, float], np.ndarray] = {}


def cached_kernel(fs: float, lo: float, hi: float) -> np.ndarray:
    """Band-pass kernel built once per rate and band in each worker."""
    key = (float(fs), float(lo), float(hi))
    if key not in _KERNELS:
        _KERNELS[key] = bandpass_kernel(fs, lo, hi)
    return _KERNELS[key]


def bandpass(x: np.ndarray, fs: float, lo: float = 0.5, hi: float = 45.0) -> np.ndarray:
    """Zero-phase 0.5-45 Hz (by default) band-pass of one channel."""
    return apply_zero_phase(x, cached_kernel(fs, lo, hi))


def condition(x: np.ndarray, fs: float, target: float | None, lo: float, hi: float) -> tuple[np.ndarray, float]:
    """Resample (when a target is given) and then band-pass one channel."""
    if target is not None:
        x = fourier_resample(x, fs, target)
        fs = float(target)
    return bandpass(x, fs, lo, hi), fs


def periodic_hamming(length: int) -> np.ndarray:
    """Periodic Hamming taper w[j] = 0.54 - 0.46 cos(2 pi j / L)."""
    j = np.arange(length)
    return 0.54 - 0.46 * np.cos(2.0 * np.pi * j / length)


def welch_params(fs: float, preset: str) -> tuple[int, int, int]:
    """Segment length, step and FFT length of the two Welch layouts.

    ``overlap``: 1 s segments with 50% overlap and an FFT of at least 256.
    ``block``: 2 s segments, no overlap, FFT length equal to the segment.
    """
    if preset == "overlap":
        seg = int(math.floor(fs))
        step = seg // 2
        nfft = max(next_pow2(seg), 256)
    elif preset == "block":
        seg = int(math.floor(2 * fs))
        step = seg
        nfft = seg
    else:
        raise ValueError(f"unknown Welch layout {preset!r}")
    return seg, max(step, 1), nfft


def welch_windows(windows: np.ndarray, fs: float, seg: int, step: int, nfft: int) -> np.ndarray:
    """Welch PSD of each row of a (windows x samples) matrix.

    Segments of ``seg`` samples start every ``step`` samples (incomplete ones
    are dropped); each has its mean removed, is tapered by the periodic
    Hamming window and zero-padded to ``nfft``.  Returns a
    (windows x nfft//2+1) matrix of one-sided densities averaged over
    segments.  Windows shorter than one segment give zeros.
    """
    windows = np.atleast_2d(np.asarray(windows, dtype=np.float64))
    n_win, length = windows.shape
    n_bins = nfft // 2 + 1
    if length < seg or seg <= 0:
        return np.zeros((n_win, n_bins))
    starts = np.arange(0, length - seg + 1, step)
    idx = starts[:, None] + np.arange(seg)[None, :]
    segs = windows[:, idx]
    segs = segs - segs.mean(axis=2, keepdims=True)
    taper = periodic_hamming(seg)
    spec = np.fft.rfft(segs * taper, n=nfft, axis=2)
    power = (spec.real ** 2 + spec.imag ** 2) / (fs * np.sum(taper ** 2))
    if nfft % 2 == 0:
        power[:, :, 1:-1] *= 2.0
    else:
        power[:, :, 1:] *= 2.0
    return power.mean(axis=1)


def crop_bins(nfft: int, fs: float, fmin: float, fmax: float) -> tuple[np.ndarray, np.ndarray]:
    """Bin indices and frequencies k*fs/nfft kept between fmin and fmax."""
    k = np.arange(nfft // 2 + 1)
    freqs = k * float(fs) / float(nfft)
    keep = (freqs >= fmin) & (freqs <= fmax)
    return k[keep], freqs[keep]
