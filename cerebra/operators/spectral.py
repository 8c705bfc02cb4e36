"""Per-channel conditioning and Welch spectra, and band powers.

``channel_spectra`` is the one Python stage of the feature jobs: an
Arrow-batched ``mapInArrow`` over assembled channel arrays that fills gaps,
resamples, band-passes, cuts windows and computes a Welch spectrum per window
with NumPy.  Everything after it (cropping, band assignment, trapezoid
integrals, means over channels) is built-in Spark array and aggregate
expressions, so it stays in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerebra.functions import dsp
from cerebra.operators.arrow import column, to_list_array

# Frequency range kept from every spectrum, in Hz (both ends inclusive).
PSD_FMIN = 0.5
PSD_FMAX = 45.0

# Rate every channel is resampled to before windowing, in Hz.
TARGET_FS = 256.0

# Default band tables (name, low Hz, high Hz; both ends inclusive) used when no
# band table is given: the feature preset and the focus preset.
FEATURE_BANDS = [
    ("delta", 0.5, 4.0), ("theta", 4.0, 8.0), ("alpha", 8.0, 13.0),
    ("beta", 13.0, 30.0), ("gamma", 30.0, 45.0),
]
FOCUS_BANDS = [
    ("delta", 0.5, 4.0), ("theta", 4.0, 8.0), ("alpha", 8.0, 13.0),
    ("beta", 13.0, 30.0), ("gamma", 30.0, 80.0),
]

# Rows per Arrow batch for stages whose rows are whole channels: a batch holds
# at most this many channel arrays in a Python worker.
CHANNEL_BATCH_ROWS = 16

SPECTRA_SCHEMA = (
    "session_id long, file_name string, channel string, fs double, nfft int, "
    "window_idx int, complete boolean, psd array<double>"
)


@dataclass(frozen=True)
class SpectrumLayout:
    """How a channel becomes windows and spectra.

    ``segments`` is ``overlap`` (1 s segments, 50% overlap, n_fft >= 256) or
    ``block`` (2 s segments, no overlap, n_fft = segment).  With
    ``condition`` the channel is resampled to ``target_fs`` (unless None) and
    band-passed before windowing.  ``finite`` requires windows free of NaN
    as well as of nulls.
    """

    window_sec: float = 6.0
    segments: str = "overlap"
    condition: bool = True
    target_fs: float | None = TARGET_FS
    lo_hz: float = PSD_FMIN
    hi_hz: float = PSD_FMAX
    finite: bool = True


FEATURE_LAYOUT = SpectrumLayout(6.0, "overlap", True, TARGET_FS)
FOCUS_LAYOUT = SpectrumLayout(5.0, "block", True, TARGET_FS)
RAW_OVERLAP_LAYOUT = SpectrumLayout(6.0, "overlap", False, None, finite=False)
RAW_BLOCK_LAYOUT = SpectrumLayout(5.0, "block", False, None, finite=False)


def fill_gaps(x: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Linear interpolation over invalid elements (ends hold the nearest value).

    Conditioning needs a gap-free signal; windows that overlap a gap are
    marked incomplete and never reach the output, so the fill only keeps
    the filter from smearing NaN across the whole channel.
    """
    if valid.all():
        return x
    out = np.array(x, dtype=np.float64, copy=True)
    if not valid.any():
        out[:] = 0.0
        return out
    idx = np.arange(len(x))
    out[~valid] = np.interp(idx[~valid], idx[valid], x[valid])
    return out


def _window_ok(mask: np.ndarray, n: int, count: int) -> np.ndarray:
    """For windows 1..count of length n, True when every element of mask is True."""
    if count <= 0:
        return np.zeros(0, dtype=bool)
    return mask[: count * n].reshape(count, n).all(axis=1)


def _channel_spectra(values: np.ndarray, nulls: np.ndarray, fs: float, layout: SpectrumLayout):
    """Windows, completeness flags and spectra of one channel."""
    valid_raw = ~nulls
    if layout.finite:
        valid_raw = valid_raw & ~np.isnan(values)
    raw_n = int(math.floor(layout.window_sec * fs))
    raw_count = len(values) // raw_n if raw_n > 0 else 0
    raw_ok = _window_ok(valid_raw, raw_n, raw_count)
    if layout.condition:
        x = fill_gaps(values, ~nulls & ~np.isnan(values))
        y, fs_out = dsp.condition(x, fs, layout.target_fs, layout.lo_hz, layout.hi_hz)
    else:
        y, fs_out = values, fs
    n = int(math.floor(layout.window_sec * fs_out))
    count = len(y) // n if n > 0 else 0
    complete = np.zeros(count, dtype=bool)
    k = min(count, raw_count)
    complete[:k] = raw_ok[:k]
    seg, step, nfft = dsp.welch_params(fs_out, layout.segments)
    psd = np.zeros((count, nfft // 2 + 1))
    if complete.any():
        mat = y[: count * n].reshape(count, n)[complete]
        psd[complete] = dsp.welch_windows(mat, fs_out, seg, step, nfft)
    return fs_out, nfft, complete, psd


def _spectra_batches(layout: SpectrumLayout):
    out_schema = pa.schema([
        ("session_id", pa.int64()), ("file_name", pa.string()), ("channel", pa.string()),
        ("fs", pa.float64()), ("nfft", pa.int32()), ("window_idx", pa.int32()),
        ("complete", pa.bool_()), ("psd", pa.list_(pa.float64())),
    ])

    def run(batches):
        for batch in batches:
            sessions = column(batch, "session_id").to_pylist()
            files = column(batch, "file_name").to_pylist()
            channels = column(batch, "channel").to_pylist()
            rates = column(batch, "fs").to_pylist()
            arr = column(batch, "samples")
            offsets = arr.offsets.to_numpy()
            flat = arr.values
            nulls_flat = ~flat.is_valid().to_numpy(zero_copy_only=False)
            vals_flat = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            cols = {k: [] for k in out_schema.names}
            psds = []
            for i in range(len(sessions)):
                lo, hi = offsets[i], offsets[i + 1]
                fs_out, nfft, complete, psd = _channel_spectra(
                    vals_flat[lo:hi], nulls_flat[lo:hi], float(rates[i]), layout
                )
                # A channel shorter than one window still leaves a row (window 0),
                # so that the jobs can count every channel of a recording.
                count = len(complete)
                for w in range(max(count, 1)):
                    cols["session_id"].append(sessions[i])
                    cols["file_name"].append(files[i])
                    cols["channel"].append(channels[i])
                    cols["fs"].append(fs_out)
                    cols["nfft"].append(nfft)
                    cols["window_idx"].append(w + 1 if count else 0)
                    ok = bool(complete[w]) if count else False
                    cols["complete"].append(ok)
                    psds.append(psd[w] if ok else None)
            mask = np.array([p is None for p in psds], dtype=bool)
            arrays = [p if p is not None else np.zeros(0) for p in psds]
            psd_arr = to_list_array(arrays)
            if mask.any():
                psd_arr = pa.ListArray.from_arrays(psd_arr.offsets, psd_arr.values, mask=pa.array(mask))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[k], out_schema.field(k).type) for k in out_schema.names[:-1]] + [psd_arr],
                schema=out_schema,
            )

    return run


def channel_spectra(channels: DataFrame, layout: SpectrumLayout = FEATURE_LAYOUT) -> DataFrame:
    """Welch spectrum of every window of every channel.

    ``channels`` holds one row per channel (``session_id, file_name, channel,
    fs, samples``) as made by ``assemble_channels``.  Output: one row per
    channel and window (numbered from 1, tail dropped) with the analysis rate
    ``fs``, ``nfft``, ``complete`` and the one-sided spectrum ``psd`` (bins
    ``k * fs / nfft``; null for incomplete windows).  A channel shorter than
    one window yields one row with ``window_idx`` 0.
    """
    spark = channels.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(CHANNEL_BATCH_ROWS))
    inputs = channels.select("session_id", "file_name", "channel", "fs", "samples")
    return inputs.mapInArrow(_spectra_batches(layout), SPECTRA_SCHEMA)


def _bins(psd: Column, fs: Column, nfft: Column, fmin: float, fmax: float) -> Column:
    """Array of (f, p) structs of the bins with fmin <= f <= fmax."""
    idx = F.sequence(F.lit(0), F.size(psd) - 1)
    pairs = F.transform(idx, lambda k: F.struct((k * fs / nfft).alias("f"), psd[k].alias("p")))
    return F.filter(pairs, lambda b: (b.getField("f") >= fmin) & (b.getField("f") <= fmax))


def _in_band(bins: Column, lo: float, hi: float) -> Column:
    return F.filter(bins, lambda b: (b.getField("f") >= lo) & (b.getField("f") <= hi))


def trapezoid(bins: Column) -> Column:
    """Trapezoid integral of p over f of frequency-ordered (f, p) bins.

    Fewer than two bins give 0.
    """
    n = F.size(bins)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: (bins[k].getField("p") + bins[k - 1].getField("p"))
        * (bins[k].getField("f") - bins[k - 1].getField("f")) / 2.0,
    )
    return F.when(n < 2, F.lit(0.0)).otherwise(F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x))


def mean_density(bins: Column) -> Column:
    """Mean p of the bins; null when there are none."""
    n = F.size(bins)
    total = F.aggregate(bins, F.lit(0.0), lambda acc, b: acc + b.getField("p"))
    return F.when(n > 0, total / n)


def band_power_columns(
    spectra: DataFrame,
    bands: list[tuple[str, float, float]],
    method: str = "integral",
    fmin: float = PSD_FMIN,
    fmax: float = PSD_FMAX,
) -> DataFrame:
    """Adds one power column per band, plus ``total``, from ``psd``.

    ``integral`` integrates the cropped spectrum by the trapezoid rule over
    the bins of each band (no edge interpolation); ``mean`` takes the mean
    density of those bins.  Bins are cropped to ``fmin <= f <= fmax`` first.
    """
    agg = {"integral": trapezoid, "mean": mean_density}[method]
    with_bins = spectra.withColumn("_bins", _bins(F.col("psd"), F.col("fs"), F.col("nfft"), fmin, fmax))
    cols = {name: agg(_in_band(F.col("_bins"), lo, hi)) for name, lo, hi in bands}
    cols["total"] = agg(F.col("_bins"))
    return with_bins.withColumns(cols).drop("_bins")


def band_rows(spectra: DataFrame, bands: list[tuple[str, float, float]], method: str = "integral") -> DataFrame:
    """One row per window, channel and band (bands in table order, then total)."""
    wide = band_power_columns(spectra.filter("complete"), bands, method)
    names = [b[0] for b in bands] + ["total"]
    stack = "stack({}, {}) as (band, power)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names)
    )
    return wide.selectExpr("session_id", "channel", "window_idx", stack)


def psd_rows(spectra: DataFrame, fmin: float = PSD_FMIN, fmax: float = PSD_FMAX) -> DataFrame:
    """One row per complete window, channel and kept bin: freq and psd."""
    bins = _bins(F.col("psd"), F.col("fs"), F.col("nfft"), fmin, fmax)
    return spectra.filter("complete").select(
        "session_id", "channel", "window_idx", F.inline(bins).alias("freq", "psd")
    ).select("session_id", "channel", "window_idx", F.col("freq"), F.col("psd"))


# ---------------------------------------------------------------- whole-channel transforms

def _channel_map(fn, fs_out):
    """Arrow stage applying ``fn(values, fs) -> (array, fs)`` to every channel row."""
    schema = pa.schema([
        ("session_id", pa.int64()), ("channel", pa.string()), ("fs", pa.float64()),
        ("n_samples", pa.int64()), ("samples", pa.list_(pa.float64())),
    ])

    def run(batches):
        for batch in batches:
            sessions = column(batch, "session_id").to_pylist()
            channels = column(batch, "channel").to_pylist()
            rates = column(batch, "fs").to_pylist()
            arr = column(batch, "samples")
            offsets = arr.offsets.to_numpy()
            vals = arr.values.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            outs, rates_out = [], []
            for i in range(len(sessions)):
                y, f = fn(vals[offsets[i]:offsets[i + 1]], float(rates[i]))
                outs.append(np.asarray(y, dtype=np.float64))
                rates_out.append(float(f))
            yield pa.RecordBatch.from_arrays([
                pa.array(sessions, pa.int64()), pa.array(channels, pa.string()), pa.array(rates_out, pa.float64()),
                pa.array([len(o) for o in outs], pa.int64()), to_list_array(outs),
            ], schema=schema)

    return run


_CHANNEL_OUT = "session_id long, channel string, fs double, n_samples long, samples array<double>"


def _gap_free(channels: DataFrame) -> DataFrame:
    spark = channels.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(CHANNEL_BATCH_ROWS))
    return channels.filter(F.col("n_missing") == 0).select("session_id", "channel", "fs", "samples")


def channels_with_gaps(channels: DataFrame) -> DataFrame:
    """Channels left out of whole-channel transforms because of null elements."""
    return channels.filter(F.col("n_missing") > 0).select("session_id", "channel", "n_samples", "n_missing")


def channels_too_slow(channels: DataFrame, hi: float = PSD_FMAX) -> DataFrame:
    """Channels whose rate cannot hold frequencies up to ``hi`` Hz, which the band-pass leaves out."""
    return channels.filter(F.col("fs") <= 2 * hi).select("session_id", "channel", "fs")


def resample_channels(channels: DataFrame, target: float = TARGET_FS) -> DataFrame:
    """Fourier resampling of every gap-free channel to ``target`` Hz."""
    out = _gap_free(channels).mapInArrow(_channel_map(lambda x, fs: (dsp.fourier_resample(x, fs, target), target),
                                                      target), _CHANNEL_OUT)
    return out.select("session_id", "channel", F.col("fs").alias("fs_out"), F.col("n_samples").alias("n_out"), "samples")


def bandpass_channels(channels: DataFrame, lo: float = PSD_FMIN, hi: float = PSD_FMAX) -> DataFrame:
    """Zero-phase band-pass of every gap-free channel at its own rate, but for ``channels_too_slow``."""
    out = _gap_free(channels.filter(F.col("fs") > 2 * hi)).mapInArrow(_channel_map(lambda x, fs: (dsp.bandpass(x, fs, lo, hi), fs), None),
                                         _CHANNEL_OUT)
    return out.select("session_id", "channel", "fs", "samples")


def conditioned_channels(channels: DataFrame, target: float = TARGET_FS,
                         lo: float = PSD_FMIN, hi: float = PSD_FMAX) -> DataFrame:
    """Gap-free channels resampled to ``target`` Hz and then band-passed."""
    return _gap_free(channels).mapInArrow(
        _channel_map(lambda x, fs: dsp.condition(x, fs, target, lo, hi), target), _CHANNEL_OUT)


# ---------------------------------------------------------------- spectra of single windows

_WINDOW_OUT = "session_id long, channel string, window_idx int, fs double, nfft int, complete boolean, psd array<double>"


def _window_batches(segments: str):
    schema = pa.schema([
        ("session_id", pa.int64()), ("channel", pa.string()), ("window_idx", pa.int32()), ("fs", pa.float64()),
        ("nfft", pa.int32()), ("complete", pa.bool_()), ("psd", pa.list_(pa.float64())),
    ])

    def run(batches):
        for batch in batches:
            rates = column(batch, "fs").to_pylist()
            arr = column(batch, "samples")
            offsets = arr.offsets.to_numpy()
            vals = arr.values.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            nffts, psds = [], []
            for i, fs in enumerate(rates):
                seg, step, nfft = dsp.welch_params(float(fs), segments)
                psds.append(dsp.welch_windows(vals[offsets[i]:offsets[i + 1]][None, :], float(fs), seg, step, nfft)[0])
                nffts.append(nfft)
            yield pa.RecordBatch.from_arrays([
                column(batch, "session_id"), column(batch, "channel"), column(batch, "window_idx"),
                column(batch, "fs"), pa.array(nffts, pa.int32()), pa.array([True] * len(rates), pa.bool_()),
                to_list_array(psds),
            ], schema=schema)

    return run


def window_spectra(windows: DataFrame, segments: str = "overlap") -> DataFrame:
    """Welch spectrum of each complete window row (session_id, channel, window_idx, fs, samples).

    Rows are single windows, so a long recording is spread over many rows
    and tasks; the spectrum layout follows ``segments`` at each row's rate.
    """
    windows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    rows = windows.select("session_id", "channel", F.col("window_idx").cast("int"), "fs", "samples")
    return rows.mapInArrow(_window_batches(segments), _WINDOW_OUT)
