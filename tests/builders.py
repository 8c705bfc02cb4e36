"""Small made-up inputs for the tests: sample rows, band tables and folders of tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

T0 = dt.datetime(2011, 3, 1, 9, 0, tzinfo=dt.timezone.utc)

SAMPLE_DDL = (
    "session_id bigint, subject string, file_name string, channel string, channel_type string, fs double, "
    "sample_idx bigint, value double, recorded_at timestamp, received_at timestamp"
)

# Band table of both presets (name, low Hz, high Hz; both ends inclusive).
BAND_ROWS = [
    ("feature", "delta", 0.5, 4.0), ("feature", "theta", 4.0, 8.0), ("feature", "alpha", 8.0, 13.0),
    ("feature", "beta", 13.0, 30.0), ("feature", "gamma", 30.0, 45.0),
    ("focus", "delta", 0.5, 4.0), ("focus", "theta", 4.0, 8.0), ("focus", "alpha", 8.0, 13.0),
    ("focus", "beta", 13.0, 30.0), ("focus", "gamma", 30.0, 80.0),
]


def channel_rows(session_id, file_name, channel, channel_type, fs, values, drop=(), repeat=()):
    """Sample rows of one channel; positions in ``drop`` are absent, those in ``repeat`` arrive twice."""
    subject = file_name.split("_")[0]
    rows = []
    for i, v in enumerate(values):
        if i in drop:
            continue
        v = None if v is None else float(v)
        at = T0 + dt.timedelta(microseconds=round(i / fs * 1e6))
        row = (session_id, subject, file_name, channel, channel_type, float(fs), i, v, at, at + dt.timedelta(seconds=1))
        rows.append(row)
        if i in repeat:
            rows.append(row)
    return rows


def samples_frame(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_DDL)


def sine(freq, fs, seconds, amplitude=1.0, phase=0.0):
    t = np.arange(int(round(seconds * fs))) / fs
    return amplitude * np.sin(2 * np.pi * freq * t + phase)


def write_folder(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet`` and add the band table."""
    os.makedirs(folder, exist_ok=True)
    bands = spark.createDataFrame(BAND_ROWS, "preset string, band string, lo_hz double, hi_hz double")
    for name, df in {"band_definitions": bands, **tables}.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def direct_welch(x, fs, seg, step, nfft):
    """Welch density by the defining sums (no FFT): periodic Hamming, mean removed, one-sided."""
    j = np.arange(seg)
    w = 0.54 - 0.46 * np.cos(2 * np.pi * j / seg)
    starts = range(0, len(x) - seg + 1, step)
    k = np.arange(nfft // 2 + 1)
    basis = np.exp(-2j * np.pi * np.outer(k, j) / nfft)
    total = np.zeros(len(k))
    count = 0
    for s in starts:
        piece = x[s:s + seg] - x[s:s + seg].mean()
        spec = basis @ (piece * w)
        c = np.full(len(k), 2.0)
        c[0] = 1.0
        if nfft % 2 == 0:
            c[-1] = 1.0
        total += c * np.abs(spec) ** 2 / (fs * np.sum(w * w))
        count += 1
    return k * fs / nfft, total / count


def trapezoid(f, p):
    if len(f) < 2:
        return 0.0
    return float(np.sum((p[1:] + p[:-1]) * np.diff(f) / 2.0))
