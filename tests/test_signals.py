"""Channel assembly, tumbling windows and dropout runs on small built channels."""

import math

import numpy as np
import pytest

from builders import channel_rows, samples_frame
from cerebra.operators import signals as sig


def _assembled(spark, rows):
    out = sig.assemble_channels(samples_frame(spark, rows)).collect()
    return {(r["session_id"], r["channel"]): r for r in out}


def test_assembly_orders_fills_gaps_and_drops_repeats(spark):
    values = [float(i) for i in range(10)]
    values[7] = None
    values[8] = float("nan")
    rows = channel_rows(1, "Subject000001_2.edf", "EEG Fz", "eeg", 2.0, values, drop={5}, repeat={3, 9})
    rows = list(reversed(rows))
    got = _assembled(spark, rows)[(1, "EEG Fz")]
    assert got["n_samples"] == 10
    assert got["n_missing"] == 2
    arr = got["samples"]
    assert arr[:5] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert arr[5] is None and arr[7] is None
    assert math.isnan(arr[8])
    assert arr[9] == 9.0
    assert got["subject"] == "Subject000001" and got["fs"] == 2.0


def test_assembly_keeps_channels_apart(spark):
    rows = channel_rows(1, "S_2.edf", "A", "eeg", 1.0, [1.0, 2.0]) + channel_rows(1, "S_2.edf", "B", "eeg", 1.0, [5.0])
    rows += channel_rows(2, "T_2.edf", "A", "eeg", 1.0, [7.0, 8.0, 9.0])
    got = _assembled(spark, rows)
    assert got[(1, "A")]["samples"] == [1.0, 2.0]
    assert got[(1, "B")]["samples"] == [5.0]
    assert got[(2, "A")]["samples"] == [7.0, 8.0, 9.0]


def test_tumbling_windows_drop_tail_and_flag_gaps(spark):
    # fs 2 Hz and 2 s windows: n = 4; 10 samples make two windows and a tail of 2.
    values = [float(i) for i in range(10)]
    rows = channel_rows(1, "S_2.edf", "A", "eeg", 2.0, values, drop={6}, repeat={1})
    rows += channel_rows(1, "S_2.edf", "short", "eeg", 2.0, [1.0, 2.0, 3.0])
    out = sig.tumbling_windows(samples_frame(spark, rows), 2.0).orderBy("channel", "window_idx").collect()
    assert [(r["channel"], r["window_idx"], r["n"], r["complete"]) for r in out] == [
        ("A", 1, 4, True), ("A", 2, 4, False)]
    assert out[0]["samples"] == [0.0, 1.0, 2.0, 3.0]
    assert out[1]["samples"] == [4.0, 5.0, None, 7.0]


def test_window_length_must_divide_a_minute(spark):
    rows = channel_rows(1, "S_2.edf", "A", "eeg", 2.0, [1.0] * 20)
    with pytest.raises(ValueError):
        sig.tumbling_windows(samples_frame(spark, rows), 7.0)


def _runs_by_scan(arr):
    runs, start = [], None
    for i, v in enumerate(arr + [0.0]):
        if v is None and start is None:
            start = i
        if v is not None and start is not None:
            runs.append((start, i - start))
            start = None
    return runs


def test_dropout_runs_match_a_scan(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(size=300))
    for s, n in [(0, 3), (50, 1), (120, 40), (296, 4)]:
        for i in range(s, s + n):
            values[i] = None
    rows = channel_rows(3, "S_2.edf", "A", "eeg", 100.0, values)
    samples = samples_frame(spark, rows)
    got = sig.dropout_runs_from_signals(sig.assemble_channels(samples), sig.channel_start_times(samples))
    found = sorted((r["start_idx"], r["length"]) for r in got.collect())
    assert found == _runs_by_scan(values)


@pytest.mark.parametrize("block", [7, 16, 65536])
def test_row_based_dropout_runs_match_a_scan(spark, block):
    rng = np.random.default_rng(8)
    values = list(rng.normal(size=200))
    for s, n in [(0, 2), (20, 30), (63, 1), (100, 17)]:
        for i in range(s, s + n):
            values[i] = None
    values[150] = float("nan")          # NaN is a value, not a gap
    values[-3:] = [None, None, None]    # a run closed by the channel's end
    absent = {40, 41, 120, 121, 122}
    rows = channel_rows(5, "S_2.edf", "A", "eeg", 50.0, values, drop=absent, repeat={30, 99})
    rows += channel_rows(5, "S_2.edf", "dead", "eeg", 50.0, [None] * 9)
    got = sig.dropout_runs(samples_frame(spark, rows), block).collect()
    want = _runs_by_scan([None if i in absent else v for i, v in enumerate(values)])
    assert sorted((r["start_idx"], r["length"]) for r in got if r["channel"] == "A") == want
    assert [(r["start_idx"], r["length"]) for r in got if r["channel"] == "dead"] == [(0, 9)]


def test_signals_written_by_session_read_back_whole(spark, tmp_path):
    rows = channel_rows(1, "S_2.edf", "A", "eeg", 2.0, [1.0, None, 3.0])
    rows += channel_rows(2, "T_2.edf", "A", "eeg", 2.0, [4.0, 5.0])
    signals = sig.assemble_channels(samples_frame(spark, rows))
    sig.write_signals(signals, str(tmp_path / "signals"))
    assert sorted(p.name for p in (tmp_path / "signals").iterdir() if p.name.startswith("session_id=")) == [
        "session_id=1", "session_id=2"]
    back = spark.read.parquet(str(tmp_path / "signals")).filter("session_id = 1").collect()
    assert [r["samples"] for r in back] == [[1.0, None, 3.0]]


@pytest.mark.parametrize("block", [4, 16, 65536])
def test_null_runs_join_pieces_across_blocks(spark, block):
    from cerebra.streaming.samples import null_runs

    positions = [0, 1, 2, 3, 4, 5, 6, 7, 8, 20, 31, 32, 33, 34, 50]
    df = spark.createDataFrame([(1, "A", p) for p in positions], "session_id bigint, channel string, sample_idx bigint")
    got = sorted((r["start_idx"], r["length"]) for r in null_runs(df, block).collect())
    assert got == [(0, 9), (20, 1), (31, 4), (50, 1)]
