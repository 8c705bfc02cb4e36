"""Streamed samples that arrive long after others."""

import datetime as dt

from builders import BAND_ROWS, SAMPLE_DDL, channel_rows, sine

from cerebra.streaming.samples import (
    finalize_windows, ingest_samples, read_sample_table, read_windows, sample_stream, store_task_rows,
)


def test_a_file_received_hours_behind_the_others_keeps_its_rows(spark, tmp_path):
    landing = str(tmp_path / "landing")
    want = set()
    for session, hours in [(1, 3), (2, 3), (3, 0), (1, 3), (4, 0)]:  # session 1 is sent again
        rows = [(*r[:9], r[9] + dt.timedelta(hours=hours)) for r in channel_rows(session, f"s{session}_task.edf", "Fz", "eeg", 4.0, range(8))]
        want |= {(r[0], r[6]) for r in rows}
        spark.createDataFrame(rows, SAMPLE_DDL).coalesce(1).write.mode("append").parquet(landing)
        ingest_samples(sample_stream(spark, landing), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    got = [(r.session_id, r.sample_idx) for r in read_sample_table(spark, str(tmp_path / "table")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_windows_wait_for_a_channel_that_arrives_later(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    bands = [b[1:] for b in BAND_ROWS if b[0] == "feature"]
    sent = [(1, "Fz", 1.0), (2, "Fz", 1.0), (1, "Cz", 3.0), (2, "Cz", 3.0)]
    for k, (session, channel, amplitude) in enumerate(sent):
        rows = channel_rows(session, f"s{session}_2.edf", channel, "eeg", 64.0, sine(6.0, 64, 12, amplitude))
        spark.createDataFrame(rows, SAMPLE_DDL).coalesce(1).write.mode("append").parquet(landing)
        store_task_rows(sample_stream(spark, landing), work, str(tmp_path / "checkpoint")).awaitTermination()
        if k == 2:
            finalize_windows(spark, work, bands, spark.createDataFrame([(1,)], "session_id long"))
            assert {r.session_id for r in read_windows(spark, work).collect()} == {1}
    finalize_windows(spark, work, bands)
    got = read_windows(spark, work).collect()
    assert sorted((r.session_id, r.window_idx, r.n_channels) for r in got) == [(1, 1, 2), (1, 2, 2), (2, 1, 2), (2, 2, 2)]
    # Mean over both channels of amplitude ** 2 / 2.
    assert all(abs(r.theta_power - 2.5) < 0.1 for r in got)
