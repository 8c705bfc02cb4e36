"""Physical plans: no row-at-a-time Python, and the flagship's filter and columns reach the scan."""

import pytest

from cerebra import jobs

JOBS = [
    jobs.window_features, jobs.welch_psd, jobs.band_power_integral, jobs.dropout_runs, jobs.stream_quality_report,
    jobs.tumbling_windows, jobs.manifest_stream_check, jobs.recording_inventory, jobs.feature_table_pivot,
    jobs.composite_dataset, jobs.edf_ingest, jobs.focus_metric_scores,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_at_a_time_python(spark, tiny, job):
    assert "BatchEvalPython" not in _plan(job(spark, tiny))


def test_flagship_scan_is_pruned_and_filtered(spark, tiny):
    plan = _plan(jobs.window_features(spark, tiny))
    assert "EqualTo(channel_type,eeg)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "eeg_samples" in line]
    assert scan and all("recorded_at" not in line and "received_at" not in line for line in scan)
