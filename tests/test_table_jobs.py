"""Table jobs against reference SQL run in DuckDB on the same Parquet tables."""

import pytest

from cerebra import jobs
from cerebra.operators import signals, tables
from compare import duck, same

CASES = [
    (jobs.manifest_latest, tables.LATEST_MANIFEST_SQL),
    (jobs.task_recording_filter, tables.TASK_RECORDINGS_SQL),
    (jobs.last_task_recording, tables.LAST_TASK_RECORDING_SQL),
    (jobs.manifest_stream_check, tables.MANIFEST_STREAM_CHECK_SQL),
    (jobs.recording_inventory, tables.RECORDING_INVENTORY_SQL),
    (jobs.subject_sheet_validation, tables.SUBJECT_SHEET_PROBLEMS_SQL),
    (jobs.feature_validation, tables.FEATURE_PROBLEMS_SQL),
    (jobs.feature_ratio_recompute, tables.FEATURE_RATIO_CHECK_SQL),
    (jobs.subject_feature_summary, tables.SUBJECT_FEATURE_SUMMARY_SQL),
    (jobs.feature_label_pairing, tables.FEATURE_LABEL_PAIRING_SQL),
    (jobs.stream_quality_report, signals.QUALITY_REPORT_SQL),
    (jobs.dropout_runs, signals.DROPOUT_RUNS_SQL),
    (jobs.feature_score_slots, tables.FEATURE_SCORE_SLOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, folder_name):
    folder = f"{data_dir}/{folder_name}"
    got, want = same(job(spark, folder), duck(folder), sql)
    assert got == want


def test_manifest_upserts_in_any_batching_give_the_latest_lines(spark, data_dir):
    import numpy as np

    from cerebra.operators.tables import manifest_latest, merge_manifest
    from cerebra.sources.tables import read_table

    lines = read_table(spark, f"{data_dir}/odd", "recording_sessions")
    want = sorted(tuple(r) for r in manifest_latest(lines).collect())
    from pyspark.sql import functions as F

    from pyspark.sql import Window

    # A session's lines go to different batches by their recency rank, so an
    # older line can arrive after the newer one.
    rng = np.random.default_rng(4)
    shift = int(rng.integers(1000))
    recency = F.row_number().over(Window.partitionBy("session_id").orderBy(F.desc("uploaded_at")))
    tagged = lines.withColumn("_batch", (recency + F.col("session_id") + shift) % 3)
    split = tagged.groupBy("session_id").agg(F.countDistinct("_batch").alias("n")).filter("n > 1").count()
    assert split > 0
    for order in ([0, 1, 2], [2, 0, 1]):
        table = tagged.filter(f"_batch = {order[0]}").drop("_batch")
        for b in order[1:]:
            table = merge_manifest(table, tagged.filter(f"_batch = {b}").drop("_batch"))
        assert sorted(tuple(r) for r in table.collect()) == want
