"""Runnable jobs over a table folder.

Each function takes a SparkSession and the folder that holds the input
tables (one Parquet dataset per table, see ``cerebra.sources.tables``) and
returns the job's result as a DataFrame.  Jobs with side outputs also have a
``write_*`` counterpart in the plan modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.operators import chunks as ck
from cerebra.operators import models as M
from cerebra.operators import signals as sig
from cerebra.operators import spectral as sp
from cerebra.operators import splits as S
from cerebra.operators import tables as T
from cerebra.plans import exports as ex
from cerebra.plans import features as fe
from cerebra.plans import regression as rg
from cerebra.plans import uploads as PU
from cerebra.session import new_work_dir
from cerebra.sources import uploads as U
from cerebra.sources.tables import read_bands, read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eeg_samples")


# ---------------------------------------------------------------- signals

def signal_assembly(spark: SparkSession, folder: str) -> DataFrame:
    return sig.assemble_channels(_samples(spark, folder))


def tumbling_windows(spark: SparkSession, folder: str, window_sec: float = 6.0) -> DataFrame:
    return sig.tumbling_windows(_samples(spark, folder), window_sec)


def dropout_runs(spark: SparkSession, folder: str) -> DataFrame:
    return sig.dropout_runs(_samples(spark, folder))


def stream_quality_report(spark: SparkSession, folder: str, late_after: float = 60.0) -> DataFrame:
    return sig.quality_report(_samples(spark, folder), late_after)


def resample_signals(spark: SparkSession, folder: str, target: float = sp.TARGET_FS) -> DataFrame:
    return sp.resample_channels(sig.assemble_channels(_samples(spark, folder)), target)


def bandpass_filter(spark: SparkSession, folder: str) -> DataFrame:
    return sp.bandpass_channels(sig.assemble_channels(_samples(spark, folder)))


def conditioned_signals(spark: SparkSession, folder: str) -> DataFrame:
    return sp.conditioned_channels(fe.task_eeg_channels(_samples(spark, folder)))


def conditioned_signal_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of the hour-long sessions; they are written by session, beside the channels left out for gaps."""
    chunks, gaps = ck.conditioned_chunks(read_table(spark, folder, "long_eeg_samples"))
    out = new_work_dir(spark, "conditioned-chunks")
    gaps.write.parquet(f"{out}/channels_with_gaps")
    sig.write_signals(chunks, f"{out}/chunks")
    return spark.read.schema(chunks.schema).parquet(f"{out}/chunks").select(*chunks.columns)


def _raw_window_spectra(samples: DataFrame, window_sec: float, segments: str) -> DataFrame:
    """Welch spectra of the complete raw windows, one window per row.

    Windows at the channel's own rate are independent, so the samples are
    grouped by (session, channel, window) and never by whole channel: a long
    or hot recording spreads over many tasks.
    """
    return sp.window_spectra(sig.complete_windows(samples, window_sec), segments)


def welch_psd(spark: SparkSession, folder: str) -> DataFrame:
    return sp.psd_rows(_raw_window_spectra(_samples(spark, folder), 6.0, "overlap"))


def welch_psd_block(spark: SparkSession, folder: str) -> DataFrame:
    return sp.psd_rows(_raw_window_spectra(_samples(spark, folder), 5.0, "block"))


def band_power_integral(spark: SparkSession, folder: str) -> DataFrame:
    spectra = _raw_window_spectra(_samples(spark, folder), 6.0, "overlap")
    return sp.band_rows(spectra, read_bands(spark, folder, "feature"), "integral")


def band_power_mean(spark: SparkSession, folder: str) -> DataFrame:
    spectra = _raw_window_spectra(_samples(spark, folder), 5.0, "block")
    return sp.band_rows(spectra, read_bands(spark, folder, "focus"), "mean")


def channel_topography(spark: SparkSession, folder: str) -> DataFrame:
    s = _samples(spark, folder).filter(fe.is_task_file("file_name"))
    spectra = _raw_window_spectra(s, 6.0, "overlap")
    rows = sp.band_rows(spectra, read_bands(spark, folder, "feature"), "integral")
    per = rows.groupBy("channel", "band").agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("power").alias("mean_power"))
    montage = read_table(spark, folder, "channel_montage").select("channel", "region", "x", "y", "z")
    return per.join(montage, "channel", "left")


# ---------------------------------------------------------------- feature pipeline

def window_features(spark: SparkSession, folder: str) -> DataFrame:
    return fe.window_features(_samples(spark, folder), read_bands(spark, folder, "feature"))


def channel_window_band_power(spark: SparkSession, folder: str) -> DataFrame:
    return fe.channel_window_band_power(_samples(spark, folder), read_bands(spark, folder, "feature"))


def window_features_wide(spark: SparkSession, folder: str) -> DataFrame:
    return fe.window_features_wide(window_features(spark, folder))


def subject_window_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fe.subject_window_scores(read_table(spark, folder, "subject_info"), window_features(spark, folder))


def unmatched_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return fe.unmatched_recordings(window_features(spark, folder), read_table(spark, folder, "subject_info"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fe.feature_run(spark, _samples(spark, folder), read_table(spark, folder, "subject_info"),
                          read_bands(spark, folder, "feature"), new_work_dir(spark, "feature-run"))


def focus_metric_scores(spark: SparkSession, folder: str) -> DataFrame:
    return fe.focus_metric_scores(_samples(spark, folder), read_bands(spark, folder, "focus"))


def focus_scores(spark: SparkSession, folder: str, metric: str = "theta_beta_ratio") -> DataFrame:
    return fe.focus_scores(read_table(spark, folder, "subject_info"), _samples(spark, folder), metric,
                           bands=read_bands(spark, folder, "focus"))


def approx_band_power_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return T.site_percentiles(window_features(spark, folder), read_table(spark, folder, "recording_sessions"))


# ---------------------------------------------------------------- manifest and sheet

def manifest_latest(spark: SparkSession, folder: str) -> DataFrame:
    return T.manifest_latest(read_table(spark, folder, "recording_sessions"))


def task_recording_filter(spark: SparkSession, folder: str) -> DataFrame:
    return T.task_recording_filter(read_table(spark, folder, "recording_sessions"))


def last_task_recording(spark: SparkSession, folder: str) -> DataFrame:
    return T.last_task_recording(read_table(spark, folder, "recording_sessions"))


def manifest_stream_check(spark: SparkSession, folder: str) -> DataFrame:
    return T.manifest_stream_check(read_table(spark, folder, "recording_sessions"), _samples(spark, folder))


def recording_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return T.recording_inventory(
        read_table(spark, folder, "subject_info"), read_table(spark, folder, "recording_sessions"),
        _samples(spark, folder), read_table(spark, folder, "upload_files"))


def subject_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    return T.subject_sheet_validation(read_table(spark, folder, "subject_info"))


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_distinct_subjects(_samples(spark, folder), read_table(spark, folder, "recording_sessions"))


# ---------------------------------------------------------------- feature table

def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_windows")


def feature_validation(spark: SparkSession, folder: str) -> DataFrame:
    return T.feature_validation(_features(spark, folder))


def feature_ratio_recompute(spark: SparkSession, folder: str) -> DataFrame:
    return T.feature_ratio_recompute(_features(spark, folder))


def subject_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.subject_feature_summary(_features(spark, folder), read_table(spark, folder, "subject_info"))


def feature_label_pairing(spark: SparkSession, folder: str) -> DataFrame:
    return T.feature_label_pairing(_features(spark, folder), read_table(spark, folder, "window_targets"))


def feature_table_pivot(spark: SparkSession, folder: str, conflicts: str | None = None) -> DataFrame:
    """The wide table; rows that lose a window to another go to ``conflicts``, by default a new feature-conflicts folder."""
    return T.feature_table_pivot(_features(spark, folder), conflicts=conflicts or new_work_dir(spark, "feature-conflicts"))


def feature_score_slots(spark: SparkSession, folder: str) -> DataFrame:
    return T.feature_score_slots(_features(spark, folder), read_table(spark, folder, "subject_info"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_feature_quantiles(_features(spark, folder))


def composite_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return M.composite_dataset(_features(spark, folder))


def group_kfold_assign(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return S.group_kfold_assign(T.distinct_features(_features(spark, folder)), "row_id", "subject", k)


def shuffled_kfold_assign(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    return S.shuffled_kfold_assign(_features(spark, folder), "row_id", k, seed)


def group_holdout_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return S.group_holdout_split(T.distinct_features(_features(spark, folder)), "row_id", "subject", test_size, seed)


def random_holdout_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return S.random_holdout_split(_features(spark, folder), "row_id", test_size, seed)


def fold_scaler_stats(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = T.distinct_features(_features(spark, folder))
    folds = S.group_kfold_assign(rows, "row_id", "subject", k)
    return M.fold_scaler_stats(rows, folds)


def fold_standardized_rows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = T.distinct_features(_features(spark, folder))
    folds = S.group_kfold_assign(rows, "row_id", "subject", k)
    return M.fold_standardized_rows(rows, folds, M.fold_scaler_stats(rows, folds))


# ---------------------------------------------------------------- models

def elastic_net_fit(spark: SparkSession, folder: str) -> DataFrame:
    return rg.elastic_net_fit(_features(spark, folder))


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    return rg.random_forest_fit(_features(spark, folder))


def foldwise_cv(spark: SparkSession, folder: str, model: str = "rf") -> DataFrame:
    return rg.foldwise_cv(_features(spark, folder), model)


def elastic_net_foldwise(spark: SparkSession, folder: str) -> DataFrame:
    return rg.foldwise_cv(_features(spark, folder), "elastic_net")


def foldwise_predictions(spark: SparkSession, folder: str, model: str = "rf") -> DataFrame:
    return rg.foldwise_predictions(_features(spark, folder), model)


def cv_summary(spark: SparkSession, folder: str, model: str = "rf") -> DataFrame:
    return M.summarize_folds(rg.foldwise_cv(_features(spark, folder), model))


def holdout_eval(spark: SparkSession, folder: str, model: str = "rf") -> DataFrame:
    return rg.holdout_run(_features(spark, folder), read_table(spark, folder, "window_targets"), model,
                          out_dir=new_work_dir(spark, "holdout"))


def model_batch_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Scores with the model at ``model_path``; without one, a holdout run saves it first."""
    if model_path is None:
        out = new_work_dir(spark, "holdout")
        rg.holdout_run(_features(spark, folder), read_table(spark, folder, "window_targets"), "rf", out_dir=out)
        model_path = f"{out}/model"
    return rg.model_batch_scoring(_features(spark, folder), model_path)


def label_regression_holdout(spark: SparkSession, folder: str, model: str = "rf") -> DataFrame:
    return rg.label_regression_holdout(_features(spark, folder), read_table(spark, folder, "window_targets"), model)


# ---------------------------------------------------------------- uploads

def svr_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return rg.svr_holdout(_features(spark, folder), read_table(spark, folder, "window_targets"), new_work_dir(spark, "svr"))


def holdout_eval_keyless(spark: SparkSession, folder: str, model: str = "rf", grouped: bool = True) -> DataFrame:
    return ex.holdout_eval_exports(read_table(spark, folder, "export_files"), new_work_dir(spark, "export-holdout"), model, grouped)


def aligned_csv_foldwise(spark: SparkSession, folder: str, model: str = "rf", aligned: bool = True) -> DataFrame:
    return ex.foldwise_exports(read_table(spark, folder, "export_files"), new_work_dir(spark, "export-folds"), model, aligned)


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files")


def archive_expand(spark: SparkSession, folder: str) -> DataFrame:
    return U.archive_expand(_uploads(spark, folder))


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return U.file_catalog(_uploads(spark, folder))


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    return U.route_files(_uploads(spark, folder))


def edf_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return U.edf_ingest(_uploads(spark, folder))


def edf_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return U.edf_rejects(_uploads(spark, folder))


def edf_header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return U.edf_header_catalog(_uploads(spark, folder))


def edf_samples_export(spark: SparkSession, folder: str) -> DataFrame:
    return U.edf_samples_export(_uploads(spark, folder))


def edf_window_features(spark: SparkSession, folder: str) -> DataFrame:
    return PU.edf_window_features(_uploads(spark, folder), read_bands(spark, folder, "feature"))


def subject_sheet_scan(spark: SparkSession, folder: str) -> DataFrame:
    return U.subject_sheet_scan(_uploads(spark, folder))
