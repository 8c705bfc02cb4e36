"""Manifest, subject-sheet and feature-table operators.

These jobs read the small bookkeeping tables (upload manifest, subject
sheet, feature rows, labels) and the sample stream's keys.  All of them are
single aggregations or equi-joins on the table keys; none collects rows to
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerebra.functions.columns import (
    EPS, FEATURES, base_name, floored_ratio, is_task_file, normalized_site, subject_from_file,
)

SESSION_COLUMNS = [
    "session_id", "subject", "file_name", "kind", "site", "device", "started_at",
    "declared_fs", "n_channels", "duration_s", "uploaded_at",
]

SHEET_COLUMNS = ["subject", "age", "gender", "recording_year", "n_subtractions", "count_quality"]


# ---------------------------------------------------------------- manifest

def manifest_latest(sessions: DataFrame) -> DataFrame:
    """The line with the greatest ``uploaded_at`` per session, all columns.

    One aggregation: ``max`` of a struct led by ``uploaded_at`` picks the
    whole latest line and combines partially before the shuffle, so the
    result is the same for any order or batching of the lines.
    """
    rest = [c for c in SESSION_COLUMNS if c not in ("session_id", "uploaded_at")]
    latest = sessions.groupBy("session_id").agg(
        F.max(F.struct("uploaded_at", *rest)).alias("_l")
    )
    return latest.select("session_id", *[F.col(f"_l.{c}").alias(c) for c in rest], F.col("_l.uploaded_at").alias("uploaded_at")
                         ).select(*SESSION_COLUMNS)


def merge_manifest(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert manifest lines into a session table keyed by session_id.

    A later ``uploaded_at`` wins; applying batches in any order gives the
    same table.
    """
    return manifest_latest(table.select(*SESSION_COLUMNS).unionByName(updates.select(*SESSION_COLUMNS)))


def task_recording_filter(sessions: DataFrame) -> DataFrame:
    """Task recordings of the manifest (``*_2.edf``, any case), latest lines."""
    latest = manifest_latest(sessions)
    return latest.filter(is_task_file("file_name")).select(
        "session_id", "file_name", subject_from_file("file_name").alias("subject")
    )


def last_task_recording(sessions: DataFrame) -> DataFrame:
    """Per subject: task file count and the file (and session) that sorts last."""
    tasks = task_recording_filter(sessions)
    return tasks.groupBy("subject").agg(
        F.countDistinct("file_name").alias("n_task_files"),
        F.max(F.struct("file_name", "session_id")).alias("_last"),
    ).select("subject", "n_task_files", F.col("_last.file_name").alias("last_file"),
             F.col("_last.session_id").alias("session_id"))


def manifest_stream_check(sessions: DataFrame, samples: DataFrame) -> DataFrame:
    """Each session's manifest claims next to what its samples show.

    Samples are reduced to one row per (session, channel) and then one row
    per session before the join, so the join input is small.
    """
    latest = manifest_latest(sessions)
    per_channel = samples.groupBy("session_id", "channel").agg(
        F.min("fs").alias("fs"), F.max("fs").alias("fs_hi"),
        F.max("sample_idx").alias("max_idx"),
        F.min("subject").alias("subj_lo"), F.max("subject").alias("subj_hi"),
    )
    per_session = per_channel.groupBy("session_id").agg(
        F.min("fs").alias("fs_lo"), F.max("fs_hi").alias("fs_hi"),
        F.count(F.lit(1)).alias("channels_streamed"),
        F.max((F.col("max_idx") + 1) / F.col("fs")).alias("seconds_streamed"),
        F.min("subj_lo").alias("subj_lo"), F.max("subj_hi").alias("subj_hi"),
    )
    j = latest.join(per_session, "session_id", "left")
    streamed = F.col("channels_streamed").isNotNull()
    fs_streamed = F.when(F.col("fs_lo") == F.col("fs_hi"), F.col("fs_lo"))
    return j.select(
        "session_id",
        streamed.alias("streamed"),
        fs_streamed.alias("fs_streamed"),
        (F.col("declared_fs") == fs_streamed).alias("fs_match"),
        F.coalesce(F.col("channels_streamed"), F.lit(0)).cast("long").alias("channels_streamed"),
        F.col("seconds_streamed"),
        F.when(streamed, (F.col("subj_lo") == F.col("subject")) & (F.col("subj_hi") == F.col("subject")))
        .alias("subject_match"),
    )


def recording_inventory(subjects: DataFrame, sessions: DataFrame, samples: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per distinct sheet subject with its files in manifest, stream and uploads."""
    subj = subjects.select("subject").distinct()
    files = sessions.groupBy("subject").agg(
        F.countDistinct(F.when(F.col("kind") == "rest", F.col("file_name"))).alias("rest_files"),
        F.countDistinct(F.when(F.col("kind") == "task", F.col("file_name"))).alias("task_files"),
    )
    streamed = samples.groupBy("subject").agg(F.countDistinct("session_id").alias("streamed_sessions"))
    name = base_name("path")
    edf = uploads.select(name.alias("name")).filter(F.lower("name").endswith(".edf") & F.col("name").contains("_"))
    edf = edf.groupBy(F.substring_index("name", "_", 1).alias("subject")).agg(F.count(F.lit(1)).alias("uploaded_edf"))
    out = subj.join(files, "subject", "left").join(streamed, "subject", "left").join(edf, "subject", "left")
    return out.select(
        "subject",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["rest_files", "task_files", "streamed_sessions", "uploaded_edf"]],
    )


# ---------------------------------------------------------------- subject sheet

def subject_sheet_problems(subjects: DataFrame) -> DataFrame:
    """Problem rows of the sheet: one per distinct line and problem.

    bad_key, repeat, conflict (another distinct line with the same subject),
    null_demographics and bad_gender.  ``n_lines`` counts the copies of
    the line.
    """
    cols = subjects.columns
    lines = subjects.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_lines"))
    per_key = lines.groupBy("subject").agg(F.count(F.lit(1)).alias("_variants"))
    lines = lines.join(per_key, "subject", "left")
    checks = {
        "bad_key": ~F.coalesce(F.col("subject").rlike("^Subject[0-9]+$"), F.lit(False)),
        "repeat": F.col("n_lines") > 1,
        "conflict": F.col("_variants") > 1,
        "null_demographics": F.col("age").isNull() | F.col("gender").isNull() | F.col("n_subtractions").isNull(),
        "bad_gender": F.col("gender").isNotNull() & ~F.col("gender").isin("F", "M"),
    }
    flagged = lines.select(
        *cols, "n_lines",
        F.explode(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()])).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    return flagged


def subject_sheet_validation(subjects: DataFrame) -> DataFrame:
    return subject_sheet_problems(subjects).select("subject", "problem", F.col("n_lines").cast("long"))


def clean_subject_lines(subjects: DataFrame) -> DataFrame:
    """Sheet lines without any problem (one copy each)."""
    bad = subject_sheet_problems(subjects).select(*subjects.columns).distinct()
    return subjects.distinct().join(bad, subjects.columns, "left_anti") if bad is not None else subjects


# ---------------------------------------------------------------- feature table

def require_features(df: DataFrame, features: list[str] = FEATURES) -> None:
    """Fail naming every required feature column that is missing."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")


def distinct_features(features: DataFrame) -> DataFrame:
    """One row per row_id (rows sharing a row_id are exact copies)."""
    return features.dropDuplicates(["row_id"])


def feature_problems(features: DataFrame) -> DataFrame:
    """(row_id, problem) for every problem of the feature table."""
    require_features(features)
    per_row = features.groupBy(*features.columns).agg(F.count(F.lit(1)).alias("_copies"))
    any_null = F.lit(False)
    for c in FEATURES:
        any_null = any_null | F.col(c).isNull()
    nonpos = F.lit(False)
    for c in ("alpha_power", "beta_power", "theta_power"):
        nonpos = nonpos | F.coalesce(F.col(c) <= 0, F.lit(False))
    checks = {
        "null_feature": any_null,
        "null_subject": F.col("subject").isNull(),
        "null_file": F.col("file").isNull(),
        "nonpositive_power": nonpos,
        "repeat": F.col("_copies") > 1,
    }
    return per_row.select(
        "row_id", F.explode(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])).alias("problem")
    ).filter(F.col("problem").isNotNull()).distinct()


def feature_validation(features: DataFrame) -> DataFrame:
    return feature_problems(features)


def clean_feature_rows(features: DataFrame) -> DataFrame:
    """Rows without a value problem, one copy each (repeats are not dropped rows)."""
    bad = feature_problems(features).filter(F.col("problem") != "repeat").select("row_id").distinct()
    return distinct_features(features).join(bad, "row_id", "left_anti")


def feature_ratio_recompute(features: DataFrame, eps: float = EPS, rel_tol: float = 1e-9) -> DataFrame:
    """Recomputed ratios and whether a stored ratio disagrees."""
    rows = distinct_features(features)
    abr = floored_ratio("alpha_power", "beta_power", eps)
    tbr = floored_ratio("theta_power", "beta_power", eps)

    def differs(stored: str, recomputed):
        return F.coalesce(
            (F.col(stored).isNull() & recomputed.isNotNull())
            | (F.abs(F.col(stored) - recomputed) > F.lit(rel_tol) * F.abs(recomputed)),
            F.lit(False),
        )

    return rows.select(
        "row_id", abr.alias("abr"), tbr.alias("tbr"),
        (differs("alpha_beta_ratio", abr) | differs("theta_beta_ratio", tbr)).alias("mismatch"),
    )


def subject_feature_summary(features: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject: windows, files, mean and population sd of the two ratios."""
    rows = distinct_features(features).filter(F.col("subject").isNotNull())
    summary = rows.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.countDistinct("file").alias("n_files"),
        F.avg("theta_beta_ratio").alias("tbr_mean"),
        F.stddev_pop("theta_beta_ratio").alias("tbr_sd"),
        F.avg("alpha_beta_ratio").alias("abr_mean"),
        F.stddev_pop("alpha_beta_ratio").alias("abr_sd"),
    )
    sheet = subjects.select("subject").distinct().withColumn("in_sheet", F.lit(True))
    return summary.join(sheet, "subject", "left").select(
        "subject", "n_windows", "n_files", "tbr_mean", "tbr_sd", "abr_mean", "abr_sd",
        F.coalesce(F.col("in_sheet"), F.lit(False)).alias("in_sheet"),
    )


def feature_label_pairing(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Feature rows and labels paired on row_id, with what could not be paired."""
    rows = distinct_features(features).select("row_id", "subject", "window_idx", *FEATURES).withColumn("_f", F.lit(True))
    labels = targets.select("row_id", F.col("composite").alias("label")).withColumn("_l", F.lit(True))
    j = rows.join(labels, "row_id", "full_outer")
    status = F.when(F.col("_f") & F.col("_l"), "paired").when(F.col("_f"), "no_label").otherwise("no_features")
    return j.select("row_id", status.alias("status"), "subject", "window_idx", *FEATURES, "label")


def check_unique_pairs(features: DataFrame) -> None:
    """Fail if a row_id carries two different feature rows."""
    clash = features.distinct().groupBy("row_id").count().filter("count > 1").limit(1).count()
    if clash:
        raise ValueError("a row_id pairs with two different feature rows")


def duplicate_window_keys(features: DataFrame) -> DataFrame:
    """(subject, file, window_idx) keys held by more than one distinct feature row."""
    rows = features.distinct().filter(F.col("subject").isNotNull() & F.col("file").isNotNull())
    return rows.groupBy("subject", "file", "window_idx").agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def _whole_row(features: DataFrame) -> Column:
    """All columns as one struct that sorts by row_id first."""
    return F.struct("row_id", *(c for c in features.columns if c != "row_id"))


def window_conflicts(features: DataFrame) -> DataFrame:
    """The distinct rows that ``feature_table_pivot`` leaves out because another one fills their window."""
    rows = features.distinct().filter(F.col("subject").isNotNull() & F.col("file").isNotNull())
    slot = Window.partitionBy("subject", "file", "window_idx").orderBy(_whole_row(features))
    return rows.withColumn("_place", F.row_number().over(slot)).filter("_place > 1").drop("_place")


def feature_table_pivot(features: DataFrame, n_windows: int | None = None, strict: bool = False,
                        conflicts: str | None = None) -> DataFrame:
    """One row per (subject, file) with five columns per window.

    With ``strict`` the job fails when two distinct rows share subject, file
    and window_idx.  Otherwise the row with the smallest row_id fills all five
    columns, and the others are written to the new table ``conflicts``, if that
    path is given; ``window_conflicts`` returns them too.
    """
    from cerebra.plans.features import WIDE_FIELDS, max_window

    rows = features.distinct().filter(F.col("subject").isNotNull() & F.col("file").isNotNull())
    if strict and duplicate_window_keys(features).limit(1).count():
        raise ValueError("two feature rows share subject, file and window_idx")
    if conflicts is not None:
        window_conflicts(features).write.parquet(conflicts)
    n = max_window(rows) if n_windows is None else n_windows
    exprs = [
        F.min(F.when(F.col("window_idx") == i, _whole_row(features)))[src].alias(f"Window{i}_{suffix}")
        for i in range(1, n + 1) for suffix, src in WIDE_FIELDS
    ]
    if not exprs:
        return rows.select("subject", "file").limit(0)
    return rows.groupBy("subject", "file").agg(*exprs)


def feature_score_slots(features: DataFrame, subjects: DataFrame, n_slots: int = 10) -> DataFrame:
    """The subject sheet with slots from each subject's last file in the feature table."""
    from cerebra.plans.features import score_slots, update_subject_slots

    rows = distinct_features(features).filter(F.col("subject").isNotNull() & F.col("file").isNotNull())
    slots = score_slots(rows.withColumn("session_id", F.lit(0).cast("long")), n_slots)
    return update_subject_slots(subjects, slots, n_slots)


# ---------------------------------------------------------------- approximate summaries

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_feature_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each feature (rank error about 1/accuracy)."""
    rows = distinct_features(features)
    stack = "stack({}, {}) as (feature, value)".format(len(FEATURES), ", ".join(f"'{c}', `{c}`" for c in FEATURES))
    long = rows.selectExpr(stack).filter(F.col("value").isNotNull())
    q = long.groupBy("feature").agg(F.percentile_approx("value", DECILES, accuracy).alias("_v"))
    return q.select(
        "feature",
        F.posexplode("_v").alias("_i", "value"),
    ).select("feature", F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("_i") + 1).alias("q"), "value")


def approx_distinct_subjects(samples: DataFrame, sessions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per site: exact sample rows and approximate distinct subjects and sessions."""
    latest = manifest_latest(sessions).select("session_id", normalized_site("site").alias("site"))
    j = samples.select("session_id", "subject").join(latest, "session_id")
    return j.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("subject", rsd).alias("subjects"),
        F.approx_count_distinct("session_id", rsd).alias("recordings"),
    )


def site_percentiles(windows: DataFrame, sessions: DataFrame, value: str = "theta_beta_ratio",
                     accuracy: int = 10000) -> DataFrame:
    """Per site: window count and approximate median and 95th percentile."""
    latest = manifest_latest(sessions).select("session_id", normalized_site("site").alias("site"))
    j = windows.select("session_id", value).join(latest, "session_id")
    return j.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.percentile_approx(value, [0.5, 0.95], accuracy).alias("_p"),
    ).select("site", "n_windows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what some of these jobs return, over views named
# after the input tables; the tests run them in DuckDB and compare.

LATEST_MANIFEST_SQL = """
SELECT session_id, subject, file_name, kind, site, device, started_at, declared_fs, n_channels,
       duration_s, uploaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY uploaded_at DESC) AS rn
      FROM recording_sessions)
WHERE rn = 1
"""

TASK_RECORDINGS_SQL = f"""
SELECT session_id, file_name, split_part(file_name, '_', 1) AS subject
FROM ({LATEST_MANIFEST_SQL})
WHERE ends_with(lower(file_name), '_2.edf')
"""

LAST_TASK_RECORDING_SQL = f"""
WITH t AS ({TASK_RECORDINGS_SQL})
SELECT subject, count(DISTINCT file_name) AS n_task_files, max(file_name) AS last_file,
       max(session_id) FILTER (WHERE file_name = last_name) AS session_id
FROM (SELECT *, max(file_name) OVER (PARTITION BY subject) AS last_name FROM t)
GROUP BY subject
"""

MANIFEST_STREAM_CHECK_SQL = f"""
WITH latest AS ({LATEST_MANIFEST_SQL}),
     s AS (SELECT DISTINCT session_id, subject, channel, fs, sample_idx FROM eeg_samples),
     ch AS (SELECT session_id, channel, min(fs) AS fs_lo, max(fs) AS fs_hi, max(sample_idx) AS mx
            FROM s GROUP BY session_id, channel),
     ses AS (SELECT session_id, min(fs_lo) AS fs_lo, max(fs_hi) AS fs_hi, count(*) AS channels_streamed,
                    max((mx + 1) / fs_lo) AS seconds_streamed
             FROM ch GROUP BY session_id),
     subj AS (SELECT s.session_id, bool_and(s.subject = l.subject) AS subject_match
              FROM s JOIN latest l USING (session_id) GROUP BY s.session_id)
SELECT l.session_id,
       ses.session_id IS NOT NULL AS streamed,
       CASE WHEN ses.fs_lo = ses.fs_hi THEN ses.fs_lo END AS fs_streamed,
       l.declared_fs = (CASE WHEN ses.fs_lo = ses.fs_hi THEN ses.fs_lo END) AS fs_match,
       coalesce(ses.channels_streamed, 0) AS channels_streamed,
       ses.seconds_streamed,
       subj.subject_match
FROM latest l LEFT JOIN ses USING (session_id) LEFT JOIN subj USING (session_id)
"""

RECORDING_INVENTORY_SQL = """
WITH subj AS (SELECT DISTINCT subject FROM subject_info),
     files AS (SELECT subject,
                      count(DISTINCT file_name) FILTER (WHERE kind = 'rest') AS rest_files,
                      count(DISTINCT file_name) FILTER (WHERE kind = 'task') AS task_files
               FROM recording_sessions GROUP BY subject),
     streamed AS (SELECT subject, count(DISTINCT session_id) AS streamed_sessions FROM eeg_samples GROUP BY subject),
     names AS (SELECT regexp_extract(path, '[^/]*$') AS name FROM upload_files),
     edf AS (SELECT split_part(name, '_', 1) AS subject, count(*) AS uploaded_edf FROM names
             WHERE ends_with(lower(name), '.edf') AND contains(name, '_') GROUP BY 1)
SELECT subj.subject, coalesce(rest_files, 0) AS rest_files, coalesce(task_files, 0) AS task_files,
       coalesce(streamed_sessions, 0) AS streamed_sessions, coalesce(uploaded_edf, 0) AS uploaded_edf
FROM subj LEFT JOIN files USING (subject) LEFT JOIN streamed USING (subject) LEFT JOIN edf USING (subject)
"""

SUBJECT_SHEET_PROBLEMS_SQL = """
WITH lines AS (SELECT subject, age, gender, recording_year, n_subtractions, count_quality,
                      window1, window2, window3, window4, window5, window6, window7, window8, window9, window10,
                      count(*) AS n_lines
               FROM subject_info GROUP BY ALL),
     keyed AS (SELECT *, count(*) OVER (PARTITION BY subject) AS variants FROM lines)
SELECT subject, 'bad_key' AS problem, n_lines FROM keyed WHERE NOT regexp_full_match(subject, 'Subject[0-9]+')
UNION ALL SELECT subject, 'repeat', n_lines FROM keyed WHERE n_lines > 1
UNION ALL SELECT subject, 'conflict', n_lines FROM keyed WHERE variants > 1
UNION ALL SELECT subject, 'null_demographics', n_lines FROM keyed
          WHERE age IS NULL OR gender IS NULL OR n_subtractions IS NULL
UNION ALL SELECT subject, 'bad_gender', n_lines FROM keyed WHERE gender NOT IN ('F', 'M')
"""

FEATURE_PROBLEMS_SQL = """
WITH rows AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS copies FROM feature_windows)
SELECT DISTINCT row_id, problem FROM (
  SELECT row_id, 'null_feature' AS problem FROM rows
   WHERE alpha_power IS NULL OR beta_power IS NULL OR theta_power IS NULL OR alpha_beta_ratio IS NULL
      OR theta_beta_ratio IS NULL OR alpha_rel_power IS NULL OR beta_rel_power IS NULL OR theta_rel_power IS NULL
  UNION ALL SELECT row_id, 'null_subject' FROM rows WHERE subject IS NULL
  UNION ALL SELECT row_id, 'null_file' FROM rows WHERE file IS NULL
  UNION ALL SELECT row_id, 'nonpositive_power' FROM rows
   WHERE alpha_power <= 0 OR beta_power <= 0 OR theta_power <= 0
  UNION ALL SELECT row_id, 'repeat' FROM rows WHERE copies > 1)
"""

FEATURE_RATIO_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM feature_windows),
     c AS (SELECT row_id, alpha_beta_ratio, theta_beta_ratio,
                  CASE WHEN beta_power IS NOT NULL THEN alpha_power / greatest(beta_power, 1e-12) END AS abr,
                  CASE WHEN beta_power IS NOT NULL THEN theta_power / greatest(beta_power, 1e-12) END AS tbr
           FROM r)
SELECT row_id, abr, tbr,
       coalesce((alpha_beta_ratio IS NULL AND abr IS NOT NULL) OR abs(alpha_beta_ratio - abr) > 1e-9 * abs(abr), false)
       OR coalesce((theta_beta_ratio IS NULL AND tbr IS NOT NULL) OR abs(theta_beta_ratio - tbr) > 1e-9 * abs(tbr), false)
       AS mismatch
FROM c
"""

SUBJECT_FEATURE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM feature_windows WHERE subject IS NOT NULL),
     s AS (SELECT DISTINCT subject FROM subject_info)
SELECT r.subject, count(*) AS n_windows, count(DISTINCT file) AS n_files,
       avg(theta_beta_ratio) AS tbr_mean, stddev_pop(theta_beta_ratio) AS tbr_sd,
       avg(alpha_beta_ratio) AS abr_mean, stddev_pop(alpha_beta_ratio) AS abr_sd,
       bool_or(s.subject IS NOT NULL) AS in_sheet
FROM r LEFT JOIN s ON r.subject = s.subject
GROUP BY r.subject
"""

FEATURE_LABEL_PAIRING_SQL = """
WITH r AS (SELECT DISTINCT * FROM feature_windows)
SELECT coalesce(r.row_id, t.row_id) AS row_id,
       CASE WHEN r.row_id IS NOT NULL AND t.row_id IS NOT NULL THEN 'paired'
            WHEN r.row_id IS NOT NULL THEN 'no_label' ELSE 'no_features' END AS status,
       r.subject, r.window_idx, r.alpha_power, r.beta_power, r.theta_power, r.alpha_beta_ratio,
       r.theta_beta_ratio, r.alpha_rel_power, r.beta_rel_power, r.theta_rel_power, t.composite AS label
FROM r FULL OUTER JOIN window_targets t ON r.row_id = t.row_id
"""


# Plain SQL of the subject sheet with ten score slots from each subject's last
# file in the feature table, over views feature_windows and subject_info.
# The slot expressions follow one pattern, i = 1..10.
_SLOTS = range(1, 11)
FEATURE_SCORE_SLOTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM feature_windows WHERE subject IS NOT NULL AND file IS NOT NULL),
     last AS (SELECT subject, max(file) AS file FROM f GROUP BY subject),
     s AS (SELECT f.subject, {slots} FROM f JOIN last USING (subject, file) GROUP BY f.subject)
SELECT i.subject, i.age, i.gender, i.recording_year, i.n_subtractions, i.count_quality, {pick}
FROM subject_info i LEFT JOIN s ON i.subject = s.subject
""".format(
    slots=", ".join(f"max(CASE WHEN window_idx = {k} THEN theta_beta_ratio END) AS w{k}" for k in _SLOTS),
    pick=", ".join(f"CASE WHEN s.subject IS NOT NULL THEN s.w{k} ELSE i.window{k} END AS window{k}" for k in _SLOTS),
)
