"""Helpers to compare Spark results with DuckDB results of reference SQL."""

import math
import os

import duckdb

TABLES = ["eeg_samples", "recording_sessions", "subject_info", "upload_files", "feature_windows",
          "window_targets", "channel_montage", "band_definitions"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) >= 1e-3 or v == 0 else float(f"{v:.{digits}e}")
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def same(spark_df, con, sql, digits=6):
    got = rows([tuple(r) for r in spark_df.collect()], digits)
    want = rows(con.execute(sql).fetchall(), digits)
    return got, want
