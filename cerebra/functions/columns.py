"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor applied to every ratio denominator (1e-12 V^2, i.e. 1 uV^2).
EPS = 1e-12

# The eight window features, in their table order.
FEATURES = [
    "alpha_power", "beta_power", "theta_power",
    "alpha_beta_ratio", "theta_beta_ratio",
    "alpha_rel_power", "beta_rel_power", "theta_rel_power",
]

# Sign that makes each feature grow with concentration: +1 for the beta
# features, -1 for the rest.
DIRECTION = {
    "alpha_power": -1.0,
    "beta_power": 1.0,
    "theta_power": -1.0,
    "alpha_beta_ratio": -1.0,
    "theta_beta_ratio": -1.0,
    "alpha_rel_power": -1.0,
    "beta_rel_power": 1.0,
    "theta_rel_power": -1.0,
}

# Columns of the long feature table that are keys, not features.
META_COLUMNS = ["subject", "window_idx", "file"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: str | Column) -> Column:
    """Part of a path after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def subject_from_file(name: str | Column) -> Column:
    """Subject id of a recording file: base name up to the first '_'."""
    return F.substring_index(base_name(name), "_", 1)


def is_task_file(name: str | Column) -> Column:
    """True for task recordings: names ending in ``_2.edf``, any case."""
    return F.lower(col_of(name)).endswith("_2.edf")


def floored_ratio(num: str | Column, den: str | Column, eps: float = EPS) -> Column:
    """num / max(den, eps); null when either side is null."""
    n, d = col_of(num), col_of(den)
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).otherwise(
        n / F.greatest(d, F.lit(eps))
    )


def aligned(name: str) -> Column:
    """Feature multiplied by its direction sign, as double."""
    return F.col(name).cast("double") * F.lit(DIRECTION[name])


def row_mean_skip_nulls(cols: list[Column]) -> Column:
    """Mean of the non-null values among ``cols``; null if all are null."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.when(count > 0, total / count)


def normalized_site(site: str | Column) -> Column:
    """Acquisition site trimmed and lower-cased."""
    return F.lower(F.trim(col_of(site)))


def null_double() -> Column:
    return F.lit(None).cast("double")
