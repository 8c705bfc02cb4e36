"""Streamed samples -> ordered channel arrays, windows and gap reports.

The sample table holds one row per channel and sample position, in arrival
order, with exact repeats.  All operators here shuffle the samples once, on
their channel key, and build ordered arrays with built-in array functions;
no Python runs on the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerebra.functions.columns import is_task_file, null_double

CHANNEL_KEY = ["session_id", "channel"]
SAMPLE_COLUMNS = [
    "session_id", "subject", "file_name", "channel", "channel_type", "fs", "sample_idx", "value",
]


def check_window_sec(window_sec: float) -> None:
    """Window lengths must divide 60 s, so a minute holds whole windows."""
    if window_sec <= 0 or (60.0 / window_sec) != math.floor(60.0 / window_sec):
        raise ValueError(f"window length {window_sec} s must divide 60 s")


def task_eeg_samples(samples: DataFrame) -> DataFrame:
    """Samples of EEG channels of task recordings (``*_2.edf``, any case)."""
    return samples.filter((F.col("channel_type") == "eeg") & is_task_file("file_name"))


def _entries(value_col: str = "value") -> Column:
    """Position-sorted (i, v) entries of a group."""
    return F.sort_array(F.collect_list(F.struct(F.col("sample_idx").alias("i"), F.col(value_col).alias("v"))))


def dense_array(entries: str, base: Column, length: Column) -> Column:
    """Dense array of ``length`` values for positions base .. base+length-1.

    ``entries`` is a position-sorted array of (i, v) structs.  Absent
    positions become null; a repeated position keeps its first entry.
    Runs in O(n): each entry emits its preceding gap of nulls and its value.
    """
    e = F.col(entries)
    empty = F.array().cast("array<double>")

    def piece(x: Column, k: Column) -> Column:
        prev = F.when(k == 0, base - 1).otherwise(e[k - 1].getField("i"))
        gap = (x.getField("i") - prev - 1).cast("int")
        return F.when(x.getField("i") == prev, empty).otherwise(
            F.concat(F.array_repeat(null_double(), gap), F.array(x.getField("v")))
        )

    last = e[F.size(e) - 1].getField("i")
    tail = F.array_repeat(null_double(), (base + length - 1 - last).cast("int"))
    general = F.concat(F.flatten(F.transform(e, piece)), tail)
    positions = F.transform(e, lambda x: x.getField("i"))
    consecutive = (
        (F.size(e) == length)
        & (e[0].getField("i") == base)
        & (F.size(F.array_distinct(positions)) == F.size(e))
    )
    values = F.transform(e, lambda x: x.getField("v"))
    return F.when(F.size(e) == 0, F.array_repeat(null_double(), length.cast("int"))).when(
        consecutive, values
    ).otherwise(general)


def null_count(arr: str | Column) -> Column:
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.size(F.filter(a, lambda x: x.isNull())).cast("long")


def assemble_channels(samples: DataFrame) -> DataFrame:
    """One ordered array per session and channel.

    Exact repeated rows count once.  ``n_samples`` is the largest position
    plus one; element i holds the value at position i, null where no row
    arrived or the value is null (NaN stays NaN).  The samples are shuffled
    once, on (session_id, channel); repeats are dropped while the sorted
    entries are laid out, so no separate de-duplication pass is needed.
    """
    grouped = samples.select(*SAMPLE_COLUMNS).groupBy(*CHANNEL_KEY).agg(
        F.min("subject").alias("subject"),
        F.min("file_name").alias("file_name"),
        F.min("channel_type").alias("channel_type"),
        F.min("fs").alias("fs"),
        (F.max("sample_idx") + 1).alias("n_samples"),
        _entries().alias("_entries"),
    )
    dense = grouped.withColumn("samples", dense_array("_entries", F.lit(0).cast("long"), F.col("n_samples")))
    return dense.select(
        "session_id", "subject", "file_name", "channel", "channel_type", "fs", "n_samples",
        null_count("samples").alias("n_missing"), "samples",
    )


def write_signals(signals: DataFrame, path: str) -> None:
    """Write channel arrays partitioned by session, so readers of one recording prune the rest."""
    signals.write.mode("overwrite").partitionBy("session_id").parquet(path)


def window_length(fs: Column, window_sec: float) -> Column:
    """Samples per window: floor(window_sec * fs)."""
    return F.floor(F.lit(float(window_sec)) * fs).cast("int")


def window_groups(samples: DataFrame, window_sec: float) -> DataFrame:
    """Raw samples grouped into fixed windows of each channel.

    Window w (from 1) holds positions (w-1)*n .. w*n-1 with
    n = floor(window_sec * fs).  The shuffle key includes the window, so a
    long recording spreads over many tasks and no group exceeds one window.
    Only windows with at least one row appear; ``last_idx`` is the largest
    position seen in the window.
    """
    check_window_sec(window_sec)
    n = window_length(F.col("fs"), window_sec)
    rows = (
        samples.select(*SAMPLE_COLUMNS)
        .withColumn("n", n)
        .withColumn("window_idx", (F.floor(F.col("sample_idx") / F.col("n")) + 1).cast("int"))
    )
    keys = ["session_id", "channel", "window_idx"]
    grouped = rows.groupBy(*keys).agg(
        F.min("subject").alias("subject"),
        F.min("file_name").alias("file_name"),
        F.min("channel_type").alias("channel_type"),
        F.min("fs").alias("fs"),
        F.min("n").alias("n"),
        F.max("sample_idx").alias("last_idx"),
        _entries().alias("_entries"),
    )
    base = ((F.col("window_idx") - 1) * F.col("n")).cast("long")
    return grouped.withColumn("samples", dense_array("_entries", base, F.col("n"))).drop("_entries")


def complete_windows(samples: DataFrame, window_sec: float) -> DataFrame:
    """Windows whose every position holds a non-null value (NaN allowed).

    A complete window always lies within its channel, so no channel-wide
    step is needed.
    """
    w = window_groups(samples, window_sec)
    return w.filter(null_count("samples") == 0)


def tumbling_windows(samples: DataFrame, window_sec: float = 6.0) -> DataFrame:
    """Numbered non-overlapping windows of every channel.

    A partial tail is dropped: window w exists only if the channel reaches
    position w*n - 1.  A window of which no row arrived has nulls only.
    ``complete`` is true when no element is null.
    """
    w = window_groups(samples, window_sec).select(*CHANNEL_KEY, "window_idx", "samples")
    # The windows a channel must have follow from its last position, a partial
    # aggregate with one row per channel.
    ends = samples.groupBy(*CHANNEL_KEY).agg(F.max("sample_idx").alias("_end"), window_length(F.min("fs"), window_sec).alias("n"))
    due = ends.withColumn("_last", F.floor((F.col("_end") + 1) / F.col("n")).cast("int")).filter("_last >= 1")
    due = due.select(*CHANNEL_KEY, "n", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("window_idx"))
    absent = F.array_repeat(F.lit(None).cast("double"), F.col("n"))
    w = due.join(w, [*CHANNEL_KEY, "window_idx"], "left").withColumn("samples", F.coalesce("samples", absent))
    return w.select(
        "session_id", "channel", "window_idx", "n",
        (null_count("samples") == 0).alias("complete"), "samples",
    )


def dropout_runs_from_signals(signals: DataFrame, t0: DataFrame) -> DataFrame:
    """Runs of missing samples per channel, with their start time.

    Runs are found with array functions on each channel: a run starts at a
    null element whose predecessor is not null, and ends before the next
    non-null element.
    """
    s = signals.select("session_id", "channel", "fs", "samples")
    flags = s.withColumn(
        "_starts",
        F.filter(
            F.sequence(F.lit(0), F.size("samples") - 1),
            lambda i: F.col("samples")[i].isNull()
            & ((i == 0) | F.col("samples")[F.greatest(i - 1, F.lit(0))].isNotNull()),
        ),
    ).withColumn(
        "_ends",
        F.filter(
            F.sequence(F.lit(0), F.size("samples") - 1),
            lambda i: F.col("samples")[i].isNull()
            & ((i == F.size("samples") - 1) | F.col("samples")[F.least(i + 1, F.size("samples") - 1)].isNotNull()),
        ),
    )
    runs = flags.filter(F.size("samples") > 0).select(
        "session_id", "channel", "fs",
        F.explode(F.arrays_zip(F.col("_starts").alias("s"), F.col("_ends").alias("e"))).alias("r"),
    )
    runs = runs.select(
        "session_id", "channel", "fs",
        F.col("r.s").cast("long").alias("start_idx"),
        (F.col("r.e") - F.col("r.s") + 1).cast("long").alias("length"),
    )
    joined = runs.join(t0, CHANNEL_KEY, "left")
    start_at = F.timestamp_micros(
        (F.col("t0_us") + F.round(F.col("start_idx") / F.col("fs") * 1_000_000)).cast("long")
    )
    return joined.select("session_id", "channel", "start_idx", "length", start_at.alias("start_at"))


# Sample positions per block when dropout runs are found from rows.
RUN_BLOCK = 65536


def dropout_runs(samples: DataFrame, block: int = RUN_BLOCK) -> DataFrame:
    """Runs of missing samples (absent rows or null values; NaN is a value) per channel.

    Found from the rows, without building channel arrays: positions holding a
    value are grouped in blocks of ``block`` positions, so no task holds more
    than one block of a channel however long or hot it is.  A run is a gap
    between consecutive valued positions: gaps inside a block come from a
    window over that block, gaps across blocks from one summary row per
    block, and the run after the last valued position from the channel's
    length (largest position plus one, over all its rows).
    """
    key = [*CHANNEL_KEY, "_blk"]
    valued = (samples.filter(F.col("value").isNotNull())
              .select(*CHANNEL_KEY, "sample_idx", F.floor(F.col("sample_idx") / block).alias("_blk"))
              .repartition(*key).distinct())
    prev = F.lag("sample_idx").over(Window.partitionBy(*key).orderBy("sample_idx"))
    inner = valued.withColumn("_prev", prev).filter(F.col("sample_idx") - F.col("_prev") > 1).select(
        *CHANNEL_KEY, (F.col("_prev") + 1).alias("start_idx"), (F.col("sample_idx") - F.col("_prev") - 1).alias("length"))
    blocks = valued.groupBy(*key).agg(F.min("sample_idx").alias("_lo"), F.max("sample_idx").alias("_hi"))
    before = F.lag("_hi").over(Window.partitionBy(*CHANNEL_KEY).orderBy("_blk"))
    across = blocks.withColumn("_prev", F.coalesce(before, F.lit(-1))).filter(
        F.col("_lo") - F.col("_prev") > 1).select(
        *CHANNEL_KEY, (F.col("_prev") + 1).alias("start_idx"), (F.col("_lo") - F.col("_prev") - 1).alias("length"))
    t0 = F.unix_micros(F.col("recorded_at")) - F.round(F.col("sample_idx") / F.col("fs") * 1_000_000).cast("long")
    ends = samples.groupBy(*CHANNEL_KEY).agg(
        (F.max("sample_idx") + 1).alias("_n"), F.min("fs").alias("fs"), F.min(t0).alias("t0_us"))
    last = blocks.groupBy(*CHANNEL_KEY).agg(F.max("_hi").alias("_last"))
    tail_from = F.coalesce(F.col("_last"), F.lit(-1)) + 1
    tail = ends.join(last, CHANNEL_KEY, "left").filter(tail_from < F.col("_n")).select(
        *CHANNEL_KEY, tail_from.alias("start_idx"), (F.col("_n") - tail_from).alias("length"))
    runs = inner.unionByName(across).unionByName(tail)
    starts = ends.select(*CHANNEL_KEY, "fs", "t0_us")
    start_at = F.timestamp_micros(
        (F.col("t0_us") + F.round(F.col("start_idx") / F.col("fs") * 1_000_000)).cast("long"))
    return runs.join(starts, CHANNEL_KEY).select(
        *CHANNEL_KEY, F.col("start_idx").cast("long"), F.col("length").cast("long"), start_at.alias("start_at"))


def channel_start_times(samples: DataFrame) -> DataFrame:
    """Recording start per channel: recorded_at - sample_idx / fs of a row.

    Every row of a channel gives the same start, so the smallest is taken;
    the aggregate is partial per task and tiny after the shuffle.
    """
    us = F.unix_micros(F.col("recorded_at")) - F.round(F.col("sample_idx") / F.col("fs") * 1_000_000).cast("long")
    return samples.groupBy(*CHANNEL_KEY).agg(F.min(us).alias("t0_us"))


def quality_report(samples: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Per session and channel: rows, repeats, absent, null, NaN and late counts.

    Rows sharing (session, channel, sample_idx) are exact copies, so a
    distinct row is a distinct position.  The samples are shuffled on the
    position first, so even a channel holding a large share of the rows is
    spread over many tasks; the per-channel step then combines partial
    counts map-side and shuffles one row per channel and task.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / 1_000_000.0
    per_pos = samples.groupBy(*CHANNEL_KEY, "sample_idx").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("value", ignorenulls=False).alias("value"),
        F.max(delay).alias("delay"),
    )
    out = per_pos.groupBy(*CHANNEL_KEY).agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        (F.max("sample_idx") + 1).alias("n_positions"),
        (F.max("sample_idx") + 1 - F.count(F.lit(1))).alias("n_absent"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan("value"), 1)).alias("n_nan"),
        F.count(F.when(F.col("delay") > late_after, 1)).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
    )
    return out.select(*CHANNEL_KEY, *[F.col(c).cast("long") for c in
                                     ["n_rows", "n_repeats", "n_positions", "n_absent", "n_null", "n_nan", "n_late"]],
                      F.col("max_delay_s").cast("double"))


# Plain SQL of the per-channel stream quality counts, over a view named
# eeg_samples; the tests run it in DuckDB and compare.
QUALITY_REPORT_SQL = """
WITH pos AS (SELECT session_id, channel, sample_idx, count(*) AS copies, any_value(value) AS value,
                    max(epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS delay
             FROM eeg_samples GROUP BY session_id, channel, sample_idx)
SELECT session_id, channel, sum(copies)::BIGINT AS n_rows, (sum(copies) - count(*))::BIGINT AS n_repeats,
       max(sample_idx) + 1 AS n_positions, max(sample_idx) + 1 - count(*) AS n_absent,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE delay > 60) AS n_late, max(delay) AS max_delay_s
FROM pos GROUP BY session_id, channel
"""


# Plain SQL of the dropout runs (gaps between valued positions, the channel's
# length closing the last one), over a view named eeg_samples.
DROPOUT_RUNS_SQL = """
WITH chan AS (SELECT session_id, channel, max(sample_idx) + 1 AS n, min(fs) AS fs,
                     min(epoch_us(recorded_at) - round(sample_idx / fs * 1e6)::BIGINT) AS t0
              FROM eeg_samples GROUP BY session_id, channel),
     v AS (SELECT DISTINCT session_id, channel, sample_idx FROM eeg_samples WHERE value IS NOT NULL
           UNION ALL SELECT session_id, channel, n FROM chan),
     g AS (SELECT *, lag(sample_idx, 1, -1) OVER (PARTITION BY session_id, channel ORDER BY sample_idx) AS prev FROM v)
SELECT g.session_id, g.channel, prev + 1 AS start_idx, sample_idx - prev - 1 AS length,
       make_timestamp(t0 + round((prev + 1) / fs * 1e6)::BIGINT) AS start_at
FROM g JOIN chan USING (session_id, channel) WHERE sample_idx - prev > 1
"""
