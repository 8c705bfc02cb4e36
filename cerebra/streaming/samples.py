"""Structured Streaming jobs over the sample stream.

The stream carries sample rows (the ``eeg_samples`` schema) in arrival
order.  Exact re-sent copies share every column, ``received_at`` included,
so de-duplication is keyed on (session, channel, position, received_at).
Every key is remembered unless a watermark is given: a site that was offline
for hours loses no samples.  Keep this state in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), as it grows with the stream.

Results are kept in versioned status tables: each micro-batch appends its
changed rows under ``batch_id=<n>`` (overwriting that folder if a batch is
replayed after a failure), and readers take the newest version per key.
Together with the checkpoint this gives exactly-once results across stops
and restarts without rewriting whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cerebra.functions.columns import is_task_file
from cerebra.operators import signals as sig
from cerebra.operators import spectral as sp

SAMPLE_SCHEMA = (
    "session_id bigint, subject string, file_name string, channel string, channel_type string, fs double, "
    "sample_idx bigint, value double, recorded_at timestamp, received_at timestamp"
)
SAMPLE_KEY = ["session_id", "channel", "sample_idx"]


def sample_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Sample rows arriving as Parquet files in ``landing``."""
    return (spark.readStream.schema(SAMPLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def deduplicated(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each re-sent row once, however late it arrives.

    With ``watermark``, state older than that is dropped, and so are rows received before it.
    """
    if watermark:
        stream = stream.withWatermark("received_at", watermark)
    return stream.dropDuplicates([*SAMPLE_KEY, "received_at"])


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- versioned status tables

def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as version ``batch_id`` of a status table."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key of a status table."""
    rows = spark.read.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------- jobs

def ingest_samples(stream: DataFrame, table: str, checkpoint: str, watermark: str | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Append each distinct sample once to a Parquet table partitioned by session.

    The file sink commits every micro-batch atomically through its log, so
    a restart from the checkpoint neither loses nor repeats rows.
    """
    writer = (deduplicated(stream, watermark).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).partitionBy("session_id").outputMode("append"))
    return _run(writer, available_now)


def read_sample_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested sample table with the stream's column types.

    The table is partitioned by session, and partition values are read back
    with inferred types, so every column is cast to the declared schema.
    """
    cols = [tuple(c.split(" ")) for c in SAMPLE_SCHEMA.split(", ")]
    return spark.read.parquet(table).select(*[F.col(name).cast(kind).alias(name) for name, kind in cols])


def _status_writer(agg: DataFrame, status: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, status, batch_id)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    return _run(writer, available_now)


def late_rows(stream: DataFrame, status: str, checkpoint: str, bound_s: float = 600.0,
              watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Per session: distinct rows, rows later than ``bound_s`` and the first late arrival."""
    rows = deduplicated(stream, watermark)
    delay = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    late = delay > F.lit(int(bound_s * 1_000_000))
    agg = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(late.cast("long")).alias("n_late"),
        F.min(F.when(late, F.col("received_at"))).alias("first_late_at"),
    )
    return _status_writer(agg, status, checkpoint, available_now)


def session_progress(stream: DataFrame, status: str, checkpoint: str, watermark: str | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Per session and channel: distinct rows, furthest position, latest times."""
    rows = deduplicated(stream, watermark)
    agg = rows.groupBy("session_id", "channel").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.max("sample_idx").alias("max_sample_idx"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return _status_writer(agg, status, checkpoint, available_now)


def null_runs(nulls: DataFrame, block: int = sig.RUN_BLOCK) -> DataFrame:
    """Maximal runs of consecutive positions among (session, channel, sample_idx) rows.

    Positions are grouped in blocks of ``block``: within a block, position
    minus its rank is constant along a run (gaps and islands), so no task
    holds more than one block of a channel.  Pieces that end at a block's
    last position and continue at the next block's first are then joined,
    working on one small row per piece.
    """
    key = ["session_id", "channel", "_blk"]
    rows = nulls.select("session_id", "channel", "sample_idx").withColumn(
        "_blk", F.floor(F.col("sample_idx") / block)).repartition(*key)
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("sample_idx"))
    pieces = rows.withColumn("_g", F.col("sample_idx") - rank).groupBy(*key, "_g").agg(
        F.min("sample_idx").alias("start_idx"), F.max("sample_idx").alias("end_idx"))
    order = Window.partitionBy("session_id", "channel").orderBy("start_idx")
    starts_new = F.coalesce(F.col("start_idx") != F.lag("end_idx").over(order) + 1, F.lit(True))
    numbered = pieces.withColumn("_run", F.sum(starts_new.cast("long")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("session_id", "channel", "_run").agg(
        F.min("start_idx").alias("start_idx"), (F.max("end_idx") - F.min("start_idx") + 1).alias("length")
    ).drop("_run")


def dropout_alerts(stream: DataFrame, work: str, checkpoint: str, min_len: int = 10,
                   watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Runs of null values of at least ``min_len`` positions, kept current as rows arrive.

    Null-valued positions are kept in ``work``/nulls (partitioned by
    session); each micro-batch recomputes the runs of only the channels it
    touched and stores them as a new version of ``work``/alerts.
    """
    spark = stream.sparkSession
    nulls_path, alerts_path = f"{work}/nulls", f"{work}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("value").isNull()).select(*SAMPLE_KEY).distinct()
        new.write.mode("overwrite").parquet(f"{nulls_path}/batch_id={batch_id}")
        touched = batch.select("session_id", "channel").distinct()
        known = spark.read.parquet(nulls_path).select(*SAMPLE_KEY).distinct()
        mine = known.join(touched, ["session_id", "channel"], "left_semi")
        runs = null_runs(mine).filter(F.col("length") >= min_len)
        # One row per run; a channel touched but left without long runs gets a
        # marker row with a null start, so its older runs are superseded.
        marked = touched.join(runs, ["session_id", "channel"], "left")
        write_version(marked.select("session_id", "channel", "start_idx", "length"), alerts_path, batch_id)

    writer = (deduplicated(stream, watermark).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return _run(writer, available_now)


def read_dropout_alerts(spark: SparkSession, work: str) -> DataFrame:
    """Runs of each channel's newest version (one row per run)."""
    rows = spark.read.parquet(f"{work}/alerts")
    newest = rows.groupBy("session_id", "channel").agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(newest, ["session_id", "channel", "batch_id"])
    return current.filter(F.col("start_idx").isNotNull()).select(
        "session_id", "channel", F.col("start_idx").cast("long"), F.col("length").cast("long"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_windows(spark: SparkSession, work: str) -> DataFrame:
    """Finalized windows (each once)."""
    return spark.read.parquet(f"{work}/windows").drop("batch_id")


def store_task_rows(stream: DataFrame, work: str, checkpoint: str, watermark: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the rows of task EEG channels in ``work``/rows, one folder per micro-batch, for ``finalize_windows``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        picked = batch.filter((F.col("channel_type") == "eeg") & is_task_file("file_name"))
        write_version(picked.select(*sig.SAMPLE_COLUMNS), f"{work}/rows", batch_id)

    writer = (deduplicated(stream, watermark).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    return _run(writer, available_now)


def finalize_windows(spark: SparkSession, work: str, bands: list[tuple[str, float, float]],
                     ended: DataFrame | None = None, window_sec: float = 6.0) -> None:
    """Append the band powers of each complete 6 s window of the sessions that have ended, once each.

    Any later row may bring a new channel, so only the end of a session tells
    which channels its windows need.  ``ended`` (session_id) lists the sessions
    that get no more rows; without it the whole stream has ended.  A window is
    complete if every position of every channel of its session holds a value:
    its Welch band powers (raw channel, own rate) are averaged over channels and
    appended to ``work``/windows.  Windows that are there already are left out.
    """
    out_path = f"{work}/windows"
    rows = spark.read.parquet(f"{work}/rows").select(*sig.SAMPLE_COLUMNS)
    if ended is not None:
        rows = rows.join(ended.select("session_id"), "session_id", "left_semi")
    version = 0
    if _exists(spark, out_path):
        done = spark.read.parquet(out_path)
        version = (done.agg(F.max("batch_id")).first()[0] or 0) + 1
    channels = rows.groupBy("session_id").agg(F.countDistinct("channel").alias("n_channels"))
    filled = sig.window_groups(rows, window_sec).withColumn("complete", sig.null_count("samples") == 0)
    agg = filled.groupBy("session_id", "window_idx").agg(
        F.sum(F.col("complete").cast("int")).alias("_complete")).join(channels, "session_id")
    ready = agg.filter(F.col("_complete") == F.col("n_channels")).select("session_id", "window_idx", "n_channels")
    if version:
        ready = ready.join(done.select("session_id", "window_idx"), ["session_id", "window_idx"], "left_anti")
    spectra = sp.window_spectra(filled.join(ready, ["session_id", "window_idx"], "left_semi"), "overlap")
    per = sp.band_power_columns(spectra, bands, "integral")
    powers = per.groupBy("session_id", "window_idx").agg(*[F.avg(c).alias(c) for c in ("theta", "alpha", "beta")])
    write_version(ready.join(powers, ["session_id", "window_idx"]).select(
        "session_id", "window_idx", F.col("n_channels").cast("int"),
        F.col("theta").alias("theta_power"), F.col("alpha").alias("alpha_power"),
        F.col("beta").alias("beta_power"),
        (F.col("theta") / F.greatest(F.col("beta"), F.lit(1e-12))).alias("theta_beta_ratio"),
    ), out_path, version)
