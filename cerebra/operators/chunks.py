"""Conditioning of channels of any length in overlapping chunks.

Samples are gathered into dense blocks first; a task then holds the blocks of
one chunk, never a whole long channel.  The band-pass filter reaches half its
length to both sides, so a chunk that reads that much more gives the same
result as the whole channel.  Fourier resampling has no such limit: in
channels of several chunks a short interpolation kernel stands for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerebra.functions import dsp
from cerebra.functions.columns import is_task_file
from cerebra.operators.signals import CHANNEL_KEY
from cerebra.operators.spectral import PSD_FMAX, PSD_FMIN, TARGET_FS

# An hour of samples at the target rate.
CHUNK_SAMPLES = 921_600
BLOCK_SAMPLES = 65_536


def dense_blocks(samples: DataFrame, size: int = BLOCK_SAMPLES) -> DataFrame:
    """(session_id, channel, block, fs, samples, last, n_valid): the samples of positions block * size and on, in order.

    Repeated rows count once.  ``n_valid`` counts the values that are neither
    null nor NaN, ``last`` is the greatest position; a block with gaps is shorter.
    """
    rows = samples.select(*CHANNEL_KEY, "fs", "sample_idx", F.expr(f"sample_idx div {size}").alias("block"), "value")
    # Repeats are exact copies, so one value for each position is left.
    entries = F.array_sort(F.collect_set(F.struct("sample_idx", "value")))
    found = rows.groupBy(*CHANNEL_KEY, "block").agg(F.min("fs").alias("fs"), F.max("sample_idx").alias("last"), entries["value"].alias("samples"))
    return found.withColumn("n_valid", F.size(F.filter("samples", lambda v: v.isNotNull() & ~F.isnan(v))))


def channel_extents(blocks: DataFrame, target: float = TARGET_FS, chunk: int = CHUNK_SAMPLES) -> DataFrame:
    """Per channel: fs, n (samples), n_valid, n_out (samples at the target rate) and chunks."""
    found = blocks.groupBy(*CHANNEL_KEY).agg(F.min("fs").alias("fs"), (F.max("last") + 1).alias("n"), F.sum("n_valid").alias("n_valid"))
    return found.withColumn("n_out", F.rint(target / F.col("fs") * F.col("n")).cast("long")).withColumn(
        "chunks", F.greatest(F.ceil(F.col("n_out") / chunk), F.lit(1)).cast("int"))


def conditioned_piece(x: np.ndarray, offset: int, n: int, fs: float, target: float, first: int, end: int,
                      lo: float, hi: float) -> np.ndarray:
    """Samples ``first`` to ``end`` of a conditioned channel of ``n`` samples, of which ``x`` holds those from ``offset`` on."""
    kernel = dsp.cached_kernel(target, lo, hi)
    reach, n_out = len(kernel) // 2, dsp.resample_length(n, fs, target)
    a, b = max(first - reach, 0), min(end + reach, n_out)
    if fs == target:
        y = x[a - offset:b - offset]
    else:
        left, _, old, new, start = dsp.resample_grid(n, fs, target)
        at = (start + np.arange(a, b)) * (old / new) - left  # where whole-channel resampling takes its samples
        before, after = (dsp.SINC_SAMPLES + 2) * (offset == 0), (dsp.SINC_SAMPLES + 2) * (offset + len(x) == n)
        y = dsp.interpolate(dsp.odd_reflect_pad(x, before, after), at - offset + before, min(0.5, 0.5 * target / fs))
    y = dsp.odd_reflect_pad(y, reach - (first - a), reach - (b - end))
    return dsp.fft_convolve(y, kernel)[2 * reach:2 * reach + end - first]


def conditioned_chunks(samples: DataFrame, target: float = TARGET_FS, lo: float = PSD_FMIN, hi: float = PSD_FMAX,
                       chunk: int = CHUNK_SAMPLES, block: int = BLOCK_SAMPLES) -> tuple[DataFrame, DataFrame]:
    """EEG channels of task recordings, resampled and band-passed, in chunks that overlap by the filter's length.

    Returns the chunks (session_id, channel, chunk, first_position, n_samples,
    approximate, samples) and the channels left out, as they lack samples
    (session_id, channel, n_samples, n_missing).  Chunk i, from 1, holds ``chunk``
    samples and half the filter's length more on both sides.  ``approximate``
    marks channels of several chunks that had to be resampled; all others equal
    the channel conditioned as a whole.
    """
    reach = len(dsp.bandpass_kernel(target, lo, hi)) // 2
    blocks = dense_blocks(samples.where((F.col("channel_type") == "eeg") & is_task_file("file_name")), block)
    extents = channel_extents(blocks, target, chunk)
    gaps = extents.where("n_valid < n").select(*CHANNEL_KEY, F.col("n").alias("n_samples"), (F.col("n") - F.col("n_valid")).alias("n_missing"))

    # The blocks that each chunk reads: twice the filter's reach, the interpolation kernel and rounding.
    whole = extents.where("n_valid = n").select(*CHANNEL_KEY, "n", "n_out", "chunks", "fs", F.explode(F.sequence(F.lit(1), "chunks")).alias("chunk"))
    rate, margin = F.col("fs") / target, 2 * reach + 2
    first = F.floor(((F.col("chunk") - 1) * chunk - margin) * rate) - dsp.SINC_SAMPLES - 2
    last = F.ceil((F.col("chunk") * chunk + margin) * rate) + dsp.SINC_SAMPLES + 2
    ends = (F.greatest(first, F.lit(0)), F.least(last, F.col("n") - 1))
    needs = whole.withColumn("block", F.explode(F.sequence(*(F.floor(e / block) for e in ends)))).drop("fs")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        n, n_out, chunks, i, fs, session, channel = (table[c][0].as_py() for c in ("n", "n_out", "chunks", "chunk", "fs", *CHANNEL_KEY))
        x = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in table["samples"].chunks])
        a, b = max((i - 1) * chunk - reach, 0), min(i * chunk + reach, n_out)
        if chunks == 1:
            y = dsp.condition(x, fs, target, lo, hi)[0]
        else:
            y = conditioned_piece(x, table["block"][0].as_py() * block, n, fs, target, a, b, lo, hi)
        return pa.table({"session_id": [session], "channel": [channel], "chunk": pa.array([i], pa.int32()), "first_position": [a],
                         "n_samples": [len(y)], "approximate": [fs != target and chunks > 1], "samples": [y]})

    chunks = blocks.select(*CHANNEL_KEY, "block", "fs", "samples").join(needs, [*CHANNEL_KEY, "block"]).groupBy(*CHANNEL_KEY, "chunk").applyInArrow(
        run, "session_id long, channel string, chunk int, first_position long, n_samples long, approximate boolean, samples array<double>")
    return chunks, gaps
