"""Stretches of text that repeat themselves with a fixed period."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerebra.llm.words import SPACES, find_words, mix, text_blocks

# A run has this many words at least, and this many periods.
RUN_WORDS = 6
RUN_PERIODS = 4
# Periods below this are found by comparing each word with the one a period later.  A power of two.
LAG_SCANS = 8

Runs = Iterator[tuple[int, int, int]]


def _short_runs(words: np.ndarray) -> Runs:
    """(first, end, lag) of runs with lags below LAG_SCANS."""
    for lag in range(1, min(LAG_SCANS, len(words))):
        same = np.zeros(len(words) - lag + 2, bool)
        np.equal(words[lag:], words[:-lag], out=same[1:-1])
        edges = np.flatnonzero(same[1:] != same[:-1])
        first, end = edges[::2], edges[1::2] + lag
        long = end - first >= max(RUN_WORDS, RUN_PERIODS * lag)
        yield from zip(first[long].tolist(), end[long].tolist(), [lag] * int(long.sum()))


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """Words from ``at`` on (step 1) or before it (step -1) that equal the ones ``lag`` later, up to the first that doesn't."""
    total, size = 0, 64
    while True:  # ever larger pieces, so that the work is in proportion to the stretch
        low = at + total if step > 0 else max(at - total - size, 0)
        high = min(at + total + size, len(words) - lag) if step > 0 else at - total
        if low >= high:
            return total
        differ = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differ):
            return total + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        total, size = total + high - low, size * 2


def _long_runs(words: np.ndarray, longest: int) -> Runs:
    """(first, end, lag) of runs with lags from LAG_SCANS on, in texts of up to ``longest`` words.

    A scale w looks for periods from w to 2w.  It takes hashes of 2w words and
    marks those that are the least of some window of w.  A run of four periods
    holds a whole such window and the same window one period later, so equal
    marks follow each other at the distance of its period.
    """
    grams, scale = words, 1
    while RUN_PERIODS * scale <= longest:
        if len(grams) > scale:
            grams = mix(grams[:-scale] * np.uint64(0xD6E8FEB86659FD93) + grams[scale:])  # of twice as many words
        if scale >= LAG_SCANS and len(grams) >= scale:
            least, width = grams, 1
            while width < scale:
                least, width = np.minimum(least[:-width], least[width:]), width * 2
            most, width = np.concatenate([np.zeros(scale - 1, np.uint64), least, np.zeros(scale - 1, np.uint64)]), 1
            while width < scale:
                most, width = np.maximum(most[:-width], most[width:]), width * 2
            marks = np.flatnonzero(most == grams)
            marks = marks[np.argsort(grams[marks], kind="stable")]
            lags = np.diff(marks)
            seeds = np.flatnonzero((grams[marks[1:]] == grams[marks[:-1]]) & (lags >= scale) & (lags < 2 * scale))
            seeds = seeds[np.lexsort((marks[seeds], lags[seeds]))]
            end, last = 0, 0
            for at, lag in zip(marks[seeds].tolist(), lags[seeds].tolist()):
                if lag == last and at < end:
                    continue  # in the stretch just measured
                first, end, last = at - _matching(words, at, lag, -1), at + _matching(words, at, lag, 1), lag
                if end + lag - first >= max(RUN_WORDS, RUN_PERIODS * lag):
                    yield first, end + lag, lag
        scale *= 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (first, end, period) of all runs in an array of word hashes, by first word, then period.

    ``longest`` bounds the length of a run.
    """
    periods: dict[tuple[int, int], int] = {}
    for runs in (_short_runs(words), _long_runs(words, longest)):
        for first, end, lag in runs:  # multiples of a period give the same stretch
            periods[first, end] = min(lag, periods.get((first, end), lag))
    found = sorted((first, lag, end) for (first, end), lag in periods.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs in each text of ``docs`` (doc_id, text), and the text with one period of each.

    Words are separated by white space.  A run is a stretch of words with
    smallest period p, in which words p apart are equal, of at least RUN_WORDS
    words and RUN_PERIODS periods, that cannot be extended.  Returns doc_id,
    n_words, runs (start, length and period in words, by start, then period) and
    collapsed: the words joined by single spaces, without those that a run
    holds after its first period.

    A row for each row of ``docs``, repeated rows and rows without doc_id
    included; null and empty texts have no words.  Other columns are ignored.
    A task holds a few megabytes of texts at a time, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = find_words(texts, SPACES)
            sizes = np.diff(words.bounds)
            # A word of its own after each text keeps runs inside texts.
            stops = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
            runs = find_runs(np.insert(words.hashes, words.bounds[1:], stops), int(sizes.max(initial=0)))
            starts = words.bounds[:-1] + np.arange(len(texts))
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            first, end, period = runs[:, 0] - starts[owner], runs[:, 1] - starts[owner], runs[:, 2]
            limits = np.searchsorted(owner, np.arange(len(texts) + 1))
            collapsed = []
            for text, size, a, b in zip(texts, sizes, limits, limits[1:]):
                kept = text.split()
                if a < b:
                    change = np.zeros(size + 1, np.int64)
                    np.add.at(change, first[a:b] + period[a:b], 1)
                    np.add.at(change, end[a:b], -1)
                    kept = compress(kept, np.cumsum(change[:-1]) == 0)
                collapsed.append(b" ".join(kept))
            found = pa.StructArray.from_arrays([pa.array(first), pa.array(end - first), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), found),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
