"""Removal of passages that an earlier document already holds, word for word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.words import SPACES, find_words, minimum_positions, mix, ngrams, text_blocks
from cerebra.sources.tables import read_table

# Words that must repeat in a row.
WINDOW_WORDS = 13
# Words in an anchor.
ANCHOR_WORDS = 5
# Frequent anchors are looked for in this share of the documents ...
SAMPLE = 0.01
# ... where they have at least so many fragments.
FREQUENT_FRAGMENTS = 16
# The most frequent anchors, up to this number, are spread over tasks; any other has less than one fragment in so many.
MOST_FREQUENT = 10_000

_WINDOW = np.dtype(np.uint64)


def _fragments(docs: DataFrame, length: int, frequent: np.ndarray, single: bool = False) -> DataFrame:
    """Windows of ``length`` words with the anchor they select, without those of ``frequent`` anchors.

    A window selects the smallest anchor hash in it, so equal windows of any
    two documents have the same anchor.  Neighbouring windows mostly share one:
    a row holds such a run, with a hash of 64 bits for each window.  With
    ``single`` there are only the windows of frequent anchors, a row for each.
    """
    anchor_words = min(ANCHOR_WORDS, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = find_words(texts, SPACES)
            anchors, windows = ngrams(words.hashes, anchor_words), ngrams(words.hashes, length)
            if not len(windows):
                continue
            at = minimum_positions(anchors, length - anchor_words + 1)
            row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            inside = row[:len(windows)] == row[length - 1:]
            new = np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:len(windows)] != row[:len(windows) - 1])])
            often = np.isin(anchors[at[new]], frequent)[np.cumsum(new) - 1]
            keep = np.flatnonzero(inside & (often == single))
            first = keep if single else keep[new[keep] | np.concatenate([[True], np.diff(keep) > 1])[:len(keep)]]
            offsets = np.append(np.searchsorted(keep, first), len(keep)).astype(np.int32) * _WINDOW.itemsize
            data = windows[keep].astype(_WINDOW)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors[at[first]].view(np.int64)), rows.column("doc_id").take(pa.array(row[first])),
                pa.array(first - words.bounds[row[first]]),
                pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
            ], ["anchor", "doc_id", "first", "windows"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        run, "anchor long, doc_id long, first long, windows binary")


def _frequent_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Anchors with so many fragments that one task should not have them all."""
    found = _fragments(docs.sample(SAMPLE, seed=1), length, np.zeros(0, np.uint64)).groupBy("anchor").count()
    found = found.where(F.col("count") >= FREQUENT_FRAGMENTS).orderBy(F.desc("count")).limit(MOST_FREQUENT).toArrow()
    return found["anchor"].to_numpy().view(np.uint64)


def _frequent_spans(docs: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """``repeated_spans`` of the windows around frequent anchors, a row for each window."""
    windows = _fragments(docs, length, frequent, single=True)
    earliest = windows.groupBy("anchor", "windows").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    # Joined by a struct, not by the grouping columns: the groups are dealt anew, so that Spark can split a window with many rows.
    key = F.struct("anchor", "windows").alias("key")
    earliest = earliest.where("earliest < latest").select(key, "earliest")
    return windows.select(key, "doc_id", "first").join(earliest, "key").where("doc_id > earliest").select(
        "doc_id", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, first, last): runs of windows, by first word, that also start in a document of smaller doc_id."""
    frequent = _frequent_anchors(docs, length)
    dealt = _fragments(docs, length, frequent).repartition("anchor").sortWithinPartitions("anchor", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # First document of each window around the last anchor, which may go on in the next batch.
        last, seen, seen_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc, first = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "first"))
            if anchor[0] != last:
                seen, seen_doc = seen[:0], seen_doc[:0]
            column = batch.column("windows")
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // _WINDOW.itemsize
            data = np.frombuffer(column.buffers()[2], _WINDOW, offsets[-1])[offsets[0]:]
            sizes = np.diff(offsets)
            same = anchor[1:] == anchor[:-1]
            shared = np.concatenate([[len(seen) > 0], same]) | np.concatenate([same, [True]])
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes) + first[row]
            pick = shared[row]
            row, at = row[pick], at[pick]
            key = mix(anchor[row].view(np.uint64) + data[pick] * np.uint64(0x9E3779B97F4A7C15))
            keys, docs_ = np.concatenate([seen, key]), np.concatenate([seen_doc, doc[row]])
            distinct, where, back = np.unique(keys, return_index=True, return_inverse=True)  # the first has the smallest doc_id
            again = np.flatnonzero((docs_ > docs_[where][back])[len(seen):])
            if len(again):
                row_, at_ = row[again], at[again]
                edge = np.concatenate([[True], (np.diff(row_) != 0) | (np.diff(at_) != 1)])
                end = np.append(edge[1:], True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row_[edge]]), pa.array(at_[edge]), pa.array(at_[end])], ["doc_id", "first", "last"])
            of_last = np.concatenate([np.full(len(seen), anchor[-1] == last), anchor[row] == anchor[-1]])
            keep = where[of_last[where]]
            last, seen, seen_doc = anchor[-1], keys[keep], docs_[keep]

    spans = dealt.mapInArrow(run, "doc_id long, first long, last long")
    return spans.union(_frequent_spans(docs, length, frequent)) if len(frequent) else spans


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text), a row for each row of ``docs`` (doc_id, text).

    ``text`` has the words, joined by one space, that no window of ``length``
    words covers which also starts in a document of smaller doc_id.  Windows are
    judged on the input.  Null and empty texts have no words; rows without
    doc_id neither lose words nor make others lose any.  Rows that repeat a
    doc_id are one document: a span found in one goes from all.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            kept, total, removed = [], [], []
            for text, first, last in zip(texts, rows.column("first").to_pylist(), rows.column("last").to_pylist()):
                words = text.split()
                stays = np.zeros(len(words) + length, np.int32)
                if first:
                    np.add.at(stays, first, 1)
                    np.add.at(stays, np.minimum(np.array(last) + length, len(stays) - 1), -1)
                left = np.cumsum(stays)[:len(words)] == 0
                kept.append(b" ".join(compress(words, left)) if first else b" ".join(words))
                total.append(len(words))
                removed.append(len(words) - int(left.sum()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, how many an earlier document already has, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
