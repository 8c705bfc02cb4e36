"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.components import connected_components
from cerebra.llm.words import text_blocks
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), 42)).astype(np.int64))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    lanes = hashes.view(np.uint8).reshape(n, 8) + _LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as long), a row for each row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """2**(radius + 1) - 1 masks of which one at least hides any ``radius`` bits.

    Each of the 64 bits gets a non-zero vector of radius + 1 binary digits; a
    mask keeps the bits whose vector has an odd product with the mask's own
    vector.  Any ``radius`` vectors leave a non-zero vector orthogonal to all
    of them, whose mask hides these bits.
    """
    n = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(64) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a bucket that a chain of steps of ``radius`` bits connects.

    A breadth-first search: every fingerprint reached is compared with those
    not reached so far, so a dense bucket takes few comparisons and gives at
    most one link for each fingerprint.
    """
    left, queue = prints[1:], [prints[0]]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(np.bitwise_xor(left, at).view(np.uint64)) <= radius
        if near.any():
            found, left = left[near], left[~near]
            queue.extend(found)
            yield np.full(len(found), at), found


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values at ``radius`` bits or fewer into components."""
    masks = [_signed(m) for m in covering_masks(radius)]
    keys = F.array(*(F.struct(F.lit(i).cast("short").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))
    dealt = prints.select("fingerprint", F.explode(keys).alias("k")).select("k.*", "fingerprint")
    dealt = dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None  # the last bucket of a batch may go on in the next

        def links(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            bucket = np.concatenate(parts)
            for a, b in spanning_links(bucket, radius):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            mask, bits, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "bits", "fingerprint"))
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(bits) != 0)) + 1
            cuts = np.concatenate([[0], cuts, [len(bits)]])
            for i in np.flatnonzero((np.diff(cuts) > 1) | (np.arange(len(cuts) - 1) == 0) | (cuts[1:] == len(bits))):
                first, end = cuts[i], cuts[i + 1]
                if first == end:
                    continue
                if held and key != (mask[first], bits[first]):
                    yield from links(held)
                    held = []
                held, key = [*held, prints[first:end]], (mask[first], bits[first])
        if held:
            yield from links(held)

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id), a row for each row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of fingerprints at
    ``radius`` bits or fewer reaches, the document itself included.  Null and
    empty texts have fingerprint 0 and are linked like any other.  A row
    without doc_id gets the smallest doc_id of its component, or null if no row
    there has one.  Repeated rows stay.  Equal fingerprints are joined into one
    class before the search, so copies cost one row each.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(classes, radius)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(components, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each component of near duplicates.

    All columns are kept.  Rows without doc_id stay; rows that repeat a doc_id stay or go together.
    """
    found = near_duplicates(docs, shingle_words, radius)
    later = found.where("doc_id > component_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later_id"], "left_anti")
