"""Benchmark passages inside training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.rows import row_key, without_rows
from cerebra.llm.words import NOT_ALPHANUMERIC, find_words, minimum_positions, ngrams, text_blocks
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

# Words of a benchmark item that must follow one another in a document to count as a leak.
WINDOW_WORDS = 10
# Words in a fingerprint.
SEED_WORDS = 5
# Bits of the filter that holds the benchmark's fingerprints: 8 MB for a benchmark of any size.
FILTER_BITS = 1 << 26

_WINDOW = pa.struct([("length", pa.int16()), ("first", pa.int64()), ("seed", pa.int64()), ("window", pa.int64())])
_SCHEMA = ("id string, row_key long, n_words long, "
           "windows array<struct<length: smallint, first: bigint, seed: bigint, window: bigint>>")


def _windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``length`` words and the fingerprint it selects, the smallest in it.

    Equal windows select equal fingerprints, so any shared span of ``length``
    words is found through a shared fingerprint.
    """
    seeds = ngrams(hashes, min(SEED_WORDS, length))
    return ngrams(hashes, length), seeds[minimum_positions(seeds, length - min(SEED_WORDS, length) + 1)]


def _scan(df: DataFrame, lengths: list[int] | None, bits: object = None) -> DataFrame:
    """Windows of every row's words.

    With ``lengths``: those windows of these lengths whose fingerprint passes
    the filter.  Without: all windows of the standard length, or the whole text
    as one window if it has fewer words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = find_words([t.lower() for t in texts], NOT_ALPHANUMERIC)
            counts = np.diff(words.bounds)
            of_row = np.repeat(np.arange(len(texts)), counts)
            found = [np.zeros((5, 0), np.int64)]
            for length in lengths or np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
                window, seed = _windows(words.hashes, length)
                at = np.arange(len(window))
                if bits is not None:
                    slot = seed & np.uint64(FILTER_BITS - 1)
                    at = np.flatnonzero(bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                at = at[of_row[at] == of_row[at + length - 1]]  # not across texts
                if lengths is None and length < WINDOW_WORDS:
                    at = at[counts[of_row[at]] == length]
                row = of_row[at]
                found.append(np.stack([row, np.full(len(at), length), at - words.bounds[row], seed[at].view(np.int64), window[at].view(np.int64)]))
            found = np.concatenate(found, axis=1)
            row, length, first, seed, window = found[:, np.argsort(found[0], kind="stable")]
            offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            fields = [pa.array(length.astype(np.int16)), pa.array(first), pa.array(seed), pa.array(window)]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(_WINDOW)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("row_key"), pa.array(counts.astype(np.int64)), lists],
                ["id", "row_key", "n_words", "windows"])

    return df.mapInArrow(run, _SCHEMA)


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """Bit array of fixed size with a bit set for each fingerprint."""
    slot = F.expr(f"seed & {FILTER_BITS - 1}")
    words = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(seed & {FILTER_BITS - 1} & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat text of ``benchmark`` (item_id, text).

    Words are runs of digits, lower-cased A-Z and characters beyond ASCII.  A
    window is ten consecutive words of an item, or the whole item if it has
    fewer.  Returns a row for each document row: doc_id, row_key, n_words,
    ``n_hit`` (words inside a window that occurs in the item and the document)
    and ``items``, the ids (as strings, sorted) of the items with such windows.
    Null and empty texts have no words and no hits.  Items without id count as
    one item with an empty id; repeated ids count once.

    A filter of fixed size drops document windows whose fingerprint is in no
    item; the rest are joined to the items' windows, so the benchmark may be of
    any size.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "overlap")
    items = _scan(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                                   F.lit(0).cast("long").alias("row_key"), "text"), None)
    items.select("id", F.explode("windows").alias("w")).select("id", "w.length", "w.seed", "w.window").distinct(
        ).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most WINDOW_WORDS of them
    bits = spark.sparkContext.broadcast(_filter_bits(items))
    _scan(docs.select(F.col("doc_id").cast("string").alias("id"), row_key().alias("row_key"), "text"),
          lengths or [WINDOW_WORDS], bits).write.parquet(f"{folder}/docs")
    scanned = spark.read.parquet(f"{folder}/docs")
    hits = scanned.where(F.size("windows") > 0).select("row_key", F.explode("windows").alias("w")).select(
        "row_key", "w.*").join(items, ["length", "seed", "window"])
    hits = hits.groupBy("row_key").agg(
        F.collect_set(F.struct("first", "length")).alias("spans"), F.array_sort(F.collect_set(items["id"])).alias("items"))
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["length"] - 1)))
    hits = hits.select("row_key", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "items")
    return scanned.select(F.col("id").cast("long").alias("doc_id"), "row_key", "n_words").join(
        hits, "row_key", "left").select(
            "doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a window of a benchmark item; all columns are kept."""
    return without_rows(docs, benchmark_overlap(docs, benchmark).where("n_hit > 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words and which benchmark items it repeats."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
