"""Token ids of a corpus as compact files, in document order."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cerebra.llm.words import hash_spans, text_blocks
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# ASCII characters that are neither white space nor control characters.
_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
# Words whose ids a worker remembers, about 40 bytes each.
_REMEMBERED = 3_000_000

# Bytes of each of the four values that a control byte describes, two bits each, lowest first.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class WordEncoder:
    """Byte-level BPE with a memory of words; the ids are those of the whole text at once.

    A single space between two plain characters starts a new word for the
    tokenizer, whatever they are, so texts are cut there.  Only words not seen
    before reach the tokenizer; the rest is array work on word hashes of 64 bits.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Bytes of text that each token stands for: in a byte-level vocabulary a character is a byte.
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.bytes[i] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.start = np.zeros(0, np.int64)  # of each word's ids
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each)."""
        # Words between two cuts are encoded as one text, and told apart by the bytes of its tokens.
        inner = np.array([w[0] == 0x20 and len(w) > 1 and _PLAIN[w[1]] and _PLAIN[w[-1]] for w in words], bool)
        found: list = [None] * len(words)
        for i, e in zip(np.flatnonzero(~inner).tolist(), self.tokenizer.encode_batch_fast(
                [words[i].decode("utf-8", "replace") for i in np.flatnonzero(~inner)], add_special_tokens=False)):
            found[i] = np.array(e.ids, np.uint32)
        inside = np.flatnonzero(inner).tolist()
        for at in range(0, len(inside), 10_000):
            part = inside[at:at + 10_000]
            text = b"".join(words[i] for i in part).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(words[i]) for i in part])) + 1
            first = 0
            for i, end in zip(part, ends.tolist()):
                found[i] = ids[first:end]
                first = end
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, size = self._ids(words)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.start, self.size = hashes[order], np.concatenate([self.start, start])[order], np.concatenate([self.size, size])[order]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text, which is valid UTF-8."""
        data = b"".join(texts)
        raw = np.frombuffer(data, np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-2] = (raw[1:-1] == 0x20) & _PLAIN[raw[:-2]] & _PLAIN[raw[2:]] if len(raw) > 2 else False
        cut[ends] = cut[0] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        hashes = hash_spans(raw, start, end)
        distinct, first, each = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            self._learn(distinct[new], [data[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        at = np.searchsorted(self.hashes, distinct)[each]
        size = self.size[at]
        done = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[at] - done + size, size) + np.arange(done[-1] if len(done) else 0)]
        limits = np.concatenate([[0], done])[np.searchsorted(start, np.concatenate([[0], ends]))]
        return [ids[a:b] for a, b in zip(limits, limits[1:])]


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder, which later tasks go on using."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = WordEncoder(tokenizer)
    return _encoders[tokenizer]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes): each value in the one to four bytes it needs, low byte first."""
    size = np.ones(len(values), np.int64)
    for bits in (8, 16, 24):
        size += values >> np.uint32(bits) > 0
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) < size[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n values of ``pack``: a table gives the sizes for each control byte."""
    size = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").ravel()


def _token_ids(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """(doc_id, ids): 16-bit ids, or 32-bit ones for a vocabulary beyond 65,536, and the end id."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for rows, texts in text_blocks(batches):
            ids = [np.append(i, np.uint32(END_ID)).astype("<u4") for i in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([_narrow(i) for i in ids], pa.binary()), pa.array(map(len, ids), pa.int64())],
                ["doc_id", "ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def _narrow(ids: np.ndarray) -> bytes:
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _wide(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids below ``path``.

    ``path``/ids holds the documents in ascending doc_id order over its files
    and within them.  A document's ids, closed by END_ID, are ranks by frequency
    in the corpus, so that common tokens take one byte; control bytes, which
    hold the sizes, are stored apart from the data bytes.  ``path``/ranks turns
    ranks into token ids.  Null and empty texts have the end id only; rows
    without doc_id come first; repeated rows are all kept.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "token-ids")
    _token_ids(docs, tokenizer_path).write.option("compression", "zstd").parquet(work)
    encoded = spark.read.parquet(work)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist()):
                found = np.bincount(_wide(ids, n))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("ids", "n_tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = counts.orderBy(F.desc("n"), "id").select("id").toArrow()["id"].to_numpy()  # a row for each token of the vocabulary
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank})).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack(shared.value[_wide(i, n)]) for i, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist())]
            control, data = zip(*packed) if packed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                ["doc_id", "n_tokens", "control", "data"])

    encoded.mapInArrow(encode, "doc_id long, n_tokens long, control binary, data binary").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").withColumn("position", F.monotonically_increasing_id()).write.option(
            "compression", "zstd").parquet(f"{path}/ids")


def _decoded(spark: SparkSession, path: str, name: str, kind: str, of: object) -> DataFrame:
    """Rows of the files with what ``of`` makes of each document's token ids, and their start in the corpus."""
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()["id"].to_numpy().astype(np.uint32)
    shared = spark.sparkContext.broadcast(by_rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            found = of([shared.value[unpack(*row)] for row in rows])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "position", "n_tokens")), found], ["doc_id", "position", "n_tokens", name])

    # The upper bits of a position number the file; totals by file, one row each, give the file's start.
    rows = spark.read.parquet(f"{path}/ids")
    file = F.shiftright("position", 33)
    totals = rows.groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    decoded = rows.mapInArrow(run, f"doc_id long, position long, n_tokens long, {name} {kind}")
    decoded = decoded.withColumn("file", file).withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return decoded.join(totals, "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", name)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it."""
    return _decoded(spark, path, "ids", "array<long>", lambda docs: pa.array([d.astype(np.int64) for d in docs], pa.list_(pa.int64())))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids as little-endian 32-bit integers in their place."""
    return _decoded(spark, path, "ids_crc32", "long", lambda docs: pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in docs], pa.int64()))


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report each document's place and digest from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return token_file_digests(spark, path)
