"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.words import text_blocks
from cerebra.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"

# Spaces and what follows them; pieces hold spaces at their start only.
_SEGMENT = re.compile(r" +[^ ]*")
# Segments whose ids a worker remembers.
_REMEMBERED = 500_000


class PieceCodec:
    """Best-scoring segmentation into vocabulary pieces, with bytes for characters without a piece.

    An Aho-Corasick automaton over all pieces reads a segment once.  At each
    position it gives every piece that ends there, the longest first, by its
    output links; the best score up to the position is relaxed with each.
    Scores are the file's log-probabilities.  A file that has merge ranks
    instead (whole numbers) gets log-probabilities by Zipf's law.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.bytes_of = [b""] * size
        pieces, scores, self.byte_ids = [], [], [vocabulary.unk_id()] * 256
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                piece = piece.replace("▁", " ")
                self.bytes_of[i] = piece.encode()
                pieces.append((piece, i))
                scores.append(vocabulary.get_score(i))
        weights = np.array(scores, float)
        if (weights == np.floor(weights)).all():
            weights = -np.log1p(-weights)
            weights -= np.log(np.exp(weights).sum())
        self.per_byte = float(weights.min()) - 10.0
        self.pieces = {piece: (len(piece), float(w), i) for (piece, i), w in zip(pieces, weights)}
        self.automaton = ahocorasick.Automaton()
        for piece, value in self.pieces.items():
            self.automaton.add_word(piece, value)
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation; of equal ones, that with the longest last piece."""
        score, back = [0.0] + [-np.inf] * len(text), [(0, -1)] * (len(text) + 1)
        ends = self.automaton.iter(text)
        end, match = next(ends, (len(text), None))
        for at, char in enumerate(text):
            best, step = score[at] + self.per_byte * len(char.encode()), (1, -1)
            while end == at:
                length, weight, piece = match
                total = score[at + 1 - length] + weight
                if total > best:
                    best, step = total, (length, piece)
                end, match = next(ends, (len(text), None))
            score[at + 1], back[at + 1] = best, step
        ids, at = [], len(text)
        while at:
            length, piece = back[at]
            ids.extend((piece,) if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode())])
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, to which a leading space is added as the vocabulary expects; none for an empty text."""
        if not text:
            return np.zeros(0, np.int32)
        known, out = self.known, []
        for segment in _SEGMENT.findall(" " + text):
            ids = known.get(segment)
            if ids is None:
                ids = np.array(self.segment(segment), np.int32).tobytes()
                if len(known) >= _REMEMBERED:
                    known.clear()
                if len(segment) <= 64:
                    known[segment] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids, round_trip), a row for each row of ``docs`` (doc_id, text).

    ``round_trip`` says whether the ids decode to exactly the text.  Null and
    empty texts have no ids.  ``model_path``: a SentencePiece model file that
    the driver can read; by default the one in the folder TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for rows, texts in text_blocks(batches):
            plain = [t.decode("utf-8", "replace") for t in texts]
            ids = [codec.encode(t) for t in plain]
            same = [codec.decode(i.tolist()) == t for i, t in zip(ids, plain)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, pa.array(same)], ["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            texts = [codec.decode(i or []) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary pieces of every document, checked to decode to its text."""
    return encode_pieces(read_table(spark, folder, "documents"))
