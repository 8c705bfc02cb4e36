"""Segmentation against all segmentations of short strings, and exact round trips."""

import os
import random

import pytest

from cerebra.llm import pieces


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        return pieces.PieceCodec(f.read())


def best_score(codec, text):
    """Highest total over every way to cut the text, by trying each first piece."""
    if not text:
        return 0.0
    totals = [codec.per_byte * len(text[0].encode()) + best_score(codec, text[1:])]
    for n in range(1, len(text) + 1):
        if text[:n] in codec.pieces:
            totals.append(codec.pieces[text[:n]][1] + best_score(codec, text[n:]))
    return max(totals)


def test_segmentation_has_the_best_score(codec):
    rng = random.Random(3)
    weights = {i: w for _, w, i in codec.pieces.values()}
    samples = ["".join(rng.choice(" theranoi\n0é門") for _ in range(rng.randint(1, 11))) for _ in range(300)]
    for text in samples:
        total = sum(weights.get(i, codec.per_byte) for i in codec.encode(text).tolist())
        assert total == pytest.approx(best_score(codec, " " + text))


def test_every_document_round_trips(spark, documents):
    got = pieces.piece_ids(spark, documents)
    assert got.where("round_trip").count() == spark.read.parquet(f"{documents}/documents.parquet").count()


def test_odd_rows(spark, odd_docs):
    encoded = pieces.encode_pieces(odd_docs)
    assert encoded.where("round_trip").count() == odd_docs.count()
    want = sorted((r.doc_id, r.text or "") for r in odd_docs.collect() if r.doc_id is not None)
    got = pieces.decode_pieces(encoded).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.doc_id is not None) == want
    assert pieces.encode_pieces(odd_docs.limit(0)).count() == 0
