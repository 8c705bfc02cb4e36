"""Token files against the tokenizer run on each whole text."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cerebra.llm import token_files
from cerebra.sources.tables import read_table


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


def test_pack_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_corpus_equals_whole_text_encoding(spark, documents):
    docs = sorted(read_table(spark, documents, "documents").select("doc_id", "text").collect())
    want, start = [], 0
    for doc, found in zip(docs, tokenizer().encode_batch([d.text or "" for d in docs], add_special_tokens=False)):
        ids = np.array([*found.ids, 0], "<u4")
        want.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.token_corpus(spark, documents).collect()) == want


def test_white_space_and_odd_rows(spark, odd_docs, tmp_path):
    spaced = ["a  b", " a", "a ", "a \n b", "\n\n a  b", "x\x1f y\x1c z", "don't  'll 12 3", "<|endoftext|> a", "see <|endoftext|> here", "a<|endoftext|>b c", "x <|endoftext|>", "é à ü a é", "  a 　b"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(spaced)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    got = sorted((r.start, r.doc_id, r.ids) for r in token_files.read_token_files(spark, path).collect())
    whole = tokenizer()
    want = sorted(((r.doc_id, [*whole.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect()), key=str)
    assert sorted(((d, i) for _, d, i in got), key=str) == want
    assert [s for s, _, _ in got] == np.cumsum([0, *(len(i) for _, _, i in got)])[:-1].tolist()
    assert [d for _, d, _ in got if d is not None] == sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    token_files.write_token_files(odd_docs.limit(0), f"{path}-none")
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0
