"""Repeated passages against a table of every window's first document."""

import hashlib
import random
import re

import numpy as np

from cerebra.llm import substrings
from cerebra.llm.words import SPACES, find_words, ngrams
from cerebra.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_removal(docs, length=13):
    first = {}
    for doc, text in docs:
        w = WORD.findall(text or "")
        for i in range(len(w) - length + 1 if doc is not None else 0):
            key = tuple(w[i:i + length])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in docs:
        w, gone = WORD.findall(text or ""), set()
        for i in range(len(w) - length + 1 if doc is not None else 0):
            if first[tuple(w[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def test_passages_equal_a_direct_search(spark, documents):
    docs = [tuple(r) for r in read_table(spark, documents, "documents").select("doc_id", "text").collect()]
    want = [(d, n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, n, gone, t in slow_removal(docs)]
    got = sorted((tuple(r) for r in substrings.repeated_passages(spark, documents).collect()), key=str)
    assert got == want
    assert sum(r[2] for r in got) > 0


def test_few_words_repeated_often(spark):
    rng = random.Random(5)  # four words only: most anchors and many windows repeat, within documents too
    docs = [(i, " ".join(rng.choice("abcd") for _ in range(rng.randint(0, 300)))) for i in range(200)]
    got = substrings.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(7), 6).collect()
    assert sorted((tuple(r) for r in got), key=str) == slow_removal(docs, 6)


def test_windows_around_frequent_anchors(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SAMPLE", 1.0)
    monkeypatch.setattr(substrings, "FREQUENT_FRAGMENTS", 30)
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choice("aaab") if i % 2 else rng.choice("cdefgh") for _ in range(rng.randint(0, 200)))) for i in range(150)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert len(substrings._frequent_anchors(table, 6))
    got = substrings.remove_repeats(table, 6).collect()
    assert sorted((tuple(r) for r in got), key=str) == slow_removal(docs, 6)


def test_windows_that_share_an_anchor_and_half_of_their_hash(spark):
    rng = np.random.default_rng(3)
    # The phrase with the smallest hash of many is the anchor of nearly every window around it.
    tried = [f"a{i} b c d e" for i in range(200_000)]
    phrase = tried[int(np.argmin(ngrams(find_words([" ".join(tried).encode()], SPACES).hashes, 5)[::5]))]
    texts = [" ".join([*map(str, w[:4]), phrase, *map(str, w[4:])]) for w in rng.integers(0, 10**6, (400_000, 8)).tolist()]
    half = ngrams(find_words([" ".join(texts).encode()], SPACES).hashes, 13)[::13].astype(np.uint32)
    order = np.argsort(half, kind="stable")
    same = np.flatnonzero(half[order][1:] == half[order][:-1])
    assert len(same)
    docs = [(i, texts[order[k]]) for i, k in enumerate(sorted({*same, *(same + 1)}))]
    got = substrings.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(r.n_removed for r in got) == 0


def test_odd_rows(spark, odd_docs):
    got = substrings.remove_repeats(odd_docs).collect()
    assert sorted((tuple(r) for r in got), key=str) == slow_removal([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert substrings.remove_repeats(odd_docs.limit(0)).count() == 0
