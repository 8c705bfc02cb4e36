"""Benchmark overlap against a direct search for every window in every document."""

import hashlib
import re

from cerebra.llm import decontaminate
from cerebra.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_overlap(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(len(w), 10)
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add("" if item is None else str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_leaks_equal_a_direct_search(spark, documents):
    docs = [tuple(r) for r in read_table(spark, documents, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, documents, "benchmark").select("item_id", "text").collect()]
    want = [(d, n, hit, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), hit > 0)
            for d, n, hit, i in slow_overlap(docs, items)]
    got = sorted((tuple(r) for r in decontaminate.benchmark_leaks(spark, documents).collect()), key=str)
    assert got == want
    assert 0 < sum(r[5] for r in got) < len(got)


def test_short_items_and_odd_rows(spark, odd_docs):
    items = [(1, "Quick, BROWN fox"), (2, "over the lazy dog near the river bank today"), (2, "naïve café"), (None, "word"),
             (3, ""), (4, None), (5, "The quick brown fox jumps over the lazy dog near the river bank"), (6, "ab ab ab")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_overlap(odd_docs, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    want = slow_overlap([(r.doc_id, r.text) for r in odd_docs.collect()], items)
    assert sorted((tuple(r) for r in got), key=str) == want
    kept = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 4, 8, None, None]
    assert decontaminate.benchmark_overlap(odd_docs.limit(0), benchmark).count() == 0
    assert decontaminate.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
