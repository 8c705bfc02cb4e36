"""Periodic runs against a comparison of all words at all distances."""

import random

from cerebra.llm.periods import collapse_runs


def slow_runs(words):
    """(start, length, period) of every run, and the words without its repeats."""
    found, best = [], {}
    for lag in range(1, len(words) // 4 + 1):
        i = 0
        while i + lag < len(words):
            end = i
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > i and end + lag - i >= max(6, 4 * lag):
                best.setdefault((i, end + lag - i), lag)
            i = end + 1
    found = sorted((start, lag, length) for (start, length), lag in best.items())
    gone = {i for start, lag, length in found for i in range(start + lag, start + length)}
    return [(s, n, p) for s, p, n in found], " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    texts = []
    for i in range(300):
        words = []
        while len(words) < rng.randint(0, 500):
            piece = [rng.choice("abcdef" if i % 3 else "ab") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 30, 63, 64]))]
            words += piece * rng.choice([1, 1, 3, 4, 5, 9]) + piece[:rng.randint(0, len(piece))]
        texts.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    got = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()}
    for i, text in texts:
        runs, collapsed = slow_runs(text.split())
        assert [tuple(r) for r in got[i].runs] == runs, i
        assert got[i].collapsed == collapsed and got[i].n_words == len(text.split())


def test_odd_rows(spark, odd_docs):
    rows = collapse_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in by_id[7].runs] == [(0, 40_000, 1)] and by_id[7].collapsed == "ab"
    assert by_id[3].n_words == by_id[2].n_words == by_id[4].n_words == 0 and by_id[3].collapsed == ""
    assert by_id[8].collapsed == "x" * 200_000
    assert collapse_runs(odd_docs.limit(0)).count() == 0
