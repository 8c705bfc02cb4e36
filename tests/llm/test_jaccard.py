"""Components of similar texts against a comparison of all pairs."""

import random

from cerebra.llm import jaccard


def slow_components(docs):
    """doc_id -> (number of shingles, smallest doc_id that links reach)."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {b" ".join(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    label = {d: d for d in sets}
    order = sorted(sets)
    for start in order:
        queue = [start] if label[start] == start and sets[start] else []
        while queue:
            at = queue.pop()
            for d in order:
                if label[d] > start and sets[d] and 100 * len(sets[at] & sets[d]) >= 80 * len(sets[at] | sets[d]):
                    label[d] = start
                    queue.append(d)
    return {d: (len(sets[d]), label[d]) for d in sets}


def made_up_docs(seed):
    """Texts with copies, edited copies of edited copies, and passages that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(500):
        kind = rng.random()
        if texts and kind < 0.6:
            text = list(rng.choice(texts[-60:]))
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = rng.choices(words, k=rng.choice([1, 3, 4, 5, 6, 60, 150])) + (passage if kind > 0.7 else [])
        texts.append(text)
    rng.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def labels(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(frame).collect()}


def test_components_equal_a_comparison_of_all_pairs(spark):
    docs = made_up_docs(1)
    want = slow_components(docs)
    assert labels(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)) == want
    assert len({c for _, c in want.values()}) < 400


def test_regions_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "REGION_DOCS", 5)
    monkeypatch.setattr(jaccard, "REGION_SHINGLES", 600)
    docs = made_up_docs(2)
    assert labels(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)) == slow_components(docs)


def test_pivots_lose_no_link():
    rng = random.Random(4)
    import numpy as np
    sets = [np.unique(np.array(rng.sample(range(60), rng.randint(20, 50)), np.uint64)) for _ in range(60)]
    for _ in range(200):
        base = list(rng.choice(sets))
        sets.append(np.unique(np.array(base[rng.randint(0, 5):] + rng.sample(range(60, 90), rng.randint(0, 4)), np.uint64)))
    label = list(range(len(sets)))
    region = jaccard.Region(sets, 80)

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, j in region.links(np.arange(len(sets))):
        assert 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
        label[root(i)] = root(j)
    for i, s in enumerate(sets):
        for j in np.flatnonzero(region.compare(s, np.arange(len(sets)))[1]):
            assert root(i) == root(j)


def test_odd_rows(spark, odd_docs):
    rows = jaccard.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert by_id[0][1] == by_id[1][1] == 0
    assert by_id[2] == (0, 2) and by_id[3] == (0, 3) and by_id[4] == (0, 4)
    assert by_id[7] == (1, 7) and by_id[8] == (1, 8)
    assert jaccard.similar_documents(odd_docs.limit(0)).count() == 0
