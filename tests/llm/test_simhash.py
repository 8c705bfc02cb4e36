"""SimHash components against a brute-force comparison of all pairs."""

import random

import xxhash

from cerebra.llm import simhash
from cerebra.llm.components import connected_components
from cerebra.sources.tables import read_table


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, radius):
    """Smallest index reachable by steps of at most ``radius`` bits, for each fingerprint."""
    label = list(range(len(prints)))
    for start in range(len(prints)):
        queue = [start] if label[start] == start else []
        while queue:
            at = queue.pop()
            for j in range(len(prints)):
                if label[j] > start and (prints[at] ^ prints[j]).bit_count() <= radius:
                    label[j] = start
                    queue.append(j)
    return label


def test_masks_hide_any_four_bits():
    masks = simhash.covering_masks(4)
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)


def test_components_equal_brute_force(spark, documents):
    docs = read_table(spark, documents, "documents")
    rows = sorted(docs.select("doc_id", "text").collect())
    prints = [slow_fingerprint(r.text) for r in rows]
    label = slow_components(prints, 4)
    want = {r.doc_id: (f"{p:016x}", rows[i].doc_id) for r, p, i in zip(rows, prints, label)}
    got = {r[0]: (r[1], r[2]) for r in simhash.simhash_groups(spark, documents).collect()}
    assert got == want
    assert len(set(label)) < len(label)


def test_odd_rows(spark, odd_docs):
    got = sorted(simhash.near_duplicates(odd_docs).collect(), key=str)
    assert len(got) == odd_docs.count()
    by_id = {r.doc_id: r.component_id for r in got}
    assert by_id[1] == by_id[0] == 0
    assert by_id[2] == by_id[3] == by_id[4] == 2
    assert by_id[5] == 5
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)[:3] == [0, 2, 5]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_dense_buckets_and_chains(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(63)
    near = {centre ^ sum(1 << b for b in rng.sample(range(60), rng.randint(0, 6))) for _ in range(400)}
    chain = [0]
    for i in range(0, 60, 4):
        chain.append(chain[-1] | 0b1111 << i)
    prints = sorted(near | set(chain))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    assert links.count() < 31 * len(prints)
    got = {r.node: r.root for r in connected_components(links).collect()}
    label = slow_components(prints, 4)
    assert [got.get(p, p) for p in prints] == [prints[i] for i in label]


def test_components_of_paths_cycles_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3), (200, 199)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 199: 199, 200: 199}
