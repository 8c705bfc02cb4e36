"""Word statistics against plain loops, and robust outliers among made-up documents."""

import random
import re

from cerebra.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def slow_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    places = {}
    for i, r in enumerate(runs):
        places.setdefault(r, []).append(i)
    inside = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_plain_loops(spark, documents, odd_docs):
    rng = random.Random(2)
    few = [(i, " \n\t"[rng.randrange(3)].join(rng.choice(["a", "b", "c#", "é<"]) for _ in range(rng.randrange(60))), "en", "s", 0) for i in range(200)]
    docs = spark.read.parquet(f"{documents}/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.select("doc_id", "text")).union(spark.createDataFrame(few, odd_docs.schema).select("doc_id", "text"))
    for row in quality.text_statistics(docs).select("text", *COUNTS).collect():
        assert tuple(row[1:]) == slow_statistics(row.text), row.text


def test_outliers_go_and_clean_documents_stay(spark):
    rng = random.Random(4)  # prose and symbol noise made up for the test
    letters = "etaoinshrdlu"
    rows = []
    for i in range(1500):
        words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 900))]
        noise = i % 10 == 0
        rows.append((i, " ".join(w + "#$%" if noise else w for w in words), "en", "big" if i % 3 else f"small{i % 90}"))
    rows.append((9001, " ".join(f"w{i}" for i in range(80)), "xx", None))
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r.kept} == set(range(0, 1500, 10))
    assert got[9001].distance2 is None


def test_odd_rows(spark, odd_docs):
    got = quality.judge_quality(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("kept").count() == 0
    kept = quality.drop_low_quality(odd_docs)
    assert kept.columns == odd_docs.columns
    assert quality.judge_quality(odd_docs.limit(0)).count() == 0
