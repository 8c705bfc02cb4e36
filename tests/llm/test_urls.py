"""URL verdicts against a scan of all rules, by trie and by join."""

import random
import re

from cerebra.llm import urls


def slow_verdict(url, rules):
    url = url or ""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    host, path = (m[1].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), m[2]) if m else ("", "")
    fits = [((h.count("."), len(p), v == "allow"), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_trie_and_join_equal_a_scan_of_all_rules(spark):
    rng = random.Random(6)
    hosts = ["net", "a.net", "b.a.net", "com", "x.com", "A.Net", "", "net:80", "b..net"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/english/1", "/de/a/b", "//"]
    rules = [(rng.choice(["allow", "block"]), h.lower(), p) for h in hosts[:5] for p in paths if rng.random() < 0.4]
    rules += [("allow", "x.com", "/en/"), ("block", "x.com", "/en/")]
    pages = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ["", "?a=/b", "#c://d"]] + [None, "", "no scheme", "a://b://c/d", "://"]
    want = [(i, *slow_verdict(u, rules)) for i, u in enumerate(pages)]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rule_frame = spark.createDataFrame(rules + [(None, "net", "/")], "verdict string, host string, path string")
    got = urls.judge_urls(frame, rule_frame)
    assert sorted(tuple(r) for r in got.collect()) == want
    by_join = urls._by_join(got.select("page_id", "host", "path"), rule_frame.na.drop())
    assert sorted(tuple(r) for r in by_join.collect()) == want
    assert urls.judge_urls(frame.limit(0), rule_frame).count() == 0


def test_pages_by_the_standing_rules(spark, documents):
    pages = spark.read.parquet(f"{documents}/pages.parquet").select("page_id", "url").collect()
    got = sorted(tuple(r) for r in urls.url_verdicts(spark, documents).collect())
    assert got == sorted((r.page_id, *slow_verdict(r.url, urls.RULES)) for r in pages)
