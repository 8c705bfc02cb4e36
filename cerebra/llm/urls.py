"""Allowing and blocking pages by the host and path of their URL."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.sources.tables import read_table

# (verdict, host, path) of the standing rules; a rule also covers subdomains and longer paths.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
DEFAULT = "allow"
# Largest rule list that is sent to the executors as a trie; longer ones are joined.
MAX_TRIE_RULES = 1_000_000


class RuleTrie:
    """Rules by reversed host labels, then path segments.

    A node is [children by label, paths below this host]; the latter is a trie
    of path segments whose nodes are [children by segment, rules that end here].
    A path that ends inside a segment is kept by its last, partial segment.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root: list = [{}, None]
        for verdict, host, path in sorted(rules, reverse=True):  # of equal hosts and paths, allow stays
            node = self.root
            for label in reversed(host.split(".")):
                node = node[0].setdefault(label, [{}, None])
            node[1] = at = node[1] or [{}, {}]
            *segments, partial = path.split("/")
            for segment in segments:
                at = at[0].setdefault(segment, [{}, {}])
            at[1][partial] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str]:
        """(rule, verdict) of the rule with the most host labels, then the longest path, that covers the URL."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            if node[1]:
                hosts.append(node[1])
        segments = path.split("/")
        for at in reversed(hosts):
            best = None
            for segment in segments:
                fits = [p for p in at[1] if segment.startswith(p)]
                if fits:
                    best = at[1][max(fits, key=len)]
                at = at[0].get(segment)
                if at is None:
                    break
            if best:
                return best
        return None, DEFAULT


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substr(rest, F.char_length(host) + 1)


def _by_trie(pages: DataFrame, rules: DataFrame) -> DataFrame:
    listed = [tuple(r) for r in rules.select("verdict", "host", "path").collect()]  # at most MAX_TRIE_RULES
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(listed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.find(h, p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return pages.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def _by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The same verdicts by joining each distinct host's suffixes, for rule lists of any length."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    hosts = pages.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
    fits = hosts.join(rules.select(F.col("host").alias("suffix"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")), "suffix")
    urls = pages.select("host", "path").distinct()
    rank = F.struct(F.size(F.split("suffix", r"\.")), F.char_length("rule_path"), (F.col("rule_verdict") == "allow").cast("int"))
    found = urls.join(fits, "host").where(F.startswith("path", "rule_path")).groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("suffix", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), rank).alias("best"))
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(DEFAULT)).alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict), a row for each row of ``pages`` (page_id, url).

    ``rules`` (verdict, host, path): allow or block for a host with all its
    subdomains, where the path starts with the rule's.  The rule with the most
    host labels wins, then the one with the longest path, then allow; ``rule``
    is null and the page allowed if none fits.  Null URLs and those without
    ``://`` have an empty host and path.  Rules with a null are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    rules = rules.select("verdict", "host", "path").na.drop()
    small = len(rules.select("host").limit(MAX_TRIE_RULES + 1).toArrow()) <= MAX_TRIE_RULES
    return (_by_trie if small else _by_join)(pages, rules)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page by the standing rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
