"""Credentials in texts: known shapes by pattern, others by how random their characters are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerebra.llm.rows import row_key
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

# Kinds of known shape, in report order: pattern, the group to measure and the length it must have.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Runs that may be keys of no known shape.
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"

# Digits, then letters from rare to common in words: random characters are even in any order, those of words are not in this one.
_RARE_FIRST = "0123456789qjxzwvkfybhgmpudclosntraie"
# Alphabets of the encodings a run may be in, narrowest first.  Lower-case hex runs are of a known shape.
ENCODINGS = {
    "upper_hex": "0123456789ABCDEF",
    "lower": _RARE_FIRST,
    "upper": _RARE_FIRST.upper(),
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# Share of runs found not to be random that may be random after all.
FALSE_REJECTIONS = 0.05
# p-values are counted in this many bins per factor of e.
BINS_PER_E_FOLD = 20


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """(first, end) in code points of each match whose ``group`` has ``least`` characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.transform(F.split(text, pattern, -1), lambda s: F.char_length(s)), F.arrays_zip(
        found.alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")),
        lambda gap, m: F.struct(gap.alias("gap"), F.char_length(m["all"]).alias("size"), F.char_length(m["part"]).alias("part")))
    none = F.array().cast("array<struct<first: int, end: int>>")
    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, m: F.struct(
        (s["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
        F.when(m["part"] >= least, F.array_append(s["spans"], F.struct(
            (s["at"] + m["gap"]).alias("first"), (s["at"] + m["gap"] + m["size"]).alias("end")))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance that a normal value lies further from 0 than z, by a rational approximation with an error below 1e-7 of one."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-x * x)


def _randomness(runs: DataFrame) -> DataFrame:
    """``runs`` (run) with their encoding and ``p``, the chance that a random string looks less random.

    Three tests of the characters' places in the alphabet are combined: how
    evenly its four quarters are used (chi-squared), how often the places cross
    the middle (runs test) and how much neighbours resemble (serial correlation).
    """
    plain = F.translate("run", "_-", "/+")
    encoding = F.coalesce(*(F.when(plain.rlike(f"^[{alphabet}]+$"), name) for name, alphabet in ENCODINGS.items()))
    # An expression inside a lambda runs for each character, so each alphabet is a constant there.
    places = F.coalesce(*(F.when(encoding == name, F.transform(F.split(plain, ""), lambda c: (
        F.call_function("locate", c, F.lit(alphabet)) - 0.5) / len(alphabet))) for name, alphabet in ENCODINGS.items()))
    runs = runs.withColumns({"encoding": encoding, "u": places}).withColumn("size", F.size("u").cast("double"))
    n = F.col("size")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def neighbours(f: object) -> Column:
        return total(F.zip_with(F.slice("u", 1, F.size("u") - 1), F.slice("u", 2, F.size("u")), f))

    quarters = [F.size(F.filter("u", lambda u: F.floor(u * 4) == q)) for q in range(4)]
    runs = runs.withColumns({
        "chi2": sum((F.pow(c - n / 4, 2) for c in quarters), F.lit(0.0)) / (n / 4),
        "crossings": neighbours(lambda a, b: ((a < 0.5) != (b < 0.5)).cast("double")),
        "serial": neighbours(lambda a, b: (a - 0.5) * (b - 0.5)) * 12,
    })
    uneven = _tail(F.sqrt("chi2")) + F.sqrt(2 * F.col("chi2") / math.pi) * F.exp(-F.col("chi2") / 2)
    parts = [uneven, _tail((F.col("crossings") - (n - 1) / 2) / F.sqrt((n - 1) / 4)), _tail(F.col("serial") / F.sqrt(n - 1))]
    half = -sum((F.log(F.greatest(p, F.lit(1e-200))) for p in parts), F.lit(0.0))
    return runs.withColumn("half", half).withColumn("p", F.exp(-F.col("half")) * (1 + F.col("half") + F.col("half") * F.col("half") / 2)).drop(
        "u", "chi2", "crossings", "serial", "half")


def _random_runs(runs: DataFrame) -> DataFrame:
    """The ``runs`` that are not found to be other than random, with false discoveries controlled by encoding and length.

    Longer strings show more, so each doubling of length is a family of its own.
    A family's p-values are counted in bins; the step-up rule runs over the bins.
    """
    runs = runs.withColumns({"family": F.floor(F.log2("size") * 2), "bin": F.floor(-F.log(F.greatest("p", F.lit(1e-250))) * BINS_PER_E_FOLD)})
    bins = runs.groupBy("encoding", "family", "bin").count()
    family = Window.partitionBy("encoding", "family")
    bins = bins.withColumns({"smaller": F.sum("count").over(family.orderBy(F.desc("bin"))), "all": F.sum("count").over(family)})
    passes = F.exp(-F.col("bin") / BINS_PER_E_FOLD) * F.col("all") <= FALSE_REJECTIONS * F.col("smaller")
    limits = bins.groupBy("encoding", "family").agg(F.min(F.when(passes, F.col("bin"))).alias("limit"))
    return runs.join(limits, ["encoding", "family"]).where("limit IS NULL OR bin < limit")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Likely credentials in each row of ``docs`` (doc_id, text).

    Returns doc_id, row_key, ``known`` and ``random``: arrays of (first, kind,
    end), ordered by first and then kind, in code points with the end exclusive.
    Kinds of ``known`` number those of KINDS; ``random`` has runs of no known
    shape whose characters pass for random, outside the known spans.  Null and
    empty texts have none.  Repeated rows all get their spans.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "secrets")
    text = F.coalesce("text", F.lit(""))
    kinds = [F.transform(_matches(text, *rule), lambda s: F.struct(s["first"], F.lit(k).alias("kind"), s["end"]))
             for k, rule in enumerate(KINDS.values())]
    candidates = F.transform(_matches(text, CANDIDATE, 0, 24), lambda s: F.struct(
        s["first"], s["end"], F.substring(text, s["first"] + 1, s["end"] - s["first"]).alias("run")))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), F.sort_array(F.concat(*kinds)).alias("known"),
                candidates.alias("candidates")).write.parquet(f"{folder}/spans")
    rows = spark.read.parquet(f"{folder}/spans")
    outside = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["first"] < c["end"]) & (c["first"] < k["end"])))
    runs = rows.where(F.size("candidates") > 0).select("row_key", F.explode(outside).alias("c")).select("row_key", "c.*").distinct()
    found = _random_runs(_randomness(runs)).groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("first", F.lit(len(KINDS)).alias("kind"), "end"))).alias("random"))
    return rows.drop("candidates").join(found, "row_key", "left").withColumn("random", F.coalesce("random", F.slice("known", 1, 0)))


def _report(spans: Column) -> Column:
    """Spans as kind:first:end, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["first"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of likely credentials in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_report(F.col("known")), 256).alias("base_sha256"),
                        _report(F.sort_array(F.concat("known", "random"))).alias("spans"))
