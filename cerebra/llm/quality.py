"""Quality rules for documents: fixed limits, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerebra.llm.rows import row_key, without_rows
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Squared distance that 1 in a thousand rows of a five-dimensional normal distribution exceeds.
MAX_DISTANCE2 = 20.52
# Share of a group's rows that its estimate must fit, and the median-to-variance factor for that share in five dimensions.
FIT_SHARE = 0.75
CONSISTENCY = 1.412
# Groups with fewer rows share one estimate per language; languages with fewer are not judged.
MIN_GROUP = 50
STEPS = 4
# Distances are counted in this many logarithmic bins to find the share's limit.
BINS_PER_E_FOLD = 200

WORD = r"[^\x20\x09-\x0D]"
SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Transformed statistics, as SQL, and the smallest standard deviation each is given: spreads below it are not unusual.
STATISTICS = {
    "log_words": ("ln(n_words + 1)", 1.5),
    "word_length": ("ln(greatest(word_chars / greatest(n_words, 1), 0.5))", 0.1),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_words, 1))", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.25),
}
NAMES = list(STATISTICS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of column text.

    Words are runs of characters other than space and tab to carriage return.
    n_dup_lines counts lines with a word that equal an earlier line,
    n_repeat_words the words inside a run of three words that the text has
    twice or more.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    docs = docs.withColumn("_words", words).withColumn("_lines", lines)
    docs = docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    # Hash of the three words from each position on; equal ones are neighbours when sorted.
    runs = F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    last = F.greatest(F.size("_hashes") - 2, F.lit(0))
    docs = docs.withColumn("_runs", F.sort_array(F.arrays_zip(
        F.slice(runs, 1, last).alias("run"), F.slice(F.sequence(F.lit(0), F.size("_hashes")), 1, last).alias("at"))))
    twice = F.filter("_runs", lambda r, i: (r["run"] == F.get("_runs", i - 1)["run"]) | (r["run"] == F.get("_runs", i + 1)["run"]))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda r: r["at"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda s, at: F.struct((s["n"] + F.least(at - s["last"], F.lit(3))).alias("n"), at.alias("last")), lambda s: s["n"])
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered.cast("long"),
    }).drop("_words", "_lines", "_hashes", "_runs")


def _estimates(rows: DataFrame, fits: Column) -> DataFrame:
    """Centre m<i> and scatter of each cell's rows that ``fits`` holds for, the latter as the inverse of its root.

    w<i><j> is the inverse of the covariance's Cholesky factor and ``log_det``
    half its log determinant.  The covariance is scaled to be right for normal
    rows, and each variance gets the square of its statistic's usual spread.
    """
    x = [F.when(fits, F.col(name)) for name in NAMES]
    cells = rows.groupBy("cell", "start").agg(
        *(F.coalesce(F.avg(v), F.lit(0.0)).alias(f"m{i}") for i, v in enumerate(x)),
        *(F.coalesce(F.covar_pop(x[i], x[j]), F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS))
    n = len(NAMES)
    for j in range(n):
        left = {i: F.col(f"c{i}{j}") * CONSISTENCY - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
                for i in range(j, n)}
        cells = cells.withColumn(f"l{j}{j}", F.sqrt(left.pop(j) + STATISTICS[NAMES[j]][1] ** 2))
        cells = cells.withColumns({f"l{i}{j}": value / F.col(f"l{j}{j}") for i, value in left.items()})
    for d in range(n):
        cells = cells.withColumns({f"w{j + d}{j}": (
            -sum((F.col(f"l{j + d}{k}") * F.col(f"w{k}{j}") for k in range(j, j + d)), F.lit(0.0)) if d else F.lit(1.0)
        ) / F.col(f"l{j + d}{j + d}") for j in range(n - d)})
    log_det = sum((F.log(f"l{i}{i}") for i in range(n)), F.lit(0.0))
    return cells.select("cell", "start", *(f"m{i}" for i in range(n)), *(f"w{i}{j}" for i, j in PAIRS), log_det.alias("log_det"))


def _distance2() -> Column:
    """Squared Mahalanobis distance of a row from the estimate joined to it."""
    return sum((F.pow(sum((F.col(f"w{i}{j}") * (F.col(NAMES[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)), 2)
                for i in range(len(NAMES))), F.lit(0.0))


def _bin(distance2: Column) -> Column:
    return F.floor(F.log(distance2 + 1e-6) * BINS_PER_E_FOLD).cast("int")


def _limits(rows: DataFrame) -> DataFrame:
    """Up to which bin the closest FIT_SHARE of each cell's rows lie; only counts by bin are gathered."""
    bins = rows.groupBy("cell", "start", "bin").count()
    cells = bins.groupBy("cell", "start").agg(F.sort_array(F.collect_list(F.struct("bin", "count"))).alias("bins"),
                                              (F.sum("count") * FIT_SHARE).alias("enough"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("int").alias("bin"))
    limit = F.aggregate("bins", start, lambda s, b: F.struct(
        (s["n"] + b["count"]).alias("n"), F.when(s["n"] < F.col("enough"), b["bin"]).otherwise(s["bin"]).alias("bin")), lambda s: s["bin"])
    return cells.select("cell", "start", limit.alias("limit"))


def _cells(rows: DataFrame) -> DataFrame:
    """``rows`` with the group each is judged in: its language and source, or its language if that group is small.

    ``cell`` is null if the language has too few rows as well.
    """
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    rows = rows.withColumns({"_lang": lang, "_source": source})
    groups = rows.groupBy("_lang", "_source").count()
    groups = groups.select("_lang", "_source", "count", F.when(F.col("count") >= MIN_GROUP, F.to_json(F.array("_lang", "_source")))
                           .otherwise(F.to_json(F.array("_lang"))).alias("cell"))
    small = groups.groupBy("cell").agg(F.sum("count").alias("n")).where(F.col("n") < MIN_GROUP).select("cell")
    groups = groups.drop("count").join(small, "cell", "left_anti")
    return rows.join(groups, ["_lang", "_source"], "left").drop("_lang", "_source")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``cell`` of ``rows`` (cell and the statistics).

    Two starts, the rows closest to the medians and all rows, are improved
    alike: estimate, keep the closest share of the rows, estimate again.  The
    one with the smaller determinant wins.  A step reads the narrow rows once
    and gathers sums and counts only.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "estimates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    middle = stored(rows.groupBy("cell").agg(*(F.percentile_approx(n, 0.5).alias(f"m{i}") for i, n in enumerate(NAMES))), "medians")
    spread = sum((F.pow((F.col(n) - F.col(f"m{i}")) / STATISTICS[n][1], 2) for i, n in enumerate(NAMES)), F.lit(0.0))
    close = rows.join(middle, "cell").withColumns({"start": F.lit("medians"), "bin": _bin(spread)})
    limits = stored(_limits(close), "closest")
    found = stored(_estimates(close.join(limits, ["cell", "start"]), F.col("bin") <= F.col("limit")).unionByName(
        _estimates(rows.withColumn("start", F.lit("all")), F.lit(True))), "0")
    for step in range(1, STEPS + 1):
        placed = rows.join(found, "cell").select("cell", "start", *NAMES, _bin(_distance2()).alias("bin"))
        limits = stored(_limits(placed), f"{step}-limits")
        found = stored(_estimates(placed.join(limits, ["cell", "start"]), F.col("bin") <= F.col("limit")), str(step))
    best = F.min_by(F.struct(*(c for c in found.columns if c not in ("cell", "start"))), F.struct("log_det", "start"))
    return found.groupBy("cell").agg(best.alias("best")).select("cell", "best.*")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of each row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, row_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, ``base_failed`` (too few words, or too many inside repeated
    runs), ``distance2`` and ``kept``.  What passes the limits is compared with
    the other such documents of its language and source: it is rejected if its
    statistics lie too far from a robust estimate of theirs.  Null languages and
    sources are groups like any other.  Documents of a language with too few rows
    for an estimate have no distance and are kept.  Null and empty texts fail.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    text_statistics(docs.select(F.col("doc_id").cast("long"), "text", "lang", "source", row_key().alias("row_key"))).select(
        "doc_id", "row_key", "lang", "source", *counts, failed.alias("base_failed")).write.parquet(f"{folder}/counts")
    rows = spark.read.parquet(f"{folder}/counts")
    passed = rows.where("NOT base_failed").withColumns({name: F.expr(sql) for name, (sql, _) in STATISTICS.items()})
    _cells(passed).write.parquet(f"{folder}/passed")
    passed = spark.read.parquet(f"{folder}/passed")
    judged = passed.join(robust_estimates(passed.where("cell IS NOT NULL").select("cell", *NAMES)), "cell", "left").withColumn(
        "distance2", _distance2())
    columns = ["doc_id", "row_key", *counts, "base_failed", "distance2"]
    failed = rows.where("base_failed").withColumn("distance2", F.lit(None).cast("double"))
    return judged.select(columns).union(failed.select(columns)).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance2") <= MAX_DISTANCE2, F.lit(True)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects; all columns are kept."""
    return without_rows(docs, judge_quality(docs).where("NOT kept"))
