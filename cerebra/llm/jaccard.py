"""Near-duplicate documents by a join on the Jaccard distance of their word shingles, which is a metric."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerebra.llm.components import connected_components
from cerebra.llm.rows import row_key
from cerebra.llm.words import SPACES, find_words, mix, ngrams, text_blocks
from cerebra.session import new_work_dir
from cerebra.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80  # least part of all shingles of two documents that both have
# Shingles are ranked by rarity in 2 ** BUCKET_BITS buckets of their hashes.
BUCKET_BITS = 16
# Regions beyond these sizes are dealt to several tasks.
REGION_DOCS = 20_000
REGION_SHINGLES = 4_000_000
PIVOTS = 8


def shingle_sets(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words has one shingle."""
    words = find_words([t.lower() for t in texts], SPACES)  # bytes: only A-Z change case
    for a, b in zip(words.bounds, words.bounds[1:]):
        yield np.unique(ngrams(words.hashes[a:b], max(min(shingle_words, b - a), 1)))


def _bucket_ranks(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Rank of each bucket of shingle hashes by its number of uses in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, texts in text_blocks(batches):
            for found in shingle_sets(texts, shingle_words):
                counts += np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "uses"])

    found = docs.select("text").mapInArrow(run, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)  # a row for each bucket
    counts[found["bucket"].to_numpy()] = found["uses"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)


def sketch(found: np.ndarray) -> bytes:
    """A bit for each value of the hashes' last digits: whether an odd number of shingles has it.

    Two sketches differ in no more bits than the sets differ in shingles.  A
    sketch has 256 bits at least, and a power of two close to the set's size.
    """
    width = max(256, 1 << int(len(found)).bit_length())
    odd = np.bincount((mix(found) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def set_key(found: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return b"".join(int(x).to_bytes(8, "little") for x in (found.sum(), mix(found).sum()))


def _summaries(docs: DataFrame, shingle_words: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Size, key, sketch and rarest shingles of the set of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sizes, keys, sketches, rarest = [], [], [], []
            for found in shingle_sets(texts, shingle_words):
                sizes.append(len(found))
                keys.append(set_key(found))
                sketches.append(sketch(found))
                tokens = (ranks[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] << np.uint64(64 - BUCKET_BITS)) | (
                    found & np.uint64((1 << 64 - BUCKET_BITS) - 1))
                # Similar sets share one of these at least.
                rarest.append(np.sort(tokens)[:len(found) - -(-percent * len(found) // 100) + 1].view(np.int64))
            bounds = np.cumsum([0, *map(len, rarest)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key"), rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(rarest)))],
                ["row_key", "doc_id", "n_shingles", "key", "sketch", "rarest"])

    return docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row_key long, doc_id long, n_shingles long, key binary, sketch binary, rarest array<long>")


def _regions(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows that agree in ``keys`` and follow each other, also across batches."""
    held: list[pa.RecordBatch] = []

    def ends(batch: pa.RecordBatch) -> np.ndarray:
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        return np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = [0, *ends(batch), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            if held and any(held[-1].column(k)[0] != part.column(k)[0] for k in keys):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _fold(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches of a smaller width, a power of two; they keep their property."""
    while sketches.shape[1] > width:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def has_neighbour(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether sizes and sketches allow each set to be similar to another one."""
    order = np.argsort(sizes, kind="stable")
    widths = np.array([len(s) for s in sketches])[order]
    sizes = sizes[order]
    found = np.zeros(len(sizes), bool)
    # Bits are dealt to bytes in order, so a sketch folds by its halves.
    rows = {w: np.frombuffer(b"".join(sketches[i] for i in order[widths == w]), np.uint8).reshape(-1, w) for w in np.unique(widths)}
    place = {w: np.flatnonzero(widths == w) for w in rows}
    last = np.searchsorted(sizes * percent, sizes * 100, side="right")  # larger sets of similar size
    for w, mine in rows.items():
        wider = np.concatenate([place[v] for v in rows if v >= w])
        others = np.concatenate([_fold(rows[v], w) for v in rows if v >= w]).view(np.uint64)
        for i, row in zip(place[w], mine.view(np.uint64)):
            near = slice(np.searchsorted(wider, i, side="right"), np.searchsorted(wider, last[i]))
            if near.start >= near.stop:
                continue
            differ = np.bitwise_count(others[near] ^ row).sum(axis=1, dtype=np.int64)
            both = sizes[wider[near]] + sizes[i]
            close = differ * (100 + percent) <= both * (100 - percent)
            if close.any():
                found[i] = True
                found[wider[near][close]] = True
    result = np.empty(len(found), bool)
    result[order] = found
    return result


class Region:
    """Sets that are joined in one task."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.shingles, self.codes = np.unique(np.concatenate(sets), return_inverse=True)

    def compare(self, one: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of a set to each set of ``group``, and which of them are similar."""
        at = np.minimum(np.searchsorted(self.shingles, one), len(self.shingles) - 1)
        mark = np.zeros(len(self.shingles), np.int64)
        mark[at[self.shingles[at] == one]] = 1
        if len(group) * 4 > len(self.sizes):
            both = np.add.reduceat(mark[self.codes], self.starts)[group]
        else:
            both = np.array([mark[self.codes[self.starts[i]:self.starts[i] + self.sizes[i]]].sum() for i in group], np.int64)
        either = len(one) + self.sizes[group] - both
        return 1 - both / either, 100 * both >= self.percent * either

    def _one_by_one(self, group: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each set that a link reaches is compared with those not reached so far."""
        left, queue = group[1:], [group[0]]
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
                continue
            at = queue.pop()
            _, similar = self.compare(self.sets[at], left)
            yield from ((at, i) for i in left[similar])
            queue.extend(left[similar])
            left = left[~similar]

    def links(self, group: np.ndarray) -> Iterator[tuple[int, int]]:
        """Similar pairs that connect all sets of ``group`` that similar pairs connect.

        Some sets become pivots, and every set belongs to the cell of its
        nearest one.  By the triangle inequality a set can only be similar to a
        member of another cell if its distance to that pivot exceeds the one to
        its own by twice the greatest distance of similar sets at most; then it
        joins that cell too.  Cells are joined in the same way, as long as that
        halves the comparisons.
        """
        if len(group) <= 4 * PIVOTS:
            yield from self._one_by_one(group)
            return
        pivots = group[np.linspace(0, len(group) - 1, PIVOTS).astype(np.int64)]
        distances, similar = (np.stack(x) for x in zip(*(self.compare(self.sets[p], group) for p in pivots)))
        for p, near in zip(pivots, similar):
            yield from ((p, i) for i in group[near] if i != p)
        reach = distances.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
        cells = [to_pivot <= reach for to_pivot in distances]
        cells = [group[cell] for cell, near in zip(cells, similar) if not near[cell].all()]  # others are linked by the pivot
        if 2 * sum(len(cell) ** 2 for cell in cells) <= len(group) ** 2:
            for cell in cells:
                yield from self.links(cell)
        elif cells:
            yield from self._one_by_one(group)


def _region_links(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (pivot, a, b) in each part of each region of ``texts`` (pivot, part, block, hub, id, key, text).

    Block 0 holds the part's own rows, which are joined with each other.  If
    there are further blocks, their rows are compared with the own ones instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place = None, None
        for rows in _regions(batches, ["pivot", "part", "block"]):
            sets = list(shingle_sets([t or b"" for t in rows["text"].cast(pa.large_binary()).to_pylist()], shingle_words))
            # Rows are looked up by a short key, which may bring others along.
            right = [i for i, (s, key) in enumerate(zip(sets, rows["key"].to_pylist())) if set_key(s) == key]
            if not right:
                continue
            sets, ids = [sets[i] for i in right], rows["id"].to_numpy()[right]
            here, everyone = (rows["pivot"][0].as_py(), rows["part"][0].as_py()), np.arange(len(sets))
            if rows["block"][0].as_py():
                if place != here:
                    continue
                region, own = held
                found = [(i, own[j]) for i, s in zip(ids, sets) for j in np.flatnonzero(region.compare(s, np.arange(len(own)))[1])]
            else:
                held, place = (Region(sets, percent), ids), here
                found = [(ids[i], ids[j]) for i, j in held[0].links(everyone)]
                hub = np.flatnonzero(ids == rows["hub"][0].as_py())
                found += [(ids[hub[0]], ids[j]) for j in np.flatnonzero(held[0].compare(sets[hub[0]], everyone)[1])] if len(hub) else []
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), here[0])), pa.array(a), pa.array(b)], ["pivot", "a", "b"])

    keys = ["pivot", "part", "block"]
    return texts.repartition("pivot", "part").sortWithinPartitions(*keys).mapInArrow(run, "pivot long, a long, b long")


def _likely_members(members: DataFrame, percent: int) -> DataFrame:
    """Rows of ``members`` (pivot, id, n_shingles, sketch) that may be similar to another row of their region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _regions(batches, ["pivot"]):
            if rows.num_rows > 1:
                found = has_neighbour(rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist(), percent)
                yield from rows.select(["pivot", "id", "n_shingles"]).filter(pa.array(found)).to_batches()

    return members.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(run, "pivot long, id long, n_shingles long")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id), a row for each row of ``docs`` (doc_id, text).

    A document is the set of its distinct shingles of ``shingle_words`` words,
    lower-cased from A to Z; one of fewer words is a single shingle.  Documents
    are linked if they share ``percent`` of all shingles of both at least.
    ``component_id`` is the smallest doc_id that links reach, the document
    itself included.  Null texts and texts without words have no shingle and no
    link.  A row without doc_id gets the smallest doc_id of its component, or
    null.  Repeated rows stay; other columns are ignored.

    Equal sets are one class.  Similar sets share one of their rarest shingles,
    so all that share one form a region around a pivot, the first of them.
    Sketches, in which the distance of two sets never grows, show who can have a
    neighbour there.  The texts of those are joined region by region, exactly.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = stored(_summaries(docs, shingle_words, percent, _bucket_ranks(docs, shingle_words)), "summaries")
    same = ["n_shingles", "sketch", "rarest"]  # for all rows of a key
    classes = found.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), *(F.first(c).alias(c) for c in same))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")

    sharing = classes.select("id", F.explode("rarest").alias("token"))
    sharing = sharing.withColumn("pivot", F.first("id").over(Window.partitionBy("token").orderBy("id")))
    members = stored(sharing.where("id <> pivot").select("pivot", "id").distinct(), "sharing")
    members = members.union(members.select("pivot", F.col("pivot").alias("id")).distinct())
    members = stored(members.join(classes.select("id", "n_shingles", "sketch"), "id"), "members")
    large = members.groupBy("pivot").count().where(F.col("count") > REGION_DOCS).select("pivot")
    likely = _likely_members(members.join(large, "pivot", "left_anti").select("pivot", "id", "n_shingles", "sketch"), percent)
    likely = stored(likely.union(members.join(large, "pivot", "left_semi").select("pivot", "id", "n_shingles")), "likely")

    # Parts of a region share its hub.  What the hub is not linked to visits all parts.
    parts = F.greatest(F.ceil(F.sum("n_shingles") / REGION_SHINGLES), F.ceil(F.count("id") / REGION_DOCS)).cast("int")
    regions = stored(likely.groupBy("pivot").agg(F.min("id").alias("hub"), parts.alias("parts")), "regions")
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    likely = likely.join(regions, "pivot").join(classes.select("id", "key", "row_key"), "id")
    texts = docs.select(row_key().alias("row_key"), "text")

    def dealt(rows: DataFrame, to: Column, block: Column) -> DataFrame:
        return rows.select("pivot", F.explode(to).alias("part"), block.cast("int").alias("block"), "hub", "id", "key", "row_key")

    home = dealt(likely, F.when(F.col("id") == F.col("hub"), every_part).otherwise(own), F.lit(0))
    links = stored(_region_links(home.join(texts, "row_key"), shingle_words, percent), "links")
    if regions.where("parts > 1").head(1):
        split = likely.where("parts > 1")
        reached = links.select("pivot", F.col("a").alias("hub"), F.col("b").alias("id")).distinct()
        visits = dealt(split.join(reached, ["pivot", "hub", "id"], "left_anti"), every_part, 1 + F.pmod(F.xxhash64("id"), F.lit(1000)))
        rows = dealt(split, own, F.lit(0)).union(visits).join(texts, "row_key")
        links = links.union(stored(_region_links(rows, shingle_words, percent), "visits"))

    roots = connected_components(links).withColumnRenamed("node", "id")
    classes = classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    components = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(components, "root").select("key", "component_id")
    found = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
    return found.join(labels, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and component of similar texts of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
