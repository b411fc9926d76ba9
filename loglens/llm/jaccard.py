"""Near-duplicate groups: an exact Jaccard join on word shingles.

Every document is a set of shingle hashes.  Two sets that are similar enough
share one of the first shingles of each in a common order, from rare to
frequent ones, and where they do leaves room for enough others.  Sets also are points of shingle counts in a few groups; the
summed minima of two points bound their overlap, and only pairs within the
bound are verified on the texts.  At first each set is only compared with sets
that agree with it in a few minimum hashes, and with the one that has most in
common with others, which is close to what a large group was copied from.  What
is still apart after that is compared pair by pair, so a large group of copies
never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import document_key, documents, likely_among, stored
from loglens.operators.graph import connected
from loglens.settings import sql_conf

SHINGLE = 5  # words
PERCENT = 80  # least intersection in percent of the union
GROUPS = 128  # coordinates of a point; more of them tell longer texts apart
FREQUENT = 0.0001  # share of documents from which on a shingle counts as frequent

BANDS = 4  # other sets that a set is compared with first
ROWS = 2  # minimum hashes in which it agrees with each of them

# Whole texts go to Python in pairs; the usual batches of 64 MB would fill an executor's memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

SETS = "struct<n:long,low:long,high:long,first:array<long>,counts:array<int>,bands:array<long>>"


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def bands(own: np.ndarray) -> np.ndarray:
    """``BANDS`` numbers that similar sets are likely to share: each mixes ``ROWS`` minimum hashes."""
    if not len(own):
        return np.zeros(BANDS, np.int64)
    own = own ^ (own >> np.uint64(31))
    odd = np.arange(1, 2 * BANDS * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    least = np.array([(own * o ^ o).min() for o in odd]).reshape(BANDS, ROWS)
    return (least * odd[:ROWS]).sum(axis=1).view(np.int64)


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles in at least ``FREQUENT`` of all documents, and how many hold each.

    Such a shingle is as frequent in one of the batches, so only shingles that
    are frequent in a batch are counted up.  There are at most as many as the
    mean size of a set, divided by ``FREQUENT``.  They order candidates and
    don't change results.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(np.concatenate([shingles(t, size) for t in batch["text"]]), return_counts=True)
            often = n >= max(3, FREQUENT * len(batch))
            yield pd.DataFrame({"shingle": found[often].view(np.int64), "n": n[often]})

    counted = texts.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(3, FREQUENT * texts.count())
    found = counted.where(F.col("n") >= least).toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(np.int64)[order]


def similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts are similar; ``key_a`` and ``key_b`` say which texts."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=64)(lambda text: shingles(text, size))

        def test(a: str, b: str) -> bool:
            a, b = known(a), known(b)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return pd.Series([test(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    sides = []
    for c in "ab":
        side = texts.select(F.col("key").alias(f"key_{c}"), F.col("text").alias(f"text_{c}"))
        sides.append(likely_among(side, pairs, f"key_{c}"))
    left, right = sides
    return pairs.join(left, "key_a").join(right, "key_b").where(linked("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    Two documents link when their sets' intersection has at least ``percent``
    of the union; ``component_id`` is the smallest id reachable by links.
    Texts without words and NULL link with nothing.  Rows with equal ids are
    one document if their texts are equal, and separate documents if not; rows
    without an id link with nothing.
    """
    texts = docs.select(document_key().alias("key"), "text")
    frequent, holders = frequent_shingles(texts, size)
    # The last entry stands for all that isn't found.
    known, holders = np.append(frequent, ~np.uint64(0)), np.append(holders, 0)

    @F.pandas_udf(SETS)
    def describe(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for text in batch:
            own = shingles(text, size)
            at = np.searchsorted(known, own)
            held = np.where(known[at] == own, holders[at], 0)
            # Sets that are similar enough miss fewer of each other's shingles than this.
            first = own[np.argsort(held, kind="stable")][: len(own) - -(-percent * len(own) // 100) + 1]
            mixed = own * np.uint64(0xC2B2AE3D27D4EB4F)
            counts = np.bincount((mixed >> np.uint64(57)).astype(int), minlength=GROUPS)
            rows.append((len(own), own.sum().view(np.int64), (mixed ^ (mixed >> np.uint64(31))).sum().view(np.int64), first.view(np.int64), counts, bands(own)))
        return pd.DataFrame(rows, columns=["n", "low", "high", "first", "counts", "bands"])

    with sql_conf(docs.sparkSession, SMALL_BATCHES):
        sets = stored(texts.select("key", describe("text").alias("set")).select("key", "set.*"), "shingle_sets")
    # Equal sets are one class from here on; its number is fixed once it is stored.
    same = ["n", "low", "high"]
    classes = sets.where("n > 0 AND key.id IS NOT NULL").groupBy(*same).agg(F.min("key").alias("key"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()), "set_classes")
    single = sets.join(classes.select("key", "class"), "key").dropDuplicates(["key"])
    points = stored(single.select("class", "key", "n", "counts", "bands"), "shingle_points")
    keys = single.select(F.posexplode("first").alias("at", "shingle"), "class", "n")
    shared = keys.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1")
    keys = stored(keys.join(shared, "shingle"), "shared_shingles")

    def fits(a: str, b: str) -> Column:
        """Whether a pair can be similar if it has no shingle in common before this one."""
        rest = F.least(F.col(f"{a}n") - F.col(f"{a}at"), F.col(f"{b}n") - F.col(f"{b}at"))
        return rest * (100 + percent) >= percent * (F.col(f"{a}n") + F.col(f"{b}n"))

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (points.select(F.col("class").alias(c), F.col("key").alias(f"key_{c}"), F.col("n").alias(f"n_{c}"), F.col("counts").alias(f"counts_{c}")) for c in "ab")
        bound = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        within = pairs.distinct().join(left, "a").join(right, "b").where(bound * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b")))
        return similar(stored(within.select("a", "b", "key_a", "key_b"), "near_pairs"), texts, size, percent)

    def with_centres() -> DataFrame:
        """Each class with those that share most with others among the holders of its shingles."""
        shares = keys.groupBy("class").agg(F.sum("members").alias("shares"))
        centres = keys.join(shares, "class").groupBy("shingle").agg(F.max(F.struct("shares", "class", "n", "at")).alias("a"))
        pairs = keys.select("shingle", F.struct("class", "n", "at").alias("b")).join(centres, "shingle")
        return pairs.where((F.col("a.class") != F.col("b.class")) & fits("a.", "b.")).select(F.least("a.class", "b.class").alias("a"), F.greatest("a.class", "b.class").alias("b"))

    def apart(links: DataFrame) -> DataFrame:
        """Members of the candidate groups that the links don't hold together."""
        labels = connected(links)
        labelled = keys.join(labels, keys["class"] == labels["id"], "left").select("shingle", "class", "n", "at", F.coalesce("component", "class").alias("component"))
        mixed = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        return stored(labelled.join(mixed.select("shingle"), "shingle"), "apart")

    with sql_conf(docs.sparkSession, SMALL_BATCHES):
        # First each class with a few others.  Links that this misses are found among what is still apart.
        banded = points.select("class", F.posexplode("bands").alias("at", "band"))
        first = banded.groupBy("at", "band").agg(F.min("class").alias("a"), F.count("*").alias("members")).where("members > 1")
        alike = banded.join(first, ["at", "band"]).where("class != a").select("a", F.col("class").alias("b"))
        links = stored(verified(alike.union(with_centres())), "band_links")
        rest = apart(links)
        left, right = (rest.select("shingle", F.struct("class", "n", "at", "component").alias(c)) for c in "ab")
        other = (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
        across = left.join(right, "shingle").where(other & fits("a.", "b."))
        labels = connected(links.union(verified(across.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")))))
    # Components are named by their smallest document id.
    linked = labels.join(classes, labels["id"] == classes["class"]).select("class", "component", F.col("key.id").alias("least"))
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    named = linked.join(smallest, "component").select("class", "smallest")
    named = classes.join(named, "class", "left").select(*same, F.coalesce("smallest", "key.id").alias("component_id"))
    members = sets.select(F.col("key.id").alias("doc_id"), *same).join(named, same, "left")
    return members.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: sets of 4 words, similarity 0.85."""
    return near_duplicates(documents(spark, data_dir), size=4, percent=85)
