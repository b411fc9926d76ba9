"""Ranked search of all documents for many items at once, with the roles reversed.

The items' terms make up the inverted index.  It is sent to every task, and the
documents stream through it.  A task keeps only its best documents for each
item, and those of all tasks are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored

BEST = 10  # documents listed for each item
BLOCK = 10_000_000  # characters of items that are indexed together
CELLS = 500_000  # scores of documents and items that are computed together
SALTS = 64  # parts of an item's merge

# Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z become lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


class _Index:
    """Terms of a block of items, numbered, each with the items that hold it."""

    def __init__(self, items: list[tuple]):
        held: dict[object, set[bytes]] = {}
        for item_id, text in items:
            held.setdefault(item_id, set()).update(terms(text))
        self.item_ids = list(held)
        self.numbers: dict[bytes, int] = {}
        postings: list[list[int]] = []
        for item, found in enumerate(held.values()):
            for term in found:
                number = self.numbers.setdefault(term, len(postings))
                if number == len(postings):
                    postings.append([])
                postings[number].append(item)
        self.sizes = np.array([len(p) for p in postings], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.postings = np.array([item for p in postings for item in p], np.int64)


def _count_terms(numbers: dict[bytes, int]):
    """``(doc_id, n, terms, counts)`` of documents with terms; only those of the index are listed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = terms(text)
                if found:
                    counts = Counter(map(numbers.get, found))
                    counts.pop(None, None)
                    out.append((doc_id, len(found), list(counts), list(counts.values())))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n", "terms", "counts"])

    return count


def _best(index: _Index, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a task for each item: ``(item, doc_id, score)``."""
    n_items = len(index.item_ids)

    def scores(n: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """One row for each document, one column for each item."""
        m = np.repeat(10 + 90 * n * n_docs // n_terms, sizes)
        part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        each = index.sizes[term]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        item = index.postings[np.repeat(index.begins[term], each) + within]
        out = np.zeros(len(n) * n_items, np.int64)
        np.add.at(out, np.repeat(np.repeat(np.arange(len(n)), sizes), each) * n_items + item, np.repeat(part, each))
        return out.reshape(len(n), n_items)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in range(n_items)]
        least = np.ones(n_items, np.int64)  # a document needs as much to enter the item's heap
        step = CELLS // n_items + 1
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                doc_ids, n, term, tf = batch.columns
                found = scores(n.to_numpy(), np.diff(term.offsets.to_numpy()), term.flatten().to_numpy(), tf.flatten().to_numpy())
                doc, item = np.nonzero(found >= least)
                score, no_id = found[doc, item], ~doc_ids.is_valid().to_numpy(zero_copy_only=False)[doc]
                ids = doc_ids.fill_null(0).to_numpy()[doc]
                order = np.lexsort((ids, no_id, -score, item))
                begins = np.searchsorted(item[order], np.arange(n_items))
                order = order[np.arange(len(order)) - begins[item[order]] < k]
                for i, s, missing, doc_id in zip(item[order].tolist(), score[order].tolist(), no_id[order].tolist(), ids[order].tolist()):
                    entry = (s, not missing, -doc_id)
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == k:
                        least[i] = heaps[i][0][0]
        out = [(i, -minus_id if has_id else None, s) for i, heap in enumerate(heaps) for s, has_id, minus_id in heap]
        columns = zip(*out) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return rank


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> tuple[DataFrame, list]:
    """``(item, doc_id, score)``, the best documents of every task for one block of items, and the ids of the items."""
    index = _Index(items)
    counted = stored(docs.mapInArrow(_count_terms(index.numbers), "doc_id long, n long, terms array<int>, counts array<long>"), "search_counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(index.numbers), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return stored(counted.mapInArrow(_best(index, weights, n_docs, n_terms, k), "item long, doc_id long, score long"), "search_best"), index.item_ids


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each item.

    A document's score adds up, over the item's distinct terms, the term's
    rarity times its frequency, which counts less in longer documents and the
    more often it occurs.  Scores are whole numbers; documents without
    any of the terms aren't listed, and equal scores go by ascending
    ``doc_id``, missing ids last.

    Items that share an id, or have none, are one item with the terms of all.
    Repeated documents are ranked each.  NULL and empty texts have no terms.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = size // BLOCK + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    kind = items.schema["item_id"].dataType.simpleString()
    found = []
    for number in range(n_blocks):
        held = [tuple(row) for row in items.where(block == number).collect()]
        if any(terms(text) for _, text in held):
            best, item_ids = _search_block(texts, held, k)
            names = items.sparkSession.createDataFrame(list(enumerate(item_ids)), f"item long, item_id {kind}")
            found.append(best.join(F.broadcast(names), "item").withColumn("block", F.lit(number)))
    if not found:
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best = reduce(DataFrame.union, found)
    # An item gets up to k documents from every task, so they are merged in two steps.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salted = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("block", "item").orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
