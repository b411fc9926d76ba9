"""Benchmark decontamination with an FM-index for each shard of documents.

A shard is a few of the documents that a task works on.  Its word sequence is
indexed by a Burrows-Wheeler transform with a wavelet matrix; backward search
finds all phrases of the benchmark at once, sampled suffix positions say where
they occur, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import document_key, documents, stored

PHRASE = 10  # words; a shorter item is one phrase
PHRASE_WORDS = 1_000_000  # words of benchmark items that are searched for at a time
SHARD_WORDS = 400_000  # words of documents that are indexed at a time; a longer document is one shard
SAMPLED = 8  # every so many text positions are stored

# Words hold digits, letters and everything beyond ASCII; A-Z becomes a-z, the rest a space.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "struct<n_words:long,spans:array<struct<first:int,end:int,start_char:int,end_char:int>>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        key = rank * (max(n, int(rank.max())) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank[order] = new
        step *= 2
        if new[-1] == n - 1 or step >= n:
            return order


class FMIndex:
    """Finds sequences of symbols (1 and up) in a text of symbols."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        rest = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.cumsum(np.append(0, ones), dtype=np.int32), len(rest) - int(ones.sum())))
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))
        stored = order % SAMPLED == 0
        self.position = np.where(stored, order, -1)

    def before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows whose suffix is ``symbol`` followed by one of the suffixes before ``row``, or smaller."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return self.starts[symbol] + row - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of all occurrences; ``phrases`` has one of them in each row."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        known = (phrases < len(self.starts) - 1).all(1)
        for column in phrases.T[::-1]:
            column = np.where(known, column, 0)
            low, high = self.before(column, low), self.before(column, high)
        count = np.where(known, np.maximum(high - low, 0), 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        at, steps = self.position[row], 0
        open_ = np.flatnonzero(at < 0)
        while len(open_):  # walk back through the text to a stored position
            row[open_] = self.before(self.last[row[open_]], row[open_])
            steps += 1
            found = self.position[row[open_]]
            at[open_] = np.where(found < 0, -1, found + steps)
            open_ = open_[found < 0]
        return phrase, at


def item_phrases(items: list[tuple[str | None, str | None]]) -> tuple[dict[bytes, int], list[tuple[np.ndarray, np.ndarray]]]:
    """Symbols of all words, from 2, and for each length the phrases and the items they are from."""
    symbols: dict[bytes, int] = {}
    by_length: dict[int, list[tuple[int, list[int]]]] = {}
    for number, (_, text) in enumerate(items):
        own = [symbols.setdefault(w, len(symbols) + 2) for w in words(text)]
        size = min(PHRASE, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            by_length.setdefault(size, []).append((number, own[i : i + size]))
    return symbols, [(np.array([p for _, p in found]), np.array([n for n, _ in found])) for found in by_length.values()]


def search_benchmark(items: list[tuple[str | None, str | None]], text: Column) -> Column:
    """Words, merged spans of words in benchmark phrases, and the ids of the items they are from."""
    names = np.array([name for name, _ in items], object)
    symbols, phrases = item_phrases(items)
    shortest = min((p.shape[1] for p, _ in phrases), default=0)

    def coded(text: str | None) -> np.ndarray:
        """The symbols of a text's words; 1 is a word that is in no phrase."""
        own = words(text)
        return np.fromiter((symbols.get(w, 1) for w in own), np.int32, len(own))

    def shards(texts: list[np.ndarray]) -> Iterator[range]:
        """Consecutive documents with up to ``SHARD_WORDS`` words together."""
        start = size = 0
        for number, text in enumerate(texts):
            if size and size + len(text) > SHARD_WORDS:
                yield range(start, number)
                start, size = number, 0
            size += len(text)
        yield range(start, len(texts))

    def hits(texts: list[np.ndarray], shard: range) -> Iterator[tuple[int, int, int, int]]:
        """(document, first word, end, item) of all occurrences in the shard."""
        parts, offsets, owners = [np.array([1])], [0], [0]
        size = 1
        for number in shard:
            text = texts[number]
            # A word that is in no phrase ends a run; runs shorter than any phrase aren't indexed.
            ends = np.concatenate(([-1], np.flatnonzero(text == 1), [len(text)]))
            for k in np.flatnonzero(np.diff(ends) > shortest):
                run = text[ends[k] + 1 : ends[k + 1]]
                parts += [run, np.array([1])]
                offsets.append(size - ends[k] - 1)
                owners.append(number)
                size += len(run) + 1
        if len(parts) == 1:
            return
        index = FMIndex(np.concatenate(parts).astype(np.int64))
        starts = np.cumsum([len(p) for p in parts])[::2][: len(owners) - 1]
        for matrix, item in phrases:
            phrase, at = index.search(matrix)
            run = np.searchsorted(starts, at, "right")
            first = at - np.array(offsets)[run]
            yield from zip(np.array(owners)[run].tolist(), first.tolist(), (first + matrix.shape[1]).tolist(), item[phrase].tolist(), strict=True)

    @F.pandas_udf(FOUND)
    def search(batch: pd.Series) -> pd.DataFrame:
        # The words themselves would take many times the memory of the texts.
        texts = [coded(t) for t in batch]
        spans: list[list] = [[] for _ in texts]
        found: list[set] = [set() for _ in texts]
        for number, first, end, item in (hit for shard in shards(texts) for hit in sorted(hits(texts, shard))) if shortest else ():
            found[number].add(names[item])
            if spans[number] and first <= spans[number][-1][1]:
                spans[number][-1][1] = max(end, spans[number][-1][1])
            else:
                spans[number].append([first, end])
        for own, text in zip(spans, batch, strict=True):
            places = [m.span() for m in WORD.finditer(text)] if own else []
            own[:] = [{"first": a, "end": b, "start_char": places[a][0], "end_char": places[b - 1][1]} for a, b in own]
        return pd.DataFrame({"n_words": [len(t) for t in texts], "spans": spans, "items": [sorted(f - {None}) for f in found]})

    return search(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Add ``passages``: what :func:`search_benchmark` finds of one block of items, then of each other block that occurs.

    Items are taken in blocks of about ``phrase_words`` words.  Each block is
    searched by a job of its own, which stores what it finds before the next
    block is read, so that what the driver and a task hold doesn't grow with
    the benchmark.  The last block is searched when the result is used.

    NULL and empty texts have no words, items without words don't occur, and
    repeated items count once for each id.  Items without an id are searched
    too, but not listed.  An existing column ``passages`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // (5 * phrase_words) + 1

    def search(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        return search_benchmark([tuple(r) for r in own.collect()], F.col("text"))

    if blocks == 1:
        return docs.withColumn("passages", F.array(search(0)))
    keyed = docs.withColumn("_key", document_key())
    found = []
    for block in range(blocks - 1):
        occurring = F.filter(F.array(search(block)), lambda passage: F.size(passage["spans"]) > 0)
        found.append(stored(keyed.select("_key", F.explode(occurring).alias("passage")), "passages"))
    others = reduce(DataFrame.union, found).groupBy("_key").agg(F.collect_set("passage").alias("_others"))
    passages = F.concat(F.array(search(blocks - 1)), F.coalesce("_others", F.array()))
    return keyed.join(others, "_key", "left").withColumn("passages", passages).drop("_key", "_others")


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of benchmark phrases cut out of their texts."""
    found = find_benchmark_passages(docs, benchmark)
    spans = F.array_sort(F.transform(F.flatten("passages.spans"), lambda s: F.struct(s["start_char"].alias("start"), s["end_char"].alias("end"))))

    def skip(done: Column, span: Column) -> Column:
        """Keep what lies between the end of the spans so far and this one."""
        between = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["kept"], between).alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    cut = F.aggregate(spans, begin, skip, lambda done: F.concat(done["kept"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(F.col("text"))).drop("passages")


def benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words are in benchmark phrases, and of which items."""
    found = find_benchmark_passages(documents(spark, data_dir).select("doc_id", "text"), benchmark_table(spark, data_dir))
    spans = F.flatten(F.col("passages.spans"))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["end"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.col("passages.items"))))
    return found.select(
        "doc_id",
        F.col("passages")[0]["n_words"].alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size(hit) > 0).alias("contaminated"),
    )
