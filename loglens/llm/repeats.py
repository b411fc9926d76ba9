"""Removal of byte strings that occur more than once.

Every string of ``LENGTH`` bytes has an anchor: its leftmost smallest n-gram.
Strings that follow each other with one anchor form a segment, and equal
strings are in segments with equal anchors.  Whole segments are compared
first.  Those that share their anchor with a different one are cut into short
blocks, which are compared in the same way, and only what is left then is
compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import Scratch, document_key, documents, likely_among, stored

LENGTH = 200  # bytes
GRAM = 50  # bytes of an anchor
BLOCKS = (16, 1)  # strings in a block, in the order of the comparisons
PART = ("anchor", "content", "first", "last", "at")
BASE = np.uint64(0x9E3779B97F4A7C15)


class RollingHash:
    """Hashes of any substrings of a text, from running sums of a polynomial."""

    def __init__(self, raw: np.ndarray) -> None:
        powers = np.full(len(raw) + 1, BASE)
        powers[0] = 1
        self.down = np.cumprod(np.append(np.uint64(1), np.full(len(raw), np.uint64(pow(int(BASE), -1, 1 << 64)))))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values, from running minima of blocks in both directions."""
    padded = np.concatenate((values, np.full(-len(values) % size, values.max()))).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(back[:n], ahead[size - 1 : size - 1 + n])


def segments(text: str | None, length: int, gram: int) -> list[np.ndarray]:
    """Anchor hash, content hash, first and last string start, and anchor position of each segment."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    if len(raw) < length:
        return [np.empty(0, np.int64)] * 5
    rolling = RollingHash(raw)
    at = np.arange(len(raw) - gram + 1)
    grams = rolling.of(at, at + gram)
    # The position in the lower bits makes the leftmost of equal n-grams the smallest.
    low = np.uint64((1 << 31) - 1)
    anchor = (window_minima((grams & ~low) | at.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
    last = np.append(first[1:], len(anchor)) - 1
    content = rolling.of(first, last + length) + (anchor[first] - first).astype(np.uint64) * BASE
    return [grams[anchor[first]].view(np.int64), content.view(np.int64), first, last, anchor[first]]


def blocks(text: str, parts: list[dict], length: int, size: int) -> list[np.ndarray]:
    """The parts of a text cut into blocks of up to ``size`` strings, described like segments.

    Blocks are aligned to the anchor, so equal strings are in blocks whose
    strings have the same bytes in common.  The hash of these bytes takes the
    place of the anchor's.
    """
    first, last, at = (np.array([p[name] for p in parts], np.int64) for name in ("first", "last", "at"))
    lowest = (at - last) // size
    n = (at - first) // size - lowest + 1
    part = np.repeat(np.arange(len(parts)), n)
    shift = size * (lowest[part] + np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n))
    at, common = at[part], at[part] - shift
    first, last = np.maximum(first[part], common - size + 1), np.minimum(last[part], common)
    rolling = RollingHash(np.frombuffer(text.encode(), np.uint8))
    content = rolling.of(first, last + length) + (at - first).astype(np.uint64) * BASE
    return [rolling.of(common, common - size + 1 + length).view(np.int64), content.view(np.int64), first, last, at]


def _described(keys: pa.Array, found: list[list[np.ndarray]]) -> pa.RecordBatch:
    """One row for each segment or block of each text, with the text's key."""
    rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    types = (np.int64, np.int64, np.int32, np.int32, np.int32)
    columns = [np.concatenate(c).astype(t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays([keys.take(pa.array(rows)), *map(pa.array, columns)], names=["key", *PART])


def removed_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(key, starts)``: first and last starts of repeated strings, for each document that has any."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _described(batch["key"], [segments(t, length, gram) for t in batch["text"].to_pylist()])

    def split_again(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    texts = zip(batch["text"].to_pylist(), batch["parts"].to_pylist(), strict=True)
                    yield _described(batch["key"], [blocks(t, parts, length, size) for t, parts in texts])

        return split

    keyed = docs.select(document_key().alias("key"), "text")
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, anchor long, content long, first int, last int, at int"
    # What a round found is stored at its end, and its other tables are removed.
    scratch = Scratch(docs.sparkSession, "repeats")
    found = scratch.store(keyed.mapInArrow(split, schema), "parts0")
    removed = []
    for turn, size in enumerate(BLOCKS):
        # Equal contents count as one row with their number, so hot passages stay small.
        one = F.min(F.struct("key", "first", "last", "at")).alias("one")
        contents = scratch.store(found.groupBy("anchor", "content").agg(F.count("*").alias("n"), one), f"contents{turn}")
        anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("total")).where("total > 1")
        anchors = scratch.store(anchors, f"anchors{turn}")
        repeated = scratch.store(likely_among(contents, anchors, "anchor").join(anchors, "anchor"), f"repeated{turn}")
        scratch.remove(f"contents{turn}", f"anchors{turn}")
        removed.append(stored(_copies(found, repeated.where("n > 1")), "repeated_strings"))
        scratch.remove(f"parts{turn}")

        # One copy of each different content is cut further.
        compared = repeated.where("contents > 1").select("one.*").groupBy("key").agg(F.collect_list(F.struct("first", "last", "at")).alias("parts"))
        compared = likely_among(keyed, compared, "key").join(compared, "key").select("key", "text", "parts")
        found = scratch.store(compared.mapInArrow(split_again(size), schema), f"parts{turn + 1}")
        scratch.remove(f"repeated{turn}")
    # Blocks of one string have no parts that could be equal.
    removed.append(_copies(found, found.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1")))
    starts = stored(reduce(DataFrame.union, removed).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("starts")), "repeated_strings")
    scratch.remove(f"parts{len(BLOCKS)}")
    return starts


def _copies(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """Where the repeated contents are."""
    contents = repeated.select("anchor", "content")
    return likely_among(found, contents, "content").join(contents, ["anchor", "content"]).select("key", "first", "last")


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row.

    Each byte is removed that a string of ``length`` bytes covers which also
    starts anywhere else.  NULL counts as empty; shorter texts stay whole.
    """

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts, strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            if first is not None:
                np.add.at(change, first, 1)
                np.add.at(change, np.asarray(last) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    runs = removed_runs(docs, length, gram)
    joined = docs.select("doc_id", "text", document_key().alias("key")).join(runs, "key", "left")
    return joined.select("doc_id", cut("text", "starts.first", "starts.last").alias("cut")).select("doc_id", "cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir))
