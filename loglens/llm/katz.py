"""Scores texts by a Katz backoff language model trained on a part of them.

Texts are coded once, in chunks: the distinct words of a chunk and the place of
each token among them.  A chunk asks the count tables, which are partitioned by
n-gram, for every n-gram that it holds, once each; one task then scores a whole
chunk with the answers.  A frequent word thus costs one entry a chunk, not one
a token, and no task needs the whole model.

Words and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored

ORDER = 2  # words of the longest n-grams
CHUNK = 1_000_000  # tokens coded together; longer texts have a chunk of their own
BUCKET = 2_000_000  # tokens of the corpus for each partition of a count table
RARE = 5  # counts up to this take their Good-Turing estimate
END, START = 0, 0x51ED270B9F8E2A1D  # hashes of a text's end and of what precedes its first word

HISTOGRAM = RARE + 2  # all n-grams, then those that occur once, twice, ...


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One well-spread hash of a context and the word after it."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _lists(values: np.ndarray, lengths) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with the bytes of equal weight next to each other."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel()


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, learn, text)`` to one row for each chunk of texts."""
    first = TaskContext.get().partitionId() << 32
    n_chunks = 0
    ids, learn, lengths, tokens, words = [], [], [], [], {}

    def chunk() -> pa.RecordBatch:
        hashes = np.array([END, *map(xxhash.xxh3_64_intdigest, words)], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([first + n_chunks]), pa.array([ids], pa.list_(pa.int64())), _lists(np.array(learn, bool), [len(ids)]),
                _lists(np.array(lengths, np.int32), [len(ids)]), pa.array([_packed(hashes)]), pa.array([_packed(np.array(tokens))]),
            ],
            ["chunk", "ids", "learn", "lengths", "words", "tokens"],
        )

    for batch in batches:
        for doc_id, learns, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = text.encode().lower().split()  # as bytes, only A-Z change and only ASCII whitespace separates
            tokens.extend([words.setdefault(word, len(words) + 1) for word in found])
            tokens.append(0)
            ids.append(doc_id)
            learn.append(learns)
            lengths.append(len(found) + 1)
            if len(tokens) >= CHUNK:
                yield chunk()
                n_chunks += 1
                ids, learn, lengths, tokens, words = [], [], [], [], {}
    if ids:
        yield chunk()


class _Chunk:
    """The n-grams of one coded chunk."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, order: int):
        word = words.view(np.uint64)[tokens]
        self.starts = np.append(0, np.cumsum(lengths)[:-1])
        #: For each order the n-gram that ends at each token, and what precedes its last word.
        self.grams, self.contexts = [word], [np.zeros(len(word), np.uint64)]
        for _ in range(1, order):
            self.contexts.append(self.before(self.grams[-1], np.uint64(START)))
            self.grams.append(_mixed(self.contexts[-1], word))

    def before(self, values: np.ndarray, at_start) -> np.ndarray:
        """The value at the token before each one; ``at_start`` for a text's first."""
        shifted = np.empty_like(values)
        shifted[1:] = values[:-1]
        shifted[self.starts] = at_start
        return shifted


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where in it each distinct key begins."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))


def _questions(order: int, n_buckets: int):
    """A chunk's distinct n-grams with their counts in the texts to learn from, by bucket of the count tables."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, _, learn, lengths, words, tokens = (column.slice(i, 1) for column in batch.columns)
                lengths = lengths.flatten().to_numpy()
                learns = np.repeat(learn.flatten().to_numpy(zero_copy_only=False), lengths).astype(np.int64)
                for n, keys in enumerate(_Chunk(_unpacked(words[0].as_py()), _unpacked(tokens[0].as_py()), lengths, order).grams, 1):
                    ranks, begins = _distinct(keys)
                    bucket = ((keys[ranks[begins]] >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
                    held, cuts = np.unique(bucket, return_index=True)
                    distinct = np.split(keys[ranks[begins]].view(np.int64), cuts[1:])
                    counts = np.split(np.add.reduceat(learns[ranks], begins), cuts[1:])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(held), n, np.int32)), pa.array(held.astype(np.int64)), pa.array(np.full(len(held), number[0].as_py())),
                            pa.array([_packed(np.diff(part, prepend=0)) for part in distinct]), pa.array([_packed(part) for part in counts]),
                        ],
                        ["n", "bucket", "chunk", "steps", "counts"],
                    )

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """The counts of one bucket over all chunks, given back to each chunk that asked.

    ``first`` marks each n-gram for one of the chunks that learn from it, and
    ``histogram`` counts those marked by their frequency.
    """
    parts = [np.cumsum(_unpacked(steps.as_py())) for steps in asked["steps"]]
    lengths = np.array([len(part) for part in parts])
    keys, counts = np.concatenate(parts), np.concatenate([_unpacked(part.as_py()) for part in asked["counts"]])
    order, begins = _distinct(keys)
    sizes = np.diff(np.append(begins, len(keys)))
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], begins), sizes)
    learned = counts[order] > 0
    key = np.repeat(np.arange(len(begins)), sizes)[learned]
    first = np.zeros(len(keys), bool)
    first[order[learned][np.append(True, key[1:] != key[:-1])[: len(key)]]] = True
    row = np.repeat(np.arange(len(lengths)), lengths)[first]
    histogram = np.zeros((len(lengths), HISTOGRAM), np.int64)
    np.add.at(histogram, (row, 0), 1)
    rare = totals[first] < HISTOGRAM
    np.add.at(histogram, (row[rare], totals[first][rare]), 1)
    return pa.table(
        {
            "n": asked["n"], "bucket": asked["bucket"], "chunk": asked["chunk"],
            "totals": [_packed(part) for part in np.split(totals, np.cumsum(lengths)[:-1])], "first": _lists(first, lengths), "histogram": _lists(histogram.ravel(), [HISTOGRAM] * len(lengths)),
        }
    )


def discounted_counts(histogram: list[int]) -> tuple[list[float], float]:
    """What counts from 0 to ``RARE`` become, and what is taken off higher ones.

    ``histogram`` has the number of n-grams that occur once, twice and so on
    from its second place.  Rare counts take their Good-Turing estimate where
    that lies below the count itself; all others lose a fixed part of one, so
    that every context keeps some mass for words not seen after it.
    """
    once, twice = histogram[1], histogram[2]
    off = once / (once + 2 * twice) if once and twice else 0.5
    rare = [0.0]
    for r in range(1, RARE + 1):
        n, above = histogram[r], histogram[r + 1]
        estimate = (r + 1) * above / n if n else 0.0
        rare.append(estimate if rare[-1] < estimate < r else r - off)
    return rare, off


SCORED = (
    "chunk long, place long, doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double, "
    "contexts array<long>, mass array<double>, lower array<double>"
)


def _scores(order: int, n_tokens: int, n_texts: int, histograms: list[list[int]]):
    """Scores of a chunk's texts as far as counts give them.

    A text's row lists the contexts whose backoff weights are still to be
    added.  One more row has the chunk's part of the sums that those weights are
    made of: for its marked n-grams, by context, their own probability and that
    of the shorter n-gram.
    """
    estimates = [discounted_counts(histogram) for histogram in histograms]
    n_words = histograms[0][0]
    unseen = _unseen_mass(n_tokens, histograms[0])

    def probability(n: int, counts: np.ndarray, of: np.ndarray) -> np.ndarray:
        rare, off = estimates[n]
        kept = np.where(counts <= RARE, np.array(rare)[np.minimum(counts, RARE)], counts - off)
        return kept / np.maximum(of, 1)

    def score(coded: pa.Table, answers: pa.Table) -> pa.Table:
        lengths = _flat(coded["lengths"])
        chunk = _Chunk(_unpacked(coded["words"][0].as_py()), _unpacked(coded["tokens"][0].as_py()), lengths, order)
        answers = answers.sort_by([("n", "ascending"), ("bucket", "ascending")])
        of = np.full(len(chunk.grams[0]), n_tokens)
        found = np.full(len(of), math.log10(unseen))
        missing = [np.empty(0, np.int64)] * 2  # tokens and contexts of backoff weights
        sums = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
        lower = None
        for n in range(order):
            mine = answers.filter(pc.equal(answers["n"], n + 1))
            ranks, begins = _distinct(chunk.grams[n])
            counts = np.empty(len(of), np.int64)
            counts[ranks] = np.repeat(np.concatenate([_unpacked(part.as_py()) for part in mine["totals"]]), np.diff(np.append(begins, len(ranks))))
            here = probability(n, counts, of)
            seen = counts > 0
            if n == 0:
                known = seen
                base = np.log10((counts + 1) / (n_tokens + n_words + 1))
            else:
                # Orders have their own contexts.
                context = (chunk.contexts[n] ^ np.uint64(n)).view(np.int64)
                marked = ranks[begins][_flat(mine["first"])]
                by, at = _distinct(context[marked]) if len(marked) else (marked, marked)
                if len(marked):
                    sums.append((context[marked][by][at], np.add.reduceat(here[marked][by], at), np.add.reduceat(lower[marked][by], at)))
                backed = np.flatnonzero(~seen & (of > 0))
                missing = [np.append(missing[0], backed), np.append(missing[1], context[backed])]
            found[seen] = np.log10(here[seen])
            lower, of = here, chunk.before(counts, n_texts)
        text = np.searchsorted(chunk.starts, missing[0], "right") - 1
        by_text = np.argsort(text, kind="stable")
        contexts, mass, below = (np.concatenate(part) for part in zip(*sums))
        n_texts_here = len(lengths)
        no_sums = [0] * n_texts_here

        def by_row(values: list | np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.array([*values, None], kind)

        return pa.table(
            {
                "chunk": pa.array([coded["chunk"][0].as_py()] * (n_texts_here + 1)),
                "place": by_row(range(n_texts_here), pa.int64()),
                "doc_id": by_row(coded["ids"][0].as_py(), pa.int64()),
                "learned": by_row(coded["learn"][0].as_py(), pa.bool_()),
                "n_tokens": by_row(lengths, pa.int64()),
                "n_known": by_row(np.add.reduceat(known.astype(np.int64), chunk.starts), pa.int64()),
                "base_score": by_row(np.add.reduceat(base, chunk.starts), pa.float64()),
                "score": by_row(np.add.reduceat(found, chunk.starts), pa.float64()),
                "contexts": _lists(np.append(missing[1][by_text], contexts), [*np.bincount(text, minlength=n_texts_here), len(contexts)]),
                "mass": _lists(mass, [*no_sums, len(mass)]),
                "lower": _lists(below, [*no_sums, len(below)]),
            }
        )

    return score


def _unseen_mass(n_tokens: int, histogram: list[int]) -> float:
    """Probability of all words that were never learned, taken as one word."""
    if not n_tokens:
        return 1.0
    rare, off = discounted_counts(histogram)
    frequent = histogram[0] - sum(histogram[1 : RARE + 1])
    return (sum(histogram[r] * (r - rare[r]) for r in range(1, RARE + 1)) + frequent * off) / n_tokens


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """``(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    The model learns from the rows where ``learn`` is true.  Tokens are words,
    A-Z in lower case, and one end.  ``score`` is the log10 probability of the
    text: each word takes the discounted frequency of the longest n-gram that
    was learned, times a weight for each longer context that was, and the
    probabilities after a context add up to one.  All words never learned
    share the probability of one word.  ``base_score`` is that of single words
    with one added to each count; ``n_known`` counts tokens that were learned.

    NULL counts as an empty text, whose only token is its end.  Repeated rows
    count each time, and rows without an id are scored like others.  With
    nothing to learn from all scores are 0.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    coded = stored(texts.mapInArrow(_code, "chunk long, ids array<long>, learn array<boolean>, lengths array<int>, words binary, tokens binary"), "katz_texts")
    sizes = coded.select(F.explode(F.arrays_zip("learn", "lengths")).alias("text")).groupBy("text.learn").agg(F.sum("text.lengths"), F.count("*"))
    by_use = {row[0]: row[1:] for row in sizes.collect()}
    n_tokens, n_texts = by_use.get(True, (0, 0))
    n_buckets = sum(n for n, _ in by_use.values()) // BUCKET + 1

    questions = coded.mapInArrow(_questions(order, n_buckets), "n int, bucket long, chunk long, steps binary, counts binary")
    answer = "n int, bucket long, chunk long, totals binary, first array<boolean>, histogram array<long>"
    answers = stored(questions.groupBy("n", "bucket").applyInArrow(_answers, answer), "katz_counts")
    histograms = [[0] * HISTOGRAM for _ in range(order)]
    for n, times, total in answers.select("n", F.posexplode("histogram")).groupBy("n", "pos").agg(F.sum("col")).collect():
        histograms[n - 1][times] = total

    score = _scores(order, n_tokens, n_texts, histograms)
    scored = stored(coded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORED), "katz_scores")
    sums = scored.where("place IS NULL").select(F.explode(F.arrays_zip("contexts", "mass", "lower")).alias("sum")).groupBy("sum.contexts")
    weights = sums.agg(F.log10((1 - F.sum("sum.mass")) / (1 - F.sum("sum.lower"))).alias("weight")).withColumnRenamed("contexts", "context")
    backed = scored.where("place IS NOT NULL").select("chunk", "place", F.explode("contexts").alias("context"))
    added = backed.join(weights, "context").groupBy("chunk", "place").agg(F.sum("weight").alias("weight"))
    return scored.where("place IS NOT NULL").join(added, ["chunk", "place"], "left").select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model that learns from six sevenths of them.

    ``held_out`` marks the documents that the model didn't learn from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
