"""Quality classifier from compressed sizes.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text.  A document is compressed in pieces with either; how much smaller the
good dictionary makes it, per byte, becomes a probability by logistic
calibration on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored

PIECE = 1024  # bytes compressed at a time: short enough for the dictionary to matter throughout
DICTIONARY = 112_640  # bytes
FOLDS = 5
SAMPLE = 4_000  # labelled documents of each class that the model is fitted on
SAMPLE_PIECES = 12_000  # pieces of each class that a dictionary is trained on
PIECE_TEXT = 1_000  # characters


class Model(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def held_out(doc_id: Column) -> Column:
    """Documents that never take part in fitting: a fixed fifth by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the text itself serves
        return b"".join(pieces)[-DICTIONARY:]


def size_difference(good: bytes, bad: bytes, text: Column) -> Column:
    """Compressed size with the bad dictionary less that with the good one, per byte; 0 for empty texts."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = []
        for raw in (good, bad):
            data = zstandard.ZstdCompressionDict(raw)
            data.precompute_compress(level=3)
            sizes.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False).compress)

        def of(text: str) -> float:
            raw = text.encode()
            pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
            return sum(len(sizes[1](p)) - len(sizes[0](p)) for p in pieces) / max(1, len(raw))

        for batch in batches:
            yield batch.fillna("").map(of).astype(float)

    return difference(text)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic fit on one input, by Newton steps with a small ridge."""
    if not len(x):
        return 0.0, 0.0
    inputs, w = np.column_stack([x / 0.05, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, inputs.T @ (weight * (y - p)) - 0.01 * w), -3, 3)
    return float(w[0] / 0.05), float(w[1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on a bounded sample of labelled documents outside the held-out fold.

    At most ``SAMPLE`` documents of each class are used, chosen by a hash of
    their ids: half of them for the dictionaries, half for the calibration,
    which weighs the classes as all labelled documents have them.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality", F.xxhash64("doc_id").alias("draw"))
    share = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = known.where("quality = 0").orderBy("draw").limit(SAMPLE).union(known.where("quality = 1").orderBy("draw").limit(SAMPLE))
    sample = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"), "quality_sample")

    to_train = sample.where(F.col("draw") % 2 == 0).select("quality", "draw", "text")
    starts = F.expr(f"sequence(1, greatest(length(text), 1), {PIECE_TEXT})")
    pieces = to_train.select("quality", "draw", F.posexplode(F.transform(starts, lambda i: F.substring("text", i, F.lit(PIECE_TEXT)))).alias("no", "piece"))
    trained = []
    for quality in (1, 0):
        ordered = pieces.where(F.col("quality") == quality).orderBy(F.xxhash64("draw", "no")).limit(SAMPLE_PIECES)
        trained.append(dictionary([r["piece"].encode() for r in ordered.select("piece").collect()]))
    good, bad = trained
    to_calibrate = sample.where(F.col("draw") % 2 != 0).select(size_difference(good, bad, F.col("text")).alias("x"), "quality").toPandas()
    y = to_calibrate["quality"].to_numpy(float)
    weight = np.ones(len(y))
    for quality in (0, 1):
        weight[y == quality] = share.get(quality, 0) / max(1, (y == quality).sum())
    return Model(good, bad, *logistic(to_calibrate["x"].to_numpy(float), y, weight * len(y) / max(1, weight.sum())))


def score(model: Model, text: Column) -> Column:
    """Probability of good quality, between 0 and 1; NULL counts as an empty text."""
    return 1 / (1 + F.exp(-(size_difference(model.good, model.bad, text) * model.slope + model.offset)))


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, 1 from a score of ``least`` on.

    Every row is judged by its text alone, so repeated rows get equal scores.
    Without labels all scores are 0.5.  Existing columns of these names are
    replaced.
    """
    scored = docs.withColumn("score", score(fit(docs, labels), F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = score_documents(documents(spark, data_dir).select("doc_id", "text"), labels_table(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
