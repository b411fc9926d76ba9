"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.scratch import Scratch, stored

__all__ = ["WHITESPACE", "Scratch", "count_of", "document_key", "documents", "likely_among", "span_list", "stored", "total_before", "word_count"]

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that also tells apart rows with the same or no id, unless their texts are equal."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


SLOTS = 1 << 20


def likely_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``keys``, to go before a join.

    Keys are hashed to ``SLOTS`` slots, so what is broadcast has a fixed size.
    With many more keys than slots all rows pass, which costs time only.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias("_slot")
    slots = keys.select(slot).distinct()
    return df.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def word_count(text: Column) -> Column:
    """Number of words between whitespace; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def total_before(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], amount: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the row's group.

    Rows are ordered by ``(bucket, *order)``.  Sums run inside each bucket and
    over one total per bucket, so a hot group is never sorted in one task.
    ``df`` is read twice and has to give the same rows both times.
    """
    earlier = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, bucket).agg(F.sum(amount).alias("_total"))
    over_buckets = Window.partitionBy(*group).orderBy(bucket).rowsBetween(*earlier)
    offsets = totals.select(*group, bucket, F.coalesce(F.sum("_total").over(over_buckets), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(*earlier)
    return (
        df.join(offsets, [*group, bucket])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_offset")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
