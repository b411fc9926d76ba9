"""Line deduplication by a suffix array over line ids.

All documents are one sequence of lines.  Prefix doubling ranks the suffixes
that start at each line by their first 1, 2, 4, ... lines; suffixes of equal
rank form an interval of the suffix array whose longest common prefix has at
least that many lines.  Ranking stops at the shortest run that counts: longer
repeated runs are chains of such suffixes.  A line with many words is a run by
itself, found by the first ranks.  Of each interval the first position stays,
and the runs at later positions are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import document_key, documents, stored, total_before, word_count

SHORTEST_RUN = 2  # lines
LONG_LINE = 50  # words from which on a single line is a run
BUCKET = 50_000  # ranks that are ordered together


def _rank(suffixes: DataFrame, order: str, bucket: str) -> DataFrame:
    """Give suffixes of equal ``(rank, order)`` a common new rank, and drop those that are alone.

    The new rank is the number of smaller suffixes.  Equal ones are counted
    before they are ordered, so a very common line is one row there.
    """
    groups = suffixes.groupBy("rank", order).agg(F.count("*").alias("n")).withColumn("bucket", F.expr(bucket))
    ranked = total_before(groups, ["rank"], "bucket", [order], "n", "before").where("n > 1")
    ranked = ranked.select("rank", order, (F.col("rank") + F.col("before")).alias("new_rank"))
    return suffixes.join(ranked, ["rank", order]).drop("rank", order).withColumnRenamed("new_rank", "rank")


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST_RUN, long_line: int = LONG_LINE) -> DataFrame:
    """``(key, line_no)`` of the lines to delete: those in repeated runs that also occur earlier."""
    lines = docs.select(document_key().alias("key"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    is_long = (word_count(F.col("line")) >= long_line).alias("is_long")
    named = stored(lines.select("key", "line_no", is_long, F.xxhash64("line").alias("name"), F.xxhash64(F.lit(1), "line").alias("check")), "lines")
    # Two hashes name a line; the second one matters only where the first ones are equal.
    names = named.select("key", "line_no", "is_long", F.lit(0).cast("long").alias("rank"), F.struct("name", "check").alias("order"))
    ranks = stored(_rank(names, "order", "shiftright(order.name, 48)"), "line_ranks")
    long_lines = ranks.where("is_long").select("key", "line_no", "rank", F.lit(1).alias("size"))
    ranks = ranks.drop("is_long")
    depth = 1
    while depth < shortest:
        step = min(depth, shortest - depth)
        later = ranks.select("key", (F.col("line_no") - step).alias("line_no"), F.col("rank").alias("order"))
        # A suffix whose continuation is unique or beyond the text has no equal and drops out.
        ranks = stored(_rank(ranks.join(later, ["key", "line_no"]), "order", f"order div {BUCKET}"), "line_ranks")
        depth += step
    runs = ranks.select("key", "line_no", "rank", F.lit(shortest).alias("size")).union(long_lines)
    first = runs.groupBy("size", "rank").agg(F.min(F.struct("key", "line_no")).alias("first"))
    later = runs.join(first, ["size", "rank"]).where(F.struct("key", "line_no") != F.col("first"))
    return later.select("key", F.explode(F.sequence("line_no", F.col("line_no") + F.col("size") - 1)).alias("line_no"))


def delete_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_RUN, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` without the later copies of repeated runs of ``shortest`` or more lines.

    A line of ``long_line`` or more words is deleted between any neighbours.
    Adds ``n_lines`` and ``n_deleted``.  Documents are ordered by ``doc_id``,
    NULL first; a run may overlap its copy.  NULL and empty texts stay as they
    are, and rows that are equal in id and text count as one document.
    """
    deleted = repeated_lines(docs, shortest, long_line).groupBy("key").agg(F.collect_set("line_no").alias("_deleted"))
    joined = docs.withColumn("_key", document_key()).join(deleted.withColumnRenamed("key", "_key"), "_key", "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(F.transform(lines, lambda line, i: F.when(~F.array_contains("_deleted", i), line)), lambda line: line.isNotNull())
    return (
        joined.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
        .withColumn("n_deleted", F.coalesce(F.size("_deleted"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_deleted").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_key", "_deleted")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the later copies of repeated line runs deleted."""
    return delete_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
