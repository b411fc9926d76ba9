"""Mixing sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, mapped through the sources' cumulative weights,
say which source each slot of the mix takes its next block from.  A source's
blocks hold equal numbers of words of its shuffled documents and start over
when they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored, total_before, word_count

BLOCK = 256  # words
MOST_COPIES = 3  # times that a source may be repeated
GOLDEN = 0.6180339887498949
BUCKET = 50_000  # rows that are ordered together


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source_no, source, source_size, target)``: the words wanted of each source.

    Sources in code point order, NULL last, weigh 1, 2, 3, repeating.  What a
    source would get beyond its cap goes to the others by weight: with the
    sources ordered by cap over weight, those at their cap come first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    totals = totals.withColumn("source_no", F.row_number().over(by_name))
    totals = totals.withColumn("weight", (F.col("source_no") - 1) % 3 + 1).withColumn("cap", F.col("source_size") * MOST_COPIES)
    whole = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(fill), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(fill), F.lit(0))
    level = left / weights  # words for each unit of weight if no later source is capped
    totals = totals.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    # The level stays the same from the first source below its cap on.
    common = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(whole)["level"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(common * F.col("weight")).cast("double")
    return totals.select("source_no", "source", "source_size", target.alias("target"))


def _blocks(sizes: DataFrame) -> DataFrame:
    """``(source_no, block, row, first, words)``: which words of which rows make up each block."""
    buckets = F.lit(sizes.count() // BUCKET + 1)
    shuffled = sizes.withColumn("draw", F.xxhash64("doc_id", "row")).withColumn("bucket", F.pmod(F.xxhash64("draw"), buckets))
    placed = total_before(shuffled, ["source_no"], "bucket", ["draw", "row"], "size", "at").where("size > 0")
    spread = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {BLOCK}, (at + size - 1) div {BLOCK})")))
    first = F.greatest(F.col("block") * BLOCK, F.col("at"))
    last = F.least((F.col("block") + 1) * BLOCK, F.col("at") + F.col("size"))
    return spread.select("source_no", "block", "row", (first - F.col("at")).alias("first"), (first % BLOCK).alias("place"), (last - first).alias("words"))


def _schedule(targets: DataFrame) -> DataFrame:
    """``(slot, source_no, block, most)``: the block each slot takes, and how many of its words."""
    size = F.col("source_size")
    per_round = F.ceil(size / BLOCK)
    words = F.floor("target")
    last = words % size
    wanted = targets.where("source_size > 0").select(
        "source_no", size.alias("size"), words.alias("words"), per_round.alias("per_round"),
        (F.floor(words / size) * per_round + F.ceil(last / BLOCK)).alias("slots"), (last % BLOCK).alias("rest"),
    )
    n = wanted.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    n_sources = wanted.count()
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = wanted.withColumn("high", F.sum("slots").over(running) / F.lit(max(n, 1))).withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
    # Points meet the sources of their cell of the unit interval, not all sources.
    cells = 1024 + n_sources
    ranges = shares.select("source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"))
    # The product is taken in two parts, which keeps the fraction exact for long schedules.
    high, low = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    point = (high * ((1 << 20) * GOLDEN % 1) + low * GOLDEN) % 1
    points = n and targets.sparkSession.range(n).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * cells))
    if not n:
        return wanted.select(F.lit(0).cast("long").alias("slot"), "source_no", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("most"))
    drawn = points.join(ranges, "cell").where("point >= low AND point < high").select("slot", "source_no", F.lit(1).alias("one"), F.floor(F.col("slot") / BUCKET).alias("bucket"))
    ranked = total_before(drawn, ["source_no"], "bucket", ["slot"], "one", "turn").select("slot", "source_no", "turn")
    # The schedule misses a source's number of slots by a few; those are appended.
    counts = drawn.groupBy("source_no").agg(F.count("*").alias("drawn"))
    short = wanted.join(counts, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
    added = short.select("source_no", F.explode(F.expr("sequence(drawn, slots - 1)")).alias("turn"))
    added = added.select((F.col("turn") + n).alias("slot"), "source_no", "turn")
    most = F.when((F.col("turn") == F.col("slots") - 1) & (F.col("rest") > 0), F.col("rest")).otherwise(BLOCK)
    every = ranked.union(added).join(wanted, "source_no").where("turn < slots")
    return every.select("slot", "source_no", (F.col("turn") % F.col("per_round")).alias("block"), most.cast("long").alias("most"))


def mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``(slot, row, first, words)``: the mix, as runs of words of the rows in the order of ``slot``."""
    numbered = sizes.join(targets.select("source_no", "source"), sizes["source"].eqNullSafe(targets["source"])).select("row", "doc_id", "size", "source_no")
    taken = _schedule(targets).join(_blocks(numbered), ["source_no", "block"]).where("place < most")
    return taken.select("slot", "row", "first", F.least("words", F.col("most") - F.col("place")).alias("words"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how often the mix takes the words of each row.

    NULL and empty texts have no words and are never taken, nor are sources
    without words.  Repeated rows count as rows of their own.  No row is taken
    more than ``MOST_COPIES`` times.  Other columns are ignored.
    """
    sizes = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "mix_sizes")
    targets = stored(source_targets(sizes), "mix_targets")
    taken = mix(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    every = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).join(taken, "row", "left")
    return every.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mixed_documents(documents(spark, data_dir))
