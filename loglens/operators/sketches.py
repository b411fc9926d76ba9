"""Bounded-memory heavy hitters.

Spark's frequent-items sketch is a mergeable aggregate, so each task keeps a
fixed-size summary, the summaries are merged after one small shuffle, and no
group's values are ever gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent-items sketches bound the overcount by 3.5 / map_size of the stream
# length, where map_size is a power of two.
_ITEMS_ERROR_FACTOR = 3.5
_MAX_ITEMS_TRACKED = 1_000_000


def items_tracked_for(phi: float) -> int:
    """Smallest power-of-two sketch size whose overcount bound is ``phi * N / 2``."""
    if not 0 < phi < 1:
        raise ValueError("phi must lie in (0, 1)")
    need = _ITEMS_ERROR_FACTOR / (phi / 2)
    size = 1 << max(4, math.ceil(math.log2(need)))
    if size > _MAX_ITEMS_TRACKED:
        raise ValueError(f"phi={phi} needs a sketch larger than {_MAX_ITEMS_TRACKED} items")
    return size


def heavy_hitters(df: DataFrame, col: str, phi: float, salts: int = 64) -> DataFrame:
    """``(col, est_n)`` for every value whose count may exceed ``phi * N``.

    ``N`` is the number of non-NULL values.  Estimates are upper bounds that
    exceed the true count by at most ``phi * N / 2``, so every value with a
    true count above ``phi * N`` is returned and every returned value has a
    true count above ``phi * N / 2``.

    Values are split by a hash into ``salts`` disjoint groups with one
    sketch each, so the sketches are merged by ``salts`` tasks in parallel
    instead of all in one; a value's whole count lands in its own group, and
    each group's error bound (a share of that group's length) is at most the
    bound over all values.
    """
    tracked = items_tracked_for(phi)
    # No more than 2 / phi values can have an estimate above phi * N.
    k = min(tracked, math.ceil(2 / phi) + 1)
    salted = df.where(F.col(col).isNotNull()).withColumn("_salt", F.pmod(F.xxhash64(col), F.lit(salts)))
    per_salt = salted.groupBy("_salt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate(`{col}`, {tracked})").alias("_sketch"),
    )
    # One row per salt: the total over them is a window over at most `salts` rows.
    per_salt = per_salt.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    items = per_salt.select("_total", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {k})")).alias("_item"))
    return items.where(F.col("_item.count") > F.col("_total") * F.lit(phi)).select(
        F.col("_item.item").alias(col), F.col("_item.count").cast("bigint").alias("est_n")
    )
