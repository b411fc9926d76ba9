"""Ranking with ties, without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``score`` (descending) is at most ``k``.

    ``rank = 1 + number of rows with a larger score``, so ties share a rank and
    ties at the cut are all kept.  Instead of a global window over every row,
    ranks are computed on the ``k`` largest distinct score values, as no other
    value can rank within ``k``, and joined back to the rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_rows")).orderBy(F.desc(score)).limit(k)
    ordered = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        hist.withColumn("_above", F.coalesce(F.sum("_rows").over(ordered), F.lit(0)))
        .select(score, (F.col("_above") + 1).cast("int").alias(rank_col))
        .where(F.col(rank_col) <= k)
    )
    # Distinct score values have distinct ranks, so at most k of them rank
    # within k: the broadcast side never exceeds k rows.
    return df.join(F.broadcast(ranks), score, "inner")
