"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.scratch import Scratch


def connected(links: DataFrame) -> DataFrame:
    """``(id, component)`` for all ends of the links ``(a, b)``: the smallest id that is reachable.

    Each round's labels replace those of the round before, so the disk holds
    two of these tables at most, however long the chains of links are.
    """
    scratch = Scratch(links.sparkSession, "components")
    # Both directions of a link come from one row, so that the links are worked out once.
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = scratch.store(links.select(ends.alias("ends")).select("ends.*").distinct(), "links")
    labels = scratch.store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels_0")
    turn = 0
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels["id"] == near["a"]).select("id", F.least("label", "near").alias("next"), "label")
        # The label of the label halves the way that is left.
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("beyond"))
        moved = closer.join(jump, "next", "left").select("id", F.least("next", "beyond").alias("label"), F.col("label").alias("old"))
        changed = scratch.store(moved, f"labels_{turn + 1}")
        scratch.remove(f"labels_{turn}")
        labels, turn = changed.select("id", "label"), turn + 1
        if changed.where("label != old").isEmpty():
            scratch.remove("links")
            return labels.withColumnRenamed("label", "component")
