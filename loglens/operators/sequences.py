"""Ordered scans within a key (file, host) that stay parallel for hot keys.

A plain window partitioned by file puts a whole file into one task, and one
file may hold a large share of all lines.  These operators cut each key into
buckets of the ordering column (blocks of line numbers, hours of event time),
run the window inside each ``(key, bucket)``, and bridge bucket boundaries
with a second window over one summary row per bucket.  Work per task is then
bounded by the bucket size, whatever the size of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.settings import run_folder

# Default bucket of line numbers for per-file scans.
LINE_BLOCK = 100_000


def line_block(line_no: str = "line_no", size: int = LINE_BLOCK) -> Column:
    """Bucket of consecutive line numbers."""
    return F.floor(F.col(line_no) / F.lit(size))


def balanced_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "_rb", num: int | None = None
) -> DataFrame:
    """Add ``out``: a bucket number from range partitioning on ``(keys, order)``.

    Spark samples the rows to pick the range bounds, so buckets hold about
    equal numbers of rows however rows cluster in time or by key; a key
    spans consecutive buckets in order.  Use this when the ordering column
    has no natural bound per bucket (event times with bursts), and
    ``line_block`` when it has (distinct line numbers).

    The bounds come from a sample, so computing the rows again could number
    them differently.  They are therefore written once, to the shared
    checkpoint folder, and every later step reads the same buckets.
    """
    cols = [*keys, *order]
    ranged = df.repartitionByRange(num, *cols) if num else df.repartitionByRange(*cols)
    path = run_folder(df.sparkSession, "range_buckets")
    ranged.withColumn(out, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "pos", first: int = 1) -> DataFrame:
    """Add ``out``: the place of each row in ``order`` over all rows, without gaps.

    No task sorts more than one range of rows: Spark samples the rows to cut the
    order into ranges of about equal size, each task sorts one, and a running
    total over one count per range gives the offsets.  The rows are written
    once, so that each keeps its number however often the result is read.  Rows
    that are equal in ``order`` get different numbers, but fall into one range.
    """
    path = run_folder(df.sparkSession, "numbered_rows")
    # In a sorted range the generated id counts up from the number of the range times 2^33.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each range, so at most as many as a shuffle has partitions.
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1) + first
    return rows.join(F.broadcast(offsets), "_range").withColumn(out, place).drop("_range", "_id", "_offset")


def running_total(df: DataFrame, pos: str, amount: Column, out: str, block: int = LINE_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows up to and including each one.

    ``pos`` numbers the rows without gaps, as :func:`number_rows` does.  Sums run
    inside blocks of ``block`` rows and over one total per block.  ``df`` is
    read twice, so it should be a stored table.
    """
    rows = df.withColumn("_amount", amount).withColumn("_block", line_block(pos, block))
    totals = rows.groupBy("_block").agg(F.sum("_amount").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_block", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum("_amount").over(Window.partitionBy("_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(offsets, "_block").withColumn(out, F.col("_before") + inside).drop("_block", "_amount", "_before")


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column | str,
    out: str,
    include_current: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` before each row within ``keys``.

    Rows are ordered by ``order`` (which must be finer than ``bucket``: the
    bucket may not decrease as the order increases).  ``bucket`` may be the name
    of a column of ``df``: the result is then still dealt out by ``keys`` and that
    column, so that further windows over them need no shuffle.  With
    ``include_current`` the row's own value counts.  With a ``value`` that is
    never NULL (a struct of the row) this is the previous row, as ``lag``.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    named = isinstance(bucket, str)
    b = (df if named else df.withColumn("_bucket", bucket)).withColumn("_val", value)
    pieces = [*keys, bucket if named else "_bucket"]
    inner = Window.partitionBy(*pieces).orderBy(*order_cols)
    b = b.withColumn("_upto", F.last("_val", ignorenulls=True).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.last("_val", ignorenulls=True).over(inner.rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_inner", F.col("_upto") if include_current else before)
    # One row per (key, bucket), also for buckets without values: the last
    # row's running value.  The windowed rows are already partitioned and
    # sorted by (key, bucket), so this reuses their shuffle and needs no sort.
    summary = b.groupBy(*pieces).agg(F.max_by("_upto", F.struct(*order_cols)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(pieces[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*pieces, F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    return (
        b.join(carry, pieces, "left")
        .withColumn(out, F.coalesce(F.col("_inner"), F.col("_carry")))
        .drop("_bucket", "_val", "_upto", "_inner", "_carry")
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Add ``out``: struct of ``fields`` of the previous row within ``keys``."""
    return carry_forward(df, keys, order, F.struct(*[F.col(f) for f in fields]), bucket, out)
