"""Roll-ups of the per-minute and per-level counts: top bins, shares, several
bin widths, and an hour-by-level cube.

Each query first aggregates the raw lines to at most one row per minute and
level (partial aggregation before the shuffle), and only that small table is
expanded into widths, subtotals or ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators import reports as R
from loglens.operators.lines import only_with_instance, only_with_level, with_minute
from loglens.operators.ranking import top_k_with_ties
from loglens.plans import sql_parts as S
from loglens.sources.tables import app_log

ROLLUP_WIDTHS = (1, 5, 15, 60)


def busiest_bins_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest minute bins of ERROR lines with an instance, ties at the cut kept."""
    counts = R.bin_count_report(app_log(spark, data_dir))
    return top_k_with_ties(counts, "n", k).select("rank", "n", "bin").orderBy(F.desc("n"), "bin")


def level_share_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level's share of a minute bin's lines with a level and an instance."""
    counts = (
        R.distribution_rows(app_log(spark, data_dir))
        .groupBy("bin", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most a few levels per bin: the window groups are tiny.
    total = F.sum("n").over(Window.partitionBy("bin"))
    return counts.withColumn("bin_total", total).withColumn("share", F.col("n") / F.col("bin_total"))


def _minute_level_counts(lines: DataFrame) -> DataFrame:
    kept = only_with_level(only_with_instance(with_minute(lines.select("line"))))
    kept = kept.where(F.col("minute_of_day").isNotNull())
    return kept.groupBy("minute_of_day", "level").agg(F.count(F.lit(1)).alias("n"))


def bin_width_rollup(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = ROLLUP_WIDTHS) -> DataFrame:
    """Lines with level, instance and minute per (width, bin, level), with subtotals.

    Rows with ``level`` NULL are per-bin totals; rows with ``bin`` and
    ``level`` NULL are the total of a width.
    """
    for w in widths:
        C.check_width(w)
    per_minute = _minute_level_counts(app_log(spark, data_dir))
    expanded = per_minute.select(
        F.explode(F.array(*[F.lit(w) for w in widths])).alias("width"), "minute_of_day", "level", "n"
    )
    labels = F.lit(None).cast("string")
    for w in widths:
        labels = F.when(F.col("width") == w, C.bin_label(F.col("minute_of_day"), w)).otherwise(labels)
    expanded = expanded.withColumn("bin", labels)
    rolled = expanded.rollup("width", "bin", "level").agg(
        F.sum("n").alias("n"), F.grouping_id().alias("_gid")
    )
    # Drop the grand total over all widths; keep (width, bin, level), (width, bin), (width).
    return rolled.where(F.col("width").isNotNull()).select(F.col("width").cast("int"), "bin", "level", "n")


def hour_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts over hour of day and level with all subtotals and total flags."""
    lines = only_with_level(with_minute(app_log(spark, data_dir).select("line")))
    lines = lines.where(F.col("minute_of_day").isNotNull())
    per_hour = lines.groupBy(F.floor(F.col("minute_of_day") / 60).cast("int").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    cube = per_hour.cube("hour", "level").agg(
        F.sum("n").alias("n"),
        F.grouping("hour").alias("_gh"),
        F.grouping("level").alias("_gl"),
    )
    return cube.select(
        "hour",
        "level",
        (F.col("_gh") == 1).alias("is_total_hour"),
        (F.col("_gl") == 1).alias("is_total_level"),
        F.col("n").cast("bigint").alias("n"),
    )


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_MINUTE_LEVEL = (
    f"SELECT minute, level FROM ({S.LINE_FEATURES}) "
    "WHERE level IS NOT NULL AND instance IS NOT NULL AND minute IS NOT NULL"
)
BUSIEST_BINS_TOP_K_SQL = (
    "SELECT rnk AS rank, n, bin FROM (SELECT n, bin, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rnk FROM ("
    f"SELECT {S.bin_label('minute')} AS bin, count(*) AS n FROM ({S.ERROR_KEYWORD_ROWS}) GROUP BY 1)) WHERE rnk <= 10"
)
LEVEL_SHARE_PER_BIN_SQL = (
    "SELECT bin, level, n, CAST(sum(n) OVER (PARTITION BY bin) AS BIGINT) AS bin_total, "
    "n / sum(n) OVER (PARTITION BY bin) AS share "
    f"FROM (SELECT {S.bin_label('minute')} AS bin, level, count(*) AS n FROM ({_MINUTE_LEVEL}) GROUP BY 1, 2)"
)
BIN_WIDTH_ROLLUP_SQL = (
    "SELECT CAST(width AS INTEGER) AS width, bin, level, count(*) AS n FROM ("
    f"SELECT w AS width, {S.bin_label('minute', 'w')} AS bin, level FROM ({_MINUTE_LEVEL}), "
    "(SELECT unnest([1, 5, 15, 60]) AS w)) GROUP BY ROLLUP (width, bin, level) HAVING width IS NOT NULL"
)
HOUR_LEVEL_CUBE_SQL = (
    "SELECT hour, level, grouping(hour) = 1 AS is_total_hour, grouping(level) = 1 AS is_total_level, count(*) AS n "
    f"FROM (SELECT CAST(minute // 60 AS INTEGER) AS hour, level FROM ({S.LINE_FEATURES}) "
    "WHERE level IS NOT NULL AND minute IS NOT NULL) GROUP BY CUBE (hour, level)"
)
