"""Row-level operators over log-line DataFrames.

They add derived columns (level, instance, minute) or drop rows, and keep all
other columns.  Filters use ``rlike`` before extracting, so a line that does
not match is searched once and the extraction runs only on matching rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.settings import DEFAULTS


def dedupe_lines(app_log: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: redelivered copies collapse.

    Copies of a line are exact copies, so the line text joins the grouping
    key and the only aggregate is the earliest ``received_at``: a
    fixed-width buffer, so Spark hash-aggregates (partially, before the
    shuffle) instead of sorting every line.  The key holds ``line_no``, so
    the lines of one very large file still spread over all partitions.
    """
    return app_log.groupBy("source_file", "line_no", "line").agg(F.min("received_at").alias("received_at"))


def with_level(df: DataFrame, level_pattern: str = DEFAULTS.level_pattern, line_col: str = "line") -> DataFrame:
    """Add ``level`` (leftmost level keyword, NULL if none)."""
    return df.withColumn("level", C.level_of(F.col(line_col), level_pattern))


def only_with_level(df: DataFrame, level_pattern: str = DEFAULTS.level_pattern, line_col: str = "line") -> DataFrame:
    """Keep lines holding a level keyword and add ``level``."""
    line = F.col(line_col)
    return df.where(line.rlike(level_pattern)).withColumn("level", F.regexp_extract(line, level_pattern, 0))


def with_instance(df: DataFrame, pattern: str = DEFAULTS.pattern, line_col: str = "line") -> DataFrame:
    """Add ``instance`` (first match of ``pattern``, NULL if none)."""
    return df.withColumn("instance", C.first_match(F.col(line_col), pattern))


def only_with_instance(df: DataFrame, pattern: str = DEFAULTS.pattern, line_col: str = "line") -> DataFrame:
    """Keep lines holding a match of ``pattern`` and add ``instance``.

    An empty match (possible for patterns that match the empty string) still
    qualifies, and its instance is the empty string.
    """
    line = F.col(line_col)
    return df.where(line.rlike(pattern)).withColumn("instance", F.regexp_extract(line, pattern, 0))


def with_minute(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``minute_of_day`` (NULL unless the line starts with a valid HH:mm)."""
    return df.withColumn("minute_of_day", C.minute_of_day(F.col(line_col)))


def only_with_minute(df: DataFrame, line_col: str = "line", width_minutes: int = 1) -> DataFrame:
    """Keep lines with a valid leading HH:mm; add ``minute_of_day`` and ``bin``."""
    return (
        with_minute(df, line_col)
        .where(F.col("minute_of_day").isNotNull())
        .withColumn("bin", C.bin_label(F.col("minute_of_day"), width_minutes))
    )


def keyword_lines(
    df: DataFrame,
    keyword: str = DEFAULTS.keyword,
    pattern: str = DEFAULTS.pattern,
    line_col: str = "line",
) -> DataFrame:
    """Lines holding ``keyword`` (literal) and a match of ``pattern``, with a minute.

    The cheap literal test runs before the regular expression.
    """
    line = F.col(line_col)
    kept = df.where(line.contains(keyword)).where(line.rlike(pattern))
    return only_with_minute(kept, line_col)
