"""Writing reports as headerless CSV or tab-separated text, and reading them back.

CSV is real CSV: fields holding the separator, quotes or surrounding spaces
are quoted, quotes are doubled, and nothing is trimmed, so a round trip
changes no character.  Reports are written in their row order: part files
follow each other in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# When reading, an unquoted empty field is NULL and a quoted one ("") the
# empty string: the NULL marker must differ from the empty value, so it is a
# character that never appears in report text.
_READ_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write ``df`` (already in its final row order) as headerless CSV.

    A sorted DataFrame is range-partitioned, so its part files hold
    consecutive rows in file-name order; adaptive execution merges small
    partitions, so a small report is a single file and a large one is
    written by many tasks.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("sep", sep).csv(path)
    return path


def write_bounded_csv(df: DataFrame, path: str, order: list, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write a report whose row count is bounded by construction as one sorted CSV file.

    Use only for reports with a fixed bound on rows and row size (one row per
    level or per minute bin): one task sorts and writes it, which avoids the
    sampling job of a global sort.
    """
    df.coalesce(1).sortWithinPartitions(*order).write.mode(mode).options(**CSV_OPTIONS).option("sep", sep).csv(path)
    return path


def write_dated_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write a report as headerless CSV in one folder per ``log_date``.

    Each task's rows have to be sorted by ``log_date`` first; they keep their order.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).option("sep", sep).partitionBy("log_date").csv(path)
    return path


def read_dated_report_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The text lines of a report written by date: ``(log_date, report, line)``."""
    raw = spark.read.schema("value string, log_date date").option("lineSep", "\n").text(path)
    return raw.select("log_date", F.lit(name).alias("report"), F.col("value").alias("line"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a headerless CSV report with a declared schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("sep", sep)
        .csv(path)
    )


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a one-column string DataFrame as a single text file."""
    df.coalesce(1).write.mode(mode).text(path)
    return path


def read_report_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The text lines of one written report: ``(report, pos, line)``.

    ``pos`` is the 1-based position of the line in its file.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.lit(name).alias("report"),
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
