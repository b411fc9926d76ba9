"""Plain-text log files: reading them as lines and storing lines by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import file_name_date


def read_logs(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """One row per text line of the files under ``path``: ``(line, source_file, log_date)``.

    Lines are split on line feeds only, so a CRLF file keeps its trailing
    carriage returns, as the raw text has them.  ``source_file`` is the path
    of the file a line was read from, and ``log_date`` the date in its name.
    Without ``with_file`` only ``line`` is returned.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    cols = [F.col("value").alias("line")]
    if with_file:
        file = F.col("_metadata.file_path")
        cols += [file.alias("source_file"), file_name_date(file).alias("log_date")]
    return raw.select(*cols)


def write_daily_logs(lines: DataFrame, path: str, date_col: str = "log_date") -> None:
    """Store lines as text files in one folder per date (``log_date=YYYY-MM-DD``).

    Only the dates present in ``lines`` are replaced (dynamic partition
    overwrite); other days already stored stay as they are.  Rows with a NULL
    date go to Spark's null-partition folder.
    """
    # No shuffle by date: one busy day would land in a single task.  Each
    # task writes one file per date it holds.
    (
        lines.select(F.col("line"), F.col(date_col).alias("log_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .text(path)
    )


# Part names hold at least five digits, so more files than this would not sort by name.
MOST_FILES = 100_000


def write_line_files(lines: DataFrame, path: str, lines_per_file: int = 1_000_000) -> None:
    """Write ``line`` as text files that give the lines in the order of ``pos`` when read by name.

    ``pos`` numbers the lines from 1 without gaps.
    """
    n = lines.agg(F.coalesce(F.max("pos"), F.lit(0))).first()[0]
    n_files = min(-(-n // lines_per_file) or 1, MOST_FILES)
    part = F.floor((F.col("pos") - 1) * n_files / max(n, 1)).cast("int")
    placed = lines.select("line", "pos").repartitionById(n_files, part).sortWithinPartitions("pos")
    placed.select("line").write.option("lineSep", "\n").text(path)


def write_line_folders(lines: DataFrame, folder: str, path: str) -> None:
    """Write ``line`` as one text file for each value of ``folder``, lines in the order of ``pos``.

    ``folder`` counts from 0; the file of value 7 lies in ``<folder>=7``.  Each
    task writes whole files, one after the other.  With fewer files than shuffle
    partitions some tasks stay empty; that costs less than counting the files first.
    """
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = lines.select("line", "pos", folder).repartitionById(n_tasks, (F.col(folder) % n_tasks).cast("int"))
    placed.sortWithinPartitions(folder, "pos").select("line", folder).write.partitionBy(folder).option("lineSep", "\n").text(path)


def read_daily_logs(spark: SparkSession, path: str, from_date=None, to_date=None) -> DataFrame:
    """Read a daily store; a date range prunes the folders that are listed and read."""
    df = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    if from_date is not None:
        df = df.where(F.col("log_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.where(F.col("log_date") <= F.lit(to_date).cast("date"))
    return df
