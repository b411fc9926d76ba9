"""Reading report files saved by earlier runs back into typed rows.

Two saved formats are understood:

* unranked minute counts: ``HH:mm-HH:mm<TAB>n``;
* instance lists: ``HH:mm-HH:mm LEVEL<TAB>a===>b`` (raw) or
  ``HH:mm-HH:mm LEVEL<TAB>n => a===>b`` (counted).

A path is ``reports/<run>/<kind>/<file>``; the folder name gives the kind.
One trailing carriage return is ignored, and the midnight label written as
``23:59-24:00`` is read as ``23:59-00:00``.  Lines that do not fit are not
returned; the jobs that keep them write them to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.plans.reports import materialize
from loglens.settings import DEFAULTS, run_folder
from loglens.sources.tables import report_files

BIN_COUNTS_KIND = "intermediaryTask2"
RAW_LISTS_KIND = "Task1-raw"
COUNTED_LISTS_KIND = "Task1"

_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
# A bin label: two valid clock times, or the midnight label ending at 24:00.
_LABEL = rf"(?:{_TIME}-{_TIME}|23:59-24:00)"
_LEVEL = "(DEBUG|INFO|WARN|ERROR)"
BIN_COUNT_LINE = rf"(?s)^({_LABEL})\t([0-9]+)\z"
RAW_LIST_LINE = rf"(?s)^({_LABEL}) {_LEVEL}\t(.*)\z"
COUNTED_LIST_LINE = rf"(?s)^({_LABEL}) {_LEVEL}\t([0-9]+) => (.*)\z"


def report_kind(path: Column | str) -> Column:
    """The folder name of a saved report path (``reports/<run>/<kind>/<file>``)."""
    return F.element_at(F.split(C._col(path), "/"), -2)


def _label(raw: Column) -> Column:
    return F.when(raw == "23:59-24:00", F.lit("23:59-00:00")).otherwise(raw)


def _lines_of(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    rows = report_files(spark, data_dir)
    return rows.where(report_kind("report_path").isin(*kinds)).withColumn("text", C.strip_cr("line"))


def _split_list(text: Column, sep: str) -> Column:
    # \Q...\E quotes the separator, so it is split on literally; -1 keeps empty elements.
    return F.split(text, rf"\Q{sep}\E", -1)


def saved_bin_counts(rows: DataFrame) -> DataFrame:
    """Typed ``(report_path, line_no, bin, n, valid)`` of unranked minute-count lines."""
    text = F.col("text")
    ok = text.rlike(BIN_COUNT_LINE)
    n = F.regexp_extract(text, BIN_COUNT_LINE, 2).try_cast("bigint")
    return rows.select(
        "report_path",
        "line_no",
        "line",
        F.when(ok, _label(F.regexp_extract(text, BIN_COUNT_LINE, 1))).alias("bin"),
        F.when(ok, n).alias("n"),
        (ok & n.isNotNull()).alias("valid"),
    )


def read_saved_bin_counts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid saved minute counts; invalid lines go to a quarantine folder."""
    quarantine_dir = quarantine_dir or run_folder(spark, "read_saved_bin_counts")
    typed = saved_bin_counts(_lines_of(spark, data_dir, (BIN_COUNTS_KIND,)))
    typed.where(~F.col("valid")).select("report_path", "line_no", "line").write.mode("overwrite").parquet(
        quarantine_dir
    )
    return typed.where(F.col("valid")).select("report_path", "line_no", "bin", "n")


def saved_distributions(rows: DataFrame, sep: str = DEFAULTS.separator) -> DataFrame:
    """Typed instance-list lines: ``(report_path, line_no, bin, level, stated_n, n, instances, valid)``."""
    text = F.col("text")
    counted = report_kind("report_path") == COUNTED_LISTS_KIND
    pattern_ok = F.when(counted, text.rlike(COUNTED_LIST_LINE)).otherwise(text.rlike(RAW_LIST_LINE))

    def field(raw_group: int, counted_group: int) -> Column:
        return F.when(counted, F.regexp_extract(text, COUNTED_LIST_LINE, counted_group)).otherwise(
            F.regexp_extract(text, RAW_LIST_LINE, raw_group)
        )

    stated = F.when(counted, F.regexp_extract(text, COUNTED_LIST_LINE, 3).try_cast("bigint"))
    valid = pattern_ok & (~counted | stated.isNotNull())
    instances = _split_list(field(3, 4), sep)
    return rows.select(
        "report_path",
        "line_no",
        "line",
        F.when(valid, _label(field(1, 1))).alias("bin"),
        F.when(valid, field(2, 2)).alias("level"),
        F.when(valid, stated).alias("stated_n"),
        F.when(valid, F.size(instances).cast("bigint")).alias("n"),
        F.when(valid, instances).alias("instances"),
        valid.alias("valid"),
    )


def read_saved_distribution(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid saved instance lists with their instance counts; invalid lines are quarantined."""
    quarantine_dir = quarantine_dir or run_folder(spark, "read_saved_distribution")
    typed = saved_distributions(_lines_of(spark, data_dir, (RAW_LISTS_KIND, COUNTED_LISTS_KIND)))
    typed.where(~F.col("valid")).select("report_path", "line_no", "line").write.mode("overwrite").parquet(
        quarantine_dir
    )
    return typed.where(F.col("valid")).select("report_path", "line_no", "bin", "level", "stated_n", "n", "instances")


def saved_report_miscounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted list lines whose stated count differs from the list, or with empty elements."""
    typed = saved_distributions(_lines_of(spark, data_dir, (COUNTED_LISTS_KIND,))).where(F.col("valid"))
    empties = F.size(F.filter("instances", lambda x: x == "")).cast("bigint")
    typed = typed.withColumn("empty_elements", empties)
    return typed.where((F.col("stated_n") != F.col("n")) | (F.col("empty_elements") > 0)).select(
        "report_path", "line_no", "stated_n", "n", "empty_elements"
    )


TOTAL_KEYS = ["report", "bin", "level"]


def report_totals(counts: DataFrame, lists: DataFrame) -> DataFrame:
    """``(report, bin, level, n, n_reports)`` of typed saved lines.

    Minute counts become report ``Task2`` with a NULL level, instance lists
    report ``Task1``, by the number of instances listed.  Lines with the same
    text count once within a file, and ``n_reports`` counts the files that
    contribute.
    """
    text = C.strip_cr("line").alias("text")
    ranked = counts.where("valid").select("report_path", text, F.lit(DEFAULTS.ranked_bins_name).alias("report"), "bin", F.lit(None).cast("string").alias("level"), "n")
    listed = lists.where("valid").select("report_path", text, F.lit(DEFAULTS.distribution_name).alias("report"), "bin", "level", "n")
    once = ranked.union(listed).groupBy("report_path", "text", *TOTAL_KEYS).agg(F.max("n").alias("n"))
    return once.groupBy(*TOTAL_KEYS).agg(F.sum("n").alias("n"), F.count_distinct("report_path").alias("n_reports"))


def merged_totals(totals: DataFrame) -> DataFrame:
    """One total from those of several runs, in any order or grouping.

    A file's lines must all be in the same one of :func:`report_totals`.
    """
    return totals.groupBy(*TOTAL_KEYS).agg(F.sum("n").alias("n"), F.sum("n_reports").alias("n_reports"))


def merge_saved_reports(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """All earlier runs' reports as one: ``(report, bin, level, n, n_reports)``.

    The reports are read, not the logs.  Instance lists that were saved before
    counting are left out, as they were saved again afterwards.  Invalid lines
    go to a quarantine folder.
    """
    lines = materialize(spark, _lines_of(spark, data_dir, (BIN_COUNTS_KIND, COUNTED_LISTS_KIND)), "saved_lines")
    counts = saved_bin_counts(lines.where(report_kind("report_path") == BIN_COUNTS_KIND))
    lists = saved_distributions(lines.where(report_kind("report_path") == COUNTED_LISTS_KIND))
    invalid = [typed.where("NOT valid").select("report_path", "line_no", "line") for typed in (counts, lists)]
    invalid[0].union(invalid[1]).write.parquet(quarantine_dir or run_folder(spark, "merge_saved_reports"))
    return report_totals(counts, lists)


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_SAVED_TEXT = (
    "SELECT report_path, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) "
    "ELSE line END AS text, split_part(report_path, '/', -2) AS kind FROM report_files"
)
_SQL_LABEL = "(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]-(?:[01][0-9]|2[0-3]):[0-5][0-9]|23:59-24:00)"
READ_SAVED_BIN_COUNTS_SQL = (
    "SELECT report_path, line_no, replace(regexp_extract(text, '^(" + _SQL_LABEL + ")\\t([0-9]+)$', 1), "
    "'23:59-24:00', '23:59-00:00') AS bin, "
    "CAST(regexp_extract(text, '^(" + _SQL_LABEL + ")\\t([0-9]+)$', 2) AS BIGINT) AS n "
    "FROM (" + _SAVED_TEXT + ") WHERE kind = 'intermediaryTask2' AND regexp_matches(text, '^" + _SQL_LABEL
    + "\\t[0-9]+$')"
)
_SQL_LIST = (
    "SELECT report_path, line_no, kind, "
    "CASE WHEN kind = 'Task1' THEN regexp_extract(text, '^(" + _SQL_LABEL + ") (DEBUG|INFO|WARN|ERROR)\\t([0-9]+) => (.*)$', "
    "['bin', 'level', 'stated', 'list']) ELSE regexp_extract(text, '^(" + _SQL_LABEL + ") (DEBUG|INFO|WARN|ERROR)\\t(.*)$', "
    "['bin', 'level', 'list']) END AS f FROM (" + _SAVED_TEXT + ") WHERE (kind = 'Task1' AND regexp_matches(text, '^"
    + _SQL_LABEL + " (DEBUG|INFO|WARN|ERROR)\\t[0-9]+ => ')) OR (kind = 'Task1-raw' AND regexp_matches(text, '^"
    + _SQL_LABEL + " (DEBUG|INFO|WARN|ERROR)\\t'))"
)
READ_SAVED_DISTRIBUTION_SQL = (
    "SELECT report_path, line_no, replace(f.bin, '23:59-24:00', '23:59-00:00') AS bin, f.level AS level, "
    "CASE WHEN kind = 'Task1' THEN CAST(f.stated AS BIGINT) END AS stated_n, "
    "CAST(len(string_split(f.list, '===>')) AS BIGINT) AS n, string_split(f.list, '===>') AS instances "
    "FROM (" + _SQL_LIST + ")"
)
SAVED_REPORT_MISCOUNTS_SQL = (
    "SELECT report_path, line_no, stated_n, n, "
    "CAST(len(list_filter(instances, lambda x: x = '')) AS BIGINT) AS empty_elements FROM ("
    + READ_SAVED_DISTRIBUTION_SQL + ") WHERE stated_n IS NOT NULL AND (stated_n <> n OR "
    "len(list_filter(instances, lambda x: x = '')) > 0)"
)
MERGE_SAVED_REPORTS_SQL = (
    "WITH t AS (SELECT report_path, line_no, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text FROM report_files), "
    f"r AS (SELECT report_path, line_no, 'Task2' AS report, bin, NULL AS level, n FROM ({READ_SAVED_BIN_COUNTS_SQL}) "
    f"UNION ALL SELECT report_path, line_no, 'Task1', bin, level, n FROM ({READ_SAVED_DISTRIBUTION_SQL}) WHERE stated_n IS NOT NULL) "
    "SELECT report, bin, level, sum(n) AS n, count(DISTINCT report_path) AS n_reports FROM "
    "(SELECT DISTINCT report_path, text, report, bin, level, n FROM r JOIN t USING (report_path, line_no)) GROUP BY ALL"
)
