"""Queries over consecutive lines of a file: gaps, transitions, stack traces.

Lines are first collapsed to one row per ``(source_file, line_no)`` and
ordered by ``line_no`` within their file.  The previous line of a file is
found with ``operators.sequences.carry_forward``, which scans blocks of
``block`` line numbers in parallel, so one very large file does not become
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.functions.parsing import parse_header
from loglens.operators.lines import dedupe_lines, only_with_level
from loglens.operators.sequences import LINE_BLOCK, carry_forward, line_block
from loglens.plans import sql_parts as S
from loglens.sources.tables import app_log

_FILE = ["source_file"]
_ORDER = ["line_no"]


def _previous(df: DataFrame, value, out: str, block: int, include_current: bool = False) -> DataFrame:
    return carry_forward(df, _FILE, _ORDER, value, F.col("_blk"), out, include_current)


def _distinct_in_blocks(spark: SparkSession, data_dir: str, block: int) -> DataFrame:
    """Distinct lines with their block of line numbers ``_blk``.

    Deduplication aggregates partially before its shuffle, so even a line
    redelivered a huge number of times reaches the shuffle as one row per
    task; the per-block windows then shuffle the distinct lines by (file,
    block).
    """
    return dedupe_lines(app_log(spark, data_dir)).withColumn("_blk", line_block("line_no", block))


def clock_gaps(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Per file: timed lines, the largest clock step and the clock regressions."""
    lines = _distinct_in_blocks(spark, data_dir, block).select(
        "source_file", "_blk", "line_no", C.clock_millis("line").alias("ms")
    )
    timed = lines.where(F.col("ms").isNotNull())
    stepped = _previous(timed, F.col("ms"), "_prev_ms", block)
    delta = F.col("ms") - F.col("_prev_ms")
    agg = stepped.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("timed_lines"),
        F.max(delta).alias("max_gap_ms"),
        F.count(F.when(delta < 0, F.lit(1))).alias("regressions"),
    )
    return agg.where(F.col("timed_lines") >= 2)


def level_transitions(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """How often one level keyword follows another among a file's leveled lines."""
    lines = only_with_level(_distinct_in_blocks(spark, data_dir, block)).select("source_file", "_blk", "line_no", "level")
    pairs = _previous(lines, F.col("level"), "from_level", block).where(F.col("from_level").isNotNull())
    counts = pairs.groupBy("from_level", F.col("level").alias("to_level")).agg(F.count(F.lit(1)).alias("n"))
    # At most (levels x levels) rows: the per-level totals are a tiny window.
    total = F.sum("n").over(Window.partitionBy("from_level"))
    return counts.withColumn("p", F.col("n") / total)


def line_number_gaps(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Runs of missing line numbers between present ones, per file."""
    present = app_log(spark, data_dir).select("source_file", "line_no").distinct()
    present = present.withColumn("_blk", line_block("line_no", block))
    stepped = _previous(present, F.col("line_no"), "_prev_no", block)
    gaps = stepped.where(F.col("line_no") - F.col("_prev_no") > 1)
    return gaps.select(
        "source_file",
        (F.col("_prev_no") + 1).alias("first_missing"),
        (F.col("line_no") - 1).alias("last_missing"),
        (F.col("line_no") - F.col("_prev_no") - 1).alias("missing"),
    )


def _with_header_owner(spark: SparkSession, data_dir: str, block: int) -> DataFrame:
    """Distinct lines with ``_owner``: the nearest header line at or before each line.

    A header line starts with two digits and a colon; every other line
    (stack frame, ``Caused by``, ``... N more``, empty) continues the
    nearest header line before it in the same file.  ``_owner`` is NULL for
    continuation lines before any header (orphans).
    """
    lines = _distinct_in_blocks(spark, data_dir, block).withColumn("_is_header", C.is_header("line"))
    owner = F.when(F.col("_is_header"), F.col("line_no"))
    return _previous(lines, owner, "_owner", block, include_current=True)


def stack_trace_attribution(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Per header line with continuation lines: its parsed level and how many follow."""
    lines = _with_header_owner(spark, data_dir, block)
    cont = (
        lines.where(~F.col("_is_header") & F.col("_owner").isNotNull())
        .groupBy("source_file", F.col("_owner").alias("header_line_no"))
        .agg(F.count(F.lit(1)).alias("n_continuation"))
    )
    headers = lines.where(F.col("_is_header")).select(
        "source_file",
        F.col("line_no").alias("header_line_no"),
        parse_header("line")["header_level"].alias("header_level"),
    )
    return cont.join(headers, ["source_file", "header_line_no"]).select(
        "source_file", "header_line_no", "header_level", "n_continuation"
    )


def multiline_events(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Header lines with their continuation lines reassembled into one event text.

    Orphan continuation lines (before any header) are events of their own.
    """
    lines = _with_header_owner(spark, data_dir, block)
    event = F.coalesce(F.col("_owner"), F.col("line_no"))
    parts = lines.groupBy("source_file", event.alias("line_no")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("line_no", C.strip_cr("line").alias("text")))).alias("_parts"),
    )
    return parts.select(
        "source_file",
        "line_no",
        "n_lines",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"),
    )


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
CLOCK_GAPS_SQL = (
    "SELECT source_file, count(*) AS timed_lines, max(d) AS max_gap_ms, count(*) FILTER (WHERE d < 0) AS regressions "
    "FROM (SELECT source_file, ms - lag(ms) OVER (PARTITION BY source_file ORDER BY line_no) AS d FROM ("
    f"SELECT source_file, line_no, {S.CLOCK_MS_OF_LINE} AS ms FROM ({S.DISTINCT_LINES})) WHERE ms IS NOT NULL) "
    "GROUP BY source_file HAVING count(*) >= 2"
)
LEVEL_TRANSITIONS_SQL = (
    "SELECT from_level, to_level, count(*) AS n, "
    "count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS p FROM ("
    "SELECT lag(level) OVER (PARTITION BY source_file ORDER BY line_no) AS from_level, level AS to_level FROM ("
    f"SELECT source_file, line_no, {S.LEVEL_OF_LINE} AS level FROM ({S.DISTINCT_LINES})) WHERE level IS NOT NULL) "
    "WHERE from_level IS NOT NULL GROUP BY 1, 2"
)
LINE_NUMBER_GAPS_SQL = (
    "SELECT source_file, p + 1 AS first_missing, line_no - 1 AS last_missing, line_no - p - 1 AS missing FROM ("
    "SELECT source_file, line_no, lag(line_no) OVER (PARTITION BY source_file ORDER BY line_no) AS p "
    "FROM (SELECT DISTINCT source_file, line_no FROM app_log)) WHERE line_no - p > 1"
)
MULTILINE_EVENTS_SQL = (
    "WITH d AS (SELECT *, regexp_matches(line, '^[0-9]{2}:') AS hdr FROM (" + S.DISTINCT_LINES + ")), "
    "o AS (SELECT *, coalesce(max(CASE WHEN hdr THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no "
    "ROWS UNBOUNDED PRECEDING), line_no) AS ev FROM d) "
    "SELECT source_file, ev AS line_no, count(*) AS n_lines, string_agg(" + S.STRIPPED_LINE + ", chr(10) "
    "ORDER BY line_no) AS text FROM o GROUP BY source_file, ev"
)
STACK_TRACE_ATTRIBUTION_SQL = (
    "WITH d AS (SELECT *, regexp_matches(line, '^[0-9]{2}:') AS hdr FROM (" + S.DISTINCT_LINES + ")), "
    "o AS (SELECT *, max(CASE WHEN hdr THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no "
    "ROWS UNBOUNDED PRECEDING) AS owner FROM d), "
    "c AS (SELECT source_file, owner AS header_line_no, count(*) AS n_continuation FROM o "
    "WHERE NOT hdr AND owner IS NOT NULL GROUP BY 1, 2) "
    "SELECT c.source_file, c.header_line_no, p.header_level, c.n_continuation FROM c JOIN ("
    + S.parsed_rows("(" + S.DISTINCT_LINES + ")") + ") p ON p.source_file = c.source_file "
    "AND p.line_no = c.header_line_no"
)
