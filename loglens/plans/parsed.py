"""Queries over parsed headers: clock, thread, header level, logger, message.

``parse_logs`` turns every stored row into a typed record; the other queries
use the parsed, distinct lines (one per ``(source_file, line_no)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.functions.parsing import format_line, parse_header, with_parsed_header
from loglens.operators.lines import dedupe_lines, with_level
from loglens.operators.sequences import LINE_BLOCK, carry_forward, line_block
from loglens.plans import sql_parts as S
from loglens.settings import DEFAULTS
from loglens.sources.tables import app_log

PARSED_COLUMNS = ["source_file", "line_no", "parsed", "clock", "thread", "header_level", "logger", "message"]

# Placeholders of message templates.
INSTANCE_MARK = "<INST>"
NUMBER_MARK = "<NUM>"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed records ``(source_file, line_no, parsed, clock, ...)`` of each row."""
    return with_parsed_header(lines).select(*PARSED_COLUMNS)


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per stored row (copies included)."""
    return parse_lines(app_log(spark, data_dir).select("source_file", "line_no", "line"))


def parsed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of distinct lines that fit the header, with the raw line."""
    lines = dedupe_lines(app_log(spark, data_dir))
    return with_parsed_header(lines).where(F.col("parsed"))


def header_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed lines per header level as written, upper-cased."""
    parsed = parsed_distinct(spark, data_dir)
    return parsed.groupBy(F.upper("header_level").alias("level")).agg(F.count(F.lit(1)).alias("n"))


def level_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose level keyword is missing or differs from the header level."""
    parsed = with_level(parsed_distinct(spark, data_dir))
    differs = F.col("level").isNull() | (F.col("level") != F.col("header_level"))
    return parsed.where(differs).select(
        "source_file", "line_no", F.col("level").alias("keyword_level"), "header_level"
    )


def logger_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed lines per logger and upper-cased header level, with instance counts."""
    parsed = parsed_distinct(spark, data_dir)
    return parsed.groupBy("logger", F.upper("header_level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(C.has_match("line"), F.lit(1))).alias("with_instance"),
    )


def thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread name: lines, ERROR header lines and files it appears in."""
    parsed = parsed_distinct(spark, data_dir)
    return parsed.groupBy("thread").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.upper("header_level") == "ERROR", F.lit(1))).alias("n_error"),
        F.countDistinct("source_file").alias("n_files"),
    )


def message_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upper-cased header level: minimum, maximum and mean message length."""
    parsed = parsed_distinct(spark, data_dir)
    length = C.code_points("message")
    return parsed.groupBy(F.upper("header_level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.avg(length).alias("avg_len"),
    )


def message_template(message, pattern: str = DEFAULTS.pattern):
    """Mask instances, then digit runs, then trim surrounding white space."""
    masked = F.regexp_replace(message, pattern, INSTANCE_MARK)
    masked = F.regexp_replace(masked, "[0-9]+", NUMBER_MARK)
    # Surrounding white space: spaces, tabs and line-break characters.
    return F.regexp_replace(masked, r"^\s+|\s+$", "")


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed lines per logger, message template and header level, upper-cased."""
    parsed = parsed_distinct(spark, data_dir)
    return parsed.groupBy("logger", message_template(F.col("message")).alias("template"), F.upper("header_level").alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records rendered back into log lines in their layout."""
    parsed = parsed_distinct(spark, data_dir)
    return parsed.select(
        "source_file",
        "line_no",
        format_line("clock", "thread", "header_level", "message", F.col("logger")).alias("line"),
    )


def header_level_transitions(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """How often one header level (upper-cased) follows another among a file's parsed lines.

    Like the keyword-level transitions, but over the level written in the
    header: lines that do not parse are skipped, and the previous parsed line
    of the same file is found with the bucketed ordered scan.
    """
    lines = parsed_distinct(spark, data_dir).select("source_file", "line_no", F.upper("header_level").alias("level"))
    pairs = carry_forward(
        lines, ["source_file"], ["line_no"], F.col("level"), line_block("line_no", block), "from_level"
    ).where(F.col("from_level").isNotNull())
    counts = pairs.groupBy("from_level", F.col("level").alias("to_level")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_level"))
    return counts.withColumn("p", F.col("n") / total)


# Reasons a line cannot be used by time-bin reports, in the order they are checked.
QUARANTINE_REASONS = ("empty", "no_header", "bad_clock", "bad_header")


def rejection_reason(line) -> F.Column:
    """First failing check of a line, NULL when it fits the header."""
    text = C.strip_cr(line)
    return (
        F.when(text == "", F.lit("empty"))
        .when(~C.is_header(text), F.lit("no_header"))
        .when(~C.valid_clock(text), F.lit("bad_clock"))
        .when(~parse_header(line)["parsed"], F.lit("bad_header"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, reason, line)`` of lines that fail validation."""
    return (
        lines.withColumn("reason", rejection_reason(F.col("line")))
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason", "line")
    )


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_PARSED_DISTINCT = f"SELECT * FROM ({S.parsed_rows('(' + S.DISTINCT_LINES + ')')}) WHERE parsed"

PARSE_LOGS_SQL = (
    "SELECT source_file, line_no, parsed, clock, thread, header_level, logger, message "
    f"FROM ({S.parsed_rows()})"
)
HEADER_LEVEL_COUNTS_SQL = f"SELECT upper(header_level) AS level, count(*) AS n FROM ({_PARSED_DISTINCT}) GROUP BY 1"
LEVEL_DISAGREEMENTS_SQL = (
    "SELECT source_file, line_no, level AS keyword_level, header_level FROM ("
    f"SELECT *, {S.LEVEL_OF_LINE} AS level FROM ({_PARSED_DISTINCT})) "
    "WHERE level IS NULL OR level <> header_level"
)
LOGGER_LEVEL_COUNTS_SQL = (
    f"SELECT logger, upper(header_level) AS level, count(*) AS n, count(*) FILTER (WHERE {S.HAS_INSTANCE}) "
    f"AS with_instance FROM ({_PARSED_DISTINCT}) GROUP BY 1, 2"
)
THREAD_ACTIVITY_SQL = (
    "SELECT thread, count(*) AS n, count(*) FILTER (WHERE upper(header_level) = 'ERROR') AS n_error, "
    f"count(DISTINCT source_file) AS n_files FROM ({_PARSED_DISTINCT}) GROUP BY thread"
)
MESSAGE_LENGTH_STATS_SQL = (
    "SELECT upper(header_level) AS level, count(*) AS n, CAST(min(length(message)) AS INTEGER) AS min_len, "
    f"CAST(max(length(message)) AS INTEGER) AS max_len, avg(length(message)) AS avg_len FROM ({_PARSED_DISTINCT}) "
    "GROUP BY 1"
)
LOG_TEMPLATES_SQL = (
    "SELECT logger, template, level, count(*) AS n FROM (SELECT logger, "
    f"upper(header_level) AS level, regexp_replace(regexp_replace(regexp_replace(message, '{DEFAULTS.pattern}', "
    f"'{INSTANCE_MARK}', 'g'), '[0-9]+', '{NUMBER_MARK}', 'g'), '^\\s+|\\s+$', '', 'g') AS template "
    f"FROM ({_PARSED_DISTINCT})) GROUP BY 1, 2, 3"
)
FORMAT_LINES_SQL = (
    "SELECT source_file, line_no, clock || ' [' || thread || '] ' || CASE WHEN length(header_level) < 5 "
    "THEN rpad(header_level, 5, ' ') ELSE header_level END || ' ' || coalesce(logger || ' ', '') || '- ' || message "
    f"AS line FROM ({_PARSED_DISTINCT})"
)
QUARANTINE_BAD_LINES_SQL = (
    "SELECT source_file, line_no, reason, line FROM (SELECT source_file, line_no, line, CASE "
    f"WHEN {S.STRIPPED_LINE} = '' THEN 'empty' "
    f"WHEN NOT regexp_matches({S.STRIPPED_LINE}, '^[0-9]{{2}}:') THEN 'no_header' "
    f"WHEN NOT regexp_matches({S.STRIPPED_LINE}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{{3}}') "
    "THEN 'bad_clock' WHEN NOT parsed THEN 'bad_header' END AS reason "
    f"FROM ({S.parsed_rows('(' + S.DISTINCT_LINES + ')')})) WHERE reason IS NOT NULL"
)
HEADER_LEVEL_TRANSITIONS_SQL = (
    "SELECT from_level, to_level, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS p FROM ("
    "SELECT lag(upper(header_level)) OVER (PARTITION BY source_file ORDER BY line_no) AS from_level, "
    f"upper(header_level) AS to_level FROM ({_PARSED_DISTINCT})) WHERE from_level IS NOT NULL GROUP BY 1, 2"
)
