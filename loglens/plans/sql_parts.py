"""SQL fragments that state the log definitions in DuckDB's dialect.

The query modules compose them into DuckDB statements over the tables (views
named ``app_log``, ``log_files``, ...), used by the tests to check the Spark
plans against an independent engine.  DuckDB's RE2 and Java's regular
expressions agree on the patterns used here (no look-around).
"""

from __future__ import annotations

from loglens.settings import DEFAULTS

LEVEL_OF_LINE = f"nullif(regexp_extract(line, '{DEFAULTS.level_pattern}', 0), '')"
INSTANCE_OF_LINE = f"nullif(regexp_extract(line, '{DEFAULTS.pattern}', 0), '')"
HAS_INSTANCE = f"regexp_matches(line, '{DEFAULTS.pattern}')"
MINUTE_OF_LINE = (
    "CASE WHEN regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]') "
    "THEN CAST(substr(line, 1, 2) AS INTEGER) * 60 + CAST(substr(line, 4, 2) AS INTEGER) END"
)
CLOCK_MS_OF_LINE = (
    "CASE WHEN regexp_matches(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{3}') "
    "THEN CAST(substr(line, 1, 2) AS BIGINT) * 3600000 + CAST(substr(line, 4, 2) AS BIGINT) * 60000 "
    "+ CAST(substr(line, 7, 2) AS BIGINT) * 1000 + CAST(substr(line, 10, 3) AS BIGINT) END"
)
STRIPPED_LINE = "CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END"


def bin_label(minute: str, width: int | str = 1) -> str:
    """``HH:mm-HH:mm`` of the bin of ``width`` minutes holding ``minute``."""
    start = f"({minute} - {minute} % {width})"
    end = f"(({start} + {width}) % 1440)"
    return f"printf('%02d:%02d-%02d:%02d', {start} // 60, {start} % 60, {end} // 60, {end} % 60)"


# One row per (source_file, line_no); copies of a line are identical.
DISTINCT_LINES = (
    "SELECT source_file, line_no, min(line) AS line, min(received_at) AS received_at "
    "FROM app_log GROUP BY source_file, line_no"
)

# Every row with its level, first instance and minute.
LINE_FEATURES = (
    f"SELECT *, {LEVEL_OF_LINE} AS level, {INSTANCE_OF_LINE} AS instance, {MINUTE_OF_LINE} AS minute "
    "FROM app_log"
)

# Rows holding ERROR and an instance, with a minute.
ERROR_KEYWORD_ROWS = (
    f"SELECT *, {MINUTE_OF_LINE} AS minute FROM app_log "
    f"WHERE contains(line, '{DEFAULTS.keyword}') AND {HAS_INSTANCE} AND {MINUTE_OF_LINE} IS NOT NULL"
)


# Header fields of every row.  The thread runs from after "[" to the first
# "] "; the rest must be a level word, spaces, an optional logger and "- ".
_REST = r"(?s)^([A-Za-z0-9_]+) +(?:([^ ]+) )??- (.*)$"
PARSED_ROWS = (
    "WITH s AS (SELECT source_file, line_no, line, " + STRIPPED_LINE + " AS t FROM {source}), "
    "p AS (SELECT *, regexp_matches(t, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}} \\[') "
    "AND strpos(substr(t, 15), '] ') > 0 AS pre, strpos(substr(t, 15), '] ') AS close FROM s), "
    "q AS (SELECT *, CASE WHEN pre THEN substr(t, 15 + close + 1) END AS rest, "
    "CASE WHEN pre THEN substr(t, 15, close - 1) END AS thr FROM p), "
    "r AS (SELECT *, coalesce(regexp_matches(rest, '" + _REST + "'), false) AS ok FROM q) "
    "SELECT source_file, line_no, line, ok AS parsed, CASE WHEN ok THEN substr(t, 1, 12) END AS clock, "
    "CASE WHEN ok THEN thr END AS thread, "
    "CASE WHEN ok THEN regexp_extract(rest, '" + _REST + "', 1) END AS header_level, "
    "CASE WHEN ok THEN nullif(regexp_extract(rest, '" + _REST + "', 2), '') END AS logger, "
    "CASE WHEN ok THEN regexp_extract(rest, '" + _REST + "', 3) END AS message FROM r"
)


def parsed_rows(source: str = "app_log") -> str:
    """Header fields of every row of ``source`` (a table or a parenthesised query)."""
    return PARSED_ROWS.format(source=source)
