"""Parse log headers into fields, and render fields back into log lines.

Two layouts are understood:

* long:  ``HH:mm:ss.SSS [thread] LEVEL logger - message``
* short: ``HH:mm:ss.SSS [thread] LEVEL - message``

The level is right-padded to five characters.  Messages may themselves hold
`` - ``, ``]``, quotes and backslashes, so the header is matched by one
anchored regular expression rather than by splitting on separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import _col, strip_cr

# Groups: 1 clock, 2 thread, 3 level word, 4 logger (absent in the short
# layout), 5 message.  The thread ends at the first "] " (it may hold "]" but
# not "] "); the logger is optional and tried last, so a short-layout message
# that starts with "- " stays whole; (?s) and \z keep every character of the
# message, including rare line-separator characters.
HEADER_REGEX = (
    r"(?s)^([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) "
    r"\[((?:(?!\] ).)*)\] "
    r"([A-Za-z0-9_]+) +"
    r"(?:([^ ]+) )??"
    r"- (.*)\z"
)

PARSED_FIELDS = ("clock", "thread", "header_level", "logger", "message")


def parse_header(line: Column | str) -> Column:
    """Struct ``(parsed, clock, thread, header_level, logger, message)``.

    One trailing carriage return is ignored.  Lines that do not fit the header
    get ``parsed = false`` and NULL fields; an empty thread or message is the
    empty string, and ``logger`` is NULL in the short layout.
    """
    text = strip_cr(_col(line))
    ok = text.rlike(HEADER_REGEX)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(text, HEADER_REGEX, i))

    logger = group(4)
    return F.struct(
        ok.alias("parsed"),
        group(1).alias("clock"),
        group(2).alias("thread"),
        group(3).alias("header_level"),
        F.when(logger != "", logger).alias("logger"),
        group(5).alias("message"),
    )


def with_parsed_header(df, line_col: str = "line"):
    """Add ``parsed`` and the five header fields as top-level columns."""
    return (
        df.withColumn("_hdr", parse_header(F.col(line_col)))
        .select("*", *[F.col(f"_hdr.{f}").alias(f) for f in ("parsed",) + PARSED_FIELDS])
        .drop("_hdr")
    )


def pad_level(level: Column | str, width: int = 5) -> Column:
    """Right-pad a level with spaces to ``width``; longer levels stay whole."""
    c = _col(level)
    return F.when(F.length(c) < width, F.rpad(c, width, " ")).otherwise(c)


def format_line(
    clock: Column | str,
    thread: Column | str,
    level: Column | str,
    message: Column | str,
    logger: Column | str | None = None,
) -> Column:
    """Render fields as a log line; the long layout when ``logger`` is not NULL."""
    logger_part = F.lit("") if logger is None else F.coalesce(F.concat(_col(logger), F.lit(" ")), F.lit(""))
    return F.concat(
        _col(clock),
        F.lit(" ["),
        _col(thread),
        F.lit("] "),
        pad_level(level),
        F.lit(" "),
        logger_part,
        F.lit("- "),
        _col(message),
    )
