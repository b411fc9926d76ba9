"""Column expressions for log lines.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never move a row into Python.  Regular
expressions use Java syntax, as Spark does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.settings import DEFAULTS

MINUTES_PER_DAY = 1440
MICROS_PER_DAY = 86_400_000_000

# A line whose first five characters are a valid hour and minute.
_MINUTE_PREFIX = r"^([01][0-9]|2[0-3]):[0-5][0-9]"
# A valid HH:mm:ss.SSS clock in the first twelve characters.
_CLOCK_PREFIX = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
# A header line starts with two digits and a colon (clock not checked).
_HEADER_PREFIX = r"^[0-9]{2}:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def has_match(line: Column | str, pattern: str = DEFAULTS.pattern) -> Column:
    """Unanchored, case-sensitive search for ``pattern`` anywhere in the line."""
    return _col(line).rlike(pattern)


def has_keyword(line: Column | str, keyword: str = DEFAULTS.keyword) -> Column:
    """Literal substring test; regex characters in ``keyword`` mean themselves."""
    return _col(line).contains(keyword)


def level_of(line: Column | str, level_pattern: str = DEFAULTS.level_pattern) -> Column:
    """The leftmost level keyword anywhere in the line, NULL if there is none.

    The search covers the whole line, so a thread named ``INFO-pool-1`` beats
    the header's level and ``WARNING`` reads as ``WARN``.
    """
    return F.regexp_substr(_col(line), F.lit(level_pattern))


def first_match(line: Column | str, pattern: str = DEFAULTS.pattern) -> Column:
    """The whole leftmost match of ``pattern``; NULL when there is none.

    An empty match (for patterns that can match the empty string) is kept as
    the empty string, unlike ``regexp_substr``, which turns it into NULL.
    """
    c = _col(line)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 0))


def extract_match(line: Column | str, pattern: str = DEFAULTS.pattern) -> Column:
    """The leftmost match, for rows already known to match (after a filter)."""
    return F.regexp_extract(_col(line), pattern, 0)


def all_matches(line: Column | str, pattern: str = DEFAULTS.pattern) -> Column:
    """Every non-overlapping match, left to right, as an array (group 0)."""
    return F.regexp_extract_all(_col(line), F.lit(pattern), F.lit(0))


def minute_of_day(line: Column | str) -> Column:
    """``60*hh + mm`` when the line starts with a valid ``HH:mm``; else NULL."""
    c = _col(line)
    return F.when(
        c.rlike(_MINUTE_PREFIX),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def clock_millis(line: Column | str) -> Column:
    """Milliseconds since midnight of a valid leading ``HH:mm:ss.SSS``; else NULL."""
    c = _col(line)
    return F.when(
        c.rlike(_CLOCK_PREFIX),
        F.substring(c, 1, 2).cast("bigint") * 3_600_000
        + F.substring(c, 4, 2).cast("bigint") * 60_000
        + F.substring(c, 7, 2).cast("bigint") * 1_000
        + F.substring(c, 10, 3).cast("bigint"),
    )


def valid_clock(line: Column | str) -> Column:
    """True when the first twelve characters are a valid ``HH:mm:ss.SSS``."""
    return _col(line).rlike(_CLOCK_PREFIX)


def is_header(line: Column | str) -> Column:
    """True for lines that start with two digits and a colon."""
    return _col(line).rlike(_HEADER_PREFIX)


def _hhmm(minute: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(minute / 60).cast("int"), (minute % 60).cast("int"))


def check_width(width_minutes: int) -> int:
    """Validate a bin width: a positive divisor of 1440 minutes."""
    if not isinstance(width_minutes, int) or width_minutes <= 0 or MINUTES_PER_DAY % width_minutes:
        raise ValueError(f"bin width must be a positive divisor of 1440 minutes, got {width_minutes!r}")
    return width_minutes


def bin_start(minute: Column | str, width_minutes: int = 1) -> Column:
    """Start minute of the tumbling time-of-day bin holding ``minute``."""
    m = _col(minute)
    w = check_width(width_minutes)
    return m - m % F.lit(w)


def bin_label(minute: Column | str, width_minutes: int = 1) -> Column:
    """Label ``HH:mm-HH:mm`` of the half-open bin ``[start, start + width)``.

    The end wraps at midnight, so 23:59 at width 1 gives ``23:59-00:00``.
    NULL minutes give a NULL label.
    """
    m = _col(minute)
    start = bin_start(m, width_minutes)
    end = (start + F.lit(width_minutes)) % F.lit(MINUTES_PER_DAY)
    return F.when(m.isNotNull(), F.concat(_hhmm(start), F.lit("-"), _hhmm(end)))


def minute_label(minute: Column | str) -> Column:
    """Label of a one-minute bin."""
    return bin_label(minute, 1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def file_name_date(path: Column | str) -> Column:
    """The date ``yyyy-MM-dd`` right before the ``.log`` that ends a path; NULL if missing or not a real date."""
    return F.regexp_extract(_col(path), r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.log\z", 1).try_cast("date")


def event_time(log_date: Column | str, clock_ms: Column | str) -> Column:
    """UTC instant of ``log_date`` plus a clock given in milliseconds."""
    d = _col(log_date)
    return F.timestamp_micros(
        F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY) + _col(clock_ms) * F.lit(1000)
    )


def clock_text(ts: Column | str) -> Column:
    """``HH:mm:ss.SSS`` of a timestamp in UTC, whatever the session time zone."""
    ms = F.floor(F.unix_micros(_col(ts)) / 1000) % F.lit(86_400_000)
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (ms / 3_600_000).cast("int"),
        (ms % 3_600_000 / 60_000).cast("int"),
        (ms % 60_000 / 1000).cast("int"),
        (ms % 1000).cast("int"),
    )


def code_points(s: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(s))
