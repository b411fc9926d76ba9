"""Column-level building blocks: level, instance, minute bins, clocks, headers."""

from loglens.functions.columns import (
    all_matches,
    bin_label,
    bin_start,
    check_width,
    clock_millis,
    code_points,
    event_time,
    extract_match,
    first_match,
    has_keyword,
    has_match,
    is_header,
    level_of,
    minute_label,
    minute_of_day,
    strip_cr,
    utc_date,
    valid_clock,
)
from loglens.functions.parsing import HEADER_REGEX, format_line, pad_level, parse_header, with_parsed_header

__all__ = [
    "HEADER_REGEX",
    "all_matches",
    "bin_label",
    "bin_start",
    "check_width",
    "clock_millis",
    "code_points",
    "event_time",
    "extract_match",
    "first_match",
    "format_line",
    "has_keyword",
    "has_match",
    "is_header",
    "level_of",
    "minute_label",
    "minute_of_day",
    "pad_level",
    "parse_header",
    "strip_cr",
    "utc_date",
    "valid_clock",
    "with_parsed_header",
]
