"""loglens: log analytics on Spark.

Reads application log lines (as text files or as a table), detects levels,
pattern instances and time-of-day bins with built-in Spark expressions, and
produces the per-level, per-minute and per-file reports described in the
README.  Every operator is a ``DataFrame -> DataFrame`` (or ``Column ->
Column``) function; jobs that read or write storage take their paths as
arguments.
"""

from loglens.settings import DEFAULTS, ReportDefaults

__all__ = ["DEFAULTS", "ReportDefaults"]
