"""Joining log lines to the file listing.

The listing has one row per collected file, far fewer than lines.  It is
broadcast only after its row count is checked against a bound; above the
bound the join stays a shuffle join, which adaptive execution splits if one
file (a hot key) dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import utc_date

# Above this many rows a lookup table is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of ``df``.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_files(
    lines: DataFrame,
    files: DataFrame,
    columns: tuple[str, ...] = ("host", "log_date"),
    how: str = "left",
    max_broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add listing columns to each line, matching on ``source_file``.

    ``how="left"`` keeps lines of unlisted files with NULL listing columns;
    ``how="inner"`` drops them.  With ``max_broadcast_rows=None`` the
    listing is joined as given (for a listing already checked and hinted,
    as a stream does once for all its micro-batches).
    """
    lookup = files.select("source_file", *columns)
    if max_broadcast_rows is not None:
        lookup = bounded_broadcast(lookup, max_broadcast_rows)
    return lines.join(lookup, "source_file", how)


def file_dates(files: DataFrame, open_file_date_from_mtime: bool = False) -> DataFrame:
    """``(source_file, host, log_date)`` from the listing.

    With ``open_file_date_from_mtime`` a host's still-open file (no date in its
    name) is dated by the UTC date of its last modification.
    """
    log_date = F.col("log_date")
    if open_file_date_from_mtime:
        log_date = F.coalesce(log_date, utc_date("modified_at"))
    return files.select("source_file", "host", log_date.alias("log_date"))
