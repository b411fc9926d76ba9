"""Jobs that need every line's exact place: one timeline, equal shards, lines around alerts.

All of them number rows with ``operators.sequences.number_rows``, which sorts
ranges of rows in parallel: the lines themselves or, for shards, parts of files.
Lines are first collapsed to one row per ``(source_file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.enrich import attach_files
from loglens.operators.lines import dedupe_lines
from loglens.operators.sequences import LINE_BLOCK, carry_forward, line_block, number_rows, running_total
from loglens.plans import sql_parts as S
from loglens.plans.reports import materialize
from loglens.settings import DEFAULTS, run_folder
from loglens.sources.logs import write_line_files, write_line_folders
from loglens.sources.tables import app_log, log_files

SHARD_SIZE = 10_000  # messages
CONTEXT = 3  # lines before and after an alert


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, written once, as the ordered scans read it more than once."""
    lines = dedupe_lines(app_log(spark, data_dir)).select("source_file", "line_no", "line")
    return materialize(spark, lines, "distinct_lines")


def with_event_time(lines: DataFrame, files: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Add ``host`` and ``event_time`` (UTC) to distinct lines.

    A file's date is the one in its name, else the day it was last modified.
    Lines without a valid clock take the time of the nearest line before them
    in their file that has one; ``event_time`` is NULL if there is none, or no date.
    """
    timed = carry_forward(lines, ["source_file"], ["line_no"], C.clock_millis("line"), line_block("line_no", block), "_ms", include_current=True)
    listed = attach_files(timed, files, ("host", "modified_at"))
    day = F.coalesce(C.file_name_date("source_file"), C.utc_date("modified_at"))
    return listed.withColumn("event_time", C.event_time(day, "_ms")).drop("_ms", "modified_at")


def merged_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None, block: int = LINE_BLOCK) -> DataFrame:
    """All hosts' lines in the order of their time: ``(pos, event_time, host, source_file, line_no, line)``.

    Stack traces stay behind the line they belong to, and lines without a time
    come last.  The merged log is also written to ``out_dir`` as text files that
    give the timeline when read in the order of their names.
    """
    lines = with_event_time(distinct_lines(spark, data_dir), log_files(spark, data_dir), block)
    placed = number_rows(lines, [F.asc_nulls_last("event_time"), F.col("source_file"), F.col("line_no")])
    write_line_files(placed, out_dir or run_folder(spark, "merged_timeline"))
    return placed.select("pos", "event_time", "host", "source_file", "line_no", "line")


def equal_log_shards(
    spark: SparkSession, data_dir: str, shard_size: int = SHARD_SIZE, out_dir: str | None = None, block: int = LINE_BLOCK
) -> DataFrame:
    """Rewrite the logs into shards of ``shard_size`` messages; one row for each shard.

    A message is a header line with the lines that continue it, or a single
    line before the first header of a file.  Messages are taken by file name and
    line number and never split; only the last shard may hold fewer.  Each shard
    is one text file, in a folder ``shard=<number>`` of ``out_dir``.
    """
    if shard_size < 1:
        raise ValueError("shard_size must be positive")
    lines = distinct_lines(spark, data_dir).withColumn("part", line_block("line_no", block))
    header = F.when(C.is_header("line"), F.col("line_no"))
    owned = carry_forward(lines, ["source_file"], ["line_no"], header, "part", "_header", include_current=True)
    starts = F.coalesce(F.col("_header") == F.col("line_no"), F.lit(True)).cast("int")
    so_far = Window.partitionBy("source_file", "part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = owned.withColumn("starts", starts).withColumn("message", F.sum("starts").over(so_far)).drop("_header")
    counted = materialize(spark, counted, "counted_lines")
    # Messages are counted inside parts of a file, so only the parts have to be put in order, not all lines.
    parts = counted.groupBy("source_file", "part").agg(F.sum("starts").alias("n"))
    placed = number_rows(parts, [F.col("source_file"), F.col("part")], "place")
    before = running_total(placed, "place", F.col("n"), "total", block).withColumn("before", F.col("total") - F.col("n"))
    before = materialize(spark, before.select(F.col("source_file").alias("_file"), F.col("part").alias("_part"), "place", "before"), "parts")
    same_part = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("part").eqNullSafe(F.col("_part"))
    sharded = (
        counted.join(before, same_part)
        .withColumn("shard", F.floor((F.col("before") + F.col("message") - 1) / shard_size))
        .withColumn("pos", F.struct("place", "line_no"))
    )
    write_line_folders(sharded, "shard", out_dir or run_folder(spark, "equal_log_shards"))
    return (
        sharded.groupBy("shard")
        .agg(F.sum("starts").alias("n_messages"), F.count("*").alias("n_lines"), F.min(F.struct("source_file", "line_no")).alias("first"))
        .select("shard", "n_messages", "n_lines", F.col("first.source_file").alias("first_source_file"), F.col("first.line_no").alias("first_line_no"))
    )


def alert_context(spark: SparkSession, data_dir: str, context: int = CONTEXT, block: int = LINE_BLOCK) -> DataFrame:
    """ERROR lines holding an instance, with the ``context`` lines before and after each in its file.

    ``(source_file, line_no, block_line_no, is_alert, line)``, each line once.
    Neighbours are counted over the lines that are there, whatever their numbers;
    ``block_line_no`` is the first line of the run of returned lines.
    """
    if context < 0:
        raise ValueError("context must not be negative")
    placed = number_rows(distinct_lines(spark, data_dir), [F.col("source_file"), F.col("line_no")])
    line = F.col("line")
    alert = F.coalesce(C.has_match(line, DEFAULTS.pattern) & (C.level_of(line) == DEFAULTS.keyword), F.lit(False))
    reach = context + 1  # to see whether the line before is returned as well
    size = max(block, 2 * reach)
    # Lines near a border go to both blocks, so that a window in one block sees all neighbours.
    home = F.floor(F.col("pos") / size)
    blocks = F.array_distinct(F.array(home, F.floor((F.col("pos") - reach) / size), F.floor((F.col("pos") + reach) / size)))
    rows = placed.withColumn("is_alert", alert).withColumn("_home", home).withColumn("_block", F.explode(blocks))
    near = Window.partitionBy("_block", "source_file").orderBy("pos")

    def alert_within(low: int, high: int):
        return F.coalesce(F.max("is_alert").over(near.rangeBetween(low, high)), F.lit(False))

    follows = alert_within(-context - 1, context - 1) & (F.count("*").over(near.rangeBetween(-1, -1)) > 0)
    rows = rows.withColumn("_near", alert_within(-context, context)).withColumn("_first", F.when(~follows, F.col("line_no")))
    kept = materialize(spark, rows.where("_near AND _block = _home").drop("_block", "_near"), "alert_context")
    found = carry_forward(kept, ["source_file"], ["pos"], F.col("_first"), F.col("_home"), "block_line_no", include_current=True)
    return found.select("source_file", "line_no", "block_line_no", "is_alert", "line")


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_TIMED_LINES = (
    "SELECT d.*, f.host, coalesce(try_cast(nullif(regexp_extract(d.source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.log$', 1), '') AS DATE), "
    "CAST(f.modified_at AT TIME ZONE 'UTC' AS DATE)) AS day, last_value(d.ms IGNORE NULLS) OVER "
    "(PARTITION BY d.source_file ORDER BY d.line_no ROWS UNBOUNDED PRECEDING) AS at_ms "
    f"FROM (SELECT *, {S.CLOCK_MS_OF_LINE} AS ms FROM ({S.DISTINCT_LINES})) d LEFT JOIN log_files f ON f.source_file = d.source_file"
)
EVENT_TIMES = f"SELECT *, (CAST(day AS TIMESTAMP) + to_milliseconds(at_ms)) AT TIME ZONE 'UTC' AS event_time FROM ({_TIMED_LINES})"
MERGED_TIMELINE_SQL = (
    "SELECT row_number() OVER (ORDER BY event_time NULLS LAST, source_file, line_no) AS pos, event_time, host, source_file, line_no, line "
    f"FROM ({EVENT_TIMES})"
)
EQUAL_LOG_SHARDS_SQL = (
    f"WITH d AS (SELECT *, regexp_matches(line, '^[0-9]{{2}}:') AS header FROM ({S.DISTINCT_LINES})), "
    "o AS (SELECT *, header OR max(header::INT) OVER (PARTITION BY source_file ORDER BY line_no) = 0 AS starts FROM d), "
    "m AS (SELECT *, (sum(starts::INT) OVER (ORDER BY source_file, line_no) - 1) // {size} AS shard FROM o) "
    "SELECT CAST(shard AS BIGINT) AS shard, sum(starts::INT) AS n_messages, count(*) AS n_lines, "
    "arg_min(source_file, (source_file, line_no)) AS first_source_file, arg_min(line_no, (source_file, line_no)) AS first_line_no FROM m GROUP BY ALL"
).replace("{size}", str(SHARD_SIZE))
ALERT_CONTEXT_SQL = (
    f"WITH d AS (SELECT *, {S.HAS_INSTANCE} AND coalesce({S.LEVEL_OF_LINE} = 'ERROR', false) AS is_alert FROM ({S.DISTINCT_LINES})), "
    "n AS (SELECT *, row_number() OVER w AS pos, bool_or(is_alert) OVER "
    f"(PARTITION BY source_file ORDER BY line_no ROWS BETWEEN {CONTEXT} PRECEDING AND {CONTEXT} FOLLOWING) AS near "
    "FROM d WINDOW w AS (PARTITION BY source_file ORDER BY line_no)), "
    "r AS (SELECT *, pos - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run FROM n WHERE near) "
    "SELECT source_file, line_no, min(line_no) OVER (PARTITION BY source_file, run) AS block_line_no, is_alert, line FROM r"
)
