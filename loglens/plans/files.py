"""Queries that combine log lines with the file listing (host, date of the file).

The date of a line is only in its file's name, so calendar queries join the
lines to ``log_files`` on ``source_file``.  The listing is broadcast after a
row-count check (see ``operators.enrich``).  Unless stated, redelivered
copies are collapsed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.enrich import attach_files, bounded_broadcast
from loglens.operators.lines import (
    dedupe_lines,
    keyword_lines,
    only_with_instance,
    only_with_level,
    only_with_minute,
    with_instance,
    with_level,
)
from loglens.operators.reports import counted_instances, repeated_instances
from loglens.operators.sequences import balanced_buckets, carry_forward
from loglens.plans import sql_parts as S
from loglens.sources.tables import app_log, log_files


def _lines_with_files(spark: SparkSession, data_dir: str, how: str = "left", dedupe: bool = True) -> DataFrame:
    lines = app_log(spark, data_dir)
    if dedupe:
        lines = dedupe_lines(lines)
    return attach_files(lines, log_files(spark, data_dir), ("host", "log_date"), how)


def _timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of dated, listed files with a valid clock and their event time."""
    lines = _lines_with_files(spark, data_dir, "inner").where(F.col("log_date").isNotNull())
    lines = lines.withColumn("clock_ms", C.clock_millis("line")).where(F.col("clock_ms").isNotNull())
    return lines.withColumn("event_time", C.event_time("log_date", "clock_ms"))


def daily_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per file date and level keyword (NULL date: unlisted or open files)."""
    lines = only_with_level(_lines_with_files(spark, data_dir))
    return lines.groupBy("log_date", "level").agg(F.count(F.lit(1)).alias("n"))


def host_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per host and level, with the share holding an instance."""
    lines = with_instance(only_with_level(_lines_with_files(spark, data_dir)))
    agg = lines.groupBy("host", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("instance").alias("n_with_instance"),
    )
    return agg.withColumn("share", F.col("n_with_instance") / F.col("n"))


def approx_distinct_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct first instances per file date and level (theta sketches)."""
    rows = app_log(spark, data_dir).select("source_file", "line")
    lines = only_with_level(only_with_instance(attach_files(rows, log_files(spark, data_dir), ("log_date",))))
    # Sketches per (date, level, salt), merged per (date, level): a date and
    # level holding most lines is sketched and merged by many tasks.
    salted = lines.withColumn("_salt", F.pmod(F.xxhash64("instance"), F.lit(64)))
    partial = salted.groupBy("log_date", "level", "_salt").agg(F.theta_sketch_agg("instance", 14).alias("_sk"))
    merged = partial.groupBy("log_date", "level").agg(F.theta_union_agg("_sk", 14).alias("_sk"))
    return merged.select("log_date", "level", F.theta_sketch_estimate("_sk").cast("bigint").alias("approx_distinct"))


def dated_error_bin_counts(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """``(log_date, minute_of_day, bin, n)`` of ERROR lines with an instance, dated files only."""
    lines = _lines_with_files(spark, data_dir, "inner", dedupe).where(F.col("log_date").isNotNull())
    kept = keyword_lines(lines)
    return kept.groupBy("log_date", "minute_of_day", "bin").agg(F.count(F.lit(1)).alias("n"))


def dated_error_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar minutes ranked by ERROR lines holding an instance, days kept apart."""
    counts = dated_error_bin_counts(spark, data_dir)
    return counts.select("log_date", "bin", "n").orderBy(F.desc("n"), "log_date", "bin")


def error_bursts(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    factor: float = 3.0,
    trailing_minutes: int = 60,
) -> DataFrame:
    """Calendar minutes whose ERROR count jumps above the trailing hour's mean.

    Minutes without lines count as zero: the trailing sum over the previous
    ``trailing_minutes`` minutes is a range window over the minute number, and
    the mean divides by the number of earlier minutes of that day (at most
    ``trailing_minutes``).  Only minutes with lines can qualify, so only they
    are scored.  The window is per date, so a day is one task's work: at most
    1,440 rows.
    """
    counts = dated_error_bin_counts(spark, data_dir)
    trailing = (
        Window.partitionBy("log_date")
        .orderBy("minute_of_day")
        .rangeBetween(-trailing_minutes, -1)
    )
    earlier = F.least(F.col("minute_of_day"), F.lit(trailing_minutes))
    scored = counts.withColumn("_sum", F.coalesce(F.sum("n").over(trailing), F.lit(0))).withColumn(
        "baseline", F.when(earlier > 0, F.col("_sum") / earlier)
    )
    base = F.coalesce(F.col("baseline"), F.lit(0.0))
    return scored.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(factor) * base)).select(
        "log_date", "bin", "n", "baseline"
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per file date: timed lines, lines received over an hour late, and the worst delay."""
    lines = _timed_lines(spark, data_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    lines = lines.withColumn("_delay_s", delay_us / F.lit(1_000_000.0))
    return lines.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_delay_s") > late_after_s, F.lit(1))).alias("n_late"),
        F.max("_delay_s").alias("max_delay_s"),
    )


def first_seen_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct first instance: earliest event time, where, and how many lines."""
    lines = only_with_instance(_timed_lines(spark, data_dir))
    first = F.min(F.struct("event_time", "source_file", "line_no"))
    agg = lines.groupBy("instance").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_lines"))
    return agg.select(
        "instance",
        F.col("_first.event_time").alias("first_seen"),
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.line_no").alias("line_no"),
        "n_lines",
    )


def cross_host_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """First instances seen on at least two hosts, with host and line counts."""
    lines = only_with_instance(_lines_with_files(spark, data_dir, "inner"))
    agg = lines.groupBy("instance").agg(
        F.countDistinct("host").alias("n_hosts"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return agg.where(F.col("n_hosts") >= 2)


def unread_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files with no lines ('empty') and line sources missing from the listing ('unlisted')."""
    per_file = (
        app_log(spark, data_dir)
        .groupBy("source_file")
        .agg(F.countDistinct("line_no").alias("n_lines"))
    )
    listed = log_files(spark, data_dir).select("source_file")
    empty = listed.join(per_file, "source_file", "left_anti").select(
        "source_file", F.lit("empty").alias("status"), F.lit(0).cast("bigint").alias("n_lines")
    )
    unlisted = per_file.join(bounded_broadcast(listed), "source_file", "left_anti").select(
        "source_file", F.lit("unlisted").alias("status"), "n_lines"
    )
    return empty.unionByName(unlisted)


def file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per log file: rows, copies, distinct lines and their contents."""
    rows = app_log(spark, data_dir)
    raw = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    lines = with_instance(with_level(dedupe_lines(rows)))
    clock = F.when(C.valid_clock("line"), F.substring("line", 1, 12))
    distinct = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("level").alias("with_level"),
        F.count("instance").alias("with_instance"),
        F.count(F.when(~C.is_header("line"), F.lit(1))).alias("headerless"),
        F.min(clock).alias("first_clock"),
        F.max(clock).alias("last_clock"),
    )
    hosts = bounded_broadcast(log_files(spark, data_dir).select("source_file", "host"))
    return (
        raw.join(distinct, "source_file")
        .join(hosts, "source_file", "left")
        .select(
            "source_file",
            "host",
            "rows",
            (F.col("rows") - F.col("lines")).alias("copies"),
            "lines",
            "with_level",
            "with_instance",
            "headerless",
            "first_clock",
            "last_clock",
        )
    )


def error_sessions(spark: SparkSession, data_dir: str, quiet_seconds: int = 300) -> DataFrame:
    """Each host's ERROR lines grouped into sessions split by more than ``quiet_seconds``.

    The previous ERROR line of a host is found with a bucketed ordered scan.
    Buckets come from range partitioning on (host, event time), so a host
    with most of the errors, or a burst of errors in one minute, still
    spreads evenly over many tasks.  Session starts are carried forward the
    same way.
    """
    lines = only_with_level(_timed_lines(spark, data_dir)).where(F.col("level") == "ERROR")
    lines = lines.select("host", "source_file", "line_no", "event_time")
    order = ["event_time", "source_file", "line_no"]
    lines = balanced_buckets(lines, ["host"], order)
    with_prev = carry_forward(lines, ["host"], order, F.col("event_time"), F.col("_rb"), "_prev_time")
    gap = F.unix_micros("event_time") - F.unix_micros("_prev_time")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev_time").isNull() | (gap > F.lit(quiet_seconds * 1_000_000)), F.col("event_time"))
    )
    sessions = carry_forward(starts, ["host"], order, F.col("_start"), F.col("_rb"), "session_start", include_current=True)
    return sessions.groupBy("host", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n"),
    )


def dated_bin_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file date, minute bin and level: distinct lines with an instance and their sorted instances.

    The minute distribution with calendar days kept apart (lines of unlisted
    or undated files are left out).
    """
    lines = _lines_with_files(spark, data_dir, "inner").where(F.col("log_date").isNotNull())
    kept = only_with_level(only_with_instance(only_with_minute(lines)))
    counted = counted_instances(kept, ["log_date", "bin", "level"])
    return counted.select("log_date", "bin", "level", "n", repeated_instances("counts").alias("instances"))


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_DISTINCT_WITH_FILES = (
    f"SELECT d.*, f.host, f.log_date FROM ({S.DISTINCT_LINES}) d LEFT JOIN log_files f USING (source_file)"
)
_TIMED = (
    f"SELECT *, {S.CLOCK_MS_OF_LINE} AS clock_ms, "
    f"CAST(log_date AS TIMESTAMP) + to_milliseconds({S.CLOCK_MS_OF_LINE}) AS event_time "
    f"FROM ({_DISTINCT_WITH_FILES}) WHERE log_date IS NOT NULL AND host IS NOT NULL "
    f"AND {S.CLOCK_MS_OF_LINE} IS NOT NULL"
)
DAILY_LEVEL_COUNTS_SQL = (
    f"SELECT log_date, {S.LEVEL_OF_LINE} AS level, count(*) AS n FROM ({_DISTINCT_WITH_FILES}) "
    f"WHERE {S.LEVEL_OF_LINE} IS NOT NULL GROUP BY 1, 2"
)
HOST_LEVEL_COUNTS_SQL = (
    "SELECT host, level, count(*) AS n, count(instance) AS n_with_instance, count(instance) / count(*) AS share "
    f"FROM (SELECT host, {S.LEVEL_OF_LINE} AS level, {S.INSTANCE_OF_LINE} AS instance FROM ({_DISTINCT_WITH_FILES})) "
    "WHERE level IS NOT NULL GROUP BY 1, 2"
)
DATED_ERROR_BINS_SQL = (
    f"SELECT log_date, {S.bin_label(S.MINUTE_OF_LINE)} AS bin, count(*) AS n FROM ({_DISTINCT_WITH_FILES}) "
    f"WHERE log_date IS NOT NULL AND contains(line, 'ERROR') AND {S.HAS_INSTANCE} "
    f"AND {S.MINUTE_OF_LINE} IS NOT NULL GROUP BY 1, 2"
)
ERROR_BURSTS_SQL = (
    "WITH c AS (SELECT log_date, " + S.MINUTE_OF_LINE + " AS m, count(*) AS n FROM (" + _DISTINCT_WITH_FILES + ") "
    "WHERE log_date IS NOT NULL AND contains(line, 'ERROR') AND " + S.HAS_INSTANCE + " AND "
    + S.MINUTE_OF_LINE + " IS NOT NULL GROUP BY 1, 2), "
    "s AS (SELECT c.log_date, c.m, c.n, (SELECT coalesce(sum(p.n), 0) FROM c p WHERE p.log_date = c.log_date "
    "AND p.m BETWEEN c.m - 60 AND c.m - 1) AS tot FROM c) "
    "SELECT log_date, " + S.bin_label("m") + " AS bin, n, CASE WHEN m > 0 THEN tot / least(m, 60) END AS baseline "
    "FROM s WHERE n >= 5 AND n >= 3 * coalesce(CASE WHEN m > 0 THEN tot / least(m, 60) END, 0)"
)
LATE_ARRIVALS_SQL = (
    "SELECT log_date, count(*) AS n_lines, count(*) FILTER (WHERE d > 3600) AS n_late, max(d) AS max_delay_s FROM ("
    "SELECT log_date, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS d FROM ("
    f"SELECT *, epoch_us(CAST(log_date AS TIMESTAMP)) AS day_us FROM ({_TIMED}))) GROUP BY log_date"
)
FIRST_SEEN_INSTANCES_SQL = (
    "SELECT instance, min(event_time) AS first_seen, "
    "arg_min(source_file, (event_time, source_file, line_no)) AS source_file, "
    "arg_min(line_no, (event_time, source_file, line_no)) AS line_no, count(*) AS n_lines "
    f"FROM (SELECT *, {S.INSTANCE_OF_LINE} AS instance FROM ({_TIMED})) WHERE instance IS NOT NULL GROUP BY instance"
)
CROSS_HOST_INSTANCES_SQL = (
    "SELECT instance, count(DISTINCT host) AS n_hosts, count(*) AS n_lines FROM ("
    f"SELECT host, {S.INSTANCE_OF_LINE} AS instance FROM ({_DISTINCT_WITH_FILES}) WHERE host IS NOT NULL) "
    "WHERE instance IS NOT NULL GROUP BY instance HAVING count(DISTINCT host) >= 2"
)
UNREAD_LOG_FILES_SQL = (
    "SELECT source_file, 'empty' AS status, CAST(0 AS BIGINT) AS n_lines FROM log_files "
    "WHERE source_file NOT IN (SELECT source_file FROM app_log) UNION ALL "
    "SELECT source_file, 'unlisted' AS status, count(DISTINCT line_no) AS n_lines FROM app_log "
    "WHERE source_file NOT IN (SELECT source_file FROM log_files) GROUP BY source_file"
)
FILE_SUMMARIES_SQL = (
    "WITH r AS (SELECT source_file, count(*) AS rows FROM app_log GROUP BY 1), "
    f"d AS (SELECT source_file, count(*) AS lines, count({S.LEVEL_OF_LINE}) AS with_level, "
    f"count({S.INSTANCE_OF_LINE}) AS with_instance, "
    "count(*) FILTER (WHERE NOT regexp_matches(line, '^[0-9]{2}:')) AS headerless, "
    "min(CASE WHEN " + S.CLOCK_MS_OF_LINE + " IS NOT NULL THEN substr(line, 1, 12) END) AS first_clock, "
    "max(CASE WHEN " + S.CLOCK_MS_OF_LINE + " IS NOT NULL THEN substr(line, 1, 12) END) AS last_clock "
    f"FROM ({S.DISTINCT_LINES}) GROUP BY 1) "
    "SELECT r.source_file, f.host, rows, rows - lines AS copies, lines, with_level, with_instance, headerless, "
    "first_clock, last_clock FROM r JOIN d USING (source_file) LEFT JOIN log_files f USING (source_file)"
)
ERROR_SESSIONS_SQL = (
    "WITH e AS (SELECT host, source_file, line_no, event_time FROM ("
    f"SELECT *, {S.LEVEL_OF_LINE} AS level FROM ({_TIMED})) WHERE level = 'ERROR'), "
    "g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL "
    "OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS s "
    "FROM e WINDOW w AS (PARTITION BY host ORDER BY event_time, source_file, line_no)), "
    "k AS (SELECT *, sum(s) OVER (PARTITION BY host ORDER BY event_time, source_file, line_no "
    "ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    "SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n FROM k "
    "GROUP BY host, sid"
)
DATED_BIN_LEVEL_DISTRIBUTION_SQL = (
    f"SELECT log_date, {S.bin_label(S.MINUTE_OF_LINE)} AS bin, {S.LEVEL_OF_LINE} AS level, count(*) AS n, "
    f"list({S.INSTANCE_OF_LINE} ORDER BY {S.INSTANCE_OF_LINE}) AS instances FROM ({_DISTINCT_WITH_FILES}) "
    f"WHERE log_date IS NOT NULL AND host IS NOT NULL AND {S.LEVEL_OF_LINE} IS NOT NULL AND {S.HAS_INSTANCE} "
    f"AND {S.MINUTE_OF_LINE} IS NOT NULL GROUP BY 1, 2, 3"
)
