"""Queries that look for the cause of errors: equal stack traces, and hosts that fail at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.enrich import attach_files
from loglens.operators.sequences import LINE_BLOCK, carry_forward, line_block
from loglens.plans import sql_parts as S
from loglens.plans.reports import materialize
from loglens.plans.timeline import EVENT_TIMES, distinct_lines, with_event_time
from loglens.settings import DEFAULTS
from loglens.sources.tables import app_log, log_files


def trace_part(line: Column | str) -> Column:
    """What a continuation line says about the code path; NULL if nothing.

    A frame gives its method without file and line number, a cause its
    exception without the message.
    """
    text = F.regexp_replace(C.strip_cr(line), r"^[ \t]+", "")
    return F.when(text.startswith("at "), F.regexp_extract(text, r"^at ([^(]*)", 1)).when(
        text.startswith("Caused by: "), F.regexp_extract(text, "^(Caused by: [^:]*)", 1)
    )


def error_groups(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Stack traces by the code path that failed.

    ``(signature, n_events, n_hosts, first_seen, last_seen, first_source_file,
    first_line_no)``.  The signature joins the parts of a trace by line feeds,
    so messages and line numbers in the code don't matter.  An event's time is
    that of its header line, as in the merged timeline; events without a time
    count, and come last when the first one is chosen.
    """
    timed = with_event_time(distinct_lines(spark, data_dir), log_files(spark, data_dir), block)
    header = C.is_header("line")
    # Lines that are neither a header nor part of a trace aren't needed any more.
    rows = timed.select(
        "source_file",
        "line_no",
        F.when(header, F.struct("line_no", "event_time", "host")).alias("header"),
        F.when(~header, trace_part("line")).alias("part"),
    ).where("header IS NOT NULL OR part IS NOT NULL")
    rows = materialize(spark, rows, "trace_lines")
    owned = carry_forward(rows, ["source_file"], ["line_no"], F.col("header"), line_block("line_no", block), "event")
    parts = F.sort_array(F.collect_list(F.struct("line_no", "part")))
    events = owned.where("part IS NOT NULL AND event IS NOT NULL").groupBy("source_file", "event").agg(parts.alias("parts"))
    signed = events.select(F.array_join(F.transform("parts", lambda p: p["part"]), "\n").alias("signature"), "source_file", "event.*")
    # One row for each trace and host first, so that a frequent trace reaches no task event by event.
    place = F.struct(F.col("event_time").isNull(), "event_time", "source_file", "line_no")
    per_host = signed.groupBy("signature", "host").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max("event_time").alias("last_seen")
    )
    found = per_host.groupBy("signature").agg(
        F.sum("n").alias("n_events"), F.count("host").alias("n_hosts"), F.min("first").alias("first"), F.max("last_seen").alias("last_seen")
    )
    return found.select(
        "signature",
        "n_events",
        "n_hosts",
        F.col("first.event_time").alias("first_seen"),
        "last_seen",
        F.col("first.source_file").alias("first_source_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def hosts_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hosts with ERROR lines in the same minutes, and how alike their numbers are.

    ``(host_a, host_b, n_minutes, shared_minutes, correlation)``.  All minutes
    of the dates on which both hosts have lines count, so the correlation is
    put together from sums: products only arise in minutes in which both
    fail, and everything else needs one row for each host and date.
    """
    error = F.coalesce(C.level_of("line") == DEFAULTS.keyword, F.lit(False))
    # Copies of a line are dropped by its place, without moving its text.
    lines = app_log(spark, data_dir).select("source_file", "line_no", C.minute_of_day("line").alias("minute"), error.alias("error"))
    dated = attach_files(lines.where("minute IS NOT NULL").distinct(), log_files(spark, data_dir), how="inner").where("log_date IS NOT NULL")
    minutes = dated.groupBy("host", "log_date", "minute").agg(F.count_if("error").cast("decimal(18,0)").alias("n"))
    minutes = materialize(spark, minutes, "host_minutes")
    days = minutes.groupBy("host", "log_date").agg(F.sum("n").alias("sum"), F.sum(F.col("n") * F.col("n")).alias("squares"))

    failing = minutes.where("n > 0")
    left, right = (failing.select("log_date", "minute", F.col("host").alias(f"host_{c}"), F.col("n").alias(c)) for c in "ab")
    together = left.join(right, ["log_date", "minute"]).where("host_a < host_b")
    pairs = together.groupBy("host_a", "host_b").agg(F.count("*").alias("shared_minutes"), F.sum(F.col("a") * F.col("b")).alias("products"))

    left, right = (days.select("log_date", *(F.col(k).alias(f"{k}_{c}") for k in ("host", "sum", "squares"))) for c in "ab")
    sums = [F.sum(f"{k}_{c}").cast("double").alias(f"{k}_{c}") for k in ("sum", "squares") for c in "ab"]
    common = pairs.join(left, "host_a").join(right, ["host_b", "log_date"]).groupBy("host_a", "host_b", "shared_minutes", "products")
    found = common.agg((F.count("*") * C.MINUTES_PER_DAY).alias("n_minutes"), *sums)

    n, products = F.col("n_minutes"), F.col("products").cast("double")
    spread_a, spread_b = (n * F.col(f"squares_{c}") - F.col(f"sum_{c}") * F.col(f"sum_{c}") for c in "ab")
    alike = (n * products - F.col("sum_a") * F.col("sum_b")) / (F.sqrt(spread_a) * F.sqrt(spread_b))
    return found.select("host_a", "host_b", "n_minutes", "shared_minutes", F.when((spread_a > 0) & (spread_b > 0), alike).alias("correlation"))


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
ERROR_GROUPS_SQL = (
    "WITH t AS (SELECT *, regexp_matches(line, '^[0-9]{2}:') AS header, "
    f"ltrim({S.STRIPPED_LINE}, ' ' || chr(9)) AS text FROM ({EVENT_TIMES})), "
    "o AS (SELECT *, max(CASE WHEN header THEN line_no END) OVER (PARTITION BY source_file ORDER BY line_no) AS owner, "
    "CASE WHEN header THEN NULL WHEN starts_with(text, 'at ') THEN split_part(substr(text, 4), '(', 1) "
    "WHEN starts_with(text, 'Caused by: ') THEN 'Caused by: ' || split_part(substr(text, 12), ':', 1) END AS part FROM t), "
    "e AS (SELECT source_file, owner AS line_no, string_agg(part, chr(10) ORDER BY line_no) AS signature FROM o "
    "WHERE part IS NOT NULL AND owner IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT e.*, t.host, t.event_time, row_number() OVER "
    "(PARTITION BY signature ORDER BY event_time NULLS LAST, source_file, line_no) AS place FROM e JOIN t USING (source_file, line_no)) "
    "SELECT signature, count(*), count(DISTINCT host), min(event_time), max(event_time), "
    "max(source_file) FILTER (WHERE place = 1), max(line_no) FILTER (WHERE place = 1) FROM r GROUP BY signature"
)
HOSTS_FAILING_TOGETHER_SQL = (
    f"WITH d AS (SELECT host, log_date, {S.MINUTE_OF_LINE} AS minute, coalesce({S.LEVEL_OF_LINE} = 'ERROR', false) AS error "
    f"FROM ({S.DISTINCT_LINES}) JOIN log_files USING (source_file)), "
    "k AS (SELECT * FROM d WHERE minute IS NOT NULL AND log_date IS NOT NULL), "
    "g AS (SELECT host, log_date, m.minute FROM (SELECT DISTINCT host, log_date FROM k), range(1440) AS m(minute)), "
    "c AS (SELECT host, log_date, minute, count(*) FILTER (WHERE error) AS n FROM k GROUP BY ALL), "
    "f AS (SELECT g.*, coalesce(n, 0) AS n FROM g LEFT JOIN c USING (host, log_date, minute)) "
    "SELECT a.host, b.host, count(*), count(*) FILTER (WHERE a.n > 0 AND b.n > 0) AS shared, "
    "CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN corr(a.n, b.n) END "
    "FROM f a JOIN f b ON a.log_date = b.log_date AND a.minute = b.minute AND a.host < b.host GROUP BY ALL HAVING shared > 0"
)
