"""Queries about levels and pattern instances of individual lines.

All read ``app_log`` from a data folder.  "Copies included" queries count
every stored row; the others first collapse redelivered copies to one row per
``(source_file, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.lines import (
    dedupe_lines,
    keyword_lines,
    only_with_instance,
    only_with_level,
    with_level,
    with_minute,
)
from loglens.operators.ranking import top_k_with_ties
from loglens.plans import sql_parts as S
from loglens.settings import DEFAULTS
from loglens.sources.tables import app_log

# Lower-case token of the default instance pattern.
LOWER_TOKEN = r"[a-c][e-g][0-3]"
TOKEN_WIDTH = 3

# One pattern that matches the empty string everywhere, and single upper-case tokens.
CUSTOM_PATTERNS = ("(ab|cd)*", "[A-Z][5-9][f-w]")


def matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding both a level keyword and an instance, with both values."""
    rows = app_log(spark, data_dir).select("source_file", "line_no", "line")
    kept = only_with_level(only_with_instance(rows))
    return kept.select("source_file", "line_no", "level", "instance")


def time_bins(spark: SparkSession, data_dir: str, width_minutes: int = 1) -> DataFrame:
    """Each distinct line's time-of-day minute and its bin of ``width_minutes``."""
    C.check_width(width_minutes)
    lines = dedupe_lines(app_log(spark, data_dir))
    return with_minute(lines).select(
        "source_file",
        "line_no",
        "minute_of_day",
        C.bin_label(F.col("minute_of_day"), width_minutes).alias("bin"),
    )


def all_instances(spark: SparkSession, data_dir: str, pattern: str = DEFAULTS.pattern) -> DataFrame:
    """Every non-overlapping instance of every distinct line, with its 1-based position."""
    lines = dedupe_lines(app_log(spark, data_dir)).where(F.col("line").rlike(pattern))
    return lines.select(
        "source_file",
        "line_no",
        F.posexplode(C.all_matches(F.col("line"), pattern)).alias("pos", "instance"),
    ).select("source_file", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "instance")


def instance_counts(lines: DataFrame, pattern: str = DEFAULTS.pattern) -> DataFrame:
    """``(instance, n)``: rows per distinct first instance."""
    return only_with_instance(lines.select("line"), pattern).groupBy("instance").agg(F.count(F.lit(1)).alias("n"))


def top_instances(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent first instances; every instance ranked within ``k``, ties kept."""
    counts = instance_counts(app_log(spark, data_dir))
    return top_k_with_ties(counts, "n", k).select("instance", "n", "rank").orderBy("rank", "instance")


def longest_instance_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, every distinct line whose first instance has the level's greatest length."""
    lines = dedupe_lines(app_log(spark, data_dir))
    kept = only_with_level(only_with_instance(lines)).select(
        "level",
        "source_file",
        "line_no",
        C.code_points("instance").alias("instance_len"),
        C.code_points(C.strip_cr("line")).alias("line_len"),
    )
    # One row per level: a lookup bounded by the number of level keywords.
    longest = kept.groupBy("level").agg(F.max("instance_len").alias("instance_len"))
    return kept.join(F.broadcast(longest), ["level", "instance_len"], "inner").select(
        "level", "source_file", "line_no", "instance_len", "line_len"
    )


def instance_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(level, len, n)``: lines per level and first-instance length."""
    kept = only_with_level(only_with_instance(app_log(spark, data_dir).select("line")))
    return (
        kept.groupBy("level", C.code_points("instance").alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("level", "len")
    )


def distinct_instances_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct first instances per level, and lines with level and instance."""
    kept = only_with_level(only_with_instance(app_log(spark, data_dir).select("line")))
    return kept.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("instance").alias("n_distinct"),
    )


def instance_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, how many lower- and upper-case tokens the first instances hold.

    A token is three characters.  A lower token can only start where a token
    starts (no other position of either token kind is in ``[a-c]``), so
    counting non-overlapping lower-token matches counts lower tokens.
    """
    kept = only_with_level(only_with_instance(app_log(spark, data_dir).select("line")))
    toks = kept.select(
        "level",
        (C.code_points("instance") / TOKEN_WIDTH).cast("bigint").alias("tokens"),
        F.regexp_count("instance", F.lit(LOWER_TOKEN)).cast("bigint").alias("lower"),
    )
    return toks.groupBy("level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("tokens").alias("tokens"),
        F.sum("lower").alias("lower_tokens"),
        (F.sum("tokens") - F.sum("lower")).alias("upper_tokens"),
        (F.sum("tokens") / F.count(F.lit(1))).alias("avg_tokens"),
    )


def custom_pattern_match_lengths(spark: SparkSession, data_dir: str, patterns: Sequence[str] = CUSTOM_PATTERNS) -> DataFrame:
    """Per user pattern and level, lines where the pattern finds a match (empty ones too).

    ``max_len`` is the greatest first-match length and ``empty_matches`` the
    lines whose first match is empty.  All patterns are searched in one scan.
    """
    line = F.col("line")
    lengths = F.array(*(F.struct(F.lit(p).alias("pattern"), C.code_points(C.first_match(line, p)).alias("length")) for p in dict.fromkeys(patterns)))
    found = only_with_level(app_log(spark, data_dir).select("line")).select("level", F.explode(lengths).alias("match"))
    length = F.col("match.length")
    return found.where(length.isNotNull()).groupBy(F.col("match.pattern").alias("pattern"), "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(length).cast("bigint").alias("max_len"),
        F.count(F.when(length == 0, F.lit(1))).alias("empty_matches"),
    )


def error_mentions_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines counted by the ranked ERROR-minute report, split by their level keyword."""
    kept = with_level(keyword_lines(app_log(spark, data_dir).select("line")))
    return kept.groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str, k: int = 2000, salts: int = 64) -> DataFrame:
    """Per level, approximate 50th, 95th and 99th percentiles of line length.

    KLL quantile sketches are built per level and hash salt (so a level with
    most of the lines is sketched by many tasks and merged by many), then
    merged per level.  With ``k = 2000`` the normalized rank error is about
    0.2%, well inside 1% of the level's line count; the returned lengths are
    lengths that occur in the data.
    """
    kept = only_with_level(app_log(spark, data_dir).select("line"))
    lengths = kept.select(
        "level",
        C.code_points(C.strip_cr("line")).cast("bigint").alias("len"),
        F.pmod(F.xxhash64("line"), F.lit(salts)).alias("_salt"),
    )
    partial = lengths.groupBy("level", "_salt").agg(F.expr(f"kll_sketch_agg_bigint(len, {k})").alias("_sk"))
    merged = partial.groupBy("level").agg(F.expr("kll_merge_agg_bigint(_sk)").alias("_sk"))
    q = F.expr("kll_sketch_get_quantile_bigint(_sk, array(0.5D, 0.95D, 0.99D))")
    return merged.select("level", q.alias("q")).select(
        "level",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_instances(spark: SparkSession, data_dir: str, phi: float = 0.0001) -> DataFrame:
    """Heavy-hitter first instances in one pass with bounded memory.

    Every instance whose true count exceeds ``phi * N`` is returned (``N`` =
    lines with an instance), with an estimate that never undercounts and
    overcounts by at most ``phi * N / 2``.  Each task keeps a frequent-items
    sketch of ``max_items`` counters; the sketches are merged (the merge keeps
    the error bound), and candidates above ``phi * N`` are returned.
    """
    from loglens.operators.sketches import heavy_hitters

    kept = only_with_instance(app_log(spark, data_dir).select("line"))
    return heavy_hitters(kept, "instance", phi)


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_FEATURES = S.LINE_FEATURES
_BOTH = f"SELECT * FROM ({_FEATURES}) WHERE level IS NOT NULL AND instance IS NOT NULL"

MATCHING_LINES_SQL = f"SELECT source_file, line_no, level, instance FROM ({_BOTH})"
TIME_BINS_SQL = (
    f"SELECT source_file, line_no, {S.MINUTE_OF_LINE} AS minute_of_day, "
    f"{S.bin_label(S.MINUTE_OF_LINE)} AS bin FROM ({S.DISTINCT_LINES})"
)
TOP_INSTANCES_SQL = (
    f"SELECT instance, n, rnk AS rank FROM (SELECT instance, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rnk "
    f"FROM (SELECT instance, count(*) AS n FROM ({_FEATURES}) WHERE instance IS NOT NULL GROUP BY instance)) "
    "WHERE rnk <= 100"
)
LONGEST_INSTANCE_MESSAGES_SQL = (
    "WITH d AS (SELECT *, "
    f"{S.LEVEL_OF_LINE} AS level, {S.INSTANCE_OF_LINE} AS instance FROM ({S.DISTINCT_LINES})), "
    "k AS (SELECT level, source_file, line_no, CAST(length(instance) AS INTEGER) AS instance_len, "
    f"CAST(length({S.STRIPPED_LINE}) AS INTEGER) AS line_len FROM d WHERE level IS NOT NULL AND instance IS NOT NULL) "
    "SELECT * FROM k WHERE instance_len = (SELECT max(instance_len) FROM k k2 WHERE k2.level = k.level)"
)
INSTANCE_LENGTH_HISTOGRAM_SQL = (
    f"SELECT level, CAST(length(instance) AS INTEGER) AS len, count(*) AS n FROM ({_BOTH}) GROUP BY 1, 2"
)
DISTINCT_INSTANCES_PER_LEVEL_SQL = (
    f"SELECT level, count(*) AS n_lines, count(DISTINCT instance) AS n_distinct FROM ({_BOTH}) GROUP BY level"
)
INSTANCE_TOKEN_STATS_SQL = (
    "SELECT level, count(*) AS lines, CAST(sum(tokens) AS BIGINT) AS tokens, CAST(sum(lower) AS BIGINT) AS lower_tokens, "
    "CAST(sum(tokens) - sum(lower) AS BIGINT) AS upper_tokens, sum(tokens) / count(*) AS avg_tokens FROM ("
    "SELECT level, CAST(length(instance) // 3 AS BIGINT) AS tokens, "
    f"CAST(len(regexp_extract_all(instance, '{LOWER_TOKEN}')) AS BIGINT) AS lower FROM ({_BOTH})) GROUP BY level"
)
CUSTOM_PATTERN_MATCH_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS pattern, level, count(*) AS n, max(length(m)) AS max_len, count(*) FILTER (WHERE m = '') AS empty_matches "
    f"FROM (SELECT {S.LEVEL_OF_LINE} AS level, regexp_extract(line, '{p}', 0) AS m FROM app_log "
    f"WHERE regexp_matches(line, '{p}')) WHERE level IS NOT NULL GROUP BY level"
    for p in CUSTOM_PATTERNS
)
ERROR_MENTIONS_BY_LEVEL_SQL = (
    f"SELECT {S.LEVEL_OF_LINE} AS level, count(*) AS n FROM ({S.ERROR_KEYWORD_ROWS}) GROUP BY 1"
)
ALL_INSTANCES_SQL = (
    "SELECT source_file, line_no, CAST(pos AS INTEGER) AS pos, instance FROM ("
    "SELECT source_file, line_no, unnest(m) AS instance, generate_subscripts(m, 1) AS pos FROM ("
    f"SELECT source_file, line_no, regexp_extract_all(line, '{DEFAULTS.pattern}') AS m FROM ({S.DISTINCT_LINES})))"
)
