"""The four per-level and per-minute reports, as DataFrame transforms.

* level counts: lines per level keyword;
* longest match: per level, the greatest length of a line's first instance;
* ranked minutes: minutes of the day by lines holding the keyword and an
  instance, busiest first;
* distribution: per minute and level, the matching lines' instances.

Every input row counts (redelivered copies included); lines are matched as
whole text, first instance only, and time-of-day bins ignore the date.  Each
report is one scan, a partial aggregate, one hash exchange and a final
aggregate; the ranked report adds a sort of at most 1,440 rows, and the
distribution counts equal instances in an exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.lines import keyword_lines, only_with_instance, only_with_level, only_with_minute
from loglens.settings import DEFAULTS


def level_count_report(lines: DataFrame, level_pattern: str = DEFAULTS.level_pattern) -> DataFrame:
    """``(level, n)``: lines per level keyword, ordered by level."""
    return (
        only_with_level(lines.select("line"), level_pattern)
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("level")
    )


def max_length_report(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    level_pattern: str = DEFAULTS.level_pattern,
) -> DataFrame:
    """``(level, max_len)``: longest first instance per level, in code points."""
    kept = only_with_level(only_with_instance(lines.select("line"), pattern), level_pattern)
    return (
        kept.groupBy("level")
        .agg(F.max(C.code_points("instance")).cast("bigint").alias("max_len"))
        .orderBy("level")
    )


def bin_count_report(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    keyword: str = DEFAULTS.keyword,
) -> DataFrame:
    """``(bin, n)``: per minute bin, lines holding ``keyword`` and an instance."""
    kept = keyword_lines(lines.select("line"), keyword, pattern)
    return kept.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).orderBy("bin")


def keyword_bin_report(lines: DataFrame, keywords: Sequence[str], pattern: str = DEFAULTS.pattern) -> DataFrame:
    """``(keyword, bin, n)``: :func:`bin_count_report` for several literal keywords in one scan."""
    held = F.filter(F.array(*map(F.lit, keywords)), lambda keyword: F.col("line").contains(keyword))
    kept = lines.select("line", held.alias("held")).where((F.size("held") > 0) & F.col("line").rlike(pattern))
    found = only_with_minute(kept).select(F.explode("held").alias("keyword"), "bin")
    return found.groupBy("keyword", "bin").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "bin", "keyword")


def rank_bins(bin_counts: DataFrame) -> DataFrame:
    """``(n, bin)`` ordered by ``n`` descending, then ``bin``."""
    return bin_counts.select("n", "bin").orderBy(F.desc("n"), "bin")


def ranked_bin_report(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    keyword: str = DEFAULTS.keyword,
) -> DataFrame:
    """``(n, bin)``: minute bins ranked by matching keyword lines."""
    return rank_bins(bin_count_report(lines, pattern, keyword))


def distribution_rows(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    level_pattern: str = DEFAULTS.level_pattern,
    width_minutes: int = 1,
) -> DataFrame:
    """Lines with a level, an instance and a minute: ``(bin, level, instance)``."""
    kept = only_with_minute(lines.select("line"), "line", width_minutes)
    kept = only_with_level(only_with_instance(kept, pattern), level_pattern)
    return kept.select("bin", "level", "instance")


def counted_instances(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, n, counts)``: each group's rows and its distinct instances with their counts, sorted.

    Equal instances are counted before the shuffle, so a million copies reach
    it as one row from each task, and a group holds no instance twice.
    """
    distinct = rows.groupBy(*keys, "instance").agg(F.count("*").alias("count"))
    return distinct.groupBy(*keys).agg(
        F.sum("count").alias("n"), F.sort_array(F.collect_list(F.struct("instance", "count"))).alias("counts")
    )


def repeated_instances(counts: Column | str) -> Column:
    """The sorted list of instances that ``counts`` stands for, duplicates included."""
    return F.flatten(F.transform(counts, lambda c: F.array_repeat(c["instance"], c["count"].cast("int"))))


def distribution_lists(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    level_pattern: str = DEFAULTS.level_pattern,
) -> DataFrame:
    """:func:`distribution_report` in any row order, for writers that sort."""
    counted = counted_instances(distribution_rows(lines, pattern, level_pattern), ["bin", "level"])
    return counted.select("bin", "level", "n", repeated_instances("counts").alias("instances"))


def distribution_report(
    lines: DataFrame,
    pattern: str = DEFAULTS.pattern,
    level_pattern: str = DEFAULTS.level_pattern,
) -> DataFrame:
    """``(bin, level, n, instances)``: instances sorted by code point, duplicates kept.

    The list is written out only in the result.  It still has an entry for
    every matching line; ``capped_distribution_report`` bounds it.
    """
    return distribution_lists(lines, pattern, level_pattern).orderBy("bin", "level")


def capped_distribution_report(
    lines: DataFrame,
    max_instances: int = 50,
    pattern: str = DEFAULTS.pattern,
    level_pattern: str = DEFAULTS.level_pattern,
) -> DataFrame:
    """``(bin, level, n, instances, truncated)`` with at most ``max_instances`` listed.

    ``n`` stays exact.  Instances are first counted per distinct value; only
    the ``max_instances`` smallest distinct values of a group are kept (a
    per-group limit that Spark applies before the shuffle), and they are
    expanded by their counts and cut, so no group ever holds more than
    ``max_instances`` values.
    """
    if max_instances < 0:
        raise ValueError("max_instances must not be negative")
    rows = distribution_rows(lines, pattern, level_pattern)
    totals = rows.groupBy("bin", "level").agg(F.count(F.lit(1)).alias("n"))
    if max_instances == 0:
        return (
            totals.withColumn("instances", F.array().cast("array<string>"))
            .withColumn("truncated", F.col("n") > 0)
            .orderBy("bin", "level")
        )
    distinct = rows.groupBy("bin", "level", "instance").agg(F.count(F.lit(1)).alias("cnt"))
    first = Window.partitionBy("bin", "level").orderBy("instance")
    smallest = distinct.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= max_instances)
    lists = smallest.groupBy("bin", "level").agg(
        F.slice(
            F.flatten(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("instance", "cnt"))),
                    lambda x: F.array_repeat(x["instance"], F.least(x["cnt"], F.lit(max_instances)).cast("int")),
                )
            ),
            1,
            max_instances,
        ).alias("instances")
    )
    return (
        totals.join(lists, ["bin", "level"], "inner")
        .withColumn("truncated", F.col("n") > F.lit(max_instances))
        .select("bin", "level", "n", "instances", "truncated")
        .orderBy("bin", "level")
    )


def render_distribution(dist: DataFrame, sep: str = DEFAULTS.separator, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, key, value)``: key ``bin level``, value ``n => a===>b`` in list order."""
    return dist.select(
        *by,
        F.concat_ws(" ", "bin", "level").alias("key"),
        F.concat(F.col("n").cast("string"), F.lit(" => "), F.array_join("instances", sep)).alias("value"),
    )
