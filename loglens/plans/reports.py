"""Report jobs over the collected log table: compute, store, return.

Each job reads ``app_log`` from a data folder, computes one report, writes it
as headerless CSV into its own report folder under the run folder, and returns
the typed report.  The report is checkpointed once (to the shared checkpoint
folder), so writing it and returning it do not compute it twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.plans import sql_parts as S
from loglens.settings import DEFAULTS, run_folder
from loglens.sources.report_io import write_bounded_csv, write_csv
from loglens.sources.tables import app_log


def materialize(spark: SparkSession, df: DataFrame, name: str = "result") -> DataFrame:
    """Compute ``df`` once into a table under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (an RDD checkpoint of an uncached plan computes it twice).
    """
    path = f"{run_folder(spark, 'materialized')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def max_match_length(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per level, the length of the longest first instance; written as ``level,max_len``."""
    out_dir = out_dir or run_folder(spark, "max_match_length")
    report = materialize(spark, R.max_length_report(app_log(spark, data_dir)))
    write_bounded_csv(report, f"{out_dir}/{DEFAULTS.max_length_name}", ["level"])
    return report.orderBy("level")


def ranked_error_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_intermediate: bool = False,
) -> DataFrame:
    """Minute bins ranked by lines holding ERROR and an instance; written as ``n,bin``.

    With ``keep_intermediate`` the unranked ``bin<TAB>n`` counts are also kept.
    """
    out_dir = out_dir or run_folder(spark, "ranked_error_bins")
    counts = materialize(spark, R.bin_count_report(app_log(spark, data_dir)))
    if keep_intermediate:
        write_bounded_csv(counts, f"{out_dir}/intermediary{DEFAULTS.ranked_bins_name}", ["bin"], sep="\t")
    write_bounded_csv(counts.select("n", "bin"), f"{out_dir}/{DEFAULTS.ranked_bins_name}", [F.desc("n"), "bin"])
    ranked = R.rank_bins(counts)
    return ranked


def bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unranked per-minute counts of ERROR lines with an instance: ``(bin, n)``."""
    return R.bin_count_report(app_log(spark, data_dir))


def bin_level_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per minute and level, matching lines and their sorted instances.

    Written as CSV with key ``bin level`` and value ``n => a===>b``.
    """
    out_dir = out_dir or run_folder(spark, "bin_level_distribution")
    dist = materialize(spark, R.distribution_lists(app_log(spark, data_dir)))
    write_csv(R.render_distribution(dist.orderBy("bin", "level")), f"{out_dir}/{DEFAULTS.distribution_name}")
    return dist.orderBy("bin", "level")


def rendered_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution report as ``(key, value)`` text pairs."""
    return R.render_distribution(R.distribution_report(app_log(spark, data_dir)))


def capped_bin_level_distribution(spark: SparkSession, data_dir: str, max_instances: int = 50) -> DataFrame:
    """The distribution with at most ``max_instances`` listed per group; counts exact."""
    return R.capped_distribution_report(app_log(spark, data_dir), max_instances)


def level_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per level over the collected log table; written as ``level,n``."""
    out_dir = out_dir or run_folder(spark, "level_counts")
    report = materialize(spark, R.level_count_report(app_log(spark, data_dir)))
    write_bounded_csv(report, f"{out_dir}/{DEFAULTS.level_counts_name}", ["level"])
    return report.orderBy("level")


def keyword_bin_counts(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = (DEFAULTS.keyword, "WARN")
) -> DataFrame:
    """For each literal keyword, minute bins ranked by lines holding it and an instance."""
    return R.keyword_bin_report(app_log(spark, data_dir), keywords)


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_LEVELED = f"SELECT * FROM ({S.LINE_FEATURES}) WHERE level IS NOT NULL"
_DIST_ROWS = f"SELECT {S.bin_label('minute')} AS bin, level, instance FROM ({S.LINE_FEATURES}) " \
    "WHERE level IS NOT NULL AND instance IS NOT NULL AND minute IS NOT NULL"

LEVEL_COUNTS_SQL = f"SELECT level, count(*) AS n FROM ({_LEVELED}) GROUP BY level"
MAX_MATCH_LENGTH_SQL = (
    f"SELECT level, max(length(instance)) AS max_len FROM ({_LEVELED}) WHERE instance IS NOT NULL GROUP BY level"
)
BIN_COUNTS_SQL = f"SELECT {S.bin_label('minute')} AS bin, count(*) AS n FROM ({S.ERROR_KEYWORD_ROWS}) GROUP BY 1"
RANKED_ERROR_BINS_SQL = f"SELECT n, bin FROM ({BIN_COUNTS_SQL}) ORDER BY n DESC, bin"
BIN_LEVEL_DISTRIBUTION_SQL = (
    f"SELECT bin, level, count(*) AS n, list(instance ORDER BY instance) AS instances FROM ({_DIST_ROWS}) "
    "GROUP BY bin, level"
)
RENDERED_DISTRIBUTION_SQL = (
    f"SELECT bin || ' ' || level AS key, "
    f"CAST(count(*) AS VARCHAR) || ' => ' || string_agg(instance, '{DEFAULTS.separator}' ORDER BY instance) AS value "
    f"FROM ({_DIST_ROWS}) GROUP BY bin, level"
)
CAPPED_BIN_LEVEL_DISTRIBUTION_SQL = (
    "SELECT bin, level, count(*) AS n, list(instance ORDER BY instance)[1:50] AS instances, "
    f"count(*) > 50 AS truncated FROM ({_DIST_ROWS}) GROUP BY bin, level"
)
KEYWORD_BIN_COUNTS_SQL = (
    f"SELECT keyword, {S.bin_label('minute')} AS bin, count(*) AS n "
    f"FROM ({S.LINE_FEATURES}), (VALUES ('{DEFAULTS.keyword}'), ('WARN')) AS keywords(keyword) "
    "WHERE contains(line, keyword) AND instance IS NOT NULL AND minute IS NOT NULL GROUP BY ALL"
)
