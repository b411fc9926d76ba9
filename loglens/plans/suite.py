"""The report suite: all four reports from one read of a log folder, for all lines or for each date.

Every line is scanned once.  One projection derives the level, the first
instance, the minute and the keyword test; each line then contributes at most
one row to each report it belongs to.  Equal rows are counted before the
shuffle, and one grouped aggregate holds all four reports.  It is written once,
and each report is written from it into its own folder.  A manifest is
written last: a run without it did not finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators import reports as R
from loglens.plans.reports import materialize
from loglens.settings import DEFAULTS, ReportDefaults
from loglens.sources.logs import read_logs
from loglens.sources.report_io import read_report_lines, write_bounded_csv, write_csv, write_dated_csv, write_lines

# Row kinds in the combined aggregate.
_LEVEL, _BIN, _DIST = 1, 2, 3
SKIP, FAIL = "skip", "fail"


def combined_aggregate(lines: DataFrame, d: ReportDefaults = DEFAULTS, by: tuple[str, ...] = (), on_bad_clock: str = SKIP) -> DataFrame:
    """``(*by, kind, level, bin, n, max_len, counts)`` for all four reports.

    kind 1: per level, ``n`` lines and ``max_len`` of first instances;
    kind 2: per minute bin, ``n`` lines holding the keyword and an instance;
    kind 3: per (bin, level), ``n`` matching lines and their instances with counts.

    Lines without a valid minute are left out of kinds 2 and 3.  With
    ``on_bad_clock="fail"`` such a line, if it would count otherwise, stops the job.
    """
    if on_bad_clock not in (SKIP, FAIL):
        raise ValueError(f"on_bad_clock must be {SKIP!r} or {FAIL!r}, got {on_bad_clock!r}")
    line = F.col("line")
    feats = lines.select(
        *by,
        C.level_of(line, d.level_pattern).alias("level"),
        C.first_match(line, d.pattern).alias("instance"),
        C.minute_of_day(line).alias("minute"),
        line.contains(d.keyword).alias("kw"),
        line,
    )
    level, inst, minute = F.col("level"), F.col("instance"), F.col("minute")
    if on_bad_clock == FAIL:
        counts = inst.isNotNull() & (level.isNotNull() | F.col("kw"))
        message = F.concat(F.lit("no valid minute in line: "), line)
        minute = F.when(minute.isNull() & counts, F.raise_error(message).cast("int")).otherwise(minute)
    bin_ = C.minute_label(F.col("minute"))
    timed = inst.isNotNull() & F.col("minute").isNotNull()
    none = F.lit(None)

    def row(kind: int, lvl: Column, b: Column, i: Column, length: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), lvl.cast("string").alias("level"), b.cast("string").alias("bin"),
            i.cast("string").alias("instance"), length.cast("long").alias("length"),
        )

    keyed = feats.withColumn("minute", minute).select(
        *by,
        F.explode(
            F.array(
                F.when(level.isNotNull(), row(_LEVEL, level, none, none, C.code_points(inst))),
                F.when(F.col("kw") & timed, row(_BIN, none, bin_, none, none)),
                F.when(level.isNotNull() & timed, row(_DIST, level, bin_, inst, none)),
            )
        ).alias("r"),
    ).where(F.col("r").isNotNull())
    keys = [*by, "kind", "level", "bin"]
    counted = keyed.select(*by, "r.*").groupBy(*keys, "instance").agg(F.count("*").alias("count"), F.max("length").alias("max_len"))
    listed = F.when(F.col("instance").isNotNull(), F.struct("instance", "count"))
    return counted.groupBy(*keys).agg(
        F.sum("count").alias("n"), F.max("max_len").alias("max_len"), F.sort_array(F.collect_list(listed)).alias("counts")
    )


def split_reports(agg: DataFrame, d: ReportDefaults = DEFAULTS, by: tuple[str, ...] = ()) -> dict[str, tuple[DataFrame, list]]:
    """By folder name, each report from the combined aggregate and the order of its lines."""
    kind = F.col("kind")
    dist = agg.where(kind == _DIST).select(*by, "bin", "level", "n", R.repeated_instances("counts").alias("instances"))
    return {
        d.level_counts_name: (agg.where(kind == _LEVEL).select(*by, "level", "n"), ["level"]),
        d.max_length_name: (agg.where((kind == _LEVEL) & F.col("max_len").isNotNull()).select(*by, "level", "max_len"), ["level"]),
        d.ranked_bins_name: (agg.where(kind == _BIN).select(*by, "n", "bin"), [F.desc("n"), "bin"]),
        d.distribution_name: (dist, ["bin", "level"]),
    }


def write_report_suite(
    spark: SparkSession, lines: DataFrame, out_root: str, d: ReportDefaults = DEFAULTS, by_date: bool = False, on_bad_clock: str = SKIP
) -> dict[str, str]:
    """Compute the four reports from ``lines`` in one pass and write them.

    With ``by_date`` there is one of each for every ``log_date``, in a folder
    ``log_date=...`` of the report's folder; lines without a date have their own.

    Returns the folder of each report.  Any failure raises before the
    manifest is written, so a partial run never looks complete.
    """
    names = [d.level_counts_name, d.max_length_name, d.ranked_bins_name, d.distribution_name]
    if len(set(names)) < len(names):
        raise ValueError(f"the reports need different folder names, got {names}")
    by = ("log_date",) if by_date else ()
    agg = materialize(spark, combined_aggregate(lines, d, by, on_bad_clock))
    folders = {}
    for name, (report, order) in split_reports(agg, d, by).items():
        folders[name] = f"{out_root.rstrip('/')}/{name}"
        if name == d.distribution_name:
            # Its lists grow with the logs, so all tasks share the sorting and writing.
            columns = [F.col(c) for c in (*by, "bin", "level")]
            ordered = report.repartitionByRange(*columns).sortWithinPartitions(*columns) if by_date else report.orderBy(*columns)
            rendered = R.render_distribution(ordered, d.separator, by)
            write_dated_csv(rendered, folders[name]) if by_date else write_csv(rendered, folders[name])
        elif by_date:
            write_dated_csv(report.repartition("log_date").sortWithinPartitions("log_date", *order), folders[name])
        else:
            # At most one row per level or minute bin.
            write_bounded_csv(report, folders[name], order)
    manifest = spark.createDataFrame([(name,) for name in folders], "value string")
    write_lines(manifest, f"{out_root.rstrip('/')}/_manifest")
    return folders


def run_report_suite(spark: SparkSession, logs_path: str, out_root: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Read the log folder once, write the four report folders, return their lines.

    The result has one row per written report line: ``(report, line)``, in
    each report's own order.
    """
    folders = write_report_suite(spark, read_logs(spark, logs_path, with_file=False), out_root, d)
    parts = [read_report_lines(spark, path, name) for name, path in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("report", "_file", "_id").select("report", "line")


def run_level_counts(spark: SparkSession, logs_path: str, out_dir: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Read log text files, count lines per level, write ``level,n`` CSV, return it."""
    report = materialize(spark, R.level_count_report(read_logs(spark, logs_path, with_file=False), d.level_pattern))
    write_bounded_csv(report, f"{out_dir.rstrip('/')}/{d.level_counts_name}", ["level"])
    return report.orderBy("level")
