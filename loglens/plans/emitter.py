"""Log emitter runs: validating their settings, expected level shares, and
synthetic log tables generated in parallel from those settings.

A run's settings say how many lines it writes (a count, or a duration and a
period), which levels it draws with which probabilities (inclusive ranges on
[0, 1], first match wins, gaps fall to INFO), and how often a pattern
instance is inserted into the random message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.functions import synth as S
from loglens.functions.parsing import pad_level
from loglens.operators.enrich import bounded_broadcast
from loglens.operators.lines import dedupe_lines, only_with_level, with_instance
from loglens.settings import run_folder
from loglens.sources.tables import app_log, emitter_runs, log_files

# Documented fallbacks of the emitter settings.
MIN_NOISE_LENGTH = 10
DEFAULT_FREQUENCY = 0.05
DEFAULT_PERIOD_MS = 1000
# Thread name written into synthetic lines.
SYNTH_THREAD = "emitter"
# Emitter runs are a settings table: a few rows per deployment.
MAX_RUNS = 100_000


def _ranges() -> Column:
    """Level ranges with the level name upper-cased."""
    return F.transform(
        "level_ranges",
        lambda r: F.struct(F.upper(r["level"]).alias("level"), r["lo"].alias("lo"), r["hi"].alias("hi")),
    )


def _overlapping(ranges: Column) -> Column:
    """True when two ranges share more than an endpoint (nesting included)."""
    idx = F.transform(ranges, lambda r, i: F.struct(r["lo"].alias("lo"), r["hi"].alias("hi"), i.alias("i")))
    return F.exists(
        idx,
        lambda a: F.exists(
            idx,
            lambda b: (a["i"] < b["i"]) & (F.greatest(a["lo"], b["lo"]) < F.least(a["hi"], b["hi"]))
            # A range may be a single point inside the other one.
            | (b["lo"] < a["lo"]) & (a["hi"] < b["hi"]),
        ),
    )


def _pattern_compiles(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression."""
    return F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)").isNotNull() & pattern.isNotNull()


def validated_runs(runs: DataFrame) -> DataFrame:
    """Runs with effective settings, the first failing rule and the expected line count."""
    period = F.coalesce(F.col("time_period_ms"), F.lit(DEFAULT_PERIOD_MS)).cast("bigint")
    ranges = _ranges()
    incomplete = F.exists(
        "level_ranges", lambda r: r["lo"].isNull() | r["hi"].isNull() | (r["lo"] > r["hi"])
    )
    reason = (
        F.when(period <= 0, F.lit("bad_period"))
        .when(F.coalesce(incomplete, F.lit(True)), F.lit("incomplete_range"))
        .when(_overlapping(ranges), F.lit("overlapping_ranges"))
        .when(~_pattern_compiles(F.col("pattern")), F.lit("bad_pattern"))
        .when((F.col("max_count") <= 0) & (F.col("duration_minutes") <= 0), F.lit("no_length"))
    )
    expected = F.when(
        F.col("max_count") > 0, F.col("max_count")
    ).otherwise(F.floor(F.col("duration_minutes").cast("bigint") * 60000 / period))
    out = runs.select(
        "*",
        reason.alias("reason"),
        F.greatest(F.col("min_string"), F.lit(MIN_NOISE_LENGTH)).alias("min_len"),
        F.coalesce(F.col("frequency"), F.lit(DEFAULT_FREQUENCY)).alias("eff_frequency"),
        period.alias("period_ms"),
        ranges.alias("ranges"),
    )
    valid = F.col("reason").isNull()
    return out.withColumn("valid", valid).withColumn("expected_rows", F.when(valid, expected).cast("bigint"))


def validate_emitter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: valid or the first failing rule, effective settings, expected lines."""
    runs = validated_runs(emitter_runs(spark, data_dir))
    return runs.select(
        "run_id",
        "valid",
        "reason",
        "min_len",
        F.col("eff_frequency").alias("frequency"),
        "period_ms",
        "expected_rows",
    )


def level_shares(valid_runs: DataFrame) -> DataFrame:
    """``(run_id, level, share)``: probability of each level for each run.

    Valid runs have no overlapping ranges, so a named range's share is its
    length inside [0, 1]; INFO also gets every gap.
    """
    parts = valid_runs.select("run_id", F.explode("ranges").alias("r")).select(
        "run_id",
        F.col("r.level").alias("level"),
        F.greatest(F.least(F.col("r.hi"), F.lit(1.0)) - F.greatest(F.col("r.lo"), F.lit(0.0)), F.lit(0.0)).alias(
            "share"
        ),
    )
    named = parts.groupBy("run_id", "level").agg(F.sum("share").alias("share"))
    gaps = parts.groupBy("run_id").agg((F.lit(1.0) - F.sum("share")).alias("share"))
    gaps = valid_runs.select("run_id").join(gaps, "run_id", "left").select(
        "run_id", F.lit("INFO").alias("level"), F.coalesce(F.col("share"), F.lit(1.0)).alias("share")
    )
    total = named.unionByName(gaps).groupBy("run_id", "level").agg(F.sum("share").alias("share"))
    return total.where(F.col("share") > 1e-12)


def emitter_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected share of each level in each valid run's output."""
    runs = validated_runs(emitter_runs(spark, data_dir)).where(F.col("valid"))
    return level_shares(runs)


def run_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed instance and ERROR shares of each run's lines against its settings."""
    runs = validated_runs(emitter_runs(spark, data_dir))
    expected_error = (
        level_shares(runs.where(F.col("valid")))
        .where(F.col("level") == "ERROR")
        .select("run_id", F.col("share").alias("expected_error_share"))
    )
    # A valid run without an ERROR range expects no ERROR lines; invalid runs expect nothing.
    run_info = (
        runs.select("run_id", "valid", F.col("eff_frequency").alias("expected_frequency"))
        .join(expected_error, "run_id", "left")
        .withColumn(
            "expected_error_share",
            F.when(F.col("valid"), F.coalesce(F.col("expected_error_share"), F.lit(0.0))),
        )
    )
    files = log_files(spark, data_dir).where(F.col("run_id").isNotNull()).select("source_file", "run_id")
    lines = dedupe_lines(app_log(spark, data_dir))
    lines = with_instance(only_with_level(lines.join(bounded_broadcast(files), "source_file")))
    observed = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.count("instance") / F.count(F.lit(1))).alias("instance_share"),
        (F.count(F.when(F.col("level") == "ERROR", F.lit(1))) / F.count(F.lit(1))).alias("error_share"),
    )
    return observed.join(bounded_broadcast(run_info, MAX_RUNS), "run_id").select(
        "run_id", "n_lines", "instance_share", "expected_frequency", "error_share", "expected_error_share"
    )


# Lines generated by one task, and lines of a run that stay together.
LINES_PER_TASK = 1_000_000
LINES_PER_BLOCK = 50_000


def synthetic_lines(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """``(run_id, seq, ts, level, line)`` for every valid run, generated in parallel.

    The settings are cut into blocks of line numbers, which are dealt out and
    expanded.  One plan thus serves all runs, however many or large they are, and
    every draw is an expression of the run's seed and the line number.  A valid
    run whose pattern isn't made of tokens (``functions.synth.pattern_parts``)
    stops the job.
    """
    valid = runs.where(F.col("valid") & (F.col("expected_rows") > 0))
    total = valid.agg(F.coalesce(F.sum("expected_rows"), F.lit(0))).first()[0]
    last = F.col("expected_rows") - 1
    blocks = valid.select(
        "run_id", "started_at", "ranges", "min_len", "max_string", "eff_frequency", "period_ms", "expected_rows",
        F.coalesce("rng_start", F.unix_millis("started_at")).alias("seed"),
        F.udf(lambda pattern: S.pattern_parts(pattern), S.PARTS)("pattern").alias("parts"),
        F.explode(F.sequence(F.lit(0), F.floor(last / LINES_PER_BLOCK))).alias("block"),
    )
    # Blocks are small rows, so the number of tasks has to be given.
    dealt = blocks.repartition(max(1, -(-total // LINES_PER_TASK)), "run_id", "block")
    start = F.col("block") * LINES_PER_BLOCK
    rows = dealt.withColumn("seq", F.explode(F.sequence(start, F.least(start + LINES_PER_BLOCK - 1, last))))

    seed, seq = F.col("seed"), F.col("seq")
    draw = F.col("draw")
    level = F.filter("ranges", lambda r: draw.between(r["lo"], r["hi"]))
    length = F.col("min_len") + S.pick(seed, seq, F.greatest("max_string", F.lit(1)), "len")
    rows = rows.select(
        "run_id", "seq", "seed", "parts", "ranges",
        F.timestamp_micros(F.unix_micros("started_at") + seq * F.col("period_ms") * 1000).alias("ts"),
        S.uniform(seed, seq, "level").alias("draw"),
        (F.floor(length / 2) + 1).cast("int").alias("half"),
        (S.uniform(seed, seq, "hit") < F.col("eff_frequency")).alias("hit"),
    ).withColumn("level", F.coalesce(F.get(level, F.lit(0))["level"], F.lit("INFO")))
    line = F.concat(
        C.clock_text("ts"), F.lit(f" [{SYNTH_THREAD}] "), pad_level(F.col("level")), F.lit(" - "),
        S.printable_text(seed, seq, F.col("half"), "left"),
        F.when(F.col("hit"), S.pattern_instance(F.col("parts"), seed, seq)).otherwise(""),
        S.printable_text(seed, seq, F.col("half"), "right"),
    )
    return rows.select("run_id", "seq", "ts", "level", line.alias("line"))


def synthesize_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate each valid run's log table and store its lines as daily text files, compressed with gzip."""
    out_dir = out_dir or run_folder(spark, "synthesize_logs")
    runs = validated_runs(emitter_runs(spark, data_dir))
    lines = synthetic_lines(spark, runs)
    # Clock and date of a line are read in UTC.
    lines = lines.withColumn("log_date", C.utc_date("ts"))
    lines.select("line", "log_date").write.mode("overwrite").partitionBy("log_date").text(f"{out_dir}/logs", compression="gzip")
    return lines.drop("log_date")
