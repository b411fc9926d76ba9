"""Saved report lines, emitter settings checks and synthetic log generation.

Report lines and emitter settings here are made up for the test.
"""

import datetime as dt
import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import synth as S
from loglens.operators.lines import only_with_instance
from loglens.plans import emitter, saved
from loglens.sources.tables import EMITTER_RUNS_SCHEMA
from tests.compare import rows_of


def _report_rows(spark, kind, lines):
    rows = [(f"reports/r1/{kind}/out-r-00000", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "report_path string, line_no long, line string")
    return df.withColumn("text", F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line")))


def test_saved_bin_counts(spark):
    lines = ["00:15-00:16\t143", "23:59-24:00\t2", "01:00-01:01 7", "02:00-02:01\t1x", "", "03:00-03:01\t5\r", "24:00-24:01\t1"]
    got = {r.line_no: (r.bin, r.n) for r in saved.saved_bin_counts(_report_rows(spark, "intermediaryTask2", lines)).where("valid").collect()}
    assert got == {1: ("00:15-00:16", 143), 2: ("23:59-00:00", 2), 6: ("03:00-03:01", 5)}


def test_saved_distributions(spark):
    counted = ["10:00-10:01 ERROR\t2 => a===>b", "10:01-10:02 INFO\t3 => a===>===>c", "10:02-10:03 TRACE\t1 => a", "x"]
    rows = {r.line_no: r for r in saved.saved_distributions(_report_rows(spark, "Task1", counted)).where("valid").collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].stated_n, rows[1].n, rows[1].instances) == (2, 2, ["a", "b"])
    assert (rows[2].stated_n, rows[2].n, rows[2].instances) == (3, 3, ["a", "", "c"])
    raw = ["23:59-24:00 WARN\ta===>b===>c", "10:00-10:01 WARN a"]
    rows = saved.saved_distributions(_report_rows(spark, "Task1-raw", raw)).where("valid").collect()
    assert [(r.bin, r.stated_n, r.n) for r in rows] == [("23:59-00:00", None, 3)]


def _runs(spark, rows):
    return spark.createDataFrame(rows, EMITTER_RUNS_SCHEMA)


DEFAULT_RANGES = [("error", 0.0, 0.3), ("warn", 0.31, 0.45), ("debug", 0.46, 0.75), ("info", 0.76, 1.0)]
PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
T0 = dt.datetime(2024, 3, 10, 23, 59, 0)


def _run(run_id, **kw):
    base = dict(
        run_id=run_id, started_at=T0, rng_start=11, min_string=4, max_string=50, min_symbol=32, max_symbol=126,
        frequency=None, max_count=20000, duration_minutes=0, time_period_ms=10, pattern=PATTERN,
        level_ranges=DEFAULT_RANGES,
    )
    base.update(kw)
    return tuple(base[f.name] for f in EMITTER_RUNS_SCHEMA.fields)


def test_validation_rules(spark):
    runs = _runs(spark, [
        _run(1),
        _run(2, time_period_ms=0),
        _run(3, level_ranges=[("error", 0.0, None)]),
        _run(4, level_ranges=[("error", 0.0, 0.5), ("warn", 0.2, 0.3)]),
        _run(5, pattern="([a-c]"),
        _run(6, max_count=0, duration_minutes=0),
        _run(7, level_ranges=[("error", 0.0, 0.5), ("warn", 0.5, 1.0)], max_count=0, duration_minutes=2, time_period_ms=None),
        _run(8, level_ranges=[("error", 0.1, 0.5), ("warn", 0.3, 0.3)]),
        _run(9, level_ranges=[("error", 0.1, 0.5), ("warn", 0.5, 0.5)]),
    ])
    got = {r.run_id: r for r in emitter.validated_runs(runs).collect()}
    assert [got[i].reason for i in range(1, 10)] == [
        None, "bad_period", "incomplete_range", "overlapping_ranges", "bad_pattern", "no_length", None,
        "overlapping_ranges", None,
    ]
    assert got[1].min_len == 10 and got[1].eff_frequency == 0.05 and got[1].expected_rows == 20000
    assert got[7].period_ms == 1000 and got[7].expected_rows == 120


def test_default_level_shares(spark):
    shares = {r.level: round(r.share, 9) for r in emitter.level_shares(emitter.validated_runs(_runs(spark, [_run(1)]))).collect()}
    assert shares == {"ERROR": 0.3, "WARN": 0.14, "DEBUG": 0.29, "INFO": 0.27}


def test_synthetic_lines_follow_settings(spark):
    runs = emitter.validated_runs(_runs(spark, [_run(1, frequency=0.4)]))
    lines = emitter.synthetic_lines(spark, runs)
    stats = only_with_instance(lines).groupBy().agg(F.count(F.lit(1))).first()[0]
    n = lines.count()
    assert n == 20000
    assert abs(stats / n - 0.4) < 0.01
    levels = {r.level: r["count"] / n for r in lines.groupBy("level").count().collect()}
    for level, share in {"ERROR": 0.3, "WARN": 0.14, "DEBUG": 0.29, "INFO": 0.27}.items():
        assert abs(levels[level] - share) < 0.01
    first = lines.where("seq = 0").first()
    assert first.line.startswith("23:59:00.000 [emitter] ")
    # The same settings give the same rows, whatever the partitioning.
    again = emitter.synthetic_lines(spark, runs).repartition(3)
    assert lines.exceptAll(again).count() == 0


def test_stored_synthetic_lines_are_compressed(spark, tmp_path):
    _runs(spark, [_run(1)]).write.parquet(f"{tmp_path}/emitter_runs.parquet")
    lines = emitter.synthesize_logs(spark, str(tmp_path), f"{tmp_path}/out").select("line")
    stored = spark.read.text(f"{tmp_path}/out/logs").select("value")
    assert stored.count() == 20000 and lines.exceptAll(stored).isEmpty()
    size = sum(f.stat().st_size for f in (tmp_path / "out/logs").glob("log_date=*/part-*"))
    assert size < 0.75 * lines.agg(F.sum(F.length("line") + 1)).first()[0]


@pytest.mark.parametrize("pattern", [PATTERN, "(ab|cd)*", "[A-Z]{3}-[0-9]{4}", "([0-9a-f]{8})", r"x\d+y?"])
def test_instances_match_their_pattern(spark, pattern):
    parts = spark.createDataFrame([(S.pattern_parts(pattern),)], f"parts {S.PARTS}")
    rows = parts.crossJoin(spark.range(200)).select(S.pattern_instance(F.col("parts"), F.lit(5), F.col("id")).alias("s")).collect()
    assert all(re.fullmatch(pattern, r.s) for r in rows)
    assert len({r.s for r in rows}) > 20


@pytest.mark.parametrize("pattern", [r"\p{Upper}{3}", "[a-z]++", "(?<x>ab)+", "((a|b)c)+", "[^a]", "a|b", "^a$", "a.c", "[a-z&&[b]]", r"(a)\1", "[|)](]|x)"])
def test_other_patterns_are_refused(spark, pattern):
    with pytest.raises(ValueError, match="is not made of tokens"):
        S.pattern_parts(pattern)


def test_a_valid_run_with_another_pattern_stops_the_job(spark):
    runs = emitter.validated_runs(_runs(spark, [_run(1), _run(2, pattern="[a-z]++")]))
    with pytest.raises(Exception, match="is not made of tokens"):
        emitter.synthetic_lines(spark, runs).agg(F.max("line")).collect()


def test_many_small_runs_share_one_plan(spark):
    runs = emitter.validated_runs(_runs(spark, [_run(i, rng_start=None if i % 2 else i, max_count=1 + i % 3, max_string=400) for i in range(5_000)]))
    lines = emitter.synthetic_lines(spark, runs)
    assert lines.count() == sum(1 + i % 3 for i in range(5_000))
    assert len(lines._jdf.queryExecution().executedPlan().toString().splitlines()) < 60
    noise = re.compile(r"\d\d:\d\d:\d\d\.\d{3} \[emitter\] [A-Z ]{5} - [!-~]{12,}")
    texts = [r["line"] for r in lines.collect()]
    assert all(noise.fullmatch(text) for text in texts) and max(map(len, texts)) > 300


def test_saved_reports_merge_in_any_grouping(spark, odd):
    rows = saved._lines_of(spark, odd, ("intermediaryTask2", "Task1"))
    kind = saved.report_kind("report_path")

    def totals(part):
        return saved.report_totals(saved.saved_bin_counts(part.where(kind == "intermediaryTask2")), saved.saved_distributions(part.where(kind == "Task1")))

    whole = rows_of(totals(rows))
    for groups in (2, 5):
        of_file = F.pmod(F.xxhash64("report_path"), F.lit(groups))
        parts = [totals(rows.where(of_file == i)) for i in range(groups)]
        first = saved.merged_totals(parts[0].union(parts[1]))
        assert rows_of(saved.merged_totals(reduce(DataFrame.union, parts[2:], first))) == whole
    assert whole
