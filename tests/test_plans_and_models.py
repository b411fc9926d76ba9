"""Plan shapes of the reports, and the reports against a plain-Python model.

Lines generated here are made up for the test.
"""

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import reports as R
from loglens.plans import saved
from loglens.plans import reports as P
from loglens.plans.suite import combined_aggregate
from loglens.settings import DEFAULTS
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines_df(spark, lines):
    t = dt.datetime(2024, 3, 12)
    rows = [("f", i, x, t) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, received_at timestamp")


def test_reports_stay_in_the_jvm_with_few_exchanges(spark):
    lines = _lines_df(spark, ["12:00:00.000 [t] INFO - x"])
    for df, exchanges in (
        (R.level_count_report(lines), 1),
        (R.max_length_report(lines), 1),
        (R.bin_count_report(lines), 1),
        # Equal instances are counted first, then the groups are put together.
        (R.distribution_report(lines), 2),
        (combined_aggregate(lines), 2),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("Exchange hashpartitioning") == exchanges


def test_a_million_equal_instances_are_shuffled_as_one_row_per_task(spark):
    line = F.lit("12:00:00.000 [t] INFO - A5fA5fA5fA5fA5f")
    copies = spark.range(0, 1_000_000, 1, 4).select(line.alias("line"))
    counted = R.counted_instances(R.distribution_rows(copies), ["bin", "level"])
    observed = counted.select("n", F.size("counts").alias("size")).collect()
    assert [(r["n"], r["size"]) for r in observed] == [(1_000_000, 1)]
    # Both aggregates count before their exchange.
    plan = _plan(counted)
    assert plan.count("partial_count(1)") == 1 and plan.index("partial_count(1)") > plan.rindex("Exchange hashpartitioning")


def test_each_regex_runs_once_per_report(spark):
    lines = _lines_df(spark, ["12:00:00.000 [t] INFO - x"])
    plan = _plan(R.max_length_report(lines))
    # The instance pattern: one search in the filter, one extraction after it.
    assert plan.count("RLIKE(line#") + plan.count("regexp_extract(line#") <= 4
    assert "regexp_substr" not in plan


def test_ranked_intermediate_reads_back(spark):
    data = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="loglens-test-")
    ranked = P.ranked_error_bins(spark, data, out, keep_intermediate=True)
    text = spark.read.option("lineSep", "\n").text(f"{out}/intermediaryTask2")
    rows = text.selectExpr(
        "'reports/r/intermediaryTask2/out' AS report_path", "monotonically_increasing_id() AS line_no", "value AS line",
        "value AS text",
    )
    back = saved.saved_bin_counts(rows).where("valid").select("bin", "n")
    assert sorted(back.collect()) == sorted(ranked.select("bin", "n").collect())


LEVEL_WORDS = ["DEBUG", "INFO", "WARN", "ERROR", "WARNING", "TRACE", "error", "Info"]
TOKENS = ["ae0", "bf1", "cg3", "A5f", "Z9w", "M7k", "xx", " ", "-", "]", "#"]


@st.composite
def log_line(draw):
    parts = []
    if draw(st.booleans()):
        parts.append(f"{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}:00.000 ")
    parts.append(f"[{draw(st.sampled_from(['w', 'INFO-pool', '']))}] ")
    for _ in range(draw(st.integers(0, 3))):
        parts.append(draw(st.sampled_from(LEVEL_WORDS)) + " ")
    parts.append("".join(draw(st.lists(st.sampled_from(TOKENS), max_size=40))))
    return "".join(parts)


def _model(lines):
    level_re, inst_re = re.compile(DEFAULTS.level_pattern), re.compile(DEFAULTS.pattern)
    levels, longest, dist = Counter(), {}, defaultdict(list)
    for line in lines:
        lv, inst = level_re.search(line), inst_re.search(line)
        if not lv:
            continue
        levels[lv.group(0)] += 1
        if inst:
            longest[lv.group(0)] = max(longest.get(lv.group(0), 0), len(inst.group(0)))
            m = re.match(r"([01][0-9]|2[0-3]):([0-5][0-9])", line)
            if m:
                start = int(m.group(1)) * 60 + int(m.group(2))
                end = (start + 1) % 1440
                label = f"{start // 60:02d}:{start % 60:02d}-{end // 60:02d}:{end % 60:02d}"
                dist[(label, lv.group(0))].append(inst.group(0))
    return levels, longest, {k: sorted(v) for k, v in dist.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(log_line(), min_size=1, max_size=60))
def test_reports_match_python_model(spark, lines):
    df = _lines_df(spark, lines)
    levels, longest, dist = _model(lines)
    assert {r.level: r.n for r in R.level_count_report(df).collect()} == dict(levels)
    assert {r.level: r.max_len for r in R.max_length_report(df).collect()} == longest
    assert {(r.bin, r.level): list(r.instances) for r in R.distribution_report(df).collect()} == dist
