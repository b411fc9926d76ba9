"""Bucketed ordered scans give the same answer as a plain per-key scan.

Small buckets force many bucket boundaries, so the cross-bucket carry is
exercised; the answers are compared with a brute-force Python scan and with
the whole-table queries run at the default bucket size.
"""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglens.operators.ranking import top_k_with_ties
from loglens.operators.sequences import balanced_buckets, carry_forward, previous_row
from loglens.plans import sequences
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sparse_rows(spark):
    rnd = random.Random(3)
    rows = []
    for key in ("a", "b", "c"):
        n = 0
        for _ in range(rnd.randint(5, 60)):
            n += rnd.randint(1, 9)  # gaps of several buckets
            value = rnd.choice([None, None, rnd.randint(0, 99)])
            rows.append((key, n, value))
    return rows


def test_carry_forward_matches_brute_force(spark, sparse_rows):
    df = spark.createDataFrame(sparse_rows, "k string, o long, v int")
    for include in (False, True):
        out = carry_forward(df, ["k"], ["o"], F.col("v"), F.floor(F.col("o") / 4), "c", include_current=include)
        got = {(r.k, r.o): r.c for r in out.collect()}
        want = {}
        for key in {r[0] for r in sparse_rows}:
            last = None
            for _, o, v in sorted(r for r in sparse_rows if r[0] == key):
                if include and v is not None:
                    last = v
                want[(key, o)] = last
                if not include and v is not None:
                    last = v
        assert got == want


def test_windows_after_a_carry_by_column_need_no_shuffle(spark, sparse_rows):
    df = spark.createDataFrame(sparse_rows, "k string, o long, v int").withColumn("part", F.floor(F.col("o") / 4))
    carried = carry_forward(df, ["k"], ["o"], F.col("v"), "part", "c")
    assert rows_of(carried.drop("part")) == rows_of(carry_forward(df.drop("part"), ["k"], ["o"], F.col("v"), F.floor(F.col("o") / 4), "c"))
    counted = carried.withColumn("n", F.count("*").over(Window.partitionBy("k", "part").orderBy("o")))
    shuffles = [x._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for x in (carried, counted)]
    assert shuffles[0] == shuffles[1] > 0


def test_previous_row_is_lag(spark, sparse_rows):
    df = spark.createDataFrame(sparse_rows, "k string, o long, v int")
    out = previous_row(df, ["k"], ["o"], ["o"], F.floor(F.col("o") / 3), "p")
    got = {(r.k, r.o): (r.p.o if r.p is not None else None) for r in out.collect()}
    for key in {r[0] for r in sparse_rows}:
        orders = sorted(o for k, o, _ in sparse_rows if k == key)
        assert got[(key, orders[0])] is None
        for before, after in zip(orders, orders[1:]):
            assert got[(key, after)] == before


@pytest.mark.parametrize(
    "query",
    [
        sequences.clock_gaps,
        sequences.level_transitions,
        sequences.line_number_gaps,
        sequences.stack_trace_attribution,
        sequences.multiline_events,
    ],
)
def test_small_blocks_change_nothing(spark, query):
    data = os.path.join(data_root(), "odd")
    assert rows_of(query(spark, data, block=7)) == rows_of(query(spark, data))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", 1)], "x string, n long")
    got = sorted((r.x, r.rank) for r in top_k_with_ties(df, "n", 3).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3)]
    got = sorted((r.x, r.rank) for r in top_k_with_ties(df, "n", 4).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4)]


def test_balanced_buckets_split_a_burst(spark):
    # One host with a burst: most rows share a handful of timestamps.
    rows = [("h", i // 1000, i) for i in range(4000)] + [("g", i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "host string, t long, seq long")
    sizes = balanced_buckets(df, ["host"], ["t", "seq"], num=8).groupBy("_rb").count().collect()
    assert len(sizes) >= 6
    assert max(r["count"] for r in sizes) <= 2 * 4200 / len(sizes)


def test_carry_over_range_buckets_is_a_plain_lag(spark):
    # The extra column is needed by one branch of the scan only.
    df = spark.range(0, 30_000, 1, 6).select(
        F.when(F.col("id") % 3 == 0, "g").otherwise("h").alias("host"),
        F.pmod(F.xxhash64("id"), F.lit(5_000)).alias("t"),
        F.col("id").alias("seq"),
        F.concat(F.lit("row "), F.col("id")).alias("extra"),
    )
    bucketed = balanced_buckets(df, ["host"], ["t", "seq"], num=8)
    assert bucketed.select("_rb").distinct().count() == 8
    got = carry_forward(bucketed, ["host"], ["t", "seq"], F.col("seq"), F.col("_rb"), "before")
    plain = df.withColumn("before", F.lag("seq").over(Window.partitionBy("host").orderBy("t", "seq")))
    columns = ["host", "t", "seq", "extra", "before"]
    assert sorted(got.select(columns).collect(), key=lambda r: r.seq) == sorted(plain.select(columns).collect(), key=lambda r: r.seq)
