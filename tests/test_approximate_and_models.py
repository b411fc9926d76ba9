"""Queries without an exact statement, checked against brute force or invariants."""

import math
import os
import random
import string
from collections import Counter
from datetime import datetime

import pytest

from loglens.plans import emitter, files, instances
from loglens.plans import sql_parts as S
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def con(data):
    return duck(data)


def test_approx_distinct_within_bounds(spark, data, con):
    exact = dict(
        ((d, lv), n)
        for d, lv, n in con.sql(
            "SELECT f.log_date, " + S.LEVEL_OF_LINE + " AS level, count(DISTINCT " + S.INSTANCE_OF_LINE + ") "
            "FROM app_log a LEFT JOIN log_files f USING (source_file) WHERE " + S.LEVEL_OF_LINE + " IS NOT NULL AND "
            + S.HAS_INSTANCE + " GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.log_date, r.level): r.approx_distinct for r in files.approx_distinct_instances(spark, data).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        elif n > 1000:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, data, con):
    rows = con.sql(
        f"SELECT level, length({S.STRIPPED_LINE}) FROM ({S.LINE_FEATURES}) WHERE level IS NOT NULL"
    ).fetchall()
    by_level = {}
    for level, n in rows:
        by_level.setdefault(level, []).append(n)
    for r in instances.approx_line_length_quantiles(spark, data).collect():
        values = sorted(by_level[r.level])
        count = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = q * count
            # Some rank of the returned length lies within 1% of the target rank.
            assert below - 0.01 * count <= target <= upto + 0.01 * count


def test_heavy_hitters_bounds(spark, data, con):
    counts = Counter(
        dict(con.sql(f"SELECT instance, count(*) FROM ({S.LINE_FEATURES}) WHERE instance IS NOT NULL GROUP BY 1").fetchall())
    )
    total = sum(counts.values())
    phi = 0.0005
    got = {r.instance: r.est_n for r in instances.approx_top_instances(spark, data, phi).collect()}
    for inst, n in counts.items():
        if n > phi * total:
            assert inst in got
    for inst, est in got.items():
        assert counts[inst] <= est <= counts[inst] + phi * total / 2


def test_run_output_check_brute_force(spark, data, con):
    rows = con.sql(
        "SELECT f.run_id, count(*) AS n, count(instance) AS i, count(*) FILTER (WHERE level = 'ERROR') AS e "
        f"FROM (SELECT source_file, {S.LEVEL_OF_LINE} AS level, {S.INSTANCE_OF_LINE} AS instance FROM ({S.DISTINCT_LINES})) d "
        "JOIN log_files f USING (source_file) JOIN emitter_runs r ON r.run_id = f.run_id "
        "WHERE level IS NOT NULL GROUP BY 1"
    ).fetchall()
    want = {run: (n, i / n, e / n) for run, n, i, e in rows}
    got = {r.run_id: (r.n_lines, r.instance_share, r.error_share) for r in emitter.run_output_check(spark, data).collect()}
    assert set(got) == set(want)
    for run, (n, inst, err) in want.items():
        assert got[run][0] == n
        assert math.isclose(got[run][1], inst) and math.isclose(got[run][2], err)


def test_custom_pattern_second_run(spark, data, con):
    pattern = "[A-Z][5-9][f-w]"
    want = {
        lv: (n, mx, e)
        for lv, n, mx, e in con.sql(
            f"SELECT level, count(*), max(length(m)), count(*) FILTER (WHERE m = '') FROM (SELECT {S.LEVEL_OF_LINE} AS level, "
            f"regexp_extract(line, '{pattern}', 0) AS m FROM app_log WHERE regexp_matches(line, '{pattern}')) "
            "WHERE level IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = {r.level: (r.n, r.max_len, r.empty_matches) for r in instances.custom_pattern_match_lengths(spark, data, [pattern, pattern]).collect()}
    assert got == want
