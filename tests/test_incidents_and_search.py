"""Grouped stack traces, hosts that fail together, and the search through a stored text index."""

import glob
import os
from functools import partial

import pytest

from loglens.plans import incidents, text_index
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_root

CASES = {
    "error_groups": (incidents.error_groups, incidents.ERROR_GROUPS_SQL),
    "error_groups_in_small_blocks": (partial(incidents.error_groups, block=7), incidents.ERROR_GROUPS_SQL),
    "hosts_failing_together": (incidents.hosts_failing_together, incidents.HOSTS_FAILING_TOGETHER_SQL),
    "indexed_log_search": (text_index.indexed_log_search, text_index.INDEXED_LOG_SEARCH_SQL),
    "indexed_log_search_in_small_parts": (partial(text_index.indexed_log_search, part_bits=7), text_index.INDEXED_LOG_SEARCH_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, folder):
    query, sql = CASES[name]
    data = os.path.join(data_root(), folder)
    assert_same(query(spark, data), duck(data), sql)


def test_parts_of_a_trace(spark):
    # Made-up trace lines.
    lines = ["\tat a.B.c(D.java:1)\r", "  at x", "at ", "Caused by: a.E: no: b", "Caused by: a.E", "\t... 3 more", "xat b(", ""]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(incidents.trace_part("line")).collect()
    assert [r[0] for r in got] == ["a.B.c", "x", "", "Caused by: a.E", "Caused by: a.E", None, None, None]


# Made-up log lines: an empty one, one with a line feed, and one with characters outside the basic plane.
LINES = [("a.log", 1, "héllo %_ wörld"), ("a.log", 2, ""), ("a.log", 3, "x\ny"), ("b.log", 1, "go 🚀🚀!"), ("b.log", 2, "ends in Z")]


def test_search_over_deliveries_with_odd_phrases(spark, tmp_path):
    rows = [spark.createDataFrame([r], "source_file string, line_no long, line string") for r in LINES]
    for row in (*rows, rows[0]):
        text_index.index_lines(row, str(tmp_path))
    phrases = ["%_", "é", "\n", "🚀!", "🚀🚀!", "Z", "Z\n", "hello", "h", "h", "x\ny", ".*"]
    want = {(p, *r) for p in phrases for r in LINES if p in r[2]}
    got = rows_of(text_index.search_lines(spark, str(tmp_path), phrases))
    assert set(got) == want and set(got.values()) == {1}
    for bad in ([], ["a", ""]):
        with pytest.raises(ValueError):
            text_index.search_lines(spark, str(tmp_path), bad)


def test_search_reads_only_parts_that_can_match(spark, tmp_path):
    for row in LINES:
        text_index.index_lines(spark.createDataFrame([row], "source_file string, line_no long, line string"), str(tmp_path))
    # Every other part becomes unreadable.
    for file in glob.glob(f"{tmp_path}/lines/*/*/*.parquet"):
        if spark.read.parquet(file).where("line LIKE '%wörld%'").isEmpty():
            with open(file, "r+b") as f:
                f.write(b"\0" * os.path.getsize(file))
            os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    assert [r["line_no"] for r in text_index.search_lines(spark, str(tmp_path), ["wörld"]).collect()] == [1]
