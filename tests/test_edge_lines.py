"""The four reports on hand-written lines that cover the matching rules.

The lines below are made up for the test: both layouts, bin edges, a thread
named like a level, a message mentioning ERROR, a headerless line with an
instance, and lower-case levels.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators import reports as R

LINES = [
    "20:54:10.001 [w-1] ERROR app.Main - x#ae0B5fbf1C6gcg2#y",
    "20:54:59.999 [w-1] ERROR - #ae0B5fbf1C6gcg2#",
    "20:55:00.000 [w-1] ERROR app.Main - #ae0B5fbf1C6gcg2D7h#",
    "20:59:30.000 [w-2] WARN  app.Main - #B5fbf1C6gcg2D7h#",
    "23:59:30.000 [w-2] ERROR app.Main - #B5fbf1C6gcg2D7h#",
    "01:04:30.000 [w-2] DEBUG app.Main - #ae0B5fbf1C6gcg2D7hae3E8ibg0F9jce1G5kaf2H6lbe3J7m#",
    "01:04:31.000 [w-2] DEBUG app.Main - #B5fbf1C6gcg2D7h# #ae0B5fbf1C6gcg2D7h#",
    "01:05:00.000 [w-3] INFO  app.Main - #ae0B5fbf1C6g#",
    '01:05:01.000 [w-3] INFO  app.Main - saw ERROR, "a - b" #ae0B5fbf1C6gcg2#',
    "01:05:02.000 [INFO-pool] WARN  app.Main - #ae0B5fbf1C6gcg2D7h#",
    "01:05:03.000 [w-3] TRACE app.Main - #ae0B5fbf1C6gcg2#",
    "Caused by: ERROR #ae0B5fbf1C6gcg2D7hae3#",
    "01:05:04.000 [w-3] error app.Main - quiet",
]


@pytest.fixture(scope="module")
def lines(spark):
    t = dt.datetime(2024, 3, 12, 1, 0, 0)
    rows = [("logs/h/app.2024-03-12.log", i + 1, line, t) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, received_at timestamp")


def test_level_counts(lines):
    got = {r.level: r.n for r in R.level_count_report(lines).collect()}
    assert got == {"DEBUG": 2, "ERROR": 5, "INFO": 3, "WARN": 1}


def test_longest_first_instance(lines):
    got = {r.level: r.max_len for r in R.max_length_report(lines).collect()}
    assert got == {"DEBUG": 45, "ERROR": 21, "INFO": 18, "WARN": 15}


def test_ranked_bins_in_order(lines):
    got = [(r.n, r.bin) for r in R.ranked_bin_report(lines).collect()]
    assert got == [(2, "20:54-20:55"), (1, "01:05-01:06"), (1, "20:55-20:56"), (1, "23:59-00:00")]


def test_distribution_counts_and_lists(lines):
    rows = R.distribution_report(lines).collect()
    got = {(r.bin, r.level): r.n for r in rows}
    assert got == {
        ("01:04-01:05", "DEBUG"): 2,
        ("01:05-01:06", "INFO"): 2,
        ("20:54-20:55", "ERROR"): 2,
        ("20:55-20:56", "ERROR"): 1,
        ("20:59-21:00", "WARN"): 1,
        ("23:59-00:00", "ERROR"): 1,
    }
    for r in rows:
        assert len(r.instances) == r.n
        assert r.instances == sorted(r.instances)
    key_order = [(r.bin, r.level) for r in rows]
    assert key_order == sorted(key_order)


def test_rendered_value_splits_into_n(lines):
    for r in R.render_distribution(R.distribution_report(lines)).collect():
        n, rest = r.value.split(" => ")
        assert len(rest.split("===>")) == int(n)
    rendered = {r.key: r.value for r in R.render_distribution(R.distribution_report(lines)).collect()}
    assert rendered["20:54-20:55 ERROR"] == "2 => ae0B5fbf1C6gcg2===>ae0B5fbf1C6gcg2"


def test_capped_distribution_keeps_counts(lines):
    rows = {(r.bin, r.level): r for r in R.capped_distribution_report(lines, max_instances=1).collect()}
    r = rows[("20:54-20:55", "ERROR")]
    assert r.n == 2 and r.instances == ["ae0B5fbf1C6gcg2"] and r.truncated
    assert rows[("20:59-21:00", "WARN")].truncated is False


@pytest.mark.parametrize(
    "clock,width,label",
    [
        ("20:54", 1, "20:54-20:55"),
        ("20:59", 1, "20:59-21:00"),
        ("23:59", 1, "23:59-00:00"),
        ("01:04", 1, "01:04-01:05"),
        ("01:04", 5, "01:00-01:05"),
        ("23:59", 60, "23:00-00:00"),
        ("00:00", 1440, "00:00-00:00"),
    ],
)
def test_bin_labels(spark, clock, width, label):
    df = spark.createDataFrame([(clock + ":00.000 [t] INFO - m",)], "line string")
    got = df.select(C.bin_label(C.minute_of_day("line"), width)).first()[0]
    assert got == label


@pytest.mark.parametrize("line", ["24:13:05.100 [t] INFO - m", "7:05:33.120 [t] INFO - m", "12:3O:01.000 x", ""])
def test_invalid_clock_has_no_minute(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(C.minute_of_day("line"), C.bin_label(C.minute_of_day("line"))).first() == (None, None)


def test_width_must_divide_a_day():
    with pytest.raises(ValueError):
        C.bin_label(F.col("m"), 7)


def test_empty_match_kept_as_empty_string(spark):
    df = spark.createDataFrame([("INFO xyz",), ("INFO abab",)], "line string")
    got = sorted(r[0] for r in df.select(C.first_match("line", "(ab|cd)*")).collect())
    assert got == ["", ""]  # leftmost match at position 0 is empty for both lines
    got = df.select(C.first_match("line", "(ab|cd)+")).collect()
    assert sorted((r[0] or "") for r in got) == ["", "abab"]
