"""Header parsing, rendering and the quarantine reasons.

All log lines here are made up for the test.
"""

import pytest

from loglens.functions.parsing import format_line, with_parsed_header
from loglens.plans.parsed import rejection_reason

CASES = [
    # line, (clock, thread, header_level, logger, message) or None when unparsed
    ("12:00:00.000 [main] INFO  app.Main - hello", ("12:00:00.000", "main", "INFO", "app.Main", "hello")),
    ("12:00:00.000 [main] INFO  - hello", ("12:00:00.000", "main", "INFO", None, "hello")),
    ("12:00:00.000 [main] WARN  - - starts with a dash", ("12:00:00.000", "main", "WARN", None, "- starts with a dash")),
    ("12:00:00.000 [a]b] ERROR x.Y - m - n ] o", ("12:00:00.000", "a]b", "ERROR", "x.Y", "m - n ] o")),
    ("12:00:00.000 [] error lg - ", ("12:00:00.000", "", "error", "lg", "")),
    ("12:00:00.000 [t] Info lg - crlf\r", ("12:00:00.000", "t", "Info", "lg", "crlf")),
    ("12:00:00.000 [x] y] INFO - m", None),
    ("12:00:00.000 [t] INFO lg  - two spaces", None),
    ("12:00:00 [t] INFO - no millis", None),
    ("    at app.Worker.run(Unknown Source)", None),
    ("", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, line string")
    return {r.id: r for r in with_parsed_header(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_parse(parsed, i):
    want = CASES[i][1]
    row = parsed[i]
    if want is None:
        assert row.parsed is False
        assert (row.clock, row.thread, row.header_level, row.logger, row.message) == (None,) * 5
    else:
        assert row.parsed is True
        assert (row.clock, row.thread, row.header_level, row.logger, row.message) == want


def test_format_then_parse_round_trip(spark):
    lines = [c[0] for c in CASES if c[1] is not None and not c[0].endswith("\r")]
    df = with_parsed_header(spark.createDataFrame([(x,) for x in lines], "line string"))
    out = df.select(
        "line", format_line("clock", "thread", "header_level", "message", df["logger"]).alias("again")
    ).collect()
    for r in out:
        assert r.again == r.line
    again = with_parsed_header(spark.createDataFrame([(r.again,) for r in out], "line string"))
    assert again.where("NOT parsed").count() == 0


def test_long_level_is_not_cut(spark):
    df = spark.createDataFrame([("c", "t", "WARNING", "m")], "clock string, thread string, lvl string, msg string")
    assert df.select(format_line("clock", "thread", "lvl", "msg")).first()[0] == "c [t] WARNING - m"


@pytest.mark.parametrize(
    "line,reason",
    [
        ("", "empty"),
        ("\r", "empty"),
        ("Caused by: x", "no_header"),
        ("24:13:05.100 [t] INFO - m", "bad_clock"),
        ("12:30:01 [t] INFO - m", "bad_clock"),
        ("12:30:01.000 [t] INFO lg  - m", "bad_header"),
        ("12:30:01.000 [t] INFO - m", None),
    ],
)
def test_quarantine_reason(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(rejection_reason(df["line"])).first()[0] == reason
