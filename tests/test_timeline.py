"""Merged timeline, equal shards and alert context: tables, text files and block borders."""

import os
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from loglens.operators.sequences import number_rows, running_total
from loglens.plans import timeline
from loglens.settings import DEFAULTS
from loglens.sources.logs import write_line_files, write_line_folders
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_root

CASES = [
    (timeline.merged_timeline, timeline.MERGED_TIMELINE_SQL),
    (timeline.equal_log_shards, timeline.EQUAL_LOG_SHARDS_SQL),
    (timeline.alert_context, timeline.ALERT_CONTEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [7, None])
def test_matches_duckdb_statement(spark, query, sql, folder, block):
    data = os.path.join(data_root(), folder)
    assert_same(query(spark, data, **({"block": block} if block else {})), duck(data), sql)


def lines_of(path):
    with open(path, newline="") as file:
        return file.read().split("\n")[:-1]


def part_files(folder):
    return sorted(os.path.join(folder, name) for name in os.listdir(folder) if name.startswith("part-"))


def test_files_read_by_name_give_the_timeline(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(timeline, "write_line_files", partial(write_line_files, lines_per_file=1_000))
    out = str(tmp_path / "merged")
    placed = timeline.merged_timeline(spark, odd, out)
    files = part_files(out)
    assert len(files) > 5
    assert [line for file in files for line in lines_of(file)] == [r["line"] for r in placed.orderBy("pos").collect()]


def test_each_shard_is_one_file_and_all_lines_are_kept(spark, odd, tmp_path):
    out = str(tmp_path / "shards")
    shards = timeline.equal_log_shards(spark, odd, 100, out).orderBy("shard").collect()
    assert len(shards) > 50 and all(r["n_messages"] == 100 for r in shards[:-1]) and 0 < shards[-1]["n_messages"] <= 100
    read = []
    for r in shards:
        (file,) = part_files(f"{out}/shard={r['shard']}")
        read.append(lines_of(file))
        assert len(read[-1]) == r["n_lines"]
    want = duck(odd).sql("SELECT min(line) FROM app_log GROUP BY source_file, line_no ORDER BY source_file, line_no").fetchall()
    assert [line for lines in read for line in lines] == [line for line, in want]
    with pytest.raises(ValueError):
        timeline.equal_log_shards(spark, odd, 0)


def test_line_folders_read_their_lines_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def folder_of(pos):
        seen.add(1)
        return pos % 3

    lines = spark.range(60).select(F.col("id").cast("string").alias("line"), F.col("id").alias("pos"), folder_of("id").alias("shard"))
    write_line_folders(lines, "shard", str(tmp_path / "out"))
    assert seen.value == 60
    for k in range(3):
        (file,) = part_files(tmp_path / "out" / f"shard={k}")
        assert lines_of(file) == [str(i) for i in range(k, 60, 3)]
    write_line_folders(lines.limit(0), "shard", str(tmp_path / "none"))
    assert not part_files(tmp_path / "none")


def test_shards_keep_lines_without_a_file_or_number(spark, tmp_path, monkeypatch):
    # Made-up lines: files of several blocks, copies, and rows without a file, a number or a text.
    head, more = "10:00:00.000 [a] INFO  - ", "\tat a.B.c "
    rows = [(file, i, (head if i % every == 2 else more) + f"{file} {i}") for file, every in (("a", 3), ("b", 11), ("c", 99)) for i in range(1, 30, 2)]
    rows += [("b", None, f"{head}{i}") for i in range(3)] + [("c", 90, None), (None, 1, f"{more}1"), (None, 2, f"{head}2"), (None, 3, f"{more}3")]
    table = spark.createDataFrame(rows + rows[::4], "source_file string, line_no long, line string").withColumn("received_at", F.lit(None).cast("timestamp"))
    table.write.parquet(str(tmp_path / "app_log.parquet"))
    numbered = []
    monkeypatch.setattr(timeline, "number_rows", lambda df, *args: numbered.append(df.count()) or number_rows(df, *args))
    found = timeline.equal_log_shards(spark, str(tmp_path), 4, str(tmp_path / "shards"), 10).orderBy("shard").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or 0))
    want, messages, headed = {}, 0, set()
    for file, line_no, line in rows:
        header = line is not None and line.startswith(head) and line_no is not None
        messages += header or file not in headed
        headed |= {file} if header else set()
        want.setdefault((messages - 1) // 4, []).append((file, line_no, line or "", messages))
    assert [tuple(r) for r in found] == [(k, x[-1][3] - 4 * k, len(x), *x[0][:2]) for k, x in want.items()]
    for k, x in want.items():
        (file,) = part_files(tmp_path / "shards" / f"shard={k}")
        assert sorted(lines_of(file)) == sorted(line for _, _, line, _ in x)
    # Blocks of lines are put in order, not every line.
    assert numbered == [len({(file, line_no and line_no // 10) for file, line_no, _ in rows})]


@pytest.mark.parametrize("context,block", [(0, 4), (2, 4), (5, 3)])
def test_context_around_alerts_at_block_borders(spark, tmp_path, context, block):
    # Made-up lines with gaps in their numbers; every ninth one raises an alert.
    alert, quiet = "10:00:00.000 [a] ERROR - A5fA5fA5fA5fA5f", "10:00:00.000 [a] INFO  - A5fA5fA5fA5fA5f"
    rows = [(file, 3 * i + i // 5, alert if i % every == 8 % every else quiet, None) for file, every in (("a.log", 9), ("b.log", 31)) for i in range(40)]
    rows = spark.createDataFrame(rows + rows[:3], "source_file string, line_no long, line string, received_at timestamp")
    rows.write.parquet(str(tmp_path / "app_log.parquet"))
    found = timeline.alert_context(spark, str(tmp_path), context, block).collect()
    want = []
    for file in ("a.log", "b.log"):
        lines = sorted({(r["line_no"], r["line"]) for r in rows.collect() if r["source_file"] == file})
        alerts = [i for i, (_, line) in enumerate(lines) if "ERROR" in line and re.search(DEFAULTS.pattern, line)]
        start = None
        for i, (line_no, line) in enumerate(lines):
            if any(abs(i - a) <= context for a in alerts):
                start = line_no if start is None else start
                want.append((file, line_no, start, i in alerts, line))
            else:
                start = None
    assert sorted(map(tuple, found)) == want and want


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5_000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b")).repartition(6)
    placed = number_rows(rows, [F.desc("a"), F.asc_nulls_last("b")])
    found = placed.orderBy("pos").collect()
    assert [r["pos"] for r in found] == list(range(1, 5_001))
    assert [(r["a"], r["b"]) for r in found] == sorted(((r["a"], r["b"]) for r in rows.collect()), key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    totals = running_total(placed, "pos", F.col("a"), "total", 100).orderBy("pos").collect()
    assert all(now["total"] - before["total"] == now["a"] for before, now in zip(totals, totals[1:])) and totals[0]["total"] == totals[0]["a"]
    assert rows_of(number_rows(rows.limit(0), [F.col("a")])) == {}
