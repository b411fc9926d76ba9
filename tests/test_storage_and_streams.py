"""Stored tables, merges and streams: exact results, idempotent reruns.

Streams read Parquet deliveries written here from the odd-rows tables (one
file per arrival day), stop half way and resume from their checkpoints.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loglens.functions.columns import utc_date
from loglens.plans import files, ingest, parsed, reports
from loglens.settings import sql_conf
from loglens.sources.logs import read_daily_logs
from loglens.sources.report_io import read_csv, write_csv
from loglens.sources.tables import app_log, log_files
from loglens.streaming import jobs
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "odd")


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="loglens-test-")


def test_ingest_rerun_gives_same_table(spark, data):
    out = os.path.join(_fresh(), "table")
    first = rows_of(ingest.ingest_logs(spark, data, out))
    again = rows_of(ingest.ingest_logs(spark, data, out))
    assert first == again
    assert sum(first.values()) == app_log(spark, data).select("source_file", "line_no").distinct().count()


def test_upsert_equals_full_parse(spark, data):
    out = os.path.join(_fresh(), "parsed")
    merged = rows_of(ingest.upsert_parsed_logs(spark, data, out_dir=out))
    from loglens.operators.lines import dedupe_lines

    full = rows_of(parsed.parse_lines(dedupe_lines(app_log(spark, data)).select("source_file", "line_no", "line")))
    assert merged == full
    # Merging the same delivery again inserts nothing.
    late = app_log(spark, data).where(F.unix_micros("received_at") >= F.lit(1710201600000000))
    assert ingest.merge_new_lines(spark, out, late) == 0


def test_daily_store_round_trip_and_pruning(spark, data):
    store = os.path.join(_fresh(), "store")
    per_day = {r.log_date: r.n for r in ingest.store_daily_logs(spark, data, store).collect()}
    expected = ingest.daily_store_lines(spark, data).groupBy("log_date").count().collect()
    assert per_day == {r.log_date: r["count"] for r in expected}
    stored = read_daily_logs(spark, store).select("line")
    assert rows_of(stored) == rows_of(ingest.daily_store_lines(spark, data).select("line"))
    ranged = read_daily_logs(spark, store, "2024-03-10", "2024-03-12")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan


def test_csv_round_trip_keeps_every_character(spark):
    # Values made up for the test: quotes, commas, separators and surrounding spaces.
    rows = [("a", " x, \"y\" ", "  "), ("b", "", 'q"'), ("c", "1 => a===>b", ",")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    path = os.path.join(_fresh(), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "k string, v string, w string")
    assert rows_of(back) == rows_of(df)


def _deliver(spark, data, folder, days):
    rows = app_log(spark, data).withColumn("_day", utc_date("received_at"))
    for day in days:
        rows.where(F.col("_day") == F.lit(day)).drop("_day").coalesce(1).write.parquet(f"{folder}/day={day}")


@pytest.fixture(scope="module")
def days(spark, data):
    return sorted(r[0] for r in app_log(spark, data).select(utc_date("received_at").alias("d")).distinct().collect())


def _two_phase(spark, data, days, start):
    root = _fresh()
    incoming = os.path.join(root, "incoming")
    half = len(days) // 2
    for chunk in (days[:half], days[half:]):
        _deliver(spark, data, incoming, chunk)
        start(jobs.read_log_stream(spark, f"{incoming}/*", max_files_per_trigger=2), root)
    return root


def test_stream_ingest_equals_batch_ingest(spark, data, days):
    lookup = log_files(spark, data)
    root = _two_phase(spark, data, days, lambda s, r: jobs.start_ingest_stream(spark, s, lookup, f"{r}/t", f"{r}/c"))
    streamed = rows_of(spark.read.parquet(f"{root}/t").select(*jobs.INGESTED_COLUMNS))
    batch = rows_of(ingest.ingest_logs(spark, data, os.path.join(_fresh(), "b")))
    assert streamed == batch


def test_ingest_keeps_only_later_batches_in_memory(spark, monkeypatch):
    # Made-up lines: a copy, a file that isn't listed, and rows without a file or a number.
    listing = spark.createDataFrame([("a.log", "h", "2024-03-10"), ("b.log", "h", None)], "source_file string, host string, day string")
    listing = listing.select("source_file", "host", F.col("day").cast("date").alias("log_date"))
    rows = [("a.log", 1, "10:00:00.000 [x] INFO  - 1"), ("a.log", 2, "\tat a.B\r"), ("b.log", 1, "ERROR"), ("c.log", 1, "WARN"), (None, 1, "no file"), ("a.log", None, None)]
    kept, cache = [], type(listing).cache
    monkeypatch.setattr(type(listing), "cache", lambda df: kept.append(df) or cache(df))
    target = os.path.join(_fresh(), "table")

    def ingest_rows(some):
        batch = spark.createDataFrame(some, "source_file string, line_no long, line string").withColumn("received_at", F.lit(None).cast("timestamp"))
        jobs.ingest_batch(spark, batch, listing, target)
        return sorted(map(str, (r[:] for r in spark.read.parquet(target).select("source_file", "line_no", "line").collect())))

    shown = [(file, n, line and line.rstrip("\r")) for file, n, line in rows]
    assert ingest_rows(rows[:4] + rows[:1]) == sorted(map(str, shown[:4])) and not kept
    assert ingest_rows(rows) == sorted(map(str, shown)) and kept
    # Rows without a file or a number can't be known, so they are added each time.
    assert ingest_rows(rows) == sorted(map(str, shown + shown[4:]))


def test_ingest_drops_few_known_lines_without_a_shuffle(spark, monkeypatch):
    listing = spark.createDataFrame([("a.log", "h", None)], "source_file string, host string, log_date date")
    rows = spark.range(3_000).select(F.lit("a.log").alias("source_file"), F.col("id").alias("line_no"), F.lit("INFO").alias("line"), F.lit(None).cast("timestamp").alias("received_at"))
    target, written, append = os.path.join(_fresh(), "table"), [], jobs._append
    monkeypatch.setattr(jobs, "_append", lambda df, path: written.append(df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]) or append(df, path))
    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        jobs.ingest_batch(spark, rows.where("line_no < 2000"), listing, target)
        jobs.ingest_batch(spark, rows.where("line_no >= 1990"), listing, target)
    assert "BroadcastHashJoin" in written[1] and "LeftAnti" in written[1]
    assert spark.read.parquet(target).select("line_no").distinct().count() == spark.read.parquet(target).count() == 3_000


def test_streaming_level_counts_equal_batch(spark, data, days):
    root = _two_phase(spark, data, days, lambda s, r: jobs.start_level_count_stream(s, f"{r}/s", f"{r}/c"))
    got = rows_of(jobs.latest_counts(spark, f"{root}/s", ["level"]))
    want = rows_of(reports.level_counts(spark, data).select("level", "n"))
    assert got == want


def test_streaming_dated_bins_equal_batch_without_dedupe(spark, data, days):
    lookup = log_files(spark, data)
    root = _two_phase(spark, data, days, lambda s, r: jobs.start_dated_error_bin_stream(s, lookup, f"{r}/s", f"{r}/c"))
    got = rows_of(jobs.latest_counts(spark, f"{root}/s", ["log_date", "bin"]))
    want = rows_of(files.dated_error_bin_counts(spark, data, dedupe=False).select("log_date", "bin", "n"))
    assert got == want


def test_alerts_once_per_line(spark, data, days):
    root = _two_phase(spark, data, days, lambda s, r: jobs.start_alert_stream(spark, s, f"{r}/s", f"{r}/c"))
    alerts = jobs.read_alerts(spark, f"{root}/s")
    assert alerts.count() == alerts.select("source_file", "line_no").distinct().count()
    from loglens.operators.lines import dedupe_lines, only_with_instance, only_with_level

    due = only_with_instance(only_with_level(dedupe_lines(app_log(spark, data)))).where("level = 'ERROR'")
    assert rows_of(alerts.select("source_file", "line_no", "instance", "received_at")) == rows_of(
        due.select("source_file", "line_no", "instance", "received_at")
    )
