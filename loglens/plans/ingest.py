"""Batch ingestion, deduplication, merges and stored copies of the log lines.

Jobs here write tables into a folder given by the caller (by default a new
run folder under the shared checkpoint folder) and return what they wrote,
read back.  Every write is idempotent: rerunning a job after a stop replaces
exactly the partitions it writes, or, for merges, finds nothing new to add.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.enrich import BROADCAST_ROW_LIMIT, attach_files, file_dates
from loglens.operators.lines import dedupe_lines, only_with_level, with_instance, with_level, with_minute
from loglens.operators.reports import distribution_lists
from loglens.plans import parsed as P
from loglens.plans import sql_parts as S
from loglens.plans.parsed import PARSED_COLUMNS, parse_lines, quarantine_lines
from loglens.plans.reports import materialize
from loglens.settings import DEFAULTS, run_folder
from loglens.sources.logs import read_daily_logs, write_daily_logs
from loglens.sources.report_io import read_csv, write_csv
from loglens.sources.tables import app_log, log_files

log = logging.getLogger(__name__)

EXPORT_SCHEMA = "bin string, level string, value string"

INGESTED_COLUMNS = [
    "source_file",
    "line_no",
    "host",
    "log_date",
    "line",
    "level",
    "instance",
    "minute_of_day",
    "received_at",
]


def type_lines(lines: DataFrame, files: DataFrame, files_checked: bool = False) -> DataFrame:
    """Typed log rows: listing columns, cleaned line, level, instance and minute.

    ``lines`` must already hold one row per ``(source_file, line_no)``.
    ``files_checked`` says the listing was already size-checked and hinted.
    """
    limit = None if files_checked else BROADCAST_ROW_LIMIT
    typed = attach_files(lines, files, ("host", "log_date"), max_broadcast_rows=limit)
    typed = typed.withColumn("line", C.strip_cr("line"))
    typed = with_minute(with_instance(with_level(typed)))
    return typed.select(*INGESTED_COLUMNS)


def write_partitioned(df: DataFrame, path: str, partition: str = "log_date") -> None:
    """Overwrite only the partitions present in ``df`` (idempotent reruns).

    Rows are not shuffled by the partition column, so a busy day is written
    by many tasks, one file each, instead of by one.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INGESTED_COLUMNS)


def ingest_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest collected lines into a typed table keyed by file and line number.

    Reads with the declared schema, drops redelivered copies, and writes a
    table partitioned by ``log_date``.
    """
    out_dir = out_dir or run_folder(spark, "ingest_logs")
    typed = type_lines(dedupe_lines(app_log(spark, data_dir)), log_files(spark, data_dir))
    write_partitioned(typed, out_dir)
    return read_ingested(spark, out_dir)


def dedupe_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table without redelivered copies and report how many were dropped."""
    out_dir = out_dir or run_folder(spark, "dedupe_log_lines")
    rows = app_log(spark, data_dir)
    deduped = dedupe_lines(rows).select("source_file", "line_no", "line", "received_at")
    deduped.write.mode("overwrite").parquet(f"{out_dir}/lines")
    result = spark.read.parquet(f"{out_dir}/lines")
    rows_in, rows_out = rows.count(), result.count()
    stats = spark.createDataFrame([(rows_in, rows_out, rows_in - rows_out)], "rows_in long, rows_out long, dropped long")
    stats.write.mode("overwrite").json(f"{out_dir}/_stats")
    log.info("dedupe_log_lines: %d rows in, %d out, %d copies dropped", rows_in, rows_out, rows_in - rows_out)
    return result


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct lines unusable for time-bin reports, with the reason, to a quarantine table."""
    out_dir = out_dir or run_folder(spark, "quarantine_bad_lines")
    rejected = quarantine_lines(dedupe_lines(app_log(spark, data_dir)))
    rejected.write.mode("overwrite").partitionBy("reason").parquet(out_dir)
    return spark.read.parquet(out_dir).select("source_file", "line_no", "reason", "line")


def merge_new_lines(spark: SparkSession, target: str, delivery: DataFrame) -> int:
    """Insert parsed records of delivery lines whose key the target lacks.

    Known keys change nothing, so merging the same delivery twice is a no-op.
    Returns the number of inserted records.
    """
    new = dedupe_lines(delivery)
    known = spark.read.parquet(target).select("source_file", "line_no")
    new = new.join(known, ["source_file", "line_no"], "left_anti")
    parsed = parse_lines(new.select("source_file", "line_no", "line")).cache()
    try:
        inserted = parsed.count()
        if inserted:
            parsed.write.mode("append").parquet(target)
    finally:
        parsed.unpersist()
    return inserted


def upsert_parsed_logs(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-03-12 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Build the parsed table from lines received before ``cutoff``, then merge the rest.

    ``cutoff`` is read as UTC.  The final table equals the parsed, distinct
    lines of the whole log.
    """
    out_dir = out_dir or run_folder(spark, "upsert_parsed_logs")
    rows = app_log(spark, data_dir)
    cut_us = int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
    before = F.unix_micros("received_at") < F.lit(cut_us)
    initial = parse_lines(dedupe_lines(rows.where(before)).select("source_file", "line_no", "line"))
    initial.write.mode("overwrite").parquet(out_dir)
    merge_new_lines(spark, out_dir, rows.where(~before))
    return spark.read.parquet(out_dir).select(*PARSED_COLUMNS)


def daily_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with the date of their file (open files: date of last change)."""
    lines = dedupe_lines(app_log(spark, data_dir)).select("source_file", "line_no", "line")
    return attach_files(lines, file_dates(log_files(spark, data_dir), open_file_date_from_mtime=True), ("log_date",))


def store_daily_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store lines as text files in one folder per file date; return lines per date as stored."""
    out_dir = out_dir or run_folder(spark, "store_daily_logs")
    write_daily_logs(daily_store_lines(spark, data_dir), out_dir)
    stored = read_daily_logs(spark, out_dir)
    return stored.groupBy("log_date").agg(F.count(F.lit(1)).alias("n"))


def date_range_level_counts(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2024-03-10",
    to_date: str = "2024-03-12",
    store_dir: str | None = None,
) -> DataFrame:
    """Level counts per date for a date range, reading only those days of the daily store.

    Without ``store_dir`` the store is first written from the tables.
    """
    if store_dir is None:
        store_dir = run_folder(spark, "daily_store")
        write_daily_logs(daily_store_lines(spark, data_dir), store_dir)
    days = read_daily_logs(spark, store_dir, from_date, to_date)
    return only_with_level(days).groupBy("log_date", "level").agg(F.count(F.lit(1)).alias("n"))


def export_reports_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rendered distribution as real CSV, read it back and check it is unchanged.

    Values are quoted when they hold the separator, quotes or surrounding
    spaces, so the round trip must change no character; a difference raises.
    """
    out_dir = out_dir or run_folder(spark, "export_reports_csv")
    dist = distribution_lists(app_log(spark, data_dir))
    rows = materialize(
        spark,
        dist.select(
            "bin",
            "level",
            F.concat(F.col("n").cast("string"), F.lit(" => "), F.array_join("instances", DEFAULTS.separator)).alias(
                "value"
            ),
        ),
    )
    write_csv(rows.orderBy("bin", "level"), out_dir)
    back = read_csv(spark, out_dir, EXPORT_SCHEMA)
    if rows.exceptAll(back).limit(1).count() or back.exceptAll(rows).limit(1).count():
        raise RuntimeError(f"CSV round trip changed rows under {out_dir}")
    return back


# The same results stated in DuckDB SQL over the tables (as views), for the tests.
_STORE_DATED = (
    "SELECT d.*, CASE WHEN f.source_file IS NULL THEN NULL "
    "ELSE coalesce(f.log_date, CAST(timezone('UTC', f.modified_at) AS DATE)) END AS log_date "
    f"FROM ({S.DISTINCT_LINES}) d LEFT JOIN log_files f USING (source_file)"
)
INGEST_LOGS_SQL = (
    f"SELECT d.source_file, d.line_no, f.host, f.log_date, {S.STRIPPED_LINE} AS line, {S.LEVEL_OF_LINE} AS level, "
    f"{S.INSTANCE_OF_LINE} AS instance, {S.MINUTE_OF_LINE} AS minute_of_day, d.received_at "
    f"FROM ({S.DISTINCT_LINES}) d LEFT JOIN log_files f USING (source_file)"
)
DEDUPE_LOG_LINES_SQL = S.DISTINCT_LINES
QUARANTINE_BAD_LINES_SQL = P.QUARANTINE_BAD_LINES_SQL
UPSERT_PARSED_LOGS_SQL = (
    "SELECT source_file, line_no, parsed, clock, thread, header_level, logger, message "
    f"FROM ({S.parsed_rows('(' + S.DISTINCT_LINES + ')')})"
)
STORE_DAILY_LOGS_SQL = f"SELECT log_date, count(*) AS n FROM ({_STORE_DATED}) GROUP BY 1"
DATE_RANGE_LEVEL_COUNTS_SQL = (
    f"SELECT log_date, {S.LEVEL_OF_LINE} AS level, count(*) AS n FROM ({_STORE_DATED}) "
    f"WHERE log_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-12' AND {S.LEVEL_OF_LINE} IS NOT NULL GROUP BY 1, 2"
)
EXPORT_REPORTS_CSV_SQL = (
    "SELECT bin, level, CAST(count(*) AS VARCHAR) || ' => ' || string_agg(instance, "
    f"'{DEFAULTS.separator}' ORDER BY instance) AS value FROM ("
    f"SELECT {S.bin_label('minute')} AS bin, level, instance FROM ({S.LINE_FEATURES}) "
    "WHERE level IS NOT NULL AND instance IS NOT NULL AND minute IS NOT NULL) GROUP BY bin, level"
)
