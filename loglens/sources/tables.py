"""Typed readers for the collected log tables.

Each table is read with a declared schema (no inference), so a scan touches
only the columns a query uses and filters reach the Parquet reader.

* ``app_log``: one row per physical line read from a log file, in arrival
  order; redelivered lines are exact copies sharing ``(source_file, line_no)``.
* ``log_files``: the listing of collected files (host, date in the name,
  configured layout, emitter run).
* ``emitter_runs``: settings of the runs that wrote the logs.
* ``report_files``: lines of report files saved by earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("layout", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LEVEL_RANGE = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

EMITTER_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("rng_start", T.LongType()),
        T.StructField("min_string", T.IntegerType()),
        T.StructField("max_string", T.IntegerType()),
        T.StructField("min_symbol", T.IntegerType()),
        T.StructField("max_symbol", T.IntegerType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("max_count", T.LongType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("time_period_ms", T.LongType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("level_ranges", T.ArrayType(LEVEL_RANGE)),
    ]
)

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("report_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "app_log": APP_LOG_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "emitter_runs": EMITTER_RUNS_SCHEMA,
    "report_files": REPORT_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the log tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def emitter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emitter_runs")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")
