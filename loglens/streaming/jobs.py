"""Structured Streaming jobs over arriving log lines.

The source is any streaming DataFrame with the ``app_log`` columns, usually
``read_log_stream`` over a folder where collectors drop Parquet files.  Every
job keeps a checkpoint, so a stopped query resumes where it left off, and
every sink write is idempotent per micro-batch: a batch replayed after a
failure overwrites its own output or finds its rows already written, so no
row is lost or written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import columns as C
from loglens.operators.enrich import bounded_broadcast
from loglens.operators.lines import dedupe_lines, keyword_lines, only_with_instance, only_with_level
from loglens.plans import sql_parts as S
from loglens.plans.ingest import INGEST_LOGS_SQL, INGESTED_COLUMNS, type_lines
from loglens.plans.reports import LEVEL_COUNTS_SQL
from loglens.sources.tables import APP_LOG_SCHEMA

# Lines arriving later than this after their event time are no longer counted.
LATENESS_LIMIT = "48 hours"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that appear under ``path``, with the declared schema."""
    reader = spark.readStream.schema(APP_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a failed attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# -- typed ingestion -------------------------------------------------------------------------


def ingest_batch(spark: SparkSession, batch: DataFrame, files: DataFrame, target: str) -> None:
    """Append the batch's typed lines whose key the target table does not hold yet.

    ``files`` is the listing, already size-checked (see ``start_ingest_stream``).

    Copies of one line share its file and therefore its date, so only the
    target partitions of the dates in the batch are read for the check.
    """
    typed = type_lines(dedupe_lines(batch), files, files_checked=True)
    existing = _read_or_none(spark, target)
    if existing is None:
        # The first batch often holds all lines collected so far. It is needed only once, so it isn't kept in memory.
        _append(typed, target)
        return
    typed = typed.cache()
    try:
        dates = [r[0] for r in typed.select("log_date").distinct().collect()]
        known_dates = [d for d in dates if d is not None]
        prune = F.col("log_date").isin(known_dates) if known_dates else F.lit(False)
        if any(d is None for d in dates):
            prune = prune | F.col("log_date").isNull()
        _append_unknown(typed, existing.where(prune), target)
    finally:
        typed.unpersist()


def _append_unknown(typed: DataFrame, known: DataFrame, target: str) -> None:
    """Append the rows whose key ``known`` does not hold.

    The keys that arrived again are found first, by a join of keys alone. They
    are few as a rule; Spark then sees how few, and drops their lines without
    shuffling all the others.
    """
    keys = ["source_file", "line_no"]
    again = typed.select(*keys).join(known.select(*keys), keys, "left_semi").cache()
    try:
        again.count()
        _append(typed.join(again, keys, "left_anti"), target)
    finally:
        again.unpersist()


def _append(typed: DataFrame, target: str) -> None:
    typed.select(*INGESTED_COLUMNS).write.mode("append").partitionBy("log_date").parquet(target)


def start_ingest_stream(
    spark: SparkSession,
    stream: DataFrame,
    files: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Continuously ingest arriving lines into the typed table at ``target``."""
    # The listing is size-checked once, not in every micro-batch.
    lookup = bounded_broadcast(files.select("source_file", "host", "log_date"))

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, lookup, target)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


# -- running level counts --------------------------------------------------------------------


def start_level_count_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Per-level running counts; every micro-batch writes the levels it changed.

    Counts live in the query's state store (one row per level), so a restart
    from the checkpoint continues the counts without double counting.
    """
    counts = only_with_level(stream.select("line")).groupBy("level").agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def latest_counts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest value of each key written by an update-mode sink."""
    rows = spark.read.parquet(sink)
    return rows.groupBy(*keys).agg(F.max_by("n", "batch_id").alias("n"))


# -- dated ERROR minutes ---------------------------------------------------------------------


def start_dated_error_bin_stream(
    stream: DataFrame,
    files: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = LATENESS_LIMIT,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Per calendar minute, counts of ERROR lines with an instance, late lines included.

    The event time is the file's date plus the line's minute.  State of a
    minute is kept until the watermark (latest event time minus ``lateness``)
    passes it; each micro-batch writes the minutes it changed.
    """
    dated = files.where(F.col("log_date").isNotNull()).select("source_file", "log_date")
    kept = keyword_lines(stream.select("source_file", "line")).join(bounded_broadcast(dated), "source_file")
    kept = kept.withColumn("event_time", C.event_time("log_date", F.col("minute_of_day").cast("bigint") * 60_000))
    counts = (
        kept.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 minute"), "log_date", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("log_date", "bin", "n")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


# -- alerts ----------------------------------------------------------------------------------


def alert_batch(spark: SparkSession, batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write the batch's new alerts: ERROR lines with an instance not alerted before."""
    errors = only_with_level(batch.select("source_file", "line_no", "line", "received_at"))
    errors = errors.where((F.col("level") == "ERROR") & C.has_match("line")).drop("level")
    due = only_with_instance(dedupe_lines(errors)).select("source_file", "line_no", "instance", "received_at")
    earlier = _read_or_none(spark, sink)
    if earlier is not None:
        seen = earlier.where(F.col("batch_id") < batch_id).select("source_file", "line_no")
        due = due.join(seen, ["source_file", "line_no"], "left_anti")
    _write_batch(due, sink, batch_id)


def start_alert_stream(
    spark: SparkSession,
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """One alert per ERROR line with an instance, never twice, across restarts."""

    def each(batch: DataFrame, batch_id: int) -> None:
        alert_batch(spark, batch, sink, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("source_file", "line_no", "instance", "received_at")


# The final results of the streams stated in DuckDB SQL over the tables (as views), for the tests.
STREAM_INGEST_LOGS_SQL = INGEST_LOGS_SQL
STREAMING_LEVEL_COUNTS_SQL = LEVEL_COUNTS_SQL
STREAMING_DATED_ERROR_BINS_SQL = (
    f"SELECT f.log_date, {S.bin_label(S.MINUTE_OF_LINE)} AS bin, count(*) AS n FROM app_log a "
    "JOIN log_files f USING (source_file) "
    f"WHERE f.log_date IS NOT NULL AND contains(line, 'ERROR') AND {S.HAS_INSTANCE} "
    f"AND {S.MINUTE_OF_LINE} IS NOT NULL GROUP BY 1, 2"
)
STREAMING_INSTANCE_ALERTS_SQL = (
    f"SELECT source_file, line_no, {S.INSTANCE_OF_LINE} AS instance, received_at FROM ({S.DISTINCT_LINES}) "
    f"WHERE {S.LEVEL_OF_LINE} = 'ERROR' AND {S.HAS_INSTANCE}"
)
