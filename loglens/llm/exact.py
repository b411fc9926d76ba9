"""Exact deduplication as a stream with keyed state on disk.

Documents arrive as a stream.  For each digest of a whitespace-free text the
state store (RocksDB, snapshots in the shared checkpoint folder) keeps the
number of copies and the best one: its id, its length and the file it is in.
The state has no expiry, so a copy is found however late it arrives.  An equal
digest is only a hit; the full texts of all hits are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import WHITESPACE, documents, likely_among, stored
from loglens.settings import run_folder, sql_conf

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own, and all of them would reserve megabytes for their logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without whitespace; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_stream(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet documents under ``path`` as a stream, each with the file it is in."""
    schema = spark.read.parquet(path).schema
    # As a pattern the path may name a single file as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(pattern).withColumn("file", F.col("_metadata.file_path"))


def retain_best_copies(
    docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Run the stream ``docs`` until it has caught up; the state as ``(digest, n, best)``.

    ``best`` holds the id, the length and the file of the longest text, the
    smallest id among equals.  ``folder`` keeps checkpoint and output; a
    later call with the same folder goes on from the retained state.
    """
    spark = docs.sparkSession
    rank = F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("minus_length"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), "file")
    state = docs.select(digest(normalised(F.col(text))).alias("digest"), rank.alias("copy")).groupBy("digest")
    changes = state.agg(F.count("*").alias("n"), F.min("copy").alias("best"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/state/batch={number}")

    with sql_conf(spark, STATE_STORE):
        query = changes.writeStream.outputMode("update").foreachBatch(write)
        query.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    # A digest is written in each batch that changed it; its last row holds.
    written = spark.read.schema(f"digest string, n long, best {changes.schema['best'].dataType.simpleString()}, batch long").parquet(f"{folder}/state")
    return written.groupBy("digest").agg(F.max_by(F.struct("n", "best"), "batch").alias("last")).select("digest", "last.*")


def keep_best_copies(
    docs: DataFrame, state: DataFrame, digest: Callable[[Column], Column] = sha256, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``state`` is what :func:`retain_best_copies` kept of the same rows.  Texts
    are equal when they are identical without whitespace; the longest original
    stays, then the smallest id (NULL last).  NULL counts as an empty text.  Of
    rows that also share the id, all are marked as kept.
    """
    plain = normalised(F.col(text))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), digest(plain).alias("digest"), sha256(plain).alias("text_sha256"),
        F.length(F.coalesce(text, F.lit(""))).alias("length"), plain.alias("text"),
    )
    hits = state.where("n > 1").select("digest", "n", F.col("best.doc_id").alias("keep_id"), F.col("best.minus_length").alias("minus_length"))

    # Full texts are compared with the retained one; only the texts of hits are written.
    found = stored(likely_among(rows, hits, "digest").join(hits, "digest"), "exact_hits")
    is_best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == -F.col("minus_length"))
    retained = found.where(is_best).groupBy("digest").agg(F.min("text").alias("retained_text"))
    compared = found.join(retained, "digest").select(
        "doc_id", "digest", "n", "keep_id", "length", "text_sha256", F.when(F.col("text") != F.col("retained_text"), F.col("text")).alias("other_text")
    )
    compared = stored(compared, "exact")

    same = compared.where("other_text IS NULL")
    others = compared.where("other_text IS NOT NULL")
    # Different texts with one digest are grouped by the texts themselves.
    by_text = others.groupBy("digest", "other_text").agg(
        F.count("*").alias("n"), F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("keep_id")
    )
    clashes = others.groupBy("digest").agg(F.count("*").alias("n_others"))
    same = same.join(clashes, "digest", "left").withColumn("n", F.col("n") - F.coalesce("n_others", F.lit(0)))
    others = others.drop("n", "keep_id").join(by_text, ["digest", "other_text"])
    single = rows.join(hits, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"), "text_sha256"
    )
    columns = single.columns
    return (
        single.union(same.select(columns)).union(others.select(columns))
        .select("doc_id", "keep_id", F.col("n").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: for each one the copy that stays."""
    path = f"{data_dir.rstrip('/')}/documents.parquet"
    state = stored(retain_best_copies(document_stream(spark, path), run_folder(spark, "exact_stream")), "exact_state")
    return keep_best_copies(documents(spark, data_dir), state)
