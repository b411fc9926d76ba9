"""Turns the documents table into a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept.  ``run`` writes each result to the shared checkpoint folder
and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import documents, stored
from loglens.llm.decontaminate import benchmark_table, cut_benchmark_passages
from loglens.llm.jaccard import near_duplicates
from loglens.llm.lines import delete_repeated_lines
from loglens.llm.mixing import mixed_documents
from loglens.llm.quality import labels_table, score_documents


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_documents(docs, labels_table(spark, data_dir)).where("predicted = 1").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    changed = delete_repeated_lines(docs).where("n_deleted = 0 OR text != ''")
    return _with_text_of(changed, docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _with_text_of(cut_benchmark_passages(docs, benchmark_table(spark, data_dir)), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
