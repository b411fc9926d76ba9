"""A stored index over log lines, to find texts in them without reading all logs.

Lines are stored in parts.  The index says in which parts each run of three
characters occurs.  A search looks up the runs of its phrases, reads the parts
that hold all runs of one, and tests their lines.  Each delivery adds folders of
its own, so nothing that is stored already is read or written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.enrich import bounded_broadcast
from loglens.operators.lines import dedupe_lines
from loglens.plans import sql_parts as S
from loglens.plans.reports import materialize
from loglens.settings import run_folder
from loglens.sources.tables import app_log

GRAM = 3  # characters
PART_BITS = 20  # a part holds at most 2^20 lines, about 100 MB

PHRASES = ("Caused by: java.io.IOException", "disk 91% full", 'a - b" [x]', "日志轮转", "OK", "$(")

_PART = "delivery string, part long"


def index_lines(lines: DataFrame, index_dir: str, part_bits: int = PART_BITS) -> None:
    """Add a delivery of ``(source_file, line_no, line)`` to the index in ``index_dir``.

    The lines are stored before their index is.  A delivery that stopped in
    between is never searched and can be added again; lines that were
    delivered before do no harm.
    """
    spark, delivery = lines.sparkSession, f"delivery={uuid.uuid4().hex}"
    order = ["source_file", "line_no"]
    # The generated id counts up from the number of the task times 2^33, so no part spans two tasks.
    placed = lines.select(*order, "line").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = placed.withColumn("part", F.shiftright(F.monotonically_increasing_id(), part_bits))
    parts.write.partitionBy("part").parquet(f"{index_dir}/lines/{delivery}")
    stored = spark.read.schema("line string, part long").parquet(f"{index_dir}/lines/{delivery}")
    # Padded lines have a run at every character, so shorter phrases are the start of one.
    padded = F.concat("line", F.lit("\n" * (GRAM - 1)))
    runs = F.array_distinct(F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1)))
    grams = stored.select(F.explode(runs).alias("gram"), "part").distinct()
    grams.repartitionByRange("gram", "part").sortWithinPartitions("gram", "part").write.parquet(f"{index_dir}/grams/{delivery}")


def candidate_parts(spark: SparkSession, index_dir: str, phrases: Sequence[str]) -> DataFrame:
    """``(delivery, part, phrases)``: the parts that may hold a phrase, and which ones."""
    runs = {p: {p[i : i + GRAM] for i in range(max(1, len(p) - GRAM + 1))} for p in phrases}
    wanted = spark.createDataFrame([(run, p, len(found)) for p, found in runs.items() for run in found], "run string, phrase string, needed int")
    every = sorted(set().union(*runs.values()))
    whole, short = [r for r in every if len(r) == GRAM], [r for r in every if len(r) < GRAM]
    gram = F.col("gram")
    # These tests reach the Parquet reader, and the index is sorted by run.
    grams = spark.read.schema(f"gram string, {_PART}").parquet(f"{index_dir}/grams")
    held = grams.where(reduce(or_, map(gram.startswith, short), gram.isin(whole)))
    starts = F.explode(F.array(*(F.left(gram, F.lit(n + 1)) for n in range(GRAM))))
    held = held.select("delivery", "part", starts.alias("run")).distinct().join(F.broadcast(wanted), "run")
    complete = held.groupBy("delivery", "part", "phrase", "needed").agg(F.count("*").alias("found")).where("found = needed")
    return complete.groupBy("delivery", "part").agg(F.collect_list("phrase").alias("phrases"))


def search_lines(spark: SparkSession, index_dir: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, source_file, line_no, line)``: every indexed line that contains a phrase.

    Phrases are plain texts of any length from one character on, compared
    exactly.  Only the folders of candidate parts are read.
    """
    phrases = list(dict.fromkeys(phrases))
    if not phrases or not all(phrases):
        raise ValueError("a search needs phrases, and none of them may be empty")
    parts = materialize(spark, candidate_parts(spark, index_dir, phrases), "candidate_parts")
    lines = spark.read.schema(f"source_file string, line_no long, line string, {_PART}").parquet(f"{index_dir}/lines")
    # With a filter on the candidates, Spark prunes the folders of ``lines`` by them.
    near = lines.join(bounded_broadcast(parts.where(F.size("phrases") > 0)), ["delivery", "part"])
    held = F.filter("phrases", lambda p: F.contains(F.col("line"), p))
    found = near.select(F.explode(held).alias("phrase"), "source_file", "line_no", "line")
    return found.dropDuplicates(["phrase", "source_file", "line_no"])


def indexed_log_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES, index_dir: str | None = None, part_bits: int = PART_BITS
) -> DataFrame:
    """Lines holding any of the phrases, found through the index in ``index_dir``.

    Without ``index_dir`` the log table is indexed first.
    """
    if index_dir is None:
        index_dir = run_folder(spark, "text_index")
        index_lines(dedupe_lines(app_log(spark, data_dir)), index_dir, part_bits)
    return search_lines(spark, index_dir, phrases)


# The same result stated in DuckDB SQL over the tables (as views), for the tests.
INDEXED_LOG_SEARCH_SQL = (
    f"SELECT phrase, source_file, line_no, line FROM ({S.DISTINCT_LINES}), "
    f"(VALUES {', '.join(f'($${p}$$)' for p in PHRASES if not p.startswith('$'))}, ('$(')) AS phrases(phrase) WHERE contains(line, phrase)"
)
