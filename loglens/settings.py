"""Defaults of the reports and where jobs keep their intermediate output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ReportDefaults:
    """Parameters shared by the reports.

    ``pattern`` is the regular expression whose first match in a line is the
    line's *instance*; ``level_pattern`` finds the line's level anywhere in the
    text; ``keyword`` is the literal the ranked-minute report requires;
    ``separator`` joins instance lists in rendered reports.
    """

    # Instance pattern: 5 to 15 three-character tokens, lower [a-c][e-g][0-3]
    # or upper [A-Z][5-9][f-w].
    pattern: str = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
    # Level keywords, leftmost occurrence wins.
    level_pattern: str = r"(DEBUG)|(INFO)|(WARN)|(ERROR)"
    keyword: str = "ERROR"
    separator: str = "===>"
    # Names of the four report folders written by the report suite.
    distribution_name: str = "Task1"
    ranked_bins_name: str = "Task2"
    level_counts_name: str = "Task3"
    max_length_name: str = "Task4"


DEFAULTS = ReportDefaults()

# The levels the level pattern can produce, in report order.
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` or, where that is unset, a folder in the
    warehouse, which every executor reaches too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/loglens/{job}/{uuid.uuid4().hex}"


@contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the jobs run inside the block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
