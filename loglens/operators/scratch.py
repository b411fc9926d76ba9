"""Intermediate tables of a job, written once under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.settings import run_folder, sql_conf

CLEAN_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint root and read back.

    Later steps then see one fixed set of rows, and losing an executor costs
    no more than the tasks that ran on it.  The shuffle files behind ``df`` are
    not needed any more and go at once.
    """
    path = run_folder(df.sparkSession, job)
    with sql_conf(df.sparkSession, CLEAN_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one run that can be removed again before it ends."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._names = spark, run_folder(spark, job), set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`, under a name that is new to this run."""
        if name in self._names:
            raise ValueError(f"table {name!r} exists already")
        path = f"{self._folder}/{name}"
        with sql_conf(self._spark, CLEAN_SHUFFLES):
            df.write.parquet(path)
        self._names.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            self._names.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
