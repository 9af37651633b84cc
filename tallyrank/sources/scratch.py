"""Intermediate tables in the shared checkpoint folder, removed once they are no longer needed.

A job that reads a result several times, or loops over a state, writes it as
a parquet table and reads it back. That computes the result once, cuts its
lineage completely and survives the loss of any executor. A table that a
later step replaces is dropped at once; those that a returned DataFrame still
reads are removed when the process ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from tallyrank.session import work_folder

_written: dict[str, SparkSession] = {}


def store(df: DataFrame, name: str = "table") -> ScratchTable:
    """Write ``df`` below the shared folder and return the table that reads it back."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    _written[path] = spark
    df.write.parquet(path)
    return ScratchTable(path, spark.read.schema(df.schema).parquet(path))


class ScratchTable:
    """A written table: ``df`` reads it, ``drop`` removes its files."""

    def __init__(self, path: str, df: DataFrame):
        self.path = path
        self.df = df

    def drop(self) -> None:
        remove(self.path)


def remove(path: str) -> None:
    """Delete a folder that this process wrote with ``store``; other paths are refused."""
    remove_folder(_written.pop(path), path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; for callers that wrote it themselves in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path, spark in list(_written.items()):
        if spark.sparkContext._jsc is None or spark.sparkContext._jsc.sc().isStopped():
            return
        remove(path)
