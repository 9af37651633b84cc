"""A persistent word-count table kept current by merging daily batches of lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.tokens import whitespace_tokens
from tallyrank.sources.versioned import DeltaTable

COUNT_SCHEMA = "word string, cnt bigint, last_day date"


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def day_counts(lines: DataFrame, day: dt.date) -> DataFrame:
    """Token counts of one batch of lines."""
    return (
        lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("last_day", F.lit(day))
    )


def added_counts(rows: DataFrame) -> DataFrame:
    """Counts of several batches as one row per word, with the last day it occurred."""
    return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.max("last_day").alias("last_day"))


class WordCountTable:
    def __init__(self, spark: SparkSession, root: str):
        self.table = DeltaTable(spark, root, COUNT_SCHEMA, added_counts)

    def merge_day(self, day: dt.date, lines: DataFrame) -> bool:
        """Merge the lines of one arrival day; False when that day was merged before."""
        return self.table.apply(day.isoformat(), day_counts(lines, day))

    def current(self) -> DataFrame:
        return self.table.read()


def merge_daily_batches(spark: SparkSession, batches_dir: str, root: str) -> DataFrame:
    """Merge daily batches, in day order, into the table under ``root``.

    ``batches_dir`` holds corpus lines partitioned by ``day`` (UTC day of
    arrival), so each merge reads only its own day.
    """
    table = WordCountTable(spark, root)
    batches = spark.read.parquet(batches_dir)
    days = [r[0] for r in batches.select("day").distinct().orderBy("day").collect()]
    for day in days:
        table.merge_day(day, batches.where(F.col("day") == F.lit(day)))
    return table.current()
