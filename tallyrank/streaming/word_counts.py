"""Continuously maintained token counts from corpus lines landing as parquet files.

The source is a folder to which corpus-line files are added in arrival
order. Progress lives in a streaming checkpoint, and every micro-batch
writes its output into its own ``batch_id=<n>`` folder with overwrite, so a
batch redone after a restart replaces its earlier partial output: no row
is skipped or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.tokens import whitespace_tokens
from tallyrank.sources.scratch import store
from tallyrank.sources.tables import CORPUS_LINES
from tallyrank.sources.versioned import read_if_present

# Rows arriving more than this long after they were written are not counted.
MAX_LATENESS = "21 days"


def corpus_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Corpus lines as they land; a batch takes all new files unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(CORPUS_LINES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(lines: DataFrame, process: Callable[[DataFrame, int], None], state_root: str, once: bool) -> None:
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _write_counts(words: DataFrame, keys: list[str], state_root: str, batch_id: int) -> None:
    counts = words.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    counts.write.mode("overwrite").parquet(f"{state_root}/counts/batch_id={batch_id}")


def _summed(spark: SparkSession, state_root: str, keys: list[str]) -> DataFrame:
    """The counts of all batches; each batch holds only what its own lines add."""
    counts = spark.read.parquet(f"{state_root}/counts")
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def run_word_count(
    spark: SparkSession, source_dir: str, state_root: str, once: bool = True, files_per_batch: int | None = None
) -> None:
    """Whitespace-token counts of every batch of new lines."""

    def process(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
        _write_counts(words, ["word"], state_root, batch_id)

    _run(corpus_stream(spark, source_dir, files_per_batch), process, state_root, once)


def word_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current result of :func:`run_word_count`: word, cnt."""
    return _summed(spark, state_root, ["word"])


def run_daily_word_count(
    spark: SparkSession, source_dir: str, state_root: str, once: bool = True, files_per_batch: int | None = None
) -> None:
    """Token counts per UTC day of writing, accepting rows up to 21 days late.

    A row counts in the day of its ``written_at`` when it arrived at most
    21 days after it was written; rows without ``written_at`` do not count.
    No row's time affects another row, so a wrong clock loses nothing.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        on_time = F.col("seen_at") <= F.col("written_at") + F.expr(f"INTERVAL {MAX_LATENESS}")
        day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / 86_400_000_000).cast("int"))
        words = batch.where(on_time).select(
            day.alias("event_day"), F.explode(whitespace_tokens(F.col("line"))).alias("word")
        )
        _write_counts(words, ["event_day", "word"], state_root, batch_id)

    _run(corpus_stream(spark, source_dir, files_per_batch), process, state_root, once)


def daily_word_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current result of :func:`run_daily_word_count`: event_day, word, cnt."""
    return _summed(spark, state_root, ["event_day", "word"])


def run_deduplicated_word_count(
    spark: SparkSession, source_dir: str, state_root: str, once: bool = True, files_per_batch: int | None = None
) -> None:
    """Token counts where each (path, byte_offset) counts once, in the first batch that has it.

    Of several copies in that batch the earliest seen counts. The job
    remembers keys only: each batch writes those that it counted, and later
    batches leave them out.
    """
    key = ["path", "byte_offset"]

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy(*key).agg(F.min_by("line", "seen_at").alias("line"))
        known = read_if_present(spark, f"{state_root}/keys")
        if known is not None:
            # A batch that is redone must not find its own keys.
            fresh = fresh.join(known.where(F.col("batch_id") < batch_id), key, "left_anti")
        fresh = store(fresh, "fresh-lines")
        words = fresh.df.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
        _write_counts(words, ["word"], state_root, batch_id)
        fresh.df.select(*key).write.mode("overwrite").parquet(f"{state_root}/keys/batch_id={batch_id}")
        fresh.drop()

    _run(corpus_stream(spark, source_dir, files_per_batch), process, state_root, once)


def deduplicated_word_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current result of :func:`run_deduplicated_word_count`: word, cnt."""
    return _summed(spark, state_root, ["word"])
