"""Keep the current article table up to date from dump lines landing as parquet files.

Each micro-batch classifies its lines, quarantines the malformed ones with
their reason, and upserts the article rows into a versioned table keyed by
id. Batches are keyed by their batch id, so a batch redone after a restart
is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.snapshots import ArticleTable
from tallyrank.sources.articles import articles_of, classify_dump_lines, quarantine_of
from tallyrank.sources.tables import ARTICLE_DUMP


def run_article_upsert(
    spark: SparkSession, source_dir: str, state_root: str, once: bool = True, files_per_batch: int | None = None
) -> None:
    """Apply all new dump files, at most ``files_per_batch`` at a time if that is given."""
    table = ArticleTable(spark, f"{state_root}/table")

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_dump_lines(batch).persist()
        quarantine_of(classified).write.mode("overwrite").parquet(
            f"{state_root}/quarantine/batch_id={batch_id}"
        )
        table.apply(f"batch-{batch_id}", articles_of(classified))
        classified.unpersist()

    reader = spark.readStream.schema(ARTICLE_DUMP)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(process).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def current_articles(spark: SparkSession, state_root: str) -> DataFrame:
    """id, title, xml, dumped_at of the maintained table."""
    return ArticleTable(spark, f"{state_root}/table").current()


def quarantined_lines(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root}/quarantine").select(
        "path", "line_no", "dumped_at", "reason", "line"
    )
