"""Parsing of tab-separated article dump lines into article records.

Each line is classified as

* ``skipped``: fewer than two fields after dropping trailing empty fields
  (empty lines, comments);
* ``malformed``: two or three fields, or a first field that is not an
  optionally signed decimal integer within bigint range;
* ``article``: id, title and xml taken from fields 1, 2 and 4, each trimmed
  of U+0000..U+0020; field 3 and fields after the fourth are ignored.

Malformed lines are quarantined with their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.articles import dump_fields, parsed_id, trim_control

ARTICLE = "article"
SKIPPED = "skipped"
MALFORMED = "malformed"

# Where a line comes from; a dump has as many of these as its source can tell.
PLACE = ("path", "line_no", "dumped_at")


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, line of every line in a folder of plain text dump files."""
    return spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def _place(dump: DataFrame) -> list[str]:
    return [c for c in PLACE if c in dump.columns]


def classify_dump_lines(dump: DataFrame) -> DataFrame:
    """Every dump line with status, reason and, for articles, id, title, xml.

    A long line is split once: filters on what derives from its fields are
    not moved below an explode, where each would split the line again.
    """
    split = dump.select(*_place(dump), "line", F.explode(F.array(dump_fields(F.col("line")))).alias("_fields"))
    fields = F.col("_fields")
    n = F.size(fields)
    with_id = split.withColumn("_id", parsed_id(trim_control(F.get(fields, 0))))
    ident = F.col("_id")
    short = F.col("line").isNull() | (n < 2)
    status = (
        F.when(short, F.lit(SKIPPED))
        .when(n < 4, F.lit(MALFORMED))
        .when(ident.isNull(), F.lit(MALFORMED))
        .otherwise(F.lit(ARTICLE))
    )
    reason = (
        F.when(short, F.lit(None).cast("string"))
        .when(n < 4, F.lit("fewer than four fields"))
        .when(ident.isNull(), F.lit("id is not a bigint"))
    )
    is_article = status == F.lit(ARTICLE)
    return with_id.select(
        *_place(dump),
        "line",
        status.alias("status"),
        reason.alias("reason"),
        F.when(is_article, ident).alias("id"),
        F.when(is_article, trim_control(F.get(fields, 1))).alias("title"),
        F.when(is_article, trim_control(F.get(fields, 3))).alias("xml"),
    )


def articles_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(ARTICLE)).select(
        *_place(classified), "id", "title", "xml"
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == F.lit(MALFORMED)).select(
        *_place(classified), "reason", "line"
    )


def read_articles(dump: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Article rows of the dump: id, title, xml, after those of ``PLACE`` that the dump has.

    When ``quarantine_path`` is given, malformed lines are appended there as
    parquet with their place, the reason and the raw line.
    """
    classified = classify_dump_lines(dump)
    if quarantine_path is not None:
        quarantine_of(classified).write.mode("append").parquet(quarantine_path)
    return articles_of(classified)


def line_validation(dump: DataFrame) -> DataFrame:
    """Validation report: path, line_no, status for every dump line."""
    return classify_dump_lines(dump).select("path", "line_no", "status")
