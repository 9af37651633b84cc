"""Article snapshots: the latest version of each id, merges and change classification.

Ties among rows of an id are broken by (dumped_at, path, line_no), so a
merge is deterministic and re-applying a snapshot changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.sources.versioned import DeltaTable

ARTICLE_COLUMNS = ["id", "title", "xml", "dumped_at"]


def _order_key() -> F.Column:
    return F.struct(F.col("dumped_at"), F.col("path"), F.col("line_no"))


def latest_per_id(articles: DataFrame) -> DataFrame:
    """id, title, xml, dumped_at, path, line_no of the latest row of each id."""
    best = articles.groupBy("id").agg(
        F.max_by(
            F.struct("title", "xml", "dumped_at", "path", "line_no"), _order_key()
        ).alias("r")
    )
    return best.select("id", "r.title", "r.xml", "r.dumped_at", "r.path", "r.line_no")


def latest_articles(articles: DataFrame) -> DataFrame:
    """id, title, xml, dumped_at of the latest version of each article id."""
    return latest_per_id(articles).select(*ARTICLE_COLUMNS)


STORED_SCHEMA = (
    "id bigint, title string, xml string, dumped_at timestamp, path string, line_no bigint"
)


class ArticleTable:
    """A persistent article table keyed by id, merged one batch of rows at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = DeltaTable(spark, root, STORED_SCHEMA, latest_per_id)

    def apply(self, batch_key: str, incoming: DataFrame) -> bool:
        """Upsert a batch of article rows; False when the batch was applied before."""
        return self.table.apply(batch_key, latest_per_id(incoming))

    def current(self) -> DataFrame:
        return self.table.read().select(*ARTICLE_COLUMNS)


def snapshot_changes(articles: DataFrame) -> DataFrame:
    """dumped_at, id, change for the ids of every snapshot after the earliest.

    change is 'new' (absent before), 'renamed' (title differs), 'changed'
    (xml differs) or 'unchanged', against the latest earlier version.
    """
    per_snapshot = articles.groupBy("id", "dumped_at").agg(
        F.max_by(F.struct("title", "xml"), F.struct("path", "line_no")).alias("r")
    )
    by_id = Window.partitionBy("id").orderBy("dumped_at")
    with_prev = per_snapshot.select(
        "id", "dumped_at", "r", F.lag("r").over(by_id).alias("p")
    )
    first_snapshot = articles.agg(F.min("dumped_at"))
    change = (
        F.when(F.col("p").isNull(), F.lit("new"))
        .when(F.col("r.title") != F.col("p.title"), F.lit("renamed"))
        .when(F.col("r.xml") != F.col("p.xml"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return with_prev.where(F.col("dumped_at") > first_snapshot.scalar()).select(
        "dumped_at", "id", change.alias("change")
    )
