"""Writers: key-tab-count text, ranked report lines and parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report line styles: the text between the title and the rank.
REPORT_STYLES = {
    "link": " has rank: ",
    "graph": " has pagerank score: ",
    "list": " has rank : ",
}


def write_counts(counts: DataFrame, path: str, key: str = "word", value: str = "cnt") -> None:
    """Write ``key<TAB>count`` lines ordered by the key's UTF-8 bytes.

    Fails when ``path`` already exists.
    """
    (
        counts.orderBy(key)
        .select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_rank_report(
    ranks: DataFrame, path: str, style: str, title: str = "title", rank: str = "rank"
) -> None:
    """Write ``<title><label><rank>`` lines, highest rank first, replacing ``path``.

    Meant for top-k results; the report is written as one ordered file.
    """
    label = REPORT_STYLES[style]
    (
        ranks.orderBy(F.desc(rank), F.col(title))
        .coalesce(1)
        .select(F.concat(F.col(title), F.lit(label), F.col(rank).cast("string")).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
