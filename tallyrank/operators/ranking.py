"""Top-k selection and allow-list filtering of ranked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.joins import bounded_broadcast
from tallyrank.operators.pagerank import cut_lineage


def top_ranked(ranked: DataFrame, k: int, rank: str = "rank", tie: str = "title") -> DataFrame:
    """The ``k`` highest-ranked rows, ties broken by ``tie`` ascending."""
    return ranked.orderBy(F.desc(rank), F.asc(tie)).limit(max(k, 0))


def global_positions(ranked: DataFrame, rank: str = "rank", tie: str = "vid") -> DataFrame:
    """Add ``pos``, the 1-based position in descending rank order, without one-task sorting.

    The rows are range-partitioned and sorted, materialised, counted per
    partition, and each row's position is its partition's offset plus its
    place inside the partition.
    """
    ordered = cut_lineage(
        ranked.orderBy(F.desc(rank), F.asc(tie)).withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * (1 << 33))
        )
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).orderBy("_pid").collect()
    offsets, acc = [], 0
    for row in sizes:
        offsets.append((row["_pid"], acc))
        acc += row["_n"]
    spark = ranked.sparkSession
    off = spark.createDataFrame(offsets, "_pid int, _off bigint")
    return (
        ordered.join(F.broadcast(off), "_pid")
        .withColumn("pos", F.col("_off") + F.col("_local") + 1)
        .drop("_pid", "_local", "_off")
    )


def top_eligible(ranked: DataFrame, n_vertices: int, cut: int) -> DataFrame:
    """Rows among the ``cut`` highest-ranked (all rows when ``cut`` >= ``n_vertices``)."""
    if cut >= n_vertices:
        return ranked
    if cut <= 0:
        return ranked.limit(0)
    return global_positions(ranked).where(F.col("pos") <= cut).drop("pos")


def in_title_list(ranked: DataFrame, titles: DataFrame, title: str = "title") -> DataFrame:
    """Rows whose exact title is in the list (a ``title`` column).

    The list is broadcast when its measured size allows, else shuffled.
    """
    listed = titles.select(F.col("title").alias(title)).distinct()
    return ranked.join(bounded_broadcast(listed), title, "left_semi")
