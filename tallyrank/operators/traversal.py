"""Graph traversals as iterated joins: weakly connected components and hop distances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import connected_components
from tallyrank.sources.scratch import ScratchTable, store


def weakly_connected_components(kept: DataFrame, pruned: DataFrame) -> DataFrame:
    """vid, component = the smallest vid of its weakly connected component."""
    linked = connected_components(pruned.select("src_vid", "dst_vid")).withColumnRenamed("node", "vid")
    return kept.select("vid").join(linked, "vid", "left").select(
        "vid", F.coalesce("component", "vid").alias("component")
    )


def shortest_hops(kept: DataFrame, pruned: DataFrame, start: DataFrame) -> DataFrame:
    """vid, hops: least number of kept edges from the start vertex (a one-row ``vid`` frame).

    Breadth-first search by frontier expansion: each round joins the
    frontier to its out-edges, drops vertices already reached and writes
    the new frontier as a table. Tables of similar size are merged, so their
    number grows with the logarithm of the vertices, not with the rounds.
    """
    edges = store(pruned.where(F.col("src_vid") != F.col("dst_vid")).select("src_vid", "dst_vid"), "edges")
    frontier = store(
        start.select("vid").distinct().join(kept.select("vid"), "vid", "left_semi").withColumn("hops", F.lit(0)),
        "reached",
    )
    reached: list[tuple[ScratchTable, int]] = []
    hops, n = 0, frontier.df.count()
    while n:
        hops += 1
        reached.append((frontier, n))
        following = store(
            frontier.df.select(F.col("vid").alias("src_vid"))
            .join(edges.df, "src_vid")
            .select(F.col("dst_vid").alias("vid"))
            .distinct()
            .join(_together(reached).select("vid"), "vid", "left_anti")
            .withColumn("hops", F.lit(hops)),
            "reached",
        )
        while len(reached) > 1 and reached[-2][1] <= 2 * reached[-1][1]:
            similar = reached[-2:]
            merged = store(_together(similar), "reached")
            for table, _ in similar:
                table.drop()
            reached[-2:] = [(merged, sum(rows for _, rows in similar))]
        frontier, n = following, following.df.count()
    edges.drop()
    return _together([*reached, (frontier, n)])


def _together(tables: list[tuple[ScratchTable, int]]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table.df for table, _ in tables))
