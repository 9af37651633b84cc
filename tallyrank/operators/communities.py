"""Communities: groups of nodes that link mostly among themselves.

A division is as good as its modularity: the share of links that lie inside
communities, less the share expected if links were dealt out by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import ScratchTable, store

# A round or level that raises the modularity by less than this has nothing left to find.
LEAST_RISE = 5e-4
# The share of nodes that may move in one round. If all did, a path numbered in order would only shift.
FIRST_SHARE = 3 / 4
# When the moves of a round spoil each other, half as many are tried, down to this share.
LEAST_SHARE = 1 / 16


def communities(nodes: DataFrame, edges: DataFrame, least_rise: float = LEAST_RISE) -> DataFrame:
    """node, community: the division, each community named after its smallest node.

    ``edges`` holds source, target and number of links; direction, self-links
    and rows with a null don't matter. Every node starts alone and moves to
    the neighbouring community that raises the modularity most. Once these
    moves gain no more, each community becomes a node of a smaller graph, and
    the same is done there. A node without links is a community by itself.

    All sums are whole numbers and ties go to the smallest community, so the
    order of the rows doesn't change the division.
    """
    division = nodes.toDF("node").distinct().withColumn("community", F.col("node"))
    links = store(_both_ways(edges), "links")
    members = store(
        links.df.groupBy("node").agg(F.sum("n").alias("degree")).withColumn("community", F.col("node")), "members"
    )
    n_ends = members.df.agg(F.sum("degree")).first()[0]
    rise = least_rise if n_ends else 0
    while rise >= least_rise:
        members, around, rise = _settle(links.df, members, n_ends, least_rise)
        moved = members.df.select(F.col("node").alias("community"), F.col("community").alias("joined"))
        division = store(
            division.join(moved, "community", "left").select(
                "node", F.coalesce("joined", "community").alias("community")
            ),
            "division",
        ).df
        links.drop()
        members.drop()
        outside = around.df.where("own != community")
        links = store(
            outside.groupBy(F.col("own").alias("node"), F.col("community").alias("other")).agg(F.sum("n").alias("n")),
            "links",
        )
        members = store(
            outside.select(F.col("own").alias("node"), F.col("own_total").alias("degree"), F.col("own").alias("community"))
            .distinct(),
            "members",
        )
        around.drop()
    names = division.groupBy("community").agg(F.min("node").alias("name"))
    return division.join(splittable(names), "community").select("node", F.col("name").alias("community"))


def modularity(division: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: modularity (null without any link) and n_communities of a division of nodes."""
    links = _both_ways(edges)
    own = division.toDF("node", "own")
    per_community = (
        links.join(splittable(own), "node")
        .join(splittable(own.toDF("other", "community")), "other")
        .groupBy("own")
        .agg(F.sum("n").alias("total"), F.sum(F.when(F.col("own") == F.col("community"), F.col("n"))).alias("inside"))
    )
    n_communities = own.select("own").distinct().agg(F.count("*"))
    n_ends, inside = F.sum("total").cast("double"), F.coalesce(F.sum("inside"), F.lit(0))
    return per_community.agg(
        F.try_divide(inside, n_ends).alias("inside"), F.try_divide(_squares("total"), n_ends * n_ends).alias("expected")
    ).select((F.col("inside") - F.col("expected")).alias("modularity"), n_communities.scalar().alias("n_communities"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """node, other, n: the links between two different nodes, from both sides."""
    links = edges.toDF("node", "other", "n").where("node != other")
    return links.union(links.select("other", "node", "n")).groupBy("node", "other").agg(F.sum("n").alias("n"))


def _squares(total: str) -> Column:
    """Exact sum of the squares of a whole number."""
    wide = F.col(total).cast("decimal(19,0)")
    return F.sum((wide * wide).cast("decimal(38,0)"))


def _settle(
    links: DataFrame, members: ScratchTable, n_ends: int, least_rise: float
) -> tuple[ScratchTable, ScratchTable, float]:
    """Move nodes until that gains no more: members, their surroundings, and the rise in modularity.

    Nodes that move at the same time could swap places for ever. So in turns
    they join only communities with a smaller name, then only ones with a
    larger name. A round that lowers the modularity is undone.
    """
    around = store(_surroundings(links, members.df), "around")
    first = reached = _quality(members.df, around.df, n_ends)
    share, quiet, round_no = FIRST_SHARE, 0, 0
    while quiet < 2 and share >= LEAST_SHARE:
        round_no += 1
        moved = store(_moves(around.df, n_ends, round_no, share), "members")
        beside = store(_surroundings(links, moved.df), "around")
        quality = _quality(moved.df, beside.df, n_ends)
        if quality < reached:
            share /= 2
            moved.drop()
            beside.drop()
            continue
        quiet = quiet + 1 if quality - reached < least_rise else 0
        members.drop()
        around.drop()
        members, around, reached = moved, beside, quality
    return members, around, reached - first


def _surroundings(links: DataFrame, members: DataFrame) -> DataFrame:
    """node, degree, own, own_total, community, total, n: the links from each node to each community around it.

    ``total`` and ``own_total`` are the link ends that the two communities hold.
    """
    totals = members.groupBy("community").agg(F.sum("degree").alias("total"))
    placed = members.join(splittable(totals), "community")
    counts = (
        links.join(placed.select(F.col("node").alias("other"), "community", "total"), "other")
        .groupBy("node", "community", "total")
        .agg(F.sum("n").alias("n"))
    )
    own = placed.select("node", "degree", F.col("community").alias("own"), F.col("total").alias("own_total"))
    return counts.join(own, "node")


def _quality(members: DataFrame, around: DataFrame, n_ends: int) -> float:
    """Modularity of a division, but for what its nodes hold inside themselves."""
    squares = members.groupBy("community").agg(F.sum("degree").alias("total")).agg(_squares("total"))
    inside = F.coalesce(F.sum(F.when(F.col("own") == F.col("community"), F.col("n"))), F.lit(0))
    row = around.agg(inside.alias("inside")).select("inside", squares.scalar().alias("squares")).first()
    return (row["inside"] * n_ends - int(row["squares"] or 0)) / n_ends**2


def _moves(around: DataFrame, n_ends: int, round_no: int, share: float) -> DataFrame:
    """node, degree, community: every node in the community that it chooses in this round."""
    own, community, n = F.col("own"), F.col("community"), F.col("n")
    degree = F.col("degree").cast("double")
    open_to = community < own if round_no % 2 else community > own
    gain = n - degree * F.col("total") / n_ends
    choice = around.groupBy("node", "degree", "own", "own_total").agg(
        F.min(F.when(open_to, F.struct((-gain).alias("loss"), "community"))).alias("best"),
        F.coalesce(F.max(F.when(own == community, n)), F.lit(0)).alias("inside"),
    )
    stay = F.col("inside") - degree * (F.col("own_total") - F.col("degree")) / n_ends
    chosen = F.pmod(F.xxhash64("node", F.lit(round_no)), F.lit(1024)) < int(share * 1024)
    moves = chosen & (-F.col("best.loss") > stay)
    return choice.select("node", "degree", F.when(moves, F.col("best.community")).otherwise(own).alias("community"))
