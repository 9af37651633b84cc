"""Strongly connected components of a link table, and the regions around the largest one.

Everything rests on one step: label every node with the least node that
reaches it. Labels travel along the links and jump over the labels' own
labels, so a chain takes a number of passes that is logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import ScratchTable, store


def least_reaching(edges: DataFrame, order: Callable[[Column], Column]) -> ScratchTable:
    """node, least: the first node, by ``order``, from which each node can be reached.

    ``edges`` is a stored table of (src, dst). Every node reaches itself;
    nodes without an edge are not listed.
    """

    def label(node: str) -> Column:
        return F.struct(order(F.col(node)).alias("place"), F.col(node).alias("node"))

    labels = store(
        edges.select(F.col("src").alias("node"))
        .union(edges.select("dst"))
        .distinct()
        .select("node", label("node").alias("least")),
        "labels",
    )
    before = None
    while True:
        state = labels.df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least.node"))).first()
        if state == before:
            break
        before = state
        sent = edges.join(splittable(labels.df), edges["src"] == F.col("node")).select(F.col("dst").alias("node"), "least")
        nearest = sent.union(labels.df).groupBy("node").agg(F.min("least").alias("least"))
        # The least node that reaches a node's label reaches the node as well.
        further = labels.df.select(F.col("node").alias("_node"), F.col("least").alias("_least"))
        reached = store(
            splittable(nearest)
            .join(splittable(further), F.col("least.node") == F.col("_node"))
            .select("node", F.col("_least").alias("least")),
            "labels",
        )
        labels.drop()
        labels = reached
    out = store(labels.df.select("node", F.col("least.node").alias("least")), "labels")
    labels.drop()
    return out


def _labelled(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The edges whose ends have the same label, with that label."""
    src = labels.select(F.col("node").alias("src"), F.col("least").alias("label"))
    dst = labels.select(F.col("node").alias("dst"), F.col("least").alias("_label"))
    return (
        edges.join(splittable(src), "src")
        .join(splittable(dst), "dst")
        .where(F.col("label") == F.col("_label"))
        .select(*edges.columns, "label")
    )


def strong_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node of each group of two or more that all reach each other.

    ``links`` has two columns of one orderable type; repeats, self-links and
    rows with a null are ignored. In each round nodes get the least node that
    reaches them, and among those with the same one, the least node that they
    reach. Where both are the same, they form a component; links between
    different labels are in none and are dropped. A new random order of the
    nodes in each round splits what is left into ever smaller parts.
    """
    src, dst = (F.col(c) for c in links.columns)
    edges = store(links.where(src != dst).select(src.alias("src"), dst.alias("dst")).distinct(), "links")
    found = edges.df.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    turn = 0
    while not edges.df.isEmpty():
        turn += 1

        def order(node: Column, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), node)

        forward = least_reaching(edges.df, order)
        inside = store(_labelled(edges.df, forward.df), "links")
        backward = least_reaching(inside.df.select(F.col("dst").alias("src"), F.col("src").alias("dst")), order)
        both = forward.df.join(backward.df.withColumnRenamed("least", "back"), "node")
        members = store(both.where("least = back").select("node", F.col("least").alias("root")), "members")
        names = members.df.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("n")).where("n > 1")
        found = found.union(members.df.join(splittable(names), "root").select("node", "component"))
        left = store(
            _labelled(inside.df.withColumnRenamed("label", "root"), backward.df).where("label != root").select("src", "dst"),
            "links",
        )
        for table in (edges, forward, inside, backward):
            table.drop()
        edges = left
    return found


def link_regions(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """node, component, region of every row of ``nodes`` (one column), by the ``links`` between them.

    The core is the largest strongly connected component, of equally large
    ones that with the smallest node. ``in`` are other nodes that reach it,
    ``out`` those that it reaches, ``other`` all the rest. A node that shares no
    cycle is a component by itself.
    """
    nodes = nodes.select(F.col(nodes.columns[0]).alias("node"))
    src, dst = (F.col(c) for c in links.columns)
    components = store(
        nodes.join(splittable(strong_components(links)), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")
        ),
        "components",
    ).df
    largest = components.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    if largest is None:
        return components.withColumn("region", F.lit(None).cast("string"))
    core = F.lit(largest["component"])
    of_src = components.select(F.col("node").alias("_src"), F.col("component").alias("src"))
    of_dst = components.select(F.col("node").alias("_dst"), F.col("component").alias("dst"))
    between = store(
        links.join(splittable(of_src), src == F.col("_src"))
        .join(splittable(of_dst), dst == F.col("_dst"))
        .select("src", "dst")
        .where("src != dst")
        .distinct(),
        "links",
    )
    # The core comes first in order, so it is the label of all that it reaches.
    sides = []
    for region, (one, other) in (("out", ("src", "dst")), ("in", ("dst", "src"))):
        reached = least_reaching(
            between.df.select(F.col(one).alias("src"), F.col(other).alias("dst")), lambda node: (node != core).cast("int")
        )
        sides.append(
            reached.df.where((F.col("least") == core) & (F.col("node") != core)).select(
                F.col("node").alias("component"), F.lit(region).alias("side")
            )
        )
    between.drop()
    region = F.when(F.col("component") == core, "core").otherwise(F.coalesce("side", F.lit("other")))
    return components.join(splittable(sides[0].union(sides[1])), "component", "left").select(
        "node", "component", region.alias("region")
    )
