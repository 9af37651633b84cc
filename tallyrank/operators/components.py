"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.sources.scratch import store


def splittable(side: DataFrame) -> DataFrame:
    """Give up the partitioning that an aggregation left on ``side``.

    A join would otherwise reuse it and shuffle only the other input, and
    adaptive execution splits a skewed partition only where both inputs are
    plain shuffles. The extra pass moves one row per key.
    """
    return side.hint("rebalance")


def _attach_least(pairs: DataFrame, key: str, least: DataFrame) -> DataFrame:
    return pairs.join(splittable(least), key)


def connected_components(links: DataFrame) -> DataFrame:
    """node, component = the smallest node reachable, for every node that has a link.

    ``links`` has two columns of one orderable type; direction, repeats,
    self-links and rows with a null are ignored. Each round hangs every node
    on the smallest node that its neighbours know, first from above, then
    from below, and keeps one row per link. The table shrinks to one star per
    component in a number of rounds that is logarithmic in practice, also on
    long chains. The loop ends when a round changes nothing.
    """
    one, two = (F.col(c) for c in links.columns)
    pairs = store(
        links.where(one != two)
        .select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = pairs.df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        # What every node knows: itself, or the smallest node that it hangs on.
        least = (
            pairs.df.select(F.col("high").alias("node"), F.col("low").alias("least"))
            .union(pairs.df.select("low", "low"))
            .groupBy(F.col("node").alias("low"))
            .agg(F.min("least").alias("least"))
        )
        large = store(
            _attach_least(pairs.df, "low", least)
            .select("high", F.col("least").alias("low"))
            .distinct(),
            "links",
        )
        least = large.df.groupBy("high").agg(F.min("low").alias("least"))
        small = store(
            _attach_least(large.df, "high", least)
            .where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least"))
            .distinct(),
            "links",
        )
        pairs.drop()
        large.drop()
        pairs = small
    roots = pairs.df.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.df.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
