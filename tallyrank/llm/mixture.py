"""Mix sources of documents to target weights by fitting a subset of documents to each budget.

A source's target is a number of words. Whole passes over the source come
first; the rest of the target is a budget that single documents must fill.
Documents are counted by exact length. Every length gives its share of the
budget, rounded by a seeded hash, and bounded-knapsack dynamic programming
over the documents left fills the small remainder. Which documents of a length are taken is drawn by a
seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.texts import NO_WHITE_SPACE
from tallyrank.sources.scratch import store

# Documents of one source and length are ranked in this many parts.
_PARTS = 4096
# A wider search for an exact fit keeps at most so many sums in memory.
_MOST_SUMS = 4_000_000


def source_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    share: float = 1.0,
    most: float = 2.0,
) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words, divided by weight.

    No target exceeds ``most`` times its source's size; what a source cannot
    give is shared among the others by weight until every target fits.
    """
    left, open_, targets = share * sum(sizes.values()), dict(sizes), {}
    while open_:
        unit = left / (sum(weights[s] for s in open_) or 1)
        full = [s for s in open_ if weights[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        for s in full:
            targets[s] = most * open_.pop(s)
            left -= targets[s]
    return targets


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that they sum to ``budget`` or just below.

    ``via[x]`` is the first lot of documents with which the sum x came within
    reach. Lots of 1, 2, 4, ... equal documents keep the table at one row of
    ``budget + 1`` sums, whatever the counts.
    """
    taken = np.zeros(len(sizes), np.int64)
    via = np.full(budget + 1, -1, np.int64)
    via[0] = 0
    lots = [(0, 0)]
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist(), strict=True)):
        lot = 1
        while count and via[budget] < 0 and min(lot, count) * size <= budget:
            lot = min(lot, count)
            words = lot * size
            new = np.flatnonzero((via[:-words] >= 0) & (via[words:] < 0)) + words
            via[new] = len(lots)
            lots.append((i, lot))
            count -= lot
            lot *= 2
    at = int(np.flatnonzero(via >= 0)[-1])
    while at:
        i, lot = lots[via[at]]
        taken[i] += lot
        at -= lot * int(sizes[i])
    return taken


def documents_by_length(
    sizes: np.ndarray, counts: np.ndarray, budget: int, draws: np.ndarray
) -> np.ndarray:
    """Number of documents of each length (all above 0) that fill ``budget`` words.

    Every length gives its share, rounded up or down by chance: ``draws`` are
    random numbers from 0 to 1, and the lower a length's draw is for the
    fraction it lacks, the sooner it is rounded up.
    """
    share = counts * (budget / max(1, int(sizes @ counts)))
    down = np.minimum(share.astype(np.int64), counts)
    order = np.argsort(draws / np.maximum(share - down, 1e-12), kind="stable")
    by_draw = np.argsort(draws, kind="stable")
    best = down
    # A few long documents' words stay open for an exact fit; more of them if none is found.
    longest = int(sizes.max(initial=0))
    for spare in (1, 2, 4, 8, 16, 32, 64):
        if spare > 2 and spare * longest > _MOST_SUMS:
            break
        taken = down.copy()
        room = budget - int(sizes @ down) - spare * longest
        up = order[np.cumsum(sizes[order]) <= room]
        taken[up] = np.minimum(taken[up] + 1, counts[up])
        left = max(0, budget - int(sizes @ taken))
        taken[by_draw] += fill_budget(sizes[by_draw], (counts - taken)[by_draw], left)
        if sizes @ taken > sizes @ best:
            best = taken
        if sizes @ best >= budget or room <= 0:
            break
    return best


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """doc_id, size, source, source_size, target, copies of every row of ``docs``.

    ``docs`` has doc_id, text and source; ``size`` is its number of words
    (runs without white space; 0 for null). ``copies`` is how often the mix
    takes the document, at most ``most`` rounded up. ``weights`` names every
    source, null included; there is one total for each source, so these go
    through the driver. Rows that repeat a doc_id are separate documents.
    Equal seeds and rows give equal mixes.
    """
    rows = store(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(NO_WHITE_SPACE)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")),
        "sizes",
    ).df.withColumn("part", F.pmod("draw", F.lit(_PARTS)))
    sizes = dict(rows.groupBy("source").agg(F.sum("size")).collect())
    targets = source_targets(sizes, weights, share, most)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        source = None if pd.isna(source) else source
        passes, rest = divmod(targets[source], max(1, sizes[source]))
        # Rows arrive in any order, and the documents taken depend on it.
        group = group.sort_values("size", ignore_index=True)
        group["taken"] = documents_by_length(
            group["size"].to_numpy(), group["n"].to_numpy(), round(rest), group["draw"].to_numpy()
        )
        return group.drop(columns="draw").assign(passes=int(passes))

    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n")).where("size > 0")
    lengths = lengths.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "source", "size"), F.lit(1_000_003)) / 1_000_003
    )
    plans = lengths.groupBy("source").applyInPandas(
        plan,
        "source string, size long, n long, taken long, passes long",
    )
    # Of each length the parts with the lowest numbers are taken whole, the next one in part.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = (
        rows.groupBy("source", "size", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    wanted = _join(parts.drop("n"), plans.drop("n"), "source", "size").withColumn(
        "taken", F.greatest(F.col("taken") - F.col("earlier"), F.lit(0))
    )
    rank = F.row_number().over(
        Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id")
    )
    totals = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes],
        "source string, source_size long, target double",
    )
    copies = F.col("passes") + (rank <= F.col("taken")).cast("long")
    mixed = _join(rows, wanted.drop("earlier"), "source", "size", "part")
    return _join(mixed, totals, "source").select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        F.coalesce(copies, F.lit(0)).alias("copies"),
    )


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float], **settings: float) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    ``settings`` are those of ``mix_sources``. Rows that share a doc_id are
    taken equally often.
    """
    mixed = mix_sources(docs, weights, **settings)
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        docs.join(copies.withColumnRenamed("doc_id", "_doc"), F.col("doc_id").eqNullSafe(F.col("_doc")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join in which a null source equals a null source."""
    right = right.select(*(F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns))
    on = [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    return left.join(right, on, "left").drop(*(f"_{k}" for k in keys))
