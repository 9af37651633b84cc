"""PageRank variants as chains of joins and aggregations.

Two fixed-round variants differ on purpose:

* link PageRank: nodes are exact title strings, links are distinct
  (src, dst) pairs, only linking titles start at 1.0, and a page that
  receives nothing in a round loses its rank and sends nothing later;
  no rescale.
* graph PageRank: nodes are kept page ids, edge occurrences count
  (multiplicities), every vertex starts at 1.0 and gets at least the reset
  value each round, and the ranks are rescaled once at the end so that
  they sum to the vertex count.

Both use ``rank'(v) = reset + (1 - reset) * sum(rank(u) * w(u, v))`` with
``w(u, v)`` the share of u's out-links that go to v. The edge table with
its weights is built once and reused by every round; each round refers to
the previous ranks once, so the plan grows linearly with the rounds.

The iterate-to-convergence variants (graph and personalised) cut lineage
every few rounds by writing the ranks as a table in the shared checkpoint
folder, and stop once no rank has a relative change above a tolerance left
to take up. The resumable variants
write the ranks and round number after every round to a state folder and
continue from the last completed round when restarted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.components import connected_components, splittable
from tallyrank.session import shared_root
from tallyrank.sources.scratch import store
from tallyrank.sources.versioned import read_if_present

RESET = 0.15
ITERATIONS = 5
# A source is heavy when it has more than this many times an average partition's edges.
HEAVY = 2


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    This computes ``df`` once and cuts its lineage completely: the result
    carries no trace of the plan that produced it, so iterative jobs whose
    state feeds each round twice keep a plan of constant size, and the
    table survives the loss of any executor. It is removed when the process ends.
    """
    return store(df, "lineage").df


def materialize(df: DataFrame, key: str | None = None) -> DataFrame:
    """Reliable checkpoint of a table that stays fixed while a loop runs.

    With ``key`` the rows are first hash-partitioned on it, and the
    checkpoint keeps that partitioning: joins on ``key`` in every later
    round then shuffle only the other side. Computed once (persisted while
    the checkpoint is written), stored in the shared checkpoint folder.
    """
    spark = df.sparkSession
    shared_root(spark)
    if key is not None:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


@dataclass(frozen=True)
class Edges:
    """Weighted edges (source, target, share), stored by source for the rounds that read them.

    Sources with more edges than a partition should hold lie apart in
    ``heavy``, spread over all partitions. There are fewer of them than
    partitions, so their ranks are broadcast.
    """

    usual: DataFrame
    heavy: DataFrame | None = None
    heavy_sources: DataFrame | None = None

    @property
    def table(self) -> DataFrame:
        return self.usual if self.heavy is None else self.usual.unionByName(self.heavy)

    def with_sources(self, ranks: DataFrame) -> DataFrame:
        """The edges with what ``ranks`` holds of their sources, which its first column names."""
        source = self.usual.columns[0]
        if self.heavy is not None:
            ranks = cut_lineage(ranks)  # it is read twice
        ranks = ranks.withColumnRenamed(ranks.columns[0], source)
        carried = self.usual.join(ranks, source)
        if self.heavy is not None:
            few = ranks.join(F.broadcast(self.heavy_sources), source, "left_semi")
            carried = carried.unionByName(self.heavy.join(F.broadcast(few), source))
        return carried

    def sent(self, ranks: DataFrame) -> DataFrame:
        """What each edge carries from the rank of its source to its target: ``ranks``' columns."""
        _, target, share = self.usual.columns
        return self.with_sources(ranks).select(
            F.col(target).alias(ranks.columns[0]), (F.col("rank") * F.col(share)).alias("rank")
        )


def stored_edges(edges: DataFrame) -> Edges:
    """Write (source, target, share) out once, partitioned by source, with heavy sources apart."""
    source, target, _ = edges.columns
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = edges.persist()
    per_source = cached.groupBy(source).agg(F.count("*").alias("n"))
    total, most = per_source.agg(F.sum("n"), F.max("n")).first()
    if not total or most * parts <= total * HEAVY:
        out = Edges(materialize(cached, source))
    else:
        heavy = cut_lineage(per_source.where(F.col("n") * parts > total * HEAVY).select(source))
        out = Edges(
            materialize(cached.join(F.broadcast(heavy), source, "left_anti"), source),
            materialize(cached.join(F.broadcast(heavy), source, "left_semi"), target),
            heavy,
        )
    cached.unpersist()
    return out


# ----------------------------------------------------------------------------
# Link PageRank over exact titles
# ----------------------------------------------------------------------------


def link_shares(distinct_pairs: DataFrame) -> DataFrame:
    """src, dst, share = 1 / out_degree(src) for distinct (src, dst) pairs."""
    degree = distinct_pairs.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return distinct_pairs.join(splittable(degree), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("share")
    )


def link_edges(distinct_pairs: DataFrame) -> Edges:
    return stored_edges(link_shares(distinct_pairs))


def link_initial_ranks(edges: Edges) -> DataFrame:
    return edges.table.select(F.col("src").alias("title")).distinct().withColumn("rank", F.lit(1.0))


def link_round(edges: Edges, ranks: DataFrame, reset: float = RESET) -> DataFrame:
    """One round: ranked sources send rank x share; only receivers stay ranked."""
    return edges.sent(ranks).groupBy("title").agg(
        (F.lit(reset) + F.lit(1.0 - reset) * F.sum("rank")).alias("rank")
    )


def link_pagerank_rounds(
    distinct_pairs: DataFrame,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    materialize_each: bool = False,
) -> Iterator[DataFrame]:
    """Ranks after each round 1..iterations (DataFrames of title, rank).

    The edge table is written out once. With ``materialize_each`` every
    round is written out too, for callers that read several rounds.
    """
    edges = link_edges(distinct_pairs)
    ranks = link_initial_ranks(edges)
    for _ in range(iterations):
        ranks = link_round(edges, ranks, reset)
        if materialize_each:
            ranks = cut_lineage(ranks)
        yield ranks


def link_pagerank(
    distinct_pairs: DataFrame, iterations: int = ITERATIONS, reset: float = RESET
) -> DataFrame:
    """title, rank of every page still ranked after ``iterations`` rounds."""
    if iterations == 0:
        return link_initial_ranks(link_edges(distinct_pairs))
    ranks = None
    for ranks in link_pagerank_rounds(distinct_pairs, iterations, reset):
        pass
    return ranks


def link_pagerank_by_round(
    distinct_pairs: DataFrame, iterations: int = ITERATIONS, reset: float = RESET
) -> DataFrame:
    """title, round_no, rank for every round in which the page holds a rank."""
    frames = [
        r.withColumn("round_no", F.lit(i).cast("int"))
        for i, r in enumerate(
            link_pagerank_rounds(distinct_pairs, iterations, reset, materialize_each=True), start=1
        )
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("title", "round_no", "rank")


def surviving_pages(distinct_pairs: DataFrame) -> DataFrame:
    """title of the pages that hold a link rank after every round, however many there are.

    These lie on a cycle of links or can be reached from one. A page without
    in-links drops out, and so does whatever hangs on it alone: the pages
    whose one in-link comes from it or from another page that hangs on it.
    Whole chains and trees go at once. The loop ends when no page drops out.
    """
    pairs = store(distinct_pairs.select("src", "dst"), "links")
    while True:
        sources = pairs.df.select(F.col("dst").alias("title"), "src").union(
            pairs.df.select("src", F.lit(None).cast("string")).distinct()
        )
        linked = store(
            sources.groupBy("title").agg(F.count("src").alias("n_in"), F.min("src").alias("src")), "in-links"
        )
        unlinked = linked.df.where("n_in = 0").select(F.col("title").alias("node"))
        if unlinked.isEmpty():
            linked.drop()
            return pairs.df.select(F.col("dst").alias("title")).distinct()
        # Pages joined by only in-links hang on one page with none or several, or lie around a cycle.
        hanging = connected_components(linked.df.where("n_in = 1").select("title", "src"))
        lost = hanging.join(splittable(unlinked), "node").select("component")
        dropped = hanging.join(splittable(lost), "component", "left_semi").select("node").union(unlinked)
        left = store(
            pairs.df.join(splittable(dropped.withColumnRenamed("node", "src")), "src", "left_anti"), "links"
        )
        pairs.drop()
        linked.drop()
        pairs = left


def link_pagerank_converged(
    distinct_pairs: DataFrame, reset: float = RESET, tolerance: float = 1e-9
) -> DataFrame:
    """title, rank of the surviving pages in the limit of endless rounds.

    The rounds move numbers instead of titles. Links of pages that don't survive carry nothing.
    """
    pages = store(surviving_pages(distinct_pairs).withColumn("page", F.monotonically_increasing_id()), "pages").df
    src, dst = (pages.select(F.col("title").alias(end), F.col("page").alias(f"{end}_page")) for end in ("src", "dst"))
    edges = (
        link_shares(distinct_pairs)
        .join(splittable(src), "src")
        .select("src_page", "dst", "share")
        .join(splittable(dst), "dst")
        .select("src_page", "dst_page", "share")
    )
    start = pages.select("page", F.lit(1.0).alias("rank"))
    ranks = iterate_to_convergence(pages.select("page"), Edges(edges), start, None, reset, tolerance)
    return pages.join(ranks, "page").select("title", "rank")


# ----------------------------------------------------------------------------
# Graph PageRank over kept page ids
# ----------------------------------------------------------------------------


def graph_shares(pruned: DataFrame) -> DataFrame:
    """src_vid, dst_vid, share = multiplicity / out_degree(src)."""
    degree = pruned.groupBy("src_vid").agg(F.sum("multiplicity").alias("out_degree"))
    return pruned.join(splittable(degree), "src_vid").select(
        "src_vid", "dst_vid", (F.col("multiplicity") / F.col("out_degree")).alias("share")
    )


def graph_edges(pruned: DataFrame) -> Edges:
    return stored_edges(graph_shares(pruned))


def _spread_round(
    ids: DataFrame, edges: Edges, ranks: DataFrame, base: DataFrame | None, reset: float
) -> DataFrame:
    """rank'(v) = base(v) + (1 - reset) * sum of rank(u) x share(u, v), for every id.

    The restart term of every vertex and the contributions along edges are
    summed in one aggregation (a union of both, partially aggregated before
    the shuffle), so a vertex that receives nothing still gets its row and
    no join with the vertex table is needed.
    """
    node = ids.columns[0]
    sent = edges.sent(ranks).withColumn("rank", F.col("rank") * (1.0 - reset))
    if base is None:
        restart = ids.select(node, F.lit(reset).alias("rank"))
    else:
        restart = ids.select(node, F.lit(0.0).alias("rank")).unionByName(
            base.select(node, F.col("b").alias("rank"))
        )
    return restart.unionByName(sent).groupBy(node).agg(F.sum("rank").alias("rank"))


def graph_pagerank_unscaled(
    kept: DataFrame, pruned: DataFrame, iterations: int = ITERATIONS, reset: float = RESET
) -> DataFrame:
    """vid, rank after ``iterations`` rounds, every kept vertex starting at 1.0."""
    if iterations < 1:
        raise ValueError("graph PageRank needs at least one round")
    ids = materialize(kept.select("vid"), "vid")
    edges = graph_edges(pruned)
    ranks = ids.withColumn("rank", F.lit(1.0))
    for _ in range(iterations):
        ranks = _spread_round(ids, edges, ranks, None, reset)
    return ranks


def scaled_to_count(ranks: DataFrame) -> DataFrame:
    """Multiply every rank by (number of rows) / (sum of ranks), as a lazy plan."""
    totals = ranks.agg((F.count(F.lit(1)) / F.sum("rank")).alias("f"))
    return ranks.withColumn("rank", F.col("rank") * totals.scalar())


def rescaled(ranks: DataFrame) -> tuple[DataFrame, int]:
    """Write ``ranks`` out once, rescaled to sum to their count; also returns the count."""
    kept = cut_lineage(ranks)
    row = kept.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    n, total = row["n"], row["s"]
    factor = n / total if total else 1.0
    return kept.withColumn("rank", F.col("rank") * F.lit(factor)), n


def with_titles(ranks: DataFrame, kept: DataFrame) -> DataFrame:
    return kept.join(ranks, "vid").select("vid", "title", "rank")


def graph_pagerank_counted(
    kept: DataFrame, pruned: DataFrame, iterations: int = ITERATIONS, reset: float = RESET
) -> tuple[DataFrame, int]:
    """(vid, title, rank) rescaled to sum to the vertex count, and that count."""
    scaled, n = rescaled(graph_pagerank_unscaled(kept, pruned, iterations, reset))
    return with_titles(scaled, kept), n


def graph_pagerank(
    kept: DataFrame, pruned: DataFrame, iterations: int = ITERATIONS, reset: float = RESET
) -> DataFrame:
    """vid, title, rank after ``iterations`` rounds, rescaled to sum to the vertex count."""
    return graph_pagerank_counted(kept, pruned, iterations, reset)[0]


def _moving(tolerance: float) -> Column:
    """Whether a node's pending change still matters beside its rank."""
    return F.abs("change") > F.abs("rank") * tolerance


def _change_round(edges: Edges, state: DataFrame, reset: float, tolerance: float) -> DataFrame:
    """node, rank, change: nodes take up the changes that matter and send them on; smaller ones wait.

    Each node has an edge to itself without a share, which carries its own
    row. So the state is read once, and the plan grows linearly with the rounds.
    """
    _, target, share = (F.col(c) for c in edges.usual.columns)
    moving, own = _moving(tolerance), share.isNull()
    taken = F.when(moving, F.col("change")).otherwise(0.0)
    return (
        edges.with_sources(state)
        .where(own | moving)
        .select(
            target.alias(state.columns[0]),
            F.when(own, F.col("rank") + taken).otherwise(0.0).alias("rank"),
            F.when(own, F.col("change") - taken).otherwise(F.col("change") * share * (1.0 - reset)).alias("change"),
        )
        .groupBy(state.columns[0])
        .agg(F.sum("rank").alias("rank"), F.sum("change").alias("change"))
    )


def iterate_to_convergence(
    ids: DataFrame,
    edges: Edges,
    ranks: DataFrame,
    base: DataFrame | None,
    reset: float = RESET,
    tolerance: float = 1e-9,
    rounds_per_check: int = 10,
    max_rounds: int = 10_000,
) -> DataFrame:
    """Run rounds until no rank has a relative change above ``tolerance`` to take up.

    ``ids`` names the nodes in its only column.
    ``base`` gives the per-vertex restart term (vid, b); None means ``reset``
    for every vertex. Rounds move changes instead of ranks: most nodes settle
    long before the last, and their edges then carry nothing. Changes too small
    to send add up at their node and are part of the result. Lineage is cut by
    writing the state out after every ``rounds_per_check`` rounds, where
    convergence is tested.
    """
    node = ids.columns[0]
    loops = ids.select(F.col(node), F.col(node), F.lit(None).cast("double"))
    edges = stored_edges(edges.table.union(loops))
    restart = ids.select(node, F.lit(reset if base is None else 0.0).alias("change"))
    if base is not None:
        restart = restart.union(base.select(node, "b"))
    ranks = cut_lineage(ranks)
    # The first change of a rank is what a whole round would make of it, less the rank itself.
    first = restart.union(ranks.select(node, -F.col("rank"))).union(
        edges.sent(ranks).select(node, F.col("rank") * (1.0 - reset))
    )
    state = (
        first.select(node, F.lit(0.0).alias("rank"), "change")
        .union(ranks.select(node, "rank", F.lit(0.0)))
        .groupBy(node)
        .agg(F.sum("rank").alias("rank"), F.sum("change").alias("change"))
    )
    for _ in range(0, max_rounds, rounds_per_check):
        for _ in range(rounds_per_check):
            state = _change_round(edges, state, reset, tolerance)
        state = cut_lineage(state)
        if state.where(_moving(tolerance)).isEmpty():
            return state.select(node, (F.col("rank") + F.col("change")).alias("rank"))
    raise RuntimeError(f"ranks still change by over {tolerance} after {max_rounds} rounds")


def graph_pagerank_converged(
    kept: DataFrame, pruned: DataFrame, reset: float = RESET, tolerance: float = 1e-9
) -> DataFrame:
    """vid, title, rank of the fixed point, rescaled to sum to the vertex count."""
    ids = kept.select("vid")
    ranks = ids.withColumn("rank", F.lit(1.0))
    fixed = iterate_to_convergence(ids, Edges(graph_shares(pruned)), ranks, None, reset, tolerance)
    return with_titles(scaled_to_count(fixed), kept)


def personalized_pagerank(
    kept: DataFrame,
    pruned: DataFrame,
    seeds: DataFrame,
    reset: float = RESET,
    tolerance: float = 1e-9,
) -> DataFrame:
    """vid, title, score of PageRank restarting only at ``seeds`` (a ``vid`` column).

    p(v) = reset x s(v) + (1 - reset) x sum of p(u) x share(u, v), with
    s = 1/|S| on the seeds; only vertices with p > 0 (those reachable from
    the seeds) are returned, with scores normalised to sum to 1.
    """
    seed_ids = seeds.select("vid").distinct().join(kept.select("vid"), "vid", "left_semi")
    n_seeds = seed_ids.count()
    if n_seeds == 0:
        return kept.select("vid", "title", F.lit(0.0).alias("score")).limit(0)
    base = seed_ids.withColumn("b", F.lit(reset / n_seeds))
    ids = kept.select("vid")
    start = base.select("vid", F.col("b").alias("rank"))
    ranks = iterate_to_convergence(ids, Edges(graph_shares(pruned)), start, base, reset, tolerance)
    positive = ranks.where(F.col("rank") > 0)
    total = positive.agg(F.sum("rank"))
    scored = positive.select("vid", (F.col("rank") / total.scalar()).alias("score"))
    return kept.join(scored, "vid").select("vid", "title", "score")


# ----------------------------------------------------------------------------
# Resumable runs: state written after every round
# ----------------------------------------------------------------------------


def _last_round(spark: SparkSession, state_dir: str) -> int:
    done = read_if_present(spark, f"{state_dir}/progress")
    if done is None:
        return 0
    return done.agg(F.max("round_no")).first()[0] or 0


def _record_round(spark: SparkSession, state_dir: str, round_no: int) -> None:
    spark.createDataFrame([(round_no,)], "round_no int").write.mode("append").parquet(
        f"{state_dir}/progress"
    )


def _fingerprint(edges: Edges, reset: float) -> str:
    """Tells whether a saved state belongs to these edges and this reset value."""
    ends = edges.table.columns[:2]
    row = edges.table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*ends))).first()
    return f"{row[0]} edges, {row[1]}, reset {reset}"


def _check_input(spark: SparkSession, state_dir: str, fingerprint: str) -> None:
    """Record what a state folder belongs to, or refuse it for another input."""
    stored = read_if_present(spark, f"{state_dir}/input")
    if stored is None:
        spark.createDataFrame([(fingerprint,)], "fingerprint string").write.parquet(f"{state_dir}/input")
    elif stored.first()[0] != fingerprint:
        raise ValueError(f"{state_dir} holds the ranks of other edges or another reset value")


def resumable_rounds(
    spark: SparkSession,
    state_dir: str,
    initial: DataFrame,
    step,
    iterations: int,
    stop_after: int | None = None,
    fingerprint: str = "",
) -> DataFrame:
    """Apply ``step`` ``iterations`` times, persisting ranks after every round.

    Ranks of round k are written to ``state_dir/round=k`` and then k is
    appended to ``state_dir/progress``; a restart reads the last recorded
    round and continues from its ranks. ``stop_after`` ends the run early
    after that many rounds of this call, as a stop would. Returns the
    ranks of the last completed round. A folder whose run had another
    ``fingerprint`` is refused.
    """
    done = min(_last_round(spark, state_dir), iterations)
    _check_input(spark, state_dir, fingerprint)
    if done > 0:
        ranks = spark.read.parquet(f"{state_dir}/round={done}")
    else:
        ranks = initial
    ran = 0
    while done < iterations:
        if stop_after is not None and ran >= stop_after:
            break
        ranks = step(ranks)
        done += 1
        ranks.write.mode("overwrite").parquet(f"{state_dir}/round={done}")
        _record_round(spark, state_dir, done)
        ranks = spark.read.parquet(f"{state_dir}/round={done}")
        ran += 1
    return ranks


def link_pagerank_resumable(
    spark: SparkSession,
    distinct_pairs: DataFrame,
    state_dir: str,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    stop_after: int | None = None,
) -> DataFrame:
    """Link PageRank whose every round is persisted under ``state_dir``."""
    edges = link_edges(distinct_pairs)
    return resumable_rounds(
        spark,
        state_dir,
        link_initial_ranks(edges),
        lambda r: link_round(edges, r, reset),
        iterations,
        stop_after,
        _fingerprint(edges, reset),
    )


def graph_pagerank_resumable(
    spark: SparkSession,
    kept: DataFrame,
    pruned: DataFrame,
    state_dir: str,
    iterations: int = ITERATIONS,
    reset: float = RESET,
    stop_after: int | None = None,
) -> DataFrame:
    """Graph PageRank whose unscaled ranks are persisted every round; rescaled once at the end."""
    ids = materialize(kept.select("vid"), "vid")
    edges = graph_edges(pruned)
    unscaled = resumable_rounds(
        spark,
        state_dir,
        ids.withColumn("rank", F.lit(1.0)),
        lambda r: _spread_round(ids, edges, r, None, reset),
        iterations,
        stop_after,
        _fingerprint(edges, reset),
    )
    return unscaled
