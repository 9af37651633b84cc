import random

import pytest
from pyspark.sql import functions as F

from tallyrank.operators import graph as G
from tallyrank.operators import links as L
from tallyrank.operators import pagerank as PR
from tallyrank.operators import ranking
from tallyrank.operators.traversal import shortest_hops, weakly_connected_components
from tallyrank.plans.graph import page_graph
from tallyrank.sources.articles import read_articles

FIVE_ARTICLES = [
    "1\tAlpha\t-\t<target>Beta</target><target>Beta</target><target>Gamma Ray</target><target>Missing</target>",
    "2\tBeta\t-\t<target>gammaray</target><target>Alpha</target>",
    "3\tGamma Ray\t-\t<target>Alpha</target><target>Gamma Ray</target>",
    "4\tDelta\t-\t<target>Alpha</target><target>Echo</target>",
    "5\tEcho\t-\t<p>no links</p>",
    "a line with no tab",
]

LINK_RANKS = {
    1: {"Alpha": 1.425, "Beta": 0.433333333, "Gamma Ray": 0.858333333, "Echo": 0.575, "Missing": 0.433333333, "gammaray": 0.575},
    2: {"Alpha": 0.698958333, "Beta": 0.55375, "Gamma Ray": 0.918541667, "Missing": 0.55375, "gammaray": 0.334166667},
    5: {"Alpha": 0.597697011, "Beta": 0.323327482, "Gamma Ray": 0.613864399, "Missing": 0.323327482, "gammaray": 0.307160093},
}
GRAPH_RANKS = {
    1: {"Alpha": 1.716867470, "Beta": 0.863453815, "Gamma Ray": 1.546184739, "Delta": 0.180722892, "Echo": 0.692771084},
    5: {"Alpha": 1.556927814, "Beta": 1.059475111, "Gamma Ray": 1.903557484, "Delta": 0.197954470, "Echo": 0.282085120},
}


@pytest.fixture()
def five(spark):
    dump = spark.createDataFrame(
        [("d.tsv", i + 1, x) for i, x in enumerate(FIVE_ARTICLES)], "path string, line_no long, line string"
    ).withColumn("dumped_at", F.lit("2026-10-15 03:00:00").cast("timestamp"))
    return read_articles(dump)


def close(got, want, tol=1e-8):
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < tol, (k, got[k], v)


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_link_pagerank_fixture(spark, five, rounds):
    ranks = PR.link_pagerank(L.distinct_links(L.extract_links(five)), rounds)
    close({r["title"]: r["rank"] for r in ranks.collect()}, LINK_RANKS[rounds])


@pytest.mark.parametrize("rounds", [1, 5])
def test_graph_pagerank_fixture(spark, five, rounds):
    g = page_graph(five)
    ranks = PR.graph_pagerank(g.kept, g.pruned, rounds)
    close({r["title"]: r["rank"] for r in ranks.collect()}, GRAPH_RANKS[rounds])


def test_graph_by_key_agrees_without_collisions(spark, five):
    g = page_graph(five, key="page_key")
    ranks = PR.graph_pagerank(g.kept, g.pruned, 5)
    close({r["title"]: r["rank"] for r in ranks.collect()}, GRAPH_RANKS[5])


def test_counts_and_rounds(spark, five):
    links = L.extract_links(five)
    stats = L.link_stats(five, links).first().asDict()
    assert stats == {"n_articles": 5, "n_sources": 4, "n_links": 10, "n_distinct_links": 9}
    per_round = PR.link_pagerank_by_round(L.distinct_links(links), 5).groupBy("round_no").count()
    assert sorted((r[0], r[1]) for r in per_round.collect()) == [(1, 6), (2, 5), (3, 5), (4, 5), (5, 5)]
    edges = G.keyed_edges(L.link_pairs(five))
    g = page_graph(five)
    gs = G.graph_stats(five, edges, g.kept, g.pruned).first().asDict()
    assert gs == {"n_articles": 5, "n_raw_vertices": 5, "n_raw_edges": 10, "n_vertices": 5, "n_edges": 9, "n_triplets": 9}
    built = G.build_graph(G.keyed_vertices(five), edges)
    assert built.count() == 6 and built.where("n_titles = 0").count() == 1


def test_allow_list(spark, five):
    g = page_graph(five)
    ranks = PR.graph_pagerank(g.kept, g.pruned, 5)
    listed = spark.createDataFrame([("Beta",), ("Echo",), ("gamma ray",), ("Missing",)], "title string")
    eligible = ranking.top_eligible(ranks, 5, 9)
    got = [r["title"] for r in ranking.top_ranked(ranking.in_title_list(eligible, listed), 100).collect()]
    assert got == ["Beta", "Echo"]


def test_top_eligible_cut(spark):
    ranked = spark.createDataFrame([(i, f"t{i}", float(i)) for i in range(50)], "vid long, title string, rank double")
    got = sorted(r["vid"] for r in ranking.top_eligible(ranked.repartition(7), 50, 12).collect())
    assert got == list(range(38, 50))


def ring(spark, n):
    kept = spark.createDataFrame([(i, f"p{i}") for i in range(n)], "vid long, title string")
    pruned = spark.createDataFrame([(i, (i + 1) % n, 1) for i in range(n)], "src_vid long, dst_vid long, multiplicity long")
    return kept, pruned


def test_ring_ranks_one(spark):
    kept, pruned = ring(spark, 6)
    ranks = PR.graph_pagerank(kept, pruned, 5).collect()
    assert all(abs(r["rank"] - 1.0) < 1e-12 for r in ranks)
    converged = PR.graph_pagerank_converged(kept, pruned).collect()
    assert all(abs(r["rank"] - 1.0) < 1e-9 for r in converged)


def solve_exact(n, edges, base):
    import numpy as np

    out = np.zeros(n)
    for s, _, m in edges:
        out[s] += m
    a = np.eye(n)
    for s, d, m in edges:
        a[d, s] -= 0.85 * m / out[s]
    return np.linalg.solve(a, np.array(base))


def test_converged_and_personalized_match_linear_solve(spark):
    edges = [(0, 1, 2), (1, 2, 1), (2, 0, 1), (2, 3, 1), (3, 3, 1), (4, 0, 1), (1, 5, 1)]
    n = 6
    kept = spark.createDataFrame([(i, f"p{i}") for i in range(n)], "vid long, title string")
    pruned = spark.createDataFrame(edges, "src_vid long, dst_vid long, multiplicity long")
    exact = solve_exact(n, edges, [0.15] * n)
    exact = exact * n / exact.sum()
    got = {r["vid"]: r["rank"] for r in PR.graph_pagerank_converged(kept, pruned).collect()}
    for v in range(n):
        assert abs(got[v] - exact[v]) / exact[v] < 1e-6
    seeds = spark.createDataFrame([(1,)], "vid long")
    p = solve_exact(n, edges, [0, 0.15, 0, 0, 0, 0])
    reach = {v for v in range(n) if p[v] > 0}
    scores = {r["vid"]: r["score"] for r in PR.personalized_pagerank(kept, pruned, seeds).collect()}
    assert set(scores) == reach == {0, 1, 2, 3, 5}
    for v in reach:
        assert abs(scores[v] - p[v] / p.sum()) / (p[v] / p.sum()) < 1e-6


def test_resume_matches_uninterrupted(spark, five, scratch):
    pairs = L.distinct_links(L.extract_links(five))
    PR.link_pagerank_resumable(spark, pairs, f"{scratch}/link", stop_after=2)
    resumed = PR.link_pagerank_resumable(spark, pairs, f"{scratch}/link")
    close({r["title"]: r["rank"] for r in resumed.collect()}, LINK_RANKS[5])
    g = page_graph(five)
    PR.graph_pagerank_resumable(spark, g.kept, g.pruned, f"{scratch}/graph", stop_after=3)
    unscaled = PR.graph_pagerank_resumable(spark, g.kept, g.pruned, f"{scratch}/graph")
    final = PR.with_titles(PR.scaled_to_count(unscaled), g.kept)
    close({r["title"]: r["rank"] for r in final.collect()}, GRAPH_RANKS[5])


def test_components_and_hops(spark):
    kept = spark.createDataFrame([(i, f"p{i}") for i in [1, 2, 3, 4, 5, 6, 7]], "vid long, title string")
    pruned = spark.createDataFrame(
        [(2, 1, 1), (3, 2, 1), (4, 3, 1), (6, 5, 1), (7, 7, 2)], "src_vid long, dst_vid long, multiplicity long"
    )
    comp = {r["vid"]: r["component"] for r in weakly_connected_components(kept, pruned).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    start = spark.createDataFrame([(4,)], "vid long")
    hops = {r["vid"]: r["hops"] for r in shortest_hops(kept, pruned, start).collect()}
    assert hops == {4: 0, 3: 1, 2: 2, 1: 3}
    missing = spark.createDataFrame([(99,)], "vid long")
    assert shortest_hops(kept, pruned, missing).count() == 0


def test_hops_along_a_path_with_shortcuts_back(spark):
    ends = [(i, i + 1) for i in range(12)] + [(i, i // 2) for i in range(12)] + [(3, 20), (20, 21)]
    kept = spark.range(30).withColumnRenamed("id", "vid")
    pruned = spark.createDataFrame(ends, "src_vid long, dst_vid long")
    rows = shortest_hops(kept, pruned, spark.createDataFrame([(0,)], "vid long")).collect()
    assert sorted(rows) == [(i, i) for i in range(13)] + [(20, 4), (21, 5)]


def test_graph_round_has_one_shuffle(spark, five):
    g = page_graph(five)
    ranks = PR.graph_pagerank_unscaled(g.kept, g.pruned, 3)
    ranks.write.format("noop").mode("overwrite").save()
    plan = ranks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_settled_pages_send_nothing(spark):
    pruned = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "src_vid long, dst_vid long, multiplicity long")
    loops = spark.sql("SELECT id, id, cast(null AS double) FROM range(1, 3)")
    edges = PR.stored_edges(PR.graph_shares(pruned).union(loops))
    state = spark.createDataFrame([(1, 1.0, 0.5), (2, 1.0, 1e-12)], "vid long, rank double, change double")
    rows = {r["vid"]: (r["rank"], r["change"]) for r in PR._change_round(edges, state, 0.15, 1e-9).collect()}
    # Page 1 takes up its change and sends 0.85 of it; that of page 2 is too small and waits.
    assert rows == {1: (1.5, 0.0), 2: (1.0, pytest.approx(0.425 + 1e-12, rel=1e-14))}


def test_a_source_with_most_links_is_spread_over_the_partitions(spark):
    links = [("", f"t{i}") for i in range(400)] + [(f"t{i}", f"t{i + 1}") for i in range(40)] + [("t1", "")]
    pairs = spark.createDataFrame(links, "src string, dst string")
    edges = PR.link_edges(pairs)
    assert [r["src"] for r in edges.heavy_sources.collect()] == [""]
    sizes = [r["count"] for r in edges.heavy.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200
    ranks = {v: 1.0 for v, _ in links}
    out = {v: sum(s == v for s, _ in links) for v in ranks}
    for _ in range(3):
        sums = {}
        for s, d in links:
            if s in ranks:
                sums[d] = sums.get(d, 0.0) + ranks[s] / out[s]
        ranks = {v: 0.15 + 0.85 * x for v, x in sums.items()}
    close({r["title"]: r["rank"] for r in PR.link_pagerank(pairs, 3).collect()}, ranks)


def test_link_ranks_in_the_limit(spark):
    # c-d is a cycle that leads to e and f; a and b lie before it, and g links to itself.
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", "f"), ("g", "g"), ("a", "c")]
    ranks = PR.link_pagerank_converged(spark.createDataFrame(links, "src string, dst string"))
    # c = 0.15 + 0.85 d / 2 and d = 0.15 + 0.85 c
    c = (0.15 + 0.425 * 0.15) / (1 - 0.425 * 0.85)
    d = 0.15 + 0.85 * c
    e = 0.15 + 0.425 * d
    close({r["title"]: r["rank"] for r in ranks.collect()}, {"c": c, "d": d, "e": e, "f": 0.15 + 0.85 * e, "g": 1.0}, 1e-6)
    none = PR.link_pagerank_converged(spark.createDataFrame([("a", "b")], "src string, dst string"))
    assert none.count() == 0


def jobs_for(spark, links, group):
    """The surviving pages of some links, and how many Spark jobs finding them took."""
    context = spark.sparkContext
    context.setJobGroup(group, "surviving pages")
    try:
        found = PR.surviving_pages(spark.createDataFrame(links, "src string, dst string")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return {r["title"] for r in found}, len(context.statusTracker().getJobIdsForGroup(group))


def test_surviving_pages_equal_endless_rounds(spark):
    dice = random.Random(3)
    links = sorted({(f"p{dice.randrange(70)}", f"p{dice.randrange(70)}") for _ in range(62)})
    alive = {dst for _, dst in links}
    for _ in range(70):
        alive = {dst for src, dst in links if src in alive}
    assert 0 < len(alive) < len({dst for _, dst in links})
    assert jobs_for(spark, links, "random")[0] == alive


def test_long_chains_take_few_jobs(spark):
    def chain(length):
        return [(f"c{i}", f"c{i + 1}") for i in range(length)] + [("a", "b"), ("b", "a"), ("b", "end")]

    survivors, few = jobs_for(spark, chain(20), "short")
    assert survivors == {"a", "b", "end"}
    survivors, more = jobs_for(spark, chain(400), "long")
    assert survivors == {"a", "b", "end"}
    assert more < 2 * few
