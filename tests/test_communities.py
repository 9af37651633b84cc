"""Communities against the moves of one node at a time, written in plain Python."""

import collections
import itertools
import random

import pytest

from tallyrank.operators.communities import communities, modularity
from tallyrank.plans.graph import page_communities, page_graph
from tallyrank.plans.links import articles


def quality(division, links):
    m = sum(n for _, _, n in links)
    inside = sum(n for a, b, n in links if division[a] == division[b])
    ends = collections.Counter()
    for a, b, n in links:
        ends[division[a]] += n
        ends[division[b]] += n
    return inside / m - sum((e / (2 * m)) ** 2 for e in ends.values())


def one_by_one(links):
    """The division found by moving node after node while the modularity rises, then whole communities."""
    division = {v: v for a, b, _ in links for v in (a, b)}
    m = sum(n for _, _, n in links)
    while True:
        near, degree = collections.defaultdict(collections.Counter), collections.Counter()
        for a, b, n in links:
            degree[a] += n
            degree[b] += n
            if a != b:
                near[a][b] += n
                near[b][a] += n
        place, total, changed, moving = {v: v for v in degree}, dict(degree), False, True
        while moving:
            moving = False
            for v in sorted(degree):
                to = collections.Counter({place[v]: 0})
                for other, n in near[v].items():
                    to[place[other]] += n
                total[place[v]] -= degree[v]
                gain = {c: n - degree[v] * total[c] / (2 * m) for c, n in to.items()}
                best = max(gain, key=lambda c: (gain[c], -c))
                if gain[best] > gain[place[v]] + 1e-9:
                    place[v], moving, changed = best, True, True
                total[place[v]] += degree[v]
        if not changed:
            return division
        division = {v: place[c] for v, c in division.items()}
        links = [(place[a], place[b], n) for a, b, n in links]


def divided(spark, links, nodes=None):
    nodes = nodes or sorted({v for a, b, _ in links for v in (a, b)})
    vertices = spark.createDataFrame([(v,) for v in nodes], "vid long")
    edges = spark.createDataFrame(links, "src long, dst long, n long")
    return {r["node"]: r["community"] for r in communities(vertices, edges).collect()}


def test_cliques_in_a_ring(spark):
    links = [(10 * i + a, 10 * i + b, 1) for i in range(6) for a, b in itertools.combinations(range(5), 2)]
    links += [(10 * i, (10 * i + 10) % 60, 1) for i in range(6)]
    assert divided(spark, links) == {10 * i + a: 10 * i for i in range(6) for a in range(5)}


def test_as_good_as_single_moves_in_any_order(spark):
    dice = random.Random(5)
    links = []
    for _ in range(900):
        a = dice.randrange(150)
        b = dice.randrange(150) if dice.random() < 0.3 else a // 25 * 25 + dice.randrange(25)
        if a != b:
            links.append((a, b, dice.randint(1, 3)))
    found = divided(spark, links)
    assert quality(found, links) >= 0.9 * quality(one_by_one(links), links)
    assert all(found[c] == c and c <= v for v, c in found.items())
    turned = [(b, a, n) for a, b, n in links]
    dice.shuffle(turned)
    assert divided(spark, turned) == found


def test_a_path_numbered_in_order(spark):
    links = [(i, i + 1, 1) for i in range(5000)]
    assert quality(divided(spark, links), links) > 0.9


def test_odd_nodes_and_edges(spark):
    links = [(1, 2, 1), (2, 1, 1), (3, 3, 7), (None, 4, 1), (4, None, 1)]
    assert divided(spark, links, [1, 2, 3, 4, 5, 5]) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert divided(spark, [], [1, 2]) == {1: 1, 2: 2}


def test_modularity(spark):
    links = [(1, 2, 2), (2, 3, 1), (3, 4, 1), (4, 4, 9)]
    edges = spark.createDataFrame(links, "a long, b long, n long")
    division = {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    row = modularity(spark.createDataFrame(list(division.items()), "v long, c long"), edges).first()
    assert row["modularity"] == pytest.approx(quality(division, links[:3])) and row["n_communities"] == 3
    row = modularity(spark.createDataFrame([(1, 1)], "v long, c long"), edges.where("n > 9")).first()
    assert (row["modularity"], row["n_communities"]) == (None, 1)


def test_communities_of_pages(spark, sf001, scratch):
    found = {r["vid"]: r["community"] for r in page_communities(spark, sf001, stats=f"{scratch}/stats").collect()}
    graph = page_graph(articles(spark, sf001))
    assert found.keys() == {r["vid"] for r in graph.kept.collect()}
    links = [tuple(r) for r in graph.pruned.where("src_vid != dst_vid").collect()]
    stats = spark.read.parquet(f"{scratch}/stats").first()
    assert stats["modularity"] == pytest.approx(quality(found, links))
    assert stats["n_communities"] == len(set(found.values()))
    assert stats["modularity"] >= 0.9 * quality(one_by_one(links), links)
