"""Strongly connected components and regions against a plain search."""

import random

import pytest

from tallyrank.operators.regions import link_regions, strong_components


def _reach(links, start):
    seen, left = {start}, [start]
    while left:
        node = left.pop()
        for other in links.get(node, ()):
            if other not in seen:
                seen.add(other)
                left.append(other)
    return seen


def _plain(nodes, links):
    ahead = {}
    for a, b in links:
        ahead.setdefault(a, set()).add(b)
    reach = {n: _reach(ahead, n) for n in nodes}
    component = {n: min(m for m in reach[n] if n in reach[m]) for n in nodes}
    members = {}
    for n, c in component.items():
        members.setdefault(c, set()).add(n)
    core = min(members, key=lambda c: (-len(members[c]), c))
    region = {
        n: "core" if component[n] == core else "in" if core in reach[n] else "out" if n in reach[core] else "other"
        for n in nodes
    }
    return {(n, component[n], region[n]) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_regions_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    nodes = range(-30, 60)
    links = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(100 + 15 * seed)]
    links += [(40 + i, 41 + i) for i in range(8)] + [(48, 40), (7, 7), (7, 7)]
    vertices = spark.createDataFrame([(n,) for n in nodes], "vid long")
    edges = spark.createDataFrame(links, "src_vid long, dst_vid long")
    got = {tuple(r) for r in link_regions(vertices, edges).collect()}
    assert got == _plain(nodes, links)
    swapped = {"in": "out", "out": "in"}
    back = link_regions(vertices, edges.select("dst_vid", "src_vid")).collect()
    assert {(n, c, swapped.get(r, r)) for n, c, r in back} == got


def test_a_long_chain_has_no_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert strong_components(chain).collect() == []


def test_regions_without_links(spark):
    none = spark.createDataFrame([], "a long, b long")
    assert link_regions(spark.createDataFrame([(4,), (3,)], "vid long"), none).orderBy("node").collect() == [
        (3, 3, "core"), (4, 4, "other")
    ]
    assert link_regions(none.select("a"), none).collect() == []
