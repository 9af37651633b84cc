"""Whole jobs on a small data folder, against plain Python. All rows are made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from tallyrank.plans import graph, links, text
from tallyrank.sources.tables import ARTICLE_DUMP, CORPUS_LINES, TITLE_LISTS

FIRST, LATER = (dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc), dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc))
ARTICLES = [
    (FIRST, 1, "Main Index", ["Beta", "Beta", "Gamma Ray", "Nowhere", "main index"]),
    (FIRST, 2, "Beta", ["Main Index", "gammaray"]),
    (FIRST, 3, "Gamma Ray", ["Main Index"]),
    (FIRST, 4, "Delta", ["Beta", "Main Index", "Echo"]),
    (FIRST, 5, "Echo", []),
    (FIRST, 6, "", ["Echo", "Beta"]),
    (LATER, 2, "Beta", ["Echo", "Foxtrot", "Foxtrot"]),
    (LATER, 7, "Foxtrot", ["Main Index", "Delta"]),
]
LATEST = [a for a in ARTICLES if a[:2] != (FIRST, 2)]
LISTED = {"Beta", "Echo", "main index", "Foxtrot "}
LINES = ["a b a", None, "", " b\ta  b", "c"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    dump = [
        ("d.tsv", n, f"{i}\t{title}\t-\t<p/>" + "".join(f"<target>{t}</target>" for t in targets), time)
        for n, (time, i, title, targets) in enumerate(ARTICLES, 1)
    ]
    listed = [("universities", n, t) for n, t in enumerate(sorted(LISTED))] + [("battles", 1, "Delta")]
    lines = [("p", n, line, FIRST, FIRST) for n, line in enumerate(LINES)]
    for name, rows, schema in (
        ("article_dump", dump, ARTICLE_DUMP), ("title_lists", listed, TITLE_LISTS), ("corpus_lines", lines, CORPUS_LINES)
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def key(title):
    return title.lower().replace(" ", "")


def vid(title):
    value = 0
    for c in key(title):
        value = (31 * value + ord(c)) % 2**32
    return value - 2**32 if value >= 2**31 else value


def link_ranks(articles, rounds=5):
    pairs = {(title, t) for _, _, title, targets in articles for t in targets}
    out = Counter(s for s, _ in pairs)
    ranks = dict.fromkeys(out, 1.0)
    for _ in range(rounds):
        sums = Counter()
        for s, t in pairs:
            if s in ranks:
                sums[t] += ranks[s] / out[s]
        ranks = {t: 0.15 + 0.85 * x for t, x in sums.items()}
    return ranks


def graph_ranks(articles, rounds=5, seeds=None):
    """Ranks by page key; with ``seeds`` they restart there only and sum to 1."""
    kept = {key(title) for _, _, title, _ in articles if title}
    edges = [(key(s), key(t)) for _, _, s, targets in articles for t in targets if key(s) in kept and key(t) in kept]
    out = Counter(s for s, _ in edges)
    base = {v: 0.15 * (seeds is None or v in seeds) for v in kept}
    ranks = dict.fromkeys(kept, 1.0)
    for _ in range(rounds):
        new = dict(base)
        for s, t in edges:
            new[t] += 0.85 * ranks[s] / out[s]
        ranks = new
    scale = (len(kept) if seeds is None else 1) / sum(ranks.values())
    return {v: r * scale for v, r in ranks.items() if r > 1e-12}


def test_graph_rankings(spark, folder):
    ranks = graph_ranks(ARTICLES)
    by_key = graph.top_pages_graph_by_key(spark, folder).collect()
    assert {r["page_key"]: r["rank"] for r in by_key} == pytest.approx(ranks)
    latest = graph.top_pages_graph_latest(spark, folder).collect()
    assert {key(r["title"]): r["rank"] for r in latest} == pytest.approx(graph_ranks(LATEST))
    listed = graph.top_pages_in_list(spark, folder).collect()
    assert [r["title"] for r in listed] == sorted(["Beta", "Echo"], key=lambda t: -ranks[key(t)])
    assert [r["rank"] for r in listed] == pytest.approx(sorted((ranks["beta"], ranks["echo"]), reverse=True))
    battles = graph.top_pages_in_list(spark, folder, list_name="battles").collect()
    assert [r["title"] for r in battles] == ["Delta"]


def test_both_rankings_side_by_side(spark, folder):
    link, page = link_ranks(ARTICLES), graph_ranks(ARTICLES)
    rows = {r["title"]: (r["link_rank"], r["graph_rank"]) for r in graph.compare_pageranks(spark, folder).collect()}
    assert set(rows) == {title for _, _, title, _ in ARTICLES if title}
    for title, (one, two) in rows.items():
        assert one == (pytest.approx(link[title]) if title in link else None)
        assert two == pytest.approx(page[key(title)])
    listed = {r["title"]: r["rank"] for r in graph.top_pages_link_in_list(spark, folder).collect()}
    assert listed == pytest.approx({t: r for t, r in link.items() if t in LISTED})


def test_rank_change_between_snapshots(spark, folder):
    before, after = graph_ranks([a for a in ARTICLES if a[0] == FIRST]), graph_ranks(LATEST)
    rows = {r["vid"]: tuple(r)[1:] for r in graph.rank_change_between_snapshots(spark, folder).collect()}
    assert set(rows) == {vid(k) for k in before | after}
    for k in before | after:
        for got, want in zip(rows[vid(k)], (before.get(k), after.get(k)), strict=True):
            assert got == (None if want is None else pytest.approx(want))


def test_rankings_in_the_limit(spark, folder):
    converged = {key(r["title"]): r["rank"] for r in graph.pagerank_graph_converged(spark, folder).collect()}
    assert converged == pytest.approx(graph_ranks(ARTICLES, 300), rel=1e-6)
    close = {key(r["title"]): r["score"] for r in graph.personalized_pagerank_list(spark, folder).collect()}
    assert close == pytest.approx(graph_ranks(ARTICLES, 300, {"beta", "echo"}), rel=1e-6)


def test_words_and_targets(spark, folder):
    assert [tuple(r) for r in text.top_words(spark, folder).collect()] == [("a", 3), ("b", 3), ("c", 1)]
    assert [tuple(r) for r in text.top_bigrams(spark, folder).collect()] == [("a b", 2), ("b a", 2)]
    tokens = {tuple(r)[1:] for r in text.whitespace_tokens(spark, folder).collect()}
    assert tokens == {(0, 1, "a"), (0, 2, "b"), (0, 3, "a"), (3, 1, "b"), (3, 2, "a"), (3, 3, "b"), (4, 1, "c")}
    targets = {t for *_, targets in ARTICLES for t in targets}
    assert links.approx_distinct_link_targets(spark, folder).first()[0] == len(targets)
