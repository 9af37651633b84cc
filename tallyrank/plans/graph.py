"""Page-graph and ranking jobs over a data folder.

The graph: vertices are page ids (32-bit title hashes, or the normalised
title itself with ``key="page_key"``) carrying a non-empty article title;
edges are link occurrences between kept vertices, aggregated into
multiplicities. The whole-graph report ranks the given dump anew each time;
the allow-list report reuses the last ranking of its data folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import graph as G
from tallyrank.operators import links as L
from tallyrank.operators import pagerank as PR
from tallyrank.operators import communities, neighbourhoods, ranking, regions, search, sketches, snapshots, traversal
from tallyrank.operators.joins import bounded_broadcast
from tallyrank.plans import links as links_sql
from tallyrank.plans.links import articles, merge_snapshots
from tallyrank.session import work_folder
from tallyrank.sources.articles import read_articles, read_dump_files
from tallyrank.sources.sinks import write_rank_report, write_table
from tallyrank.sources.tables import read_table
from tallyrank.sources.text import read_title_list, title_set

TOP_K = 100
ALLOW_LIST = "universities"
START_TITLE = "Main Index"


@dataclass
class PageGraph:
    kept: DataFrame  # vid, title
    pruned: DataFrame  # src_vid, dst_vid, multiplicity


def page_graph(article_rows: DataFrame, key: str = "hash32") -> PageGraph:
    """Kept vertices and pruned edges, each materialised once.

    The kept vertices are checkpointed first and the edge pruning reads
    them, so the dump is parsed twice in all (titles, then links), however
    many rounds of ranking follow.
    """
    vertices = G.keyed_vertices(article_rows, key)
    edges = G.article_edges(article_rows, key)
    kept = PR.materialize(G.kept_vertices(vertices))
    return PageGraph(kept, PR.materialize(G.prune_graph(kept, edges)))


def _graph(spark: SparkSession, data_dir: str, key: str = "hash32") -> PageGraph:
    return page_graph(articles(spark, data_dir), key)


# ---------------------------------------------------------------- graph build


def page_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.page_vertices(articles(spark, data_dir))


def page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.page_keys(articles(spark, data_dir))


def page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.page_edges(L.extract_links(articles(spark, data_dir)))


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return G.build_graph(G.keyed_vertices(a), G.keyed_edges(L.extract_links(a)))


def prune_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).pruned


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return G.graph_triplets(g.kept, g.pruned)


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return _stats_of(a, page_graph(a))


def _stats_of(article_rows: DataFrame, g: PageGraph) -> DataFrame:
    return G.graph_stats(article_rows, G.keyed_edges(L.extract_links(article_rows)), g.kept, g.pruned)


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return G.out_degree_distribution(g.kept, g.pruned)


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.reciprocal_links(_graph(spark, data_dir).pruned)


def title_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return G.title_hash_collisions(a, L.extract_links(a))


def title_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title-list entry checked against article titles, exactly and by page key.

    The article titles are first semi-joined with the (size-checked,
    broadcast) list, so only matching titles reach the final joins.
    """
    a = articles(spark, data_dir)
    lists = read_table(spark, data_dir, "title_lists").withColumn("k", G.page_key(F.col("title")))
    wanted_titles = bounded_broadcast(lists.select("title").distinct())
    wanted_keys = bounded_broadcast(lists.select("k").distinct())
    exact = (
        a.select("title").join(wanted_titles, "title", "left_semi").distinct()
        .withColumn("exact_match", F.lit(True))
    )
    keys = (
        a.where(F.col("title") != "")
        .select(G.page_key(F.col("title")).alias("k"))
        .join(wanted_keys, "k", "left_semi")
        .distinct()
        .withColumn("key_match", F.lit(True))
    )
    return (
        lists.join(exact, "title", "left")
        .join(keys, "k", "left")
        .select(
            "list_name",
            "line_no",
            "title",
            F.coalesce(F.col("exact_match"), F.lit(False)).alias("exact_match"),
            (F.coalesce(F.col("key_match"), F.lit(False)) & (F.col("title") != "")).alias("key_match"),
        )
    )


def weakly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return traversal.weakly_connected_components(g.kept, g.pruned)


def shortest_link_distance(spark: SparkSession, data_dir: str, start_title: str = START_TITLE) -> DataFrame:
    g = _graph(spark, data_dir)
    start = spark.range(1).select(G.page_id(F.lit(start_title)).alias("vid"))
    return traversal.shortest_hops(g.kept, g.pruned, start)


def link_graph_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid, component, region: the largest group of pages that reach each other, and what lies around it."""
    return _measured(spark, data_dir, regions.link_regions)


def page_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid, n_reaching_estimate, closeness_estimate: how many pages lead to each page, and in how few clicks."""
    return _measured(spark, data_dir, neighbourhoods.closeness)


def page_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid, n_neighbours, n_triangles, clustering: how closely the surroundings of each page are linked."""
    return _measured(spark, data_dir, neighbourhoods.clustering)


def page_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid, core: how deep each page lies in the densely linked heart of the graph."""
    return _measured(spark, data_dir, neighbourhoods.core_numbers)


def page_communities(spark: SparkSession, data_dir: str, stats: str | None = None) -> DataFrame:
    """vid, community: pages that link mostly among themselves, named after the smallest id.

    How clear-cut the division is (modularity) and its number of communities
    are written to ``stats``, or to a new work folder.
    """
    g = _graph(spark, data_dir)
    found = PR.cut_lineage(communities.communities(g.kept.select("vid"), g.pruned))
    write_table(communities.modularity(found, g.pruned), stats or work_folder(spark, "community-stats"))
    return found.withColumnRenamed("node", "vid")


def _measured(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    g = _graph(spark, data_dir)
    return measure(g.kept.select("vid"), g.pruned.select("src_vid", "dst_vid")).withColumnRenamed("node", "vid")


# ---------------------------------------------------------------- link ranking


def _distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_links(L.extract_links(articles(spark, data_dir)))


def pagerank_link_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    ranks = PR.link_pagerank(_distinct_pairs(spark, data_dir))
    if output is not None:
        write_table(ranks, output)
    return ranks


def pagerank_link_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.link_pagerank_by_round(_distinct_pairs(spark, data_dir))


def ranks_per_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        PR.link_pagerank_by_round(_distinct_pairs(spark, data_dir))
        .groupBy("round_no")
        .agg(F.count(F.lit(1)).alias("n_ranked"))
    )


def link_pagerank_converged(spark: SparkSession, data_dir: str, stats: str | None = None) -> DataFrame:
    """Link ranks after endless rounds.

    The number of pages that keep a rank is written to ``stats``, or to a new work folder.
    """
    ranks = PR.link_pagerank_converged(_distinct_pairs(spark, data_dir))
    write_table(ranks.agg(F.count("*").alias("n_surviving")), stats or work_folder(spark, "surviving-pages"))
    return ranks


def top_pages_link(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    stats: str | None = None,
    quarantine_path: str | None = None,
    iterations: int = PR.ITERATIONS,
    k: int = TOP_K,
) -> DataFrame:
    """The k highest titles by link PageRank.

    Malformed dump lines go to ``quarantine_path``, or a new work folder.
    Optionally writes the report lines and the one-row link statistics
    (articles, linking titles, links, distinct links).
    """
    a = articles(spark, data_dir, quarantine_path or work_folder(spark, "quarantine"))
    links = L.extract_links(a)
    if stats is not None:
        write_table(L.link_stats(a, links), stats)
    top = ranking.top_ranked(PR.link_pagerank(L.distinct_links(links), iterations), k)
    if report is not None:
        top = PR.cut_lineage(top)
        write_rank_report(top, report, "link")
    return top


def top_pages_link_in_list(
    spark: SparkSession, data_dir: str, list_name: str = ALLOW_LIST, k: int = TOP_K
) -> DataFrame:
    ranks = PR.link_pagerank(_distinct_pairs(spark, data_dir))
    listed = title_set(read_table(spark, data_dir, "title_lists"), list_name)
    return ranking.top_ranked(ranking.in_title_list(ranks, listed), k)


def pagerank_link_resume(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    state = state_dir or work_folder(spark, "link-pagerank-state")
    return PR.link_pagerank_resumable(spark, _distinct_pairs(spark, data_dir), state, stop_after=stop_after)


# ---------------------------------------------------------------- graph ranking


@dataclass
class RankedGraph:
    graph: PageGraph
    ranks: DataFrame  # vid, title, rank (rescaled)
    n_vertices: int
    n_edges: int


_RANKED: dict[tuple[int, str], RankedGraph] = {}


def rank_graph(g: PageGraph, iterations: int = PR.ITERATIONS) -> RankedGraph:
    ranks, n_vertices = PR.graph_pagerank_counted(g.kept, g.pruned, iterations)
    n_edges = g.pruned.agg(F.coalesce(F.sum("multiplicity"), F.lit(0))).first()[0]
    return RankedGraph(g, ranks, n_vertices, int(n_edges))


def ranked_graph(
    spark: SparkSession,
    data_dir: str,
    reuse: bool = False,
    quarantine_path: str | None = None,
    iterations: int = PR.ITERATIONS,
) -> RankedGraph:
    """The ranked whole graph of a data folder; with ``reuse``, as it was last ranked in this session."""
    slot = (id(spark), data_dir)
    if not reuse or slot not in _RANKED:
        _RANKED[slot] = rank_graph(page_graph(articles(spark, data_dir, quarantine_path)), iterations)
    return _RANKED[slot]


def forget_ranked_graphs() -> None:
    """Drop the ranked graphs kept for reuse."""
    _RANKED.clear()


def _top_graph(r: RankedGraph, k: int = TOP_K) -> DataFrame:
    return ranking.top_ranked(r.ranks, min(k, r.n_edges, r.n_vertices), tie="vid")


def pagerank_graph_all(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    g = _graph(spark, data_dir)
    ranks = PR.graph_pagerank(g.kept, g.pruned)
    if output is not None:
        write_table(ranks, output)
    return ranks


def top_pages_graph(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    stats: str | None = None,
    quarantine_path: str | None = None,
    iterations: int = PR.ITERATIONS,
    k: int = TOP_K,
) -> DataFrame:
    """The k highest pages by graph PageRank.

    Malformed dump lines go to ``quarantine_path``, or a new work folder.
    Optionally writes the report lines and the one-row graph statistics.
    """
    quarantine = quarantine_path or work_folder(spark, "quarantine")
    ranked = ranked_graph(spark, data_dir, quarantine_path=quarantine, iterations=iterations)
    top = _top_graph(ranked, k)
    if stats is not None:
        write_table(_stats_of(articles(spark, data_dir), ranked.graph), stats)
    if report is not None:
        write_rank_report(top, report, "graph")
    return top


def rank_dump_files(
    spark: SparkSession,
    folder: str,
    iterations: int = PR.ITERATIONS,
    k: int = TOP_K,
    reports: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """ranking ('link' or 'graph'), page, title, rank: a dump of plain text files ranked both ways.

    ``page`` is the title in the link ranking and the page id in the graph
    ranking. The reports ``link`` and ``graph`` are written below
    ``reports``, and malformed lines to ``quarantine_path``; each is a new
    work folder unless given.
    """
    reports = reports or work_folder(spark, "rank-reports")
    rows = read_articles(read_dump_files(spark, folder), quarantine_path or work_folder(spark, "quarantine"))
    link = PR.cut_lineage(
        ranking.top_ranked(PR.link_pagerank(L.distinct_links(L.link_pairs(rows)), iterations), k)
    )
    graph = PR.cut_lineage(_top_graph(rank_graph(page_graph(rows), iterations), k))
    write_rank_report(link, f"{reports}/link", "link")
    write_rank_report(graph, f"{reports}/graph", "graph")
    return link.select(F.lit("link").alias("ranking"), F.col("title").alias("page"), "title", "rank").union(
        graph.select(F.lit("graph"), F.col("vid").cast("string"), "title", "rank")
    )


def top_pages_graph_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    top = _top_graph(rank_graph(_graph(spark, data_dir, key="page_key")))
    return top.select(F.col("vid").alias("page_key"), "title", "rank")


def top_pages_in_list(
    spark: SparkSession, data_dir: str, report: str | None = None, list_name: str = ALLOW_LIST, k: int = TOP_K
) -> DataFrame:
    """The k highest listed pages by whole-graph rank, among the top (kept edge count) vertices."""
    listed = title_set(read_table(spark, data_dir, "title_lists"), list_name)
    top = _top_listed(ranked_graph(spark, data_dir, reuse=True), listed, k)
    if report is not None:
        write_rank_report(top, report, "list")
    return top


def _top_listed(r: RankedGraph, listed: DataFrame, k: int) -> DataFrame:
    eligible = ranking.in_title_list(ranking.top_eligible(r.ranks, r.n_vertices, r.n_edges), listed)
    return ranking.top_ranked(eligible, k, tie="vid").select("vid", "title", "rank")


def title_list_reports(
    spark: SparkSession, data_dir: str, lists: Mapping[str, str], k: int = TOP_K, reports: str | None = None
) -> DataFrame:
    """list_name, vid, title, rank: the k highest pages of every title list that is handed in as a text file.

    ``lists`` maps names to files with one title a line, compared exactly. A
    file that cannot be read is an error. One report per list is written below
    ``reports``, or a new work folder, under the list's name.
    """
    reports = reports or work_folder(spark, "list-reports")
    titles = {name: read_title_list(spark, path) for name, path in lists.items()}
    ranked = ranked_graph(spark, data_dir, reuse=True)
    found = []
    for name, listed in titles.items():
        top = PR.cut_lineage(_top_listed(ranked, listed, k))
        write_rank_report(top, f"{reports}/{name}", "list")
        found.append(top.select(F.lit(name).alias("list_name"), "vid", "title", "rank"))
    return reduce(DataFrame.union, found)


def search_articles(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """line_no, vid, title, rank: for each line of the dictionary, the k highest pages with all its words."""
    ranks = ranked_graph(spark, data_dir, reuse=True).ranks.withColumnRenamed("vid", "page")
    pages = articles(spark, data_dir).select(G.page_id(F.col("title")).alias("page"), "title", "xml")
    searches = read_table(spark, data_dir, "dictionary_lines").select(
        F.col("line_no").alias("search"), F.col("line").alias("phrase")
    )
    return search.search(pages, searches, ranks, k).toDF("line_no", "vid", "title", "rank")


def top_pages_graph_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = merge_snapshots(spark, data_dir)
    return _top_graph(rank_graph(page_graph(latest)))


def compare_pageranks(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    link = PR.link_pagerank(L.distinct_links(L.extract_links(a)))
    g = page_graph(a)
    graph_ranks = PR.graph_pagerank(g.kept, g.pruned).select("vid", F.col("rank").alias("graph_rank"))
    titles = a.where(F.col("title") != "").select("title").distinct().withColumn("vid", G.page_id(F.col("title")))
    return (
        titles.join(link.withColumnRenamed("rank", "link_rank"), "title", "left")
        .join(graph_ranks, "vid", "left")
        .select("title", "link_rank", "graph_rank")
    )


def rank_change_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    first = a.agg(F.min("dumped_at"))
    before_rows = a.where(F.col("dumped_at") == first.scalar())
    gb = page_graph(before_rows)
    before = PR.graph_pagerank(gb.kept, gb.pruned).select("vid", F.col("rank").alias("rank_before"))
    ga = page_graph(snapshots.latest_articles(a))
    after = PR.graph_pagerank(ga.kept, ga.pruned).select("vid", F.col("rank").alias("rank_after"))
    return before.join(after, "vid", "full").select("vid", "rank_before", "rank_after")


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank_graph_all(spark, data_dir)
    ps = [round(i / 100, 2) for i in range(1, 100)]
    return sketches.approx_quantiles(ranks, "rank", ps)


def pagerank_graph_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return PR.graph_pagerank_converged(g.kept, g.pruned)


def personalized_pagerank_list(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    listed = title_set(read_table(spark, data_dir, "title_lists"), ALLOW_LIST)
    seeds = g.kept.join(listed, "title", "left_semi").select("vid")
    return PR.personalized_pagerank(g.kept, g.pruned, seeds)


def pagerank_graph_resume(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, stop_after: int | None = None
) -> DataFrame:
    state = state_dir or work_folder(spark, "graph-pagerank-state")
    g = _graph(spark, data_dir)
    unscaled = PR.graph_pagerank_resumable(spark, g.kept, g.pruned, state, stop_after=stop_after)
    ranks = PR.with_titles(PR.rescaled(unscaled)[0], g.kept)
    ranks.write.mode("overwrite").parquet(f"{state}/ranks")
    return spark.read.parquet(f"{state}/ranks")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the jobs above.
# ---------------------------------------------------------------------------


def _hash32_sql(expr: str) -> str:
    """31-multiplier hash of a string expression over its characters (BMP titles)."""
    return f"""(SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
        SELECT CASE WHEN {expr} = '' THEN 0::BIGINT ELSE
               list_reduce(list_transform(string_split({expr}, ''), lambda c: ord(c)::BIGINT),
                           lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS h))"""


_KEY = "replace(lower({0}), ' ', '')"

# Kept vertices and kept edge multiplicities of the page graph.
PAGE_GRAPH_SQL = f"""
a AS ({links_sql.READ_ARTICLES_SQL}),
l AS ({links_sql.EXTRACT_LINKS_SQL}),
v AS (SELECT {_hash32_sql(_KEY.format('title'))} AS vid, title FROM a),
kept AS (SELECT vid, min(title) AS title FROM v WHERE title <> '' GROUP BY vid),
e AS (SELECT {_hash32_sql(_KEY.format('src'))} AS src_vid, {_hash32_sql(_KEY.format('dst'))} AS dst_vid FROM l),
pruned AS (SELECT src_vid, dst_vid, count(*)::BIGINT AS multiplicity FROM e
           WHERE src_vid IN (SELECT vid FROM kept) AND dst_vid IN (SELECT vid FROM kept)
           GROUP BY ALL)
"""

PRUNE_GRAPH_SQL = f"WITH {PAGE_GRAPH_SQL} SELECT * FROM pruned"

OUT_DEGREE_DISTRIBUTION_SQL = f"""
WITH {PAGE_GRAPH_SQL},
d AS (SELECT k.vid, coalesce(sum(p.multiplicity), 0)::BIGINT AS out_degree
      FROM kept k LEFT JOIN pruned p ON p.src_vid = k.vid GROUP BY k.vid)
SELECT out_degree, count(*)::BIGINT AS n_vertices FROM d GROUP BY out_degree
"""

RECIPROCAL_LINKS_SQL = f"""
WITH {PAGE_GRAPH_SQL}
SELECT f.src_vid AS vid_a, f.dst_vid AS vid_b, f.multiplicity AS n_ab, b.multiplicity AS n_ba
FROM pruned f JOIN pruned b ON f.src_vid = b.dst_vid AND f.dst_vid = b.src_vid
WHERE f.src_vid < f.dst_vid
"""


def _graph_rounds_sql(rounds: int) -> str:
    parts = [
        "w AS MATERIALIZED (SELECT p.src_vid, p.dst_vid, p.multiplicity / d.o AS share FROM pruned p "
        "JOIN (SELECT src_vid, sum(multiplicity) AS o FROM pruned GROUP BY src_vid) d USING (src_vid))",
        "r0 AS (SELECT vid, 1.0::DOUBLE AS rank FROM kept)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT k.vid, 0.15 + 0.85 * coalesce(c.s, 0.0) AS rank FROM kept k LEFT JOIN "
            f"(SELECT w.dst_vid AS vid, sum(r.rank * w.share) AS s FROM w JOIN r{i - 1} r "
            f"ON w.src_vid = r.vid GROUP BY w.dst_vid) c USING (vid))"
        )
    return ",\n".join(parts)


PAGERANK_GRAPH_ALL_SQL = f"""
WITH {PAGE_GRAPH_SQL},
{_graph_rounds_sql(5)}
SELECT r5.vid, kept.title, r5.rank * (SELECT count(*) FROM r5) / (SELECT sum(rank) FROM r5) AS rank
FROM r5 JOIN kept USING (vid)
"""


def _link_rounds_sql(rounds: int) -> str:
    parts = [
        f"dl AS MATERIALIZED ({links_sql.DISTINCT_LINKS_SQL})",
        "w AS MATERIALIZED (SELECT dl.src, dl.dst, 1.0 / d.o AS share FROM dl "
        "JOIN (SELECT src, count(*) AS o FROM dl GROUP BY src) d USING (src))",
        "r0 AS (SELECT DISTINCT src AS title, 1.0::DOUBLE AS rank FROM dl)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT w.dst AS title, 0.15 + 0.85 * sum(r.rank * w.share) AS rank "
            f"FROM w JOIN r{i - 1} r ON w.src = r.title GROUP BY w.dst)"
        )
    return ",\n".join(parts)


PAGERANK_LINK_ALL_SQL = f"WITH {_link_rounds_sql(5)} SELECT title, rank FROM r5"

RANKS_PER_ITERATION_SQL = f"""
WITH {_link_rounds_sql(5)}
""" + " UNION ALL ".join(
    f"SELECT {i}::INT AS round_no, count(*)::BIGINT AS n_ranked FROM r{i}" for i in range(1, 6)
)

PAGE_VERTICES_SQL = f"""
SELECT path, line_no, {_hash32_sql(_KEY.format('title'))} AS vid, title FROM ({links_sql.READ_ARTICLES_SQL})
"""

PAGE_KEYS_SQL = f"""
SELECT path, line_no, {_KEY.format('title')} AS page_key FROM ({links_sql.READ_ARTICLES_SQL})
"""

PAGE_EDGES_SQL = f"""
SELECT path, line_no, n, {_hash32_sql(_KEY.format('src'))} AS src_vid,
       {_hash32_sql(_KEY.format('dst'))} AS dst_vid, 1.0::DOUBLE AS weight
FROM ({links_sql.EXTRACT_LINKS_SQL})
"""

BUILD_GRAPH_SQL = f"""
WITH {PAGE_GRAPH_SQL},
ids AS (SELECT vid FROM v UNION SELECT src_vid FROM e UNION SELECT dst_vid FROM e)
SELECT ids.vid, count(DISTINCT nullif(v.title, ''))::BIGINT AS n_titles,
       coalesce(min(nullif(v.title, '')), '') AS title
FROM ids LEFT JOIN v USING (vid) GROUP BY ids.vid
"""

GRAPH_STATS_SQL = f"""
WITH {PAGE_GRAPH_SQL}
SELECT (SELECT count(*) FROM a)::BIGINT AS n_articles, (SELECT count(*) FROM a)::BIGINT AS n_raw_vertices,
       (SELECT count(*) FROM e)::BIGINT AS n_raw_edges, (SELECT count(*) FROM kept)::BIGINT AS n_vertices,
       (SELECT coalesce(sum(multiplicity), 0) FROM pruned)::BIGINT AS n_edges,
       (SELECT coalesce(sum(multiplicity), 0) FROM pruned)::BIGINT AS n_triplets
"""

GRAPH_TRIPLETS_SQL = f"""
WITH {PAGE_GRAPH_SQL}
SELECT p.src_vid, s.title AS src_title, p.dst_vid, d.title AS dst_title, p.multiplicity
FROM pruned p JOIN kept s ON s.vid = p.src_vid JOIN kept d ON d.vid = p.dst_vid
"""

TITLE_HASH_COLLISIONS_SQL = f"""
WITH a AS ({links_sql.READ_ARTICLES_SQL}), l AS ({links_sql.EXTRACT_LINKS_SQL}),
k AS (SELECT page_key, bool_or(is_article) AS has_article FROM (
        SELECT {_KEY.format('title')} AS page_key, true AS is_article FROM a WHERE title <> ''
        UNION ALL SELECT {_KEY.format('dst')}, false FROM l) GROUP BY page_key),
h AS (SELECT {_hash32_sql('page_key')} AS vid, page_key, has_article FROM k)
SELECT vid, page_key, count(*) OVER (PARTITION BY vid)::BIGINT AS n_keys, has_article FROM h
QUALIFY count(*) OVER (PARTITION BY vid) >= 2
"""

TITLE_LIST_MATCHES_SQL = f"""
WITH a AS ({links_sql.READ_ARTICLES_SQL})
SELECT list_name, line_no, title,
       title IN (SELECT title FROM a) AS exact_match,
       title <> '' AND {_KEY.format('title')} IN (SELECT {_KEY.format('title')} FROM a WHERE title <> '') AS key_match
FROM title_lists
"""

PAGERANK_LINK_ROUNDS_SQL = f"""
WITH {_link_rounds_sql(5)}
""" + " UNION ALL ".join(f"SELECT title, {i}::INT AS round_no, rank FROM r{i}" for i in range(1, 6))
