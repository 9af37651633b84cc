"""Each job at sf0.01 against its DuckDB reference SQL over the same tables."""

import math
import os

import duckdb
import pytest

from tallyrank.plans import graph, links, text

TABLES = ["corpus_lines", "article_dump", "dictionary_lines", "title_lists", "documents", "benchmark"]

# name: (job, reference SQL, key columns)
CASES = {
    "word_count": (text.word_count, text.WORD_COUNT_SQL, ["word"]),
    "bigram_count": (text.bigram_count, text.BIGRAM_COUNT_SQL, ["bigram"]),
    "boundary_token_count": (text.boundary_token_count, text.BOUNDARY_TOKEN_COUNT_SQL, ["word"]),
    "dictionary_word_count": (text.dictionary_word_count, text.DICTIONARY_WORD_COUNT_SQL, ["word"]),
    "word_count_excluding_dictionary": (
        text.word_count_excluding_dictionary,
        text.WORD_COUNT_EXCLUDING_DICTIONARY_SQL,
        ["word"],
    ),
    "dictionary_coverage": (text.dictionary_coverage, text.DICTIONARY_COVERAGE_SQL, ["word"]),
    "read_dictionary": (text.read_dictionary, text.READ_DICTIONARY_SQL, ["word"]),
    "dictionary_word_count_documents": (
        text.dictionary_word_count_documents,
        text.DICTIONARY_WORD_COUNT_DOCUMENTS_SQL,
        ["word"],
    ),
    "word_document_frequency": (text.word_document_frequency, text.WORD_DOCUMENT_FREQUENCY_SQL, ["word"]),
    "corpus_stats": (text.corpus_stats, text.CORPUS_STATS_SQL, []),
    "bigram_next_word_probability": (
        text.bigram_next_word_probability,
        text.BIGRAM_NEXT_WORD_PROBABILITY_SQL,
        ["first_word", "next_word"],
    ),
    "read_articles": (links.read_articles_job, links.READ_ARTICLES_SQL, ["path", "line_no"]),
    "article_line_validation": (links.article_line_validation, links.ARTICLE_LINE_VALIDATION_SQL, ["path", "line_no"]),
    "extract_links": (links.extract_links, links.EXTRACT_LINKS_SQL, ["path", "line_no", "n"]),
    "distinct_links": (links.distinct_links, links.DISTINCT_LINKS_SQL, ["src", "dst"]),
    "adjacency_lists": (links.adjacency_lists, links.ADJACENCY_LISTS_SQL, ["src"]),
    "link_stats": (links.link_stats, links.LINK_STATS_SQL, []),
    "link_in_degree": (links.link_in_degree, links.LINK_IN_DEGREE_SQL, ["dst"]),
    "wanted_pages": (links.wanted_pages, links.WANTED_PAGES_SQL, ["dst"]),
    "orphan_pages": (links.orphan_pages, links.ORPHAN_PAGES_SQL, ["title"]),
    "dead_end_pages": (links.dead_end_pages, links.DEAD_END_PAGES_SQL, ["title"]),
    "self_links": (links.self_links, links.SELF_LINKS_SQL, ["src"]),
    "duplicate_article_ids": (links.duplicate_article_ids, links.DUPLICATE_ARTICLE_IDS_SQL, ["id"]),
    "title_spelling_variants": (links.title_spelling_variants, links.TITLE_SPELLING_VARIANTS_SQL, ["dst"]),
    "prune_graph": (graph.prune_graph, graph.PRUNE_GRAPH_SQL, ["src_vid", "dst_vid"]),
    "out_degree_distribution": (graph.out_degree_distribution, graph.OUT_DEGREE_DISTRIBUTION_SQL, ["out_degree"]),
    "reciprocal_links": (graph.reciprocal_links, graph.RECIPROCAL_LINKS_SQL, ["vid_a", "vid_b"]),
    "pagerank_link_all": (graph.pagerank_link_all, graph.PAGERANK_LINK_ALL_SQL, ["title"]),
    "ranks_per_iteration": (graph.ranks_per_iteration, graph.RANKS_PER_ITERATION_SQL, ["round_no"]),
    "pagerank_graph_all": (graph.pagerank_graph_all, graph.PAGERANK_GRAPH_ALL_SQL, ["vid"]),
    "page_vertices": (graph.page_vertices, graph.PAGE_VERTICES_SQL, ["path", "line_no"]),
    "page_keys": (graph.page_keys, graph.PAGE_KEYS_SQL, ["path", "line_no"]),
    "page_edges": (graph.page_edges, graph.PAGE_EDGES_SQL, ["path", "line_no", "n"]),
    "build_graph": (graph.build_graph, graph.BUILD_GRAPH_SQL, ["vid"]),
    "graph_stats": (graph.graph_stats, graph.GRAPH_STATS_SQL, []),
    "graph_triplets": (graph.graph_triplets, graph.GRAPH_TRIPLETS_SQL, ["src_vid", "dst_vid"]),
    "title_hash_collisions": (graph.title_hash_collisions, graph.TITLE_HASH_COLLISIONS_SQL, ["vid", "page_key"]),
    "title_list_matches": (graph.title_list_matches, graph.TITLE_LIST_MATCHES_SQL, ["list_name", "line_no"]),
    "pagerank_link_rounds": (graph.pagerank_link_rounds, graph.PAGERANK_LINK_ROUNDS_SQL, ["title", "round_no"]),
    "snapshot_changes": (links.snapshot_changes, links.SNAPSHOT_CHANGES_SQL, ["dumped_at", "id"]),
    "split_text_lines": (text.split_lines_of_documents, text.SPLIT_TEXT_LINES_SQL, ["doc_id", "line_no"]),
    "top_words_per_file": (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL, ["path", "rank_no"]),
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def normalise(v):
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, sf001, name):
    job, sql, keys = CASES[name]
    df = job(spark, sf001)
    cols = df.columns
    mine = [tuple(normalise(r[c]) for c in cols) for r in df.collect()]
    cur = duck.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    theirs = [tuple(normalise(v) for v in row) for row in cur.fetchall()]
    assert len(mine) == len(theirs)
    idx = [cols.index(k) for k in keys]
    by_key = {tuple(r[i] for i in idx): r for r in theirs}
    assert len(by_key) == len(theirs)
    for row in mine:
        other = by_key[tuple(row[i] for i in idx)]
        assert all(same(x, y) for x, y in zip(row, other)), (row, other)
