"""The page graph: vertices are 32-bit page ids of normalised titles.

Build: one vertex per page id of an article or of any edge endpoint; an id
without a non-empty article title is a placeholder. Prune: drop
placeholders and every edge touching one. Edge occurrences are aggregated
into (src_vid, dst_vid, multiplicity) once, which is all PageRank needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.articles import link_targets
from tallyrank.functions.pages import page_id, page_key


def page_vertices(articles: DataFrame) -> DataFrame:
    """path, line_no, vid, title for every article row."""
    return articles.select("path", "line_no", page_id(F.col("title")).alias("vid"), "title")


def page_keys(articles: DataFrame) -> DataFrame:
    """path, line_no, page_key for every article row."""
    return articles.select("path", "line_no", page_key(F.col("title")).alias("page_key"))


def page_edges(links: DataFrame) -> DataFrame:
    """path, line_no, n, src_vid, dst_vid, weight 1.0 for every link occurrence."""
    return links.select(
        "path",
        "line_no",
        "n",
        page_id(F.col("src")).alias("src_vid"),
        page_id(F.col("dst")).alias("dst_vid"),
        F.lit(1.0).alias("weight"),
    )


def keyed_vertices(articles: DataFrame, key: str = "hash32") -> DataFrame:
    """(vid, title) of every article row, with vid the 32-bit id or the page key."""
    vid = page_id(F.col("title")) if key == "hash32" else page_key(F.col("title"))
    return articles.select(vid.alias("vid"), "title")


def keyed_edges(links: DataFrame, key: str = "hash32") -> DataFrame:
    """(src_vid, dst_vid) of every link occurrence."""
    ident = page_id if key == "hash32" else page_key
    return links.select(ident(F.col("src")).alias("src_vid"), ident(F.col("dst")).alias("dst_vid"))


def article_edges(articles: DataFrame, key: str = "hash32") -> DataFrame:
    """(src_vid, dst_vid) of every link occurrence; the id of a title is computed once per article."""
    ident = page_id if key == "hash32" else page_key
    return (
        articles.select(ident(F.col("title")).alias("src_vid"), "xml")
        .select("src_vid", F.explode(link_targets(F.col("xml"))).alias("dst"))
        .select("src_vid", ident(F.col("dst")).alias("dst_vid"))
    )


def build_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """vid, n_titles (distinct non-empty titles), title (smallest of them, or '')."""
    titled = vertices.groupBy("vid").agg(
        F.count_distinct(F.nullif(F.col("title"), F.lit(""))).alias("n_titles"),
        F.min(F.nullif(F.col("title"), F.lit(""))).alias("title"),
    )
    endpoints = (
        edges.select(F.col("src_vid").alias("vid"))
        .union(edges.select(F.col("dst_vid").alias("vid")))
        .distinct()
    )
    return titled.join(endpoints, "vid", "full").select(
        "vid",
        F.coalesce(F.col("n_titles"), F.lit(0)).cast("bigint").alias("n_titles"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
    )


def kept_vertices(vertices: DataFrame) -> DataFrame:
    """vid, title of the page ids that carry a non-empty article title."""
    return vertices.where(F.col("title") != F.lit("")).groupBy("vid").agg(
        F.min("title").alias("title")
    )


def prune_graph(kept: DataFrame, edges: DataFrame) -> DataFrame:
    """src_vid, dst_vid, multiplicity of edge occurrences between kept vertices."""
    ids = kept.select("vid")
    counted = edges.groupBy("src_vid", "dst_vid").agg(F.count(F.lit(1)).alias("multiplicity"))
    return counted.join(
        ids.withColumnRenamed("vid", "src_vid"), "src_vid", "left_semi"
    ).join(ids.withColumnRenamed("vid", "dst_vid"), "dst_vid", "left_semi").select(
        "src_vid", "dst_vid", "multiplicity"
    )


def graph_triplets(kept: DataFrame, pruned: DataFrame) -> DataFrame:
    """Each kept edge with both endpoint titles."""
    src = kept.select(F.col("vid").alias("src_vid"), F.col("title").alias("src_title"))
    dst = kept.select(F.col("vid").alias("dst_vid"), F.col("title").alias("dst_title"))
    return pruned.join(src, "src_vid").join(dst, "dst_vid").select(
        "src_vid", "src_title", "dst_vid", "dst_title", "multiplicity"
    )


def graph_stats(articles: DataFrame, edges: DataFrame, kept: DataFrame, pruned: DataFrame) -> DataFrame:
    """One row: n_articles, n_raw_vertices, n_raw_edges, n_vertices, n_edges, n_triplets."""
    n_articles = articles.agg(F.count(F.lit(1)))
    n_raw_edges = edges.agg(F.count(F.lit(1)))
    n_vertices = kept.agg(F.count(F.lit(1)))
    n_edges = pruned.agg(F.coalesce(F.sum("multiplicity"), F.lit(0)).cast("bigint").alias("n_edges"))
    return n_edges.select(
        n_articles.scalar().alias("n_articles"),
        n_articles.scalar().alias("n_raw_vertices"),
        n_raw_edges.scalar().alias("n_raw_edges"),
        n_vertices.scalar().alias("n_vertices"),
        "n_edges",
        F.col("n_edges").alias("n_triplets"),
    )


def out_degrees(kept: DataFrame, pruned: DataFrame) -> DataFrame:
    """vid, out_degree (kept edge occurrences leaving it; 0 possible)."""
    out = pruned.groupBy("src_vid").agg(F.sum("multiplicity").alias("out_degree"))
    return kept.join(out.withColumnRenamed("src_vid", "vid"), "vid", "left").select(
        "vid", F.coalesce(F.col("out_degree"), F.lit(0)).cast("bigint").alias("out_degree")
    )


def out_degree_distribution(kept: DataFrame, pruned: DataFrame) -> DataFrame:
    return out_degrees(kept, pruned).groupBy("out_degree").agg(
        F.count(F.lit(1)).alias("n_vertices")
    )


def reciprocal_links(pruned: DataFrame) -> DataFrame:
    """Unordered pairs of distinct kept vertices linked both ways, with both multiplicities."""
    forward = pruned.where(F.col("src_vid") < F.col("dst_vid")).select(
        F.col("src_vid").alias("vid_a"), F.col("dst_vid").alias("vid_b"), F.col("multiplicity").alias("n_ab")
    )
    backward = pruned.where(F.col("src_vid") > F.col("dst_vid")).select(
        F.col("dst_vid").alias("vid_a"), F.col("src_vid").alias("vid_b"), F.col("multiplicity").alias("n_ba")
    )
    return forward.join(backward, ["vid_a", "vid_b"])


def title_hash_collisions(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct page keys whose 32-bit id is shared with another key."""
    keys = (
        articles.where(F.col("title") != F.lit(""))
        .select(page_key(F.col("title")).alias("page_key"), F.lit(True).alias("is_article"))
        .union(links.select(page_key(F.col("dst")).alias("page_key"), F.lit(False).alias("is_article")))
        .groupBy("page_key")
        .agg(F.max("is_article").alias("has_article"))
        .withColumn("vid", page_id(F.col("page_key")))
    )
    per_vid = Window.partitionBy("vid")
    return (
        keys.withColumn("n_keys", F.count(F.lit(1)).over(per_vid))
        .where(F.col("n_keys") >= 2)
        .select("vid", "page_key", "n_keys", "has_article")
    )
