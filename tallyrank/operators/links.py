"""Link operators over article records (path, line_no, dumped_at, id, title, xml).

Links compare titles and targets as exact strings: case, spaces and
entities matter, and articles that share a title pool their links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.articles import link_targets
from tallyrank.functions.pages import page_key


def extract_links(articles: DataFrame) -> DataFrame:
    """One row per link occurrence: path, line_no, n (1-based), src, dst."""
    return articles.select(
        "path",
        "line_no",
        F.col("title").alias("src"),
        F.posexplode(link_targets(F.col("xml"))).alias("pos", "dst"),
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("n"), "src", "dst")


def link_pairs(articles: DataFrame) -> DataFrame:
    """One (src, dst) row per link occurrence of any table with title and xml."""
    return articles.select(
        F.col("title").alias("src"), F.explode(link_targets(F.col("xml"))).alias("dst")
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Distinct exact (src, dst) pairs."""
    return links.select("src", "dst").distinct()


def adjacency_lists(links: DataFrame) -> DataFrame:
    """src, its distinct targets sorted by UTF-8 bytes, and their number."""
    return (
        distinct_links(links)
        .groupBy("src")
        .agg(F.array_sort(F.collect_list("dst")).alias("dsts"))
        .select("src", "dsts", F.size("dsts").cast("bigint").alias("out_degree"))
    )


def link_stats(articles: DataFrame, links: DataFrame) -> DataFrame:
    """One row: n_articles, n_sources, n_links, n_distinct_links."""
    per_link = links.agg(F.count(F.lit(1)).alias("n_links"))
    n_articles = articles.agg(F.count(F.lit(1)))
    n_sources = links.select("src").distinct().agg(F.count(F.lit(1)))
    n_distinct = distinct_links(links).agg(F.count(F.lit(1)))
    return per_link.select(
        n_articles.scalar().alias("n_articles"),
        n_sources.scalar().alias("n_sources"),
        "n_links",
        n_distinct.scalar().alias("n_distinct_links"),
    )


def article_titles(articles: DataFrame) -> DataFrame:
    """Distinct exact titles of the articles (the empty title included)."""
    return articles.select("title").distinct()


def link_in_degree(articles: DataFrame, links: DataFrame) -> DataFrame:
    """dst, n_sources, n_links and whether an article has exactly that title."""
    per_pair = links.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_dst = per_pair.groupBy("dst").agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("n").alias("n_links")
    )
    titles = article_titles(articles).select(F.col("title").alias("dst"), F.lit(True).alias("hit"))
    return per_dst.join(titles, "dst", "left").select(
        "dst", "n_sources", "n_links", F.coalesce(F.col("hit"), F.lit(False)).alias("has_article")
    )


def wanted_pages(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Targets that no article title equals: dst, n_sources, n_links."""
    per_pair = links.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    # One row for each target before the join, so that a much-wanted page is one row as well.
    per_dst = per_pair.groupBy("dst").agg(F.count(F.lit(1)).alias("n_sources"), F.sum("n").alias("n_links"))
    return per_dst.join(article_titles(articles).withColumnRenamed("title", "dst"), "dst", "left_anti")


def orphan_pages(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Non-empty titles that no other title links to exactly."""
    # Distinct first: a hub target holding a large share of all links
    # collapses to one row per task before the shuffle.
    linked = links.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("title")).distinct()
    return (
        article_titles(articles)
        .where(F.col("title") != F.lit(""))
        .join(linked, "title", "left_anti")
    )


def dead_end_pages(articles: DataFrame) -> DataFrame:
    """Non-empty titles none of whose article rows holds a link: title, n_rows."""
    return (
        articles.where(F.col("title") != F.lit(""))
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.size(link_targets(F.col("xml"))) > 0).alias("any_link"),
        )
        .where(~F.col("any_link"))
        .select("title", "n_rows")
    )


def self_links(links: DataFrame) -> DataFrame:
    """Titles linking exactly to themselves: src, n_links."""
    return (
        links.where(F.col("src") == F.col("dst"))
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )


def title_spelling_variants(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Targets matching no title exactly but the page key of a non-empty title."""
    per_dst = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n_links"))
    misses = per_dst.join(
        article_titles(articles).withColumnRenamed("title", "dst"), "dst", "left_anti"
    ).withColumn("page_key", page_key(F.col("dst")))
    keys = (
        articles.where(F.col("title") != F.lit(""))
        .select(page_key(F.col("title")).alias("page_key"))
        .distinct()
    )
    return misses.join(keys, "page_key", "left_semi").select("dst", "page_key", "n_links")
