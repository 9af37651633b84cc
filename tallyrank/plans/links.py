"""Article and link jobs over a data folder (tables ``article_dump`` and ``title_lists``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.pages import page_key
from tallyrank.operators import links as L
from tallyrank.operators import search, sketches, snapshots, spelling
from tallyrank.session import work_folder
from tallyrank.sources.articles import classify_dump_lines, line_validation, read_articles
from tallyrank.sources.tables import read_table


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_dump")


def articles(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Article rows of both snapshots: path, line_no, dumped_at, id, title, xml."""
    return read_articles(dump(spark, data_dir), quarantine_path)


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_links(articles(spark, data_dir))


def read_articles_job(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Article rows of the dump; malformed lines go to ``quarantine_path``, or a new work folder."""
    return articles(spark, data_dir, quarantine_path or work_folder(spark, "quarantine"))


def article_keywords(
    spark: SparkSession, data_dir: str, k: int = 10, quarantine_path: str | None = None
) -> DataFrame:
    """The k words that characterise each article best; malformed lines are set aside as in the reading job."""
    return search.keywords(read_articles_job(spark, data_dir, quarantine_path), k)


def link_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For links that reach no article, the articles whose titles are spelled almost the same."""
    rows = articles(spark, data_dir)
    titles = rows.where("title != ''").select(page_key(F.col("title")).alias("key"), "title")
    return spelling.link_suggestions(titles, L.link_pairs(rows).select(page_key(F.col("dst")).alias("key")))


def article_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_validation(dump(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links(spark, data_dir)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.distinct_links(links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.adjacency_lists(links(spark, data_dir))


def link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return L.link_stats(a, L.extract_links(a))


def link_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return L.link_in_degree(a, L.extract_links(a))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return L.wanted_pages(a, L.extract_links(a))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return L.orphan_pages(a, L.extract_links(a))


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dead_end_pages(articles(spark, data_dir))


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.self_links(links(spark, data_dir))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    a = articles(spark, data_dir)
    return L.title_spelling_variants(a, L.extract_links(a))


def approx_distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(links(spark, data_dir), "dst", "n_targets_estimate")


def duplicate_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more article rows, with versions, titles and snapshots among them."""
    return (
        articles(spark, data_dir)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("title", "xml")).alias("n_versions"),
            F.count_distinct("title").alias("n_titles"),
            F.count_distinct("dumped_at").alias("n_snapshots"),
        )
        .where(F.col("n_rows") >= 2)
    )


def merge_snapshots(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the dump snapshots, oldest first, into a persistent article table keyed by id.

    Malformed lines are quarantined under ``<table_root>/quarantine``. Each
    snapshot is applied once; applying it again is a no-op.
    """
    root = table_root or work_folder(spark, "articles")
    classified = classify_dump_lines(dump(spark, data_dir))
    classified.where(F.col("status") == "malformed").select(
        "path", "line_no", "dumped_at", "reason", "line"
    ).write.mode("overwrite").parquet(f"{root}/quarantine")
    rows = classified.where(F.col("status") == "article").select(
        "path", "line_no", "dumped_at", "id", "title", "xml"
    )
    table = snapshots.ArticleTable(spark, f"{root}/table")
    stamps = [r[0] for r in rows.select("dumped_at").distinct().orderBy("dumped_at").collect()]
    for stamp in stamps:
        table.apply(stamp.isoformat(), rows.where(F.col("dumped_at") == F.lit(stamp)))
    return table.current()


def latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_snapshots(spark, data_dir)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_changes(articles(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the jobs above.
# ---------------------------------------------------------------------------

# Every dump line with its status and, for articles, id, title and xml.
CLASSIFIED_LINES_SQL = r"""
WITH f AS (SELECT path, line_no, dumped_at, line,
                  string_split(rtrim(line, chr(9)), chr(9)) AS fs FROM article_dump),
c AS (SELECT *, len(fs) AS n,
             regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0 FROM f)
SELECT path, line_no, dumped_at,
       CASE WHEN line IS NULL OR n < 2 THEN 'skipped'
            WHEN n < 4 THEN 'malformed'
            WHEN NOT regexp_full_match(f0, '[+-]?[0-9]+') OR TRY_CAST(f0 AS BIGINT) IS NULL
            THEN 'malformed'
            ELSE 'article' END AS status,
       TRY_CAST(f0 AS BIGINT) AS id,
       regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
       regexp_replace(fs[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS xml
FROM c
"""

READ_ARTICLES_SQL = f"""
SELECT path, line_no, dumped_at, id, title, xml FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'article'
"""

ARTICLE_LINE_VALIDATION_SQL = f"SELECT path, line_no, status FROM ({CLASSIFIED_LINES_SQL})"

# Link occurrences: shortest non-empty runs without line terminators between the tags.
EXTRACT_LINKS_SQL = rf"""
WITH a AS ({READ_ARTICLES_SQL}),
m AS (SELECT path, line_no, title,
             regexp_extract_all(xml, '<target>[^\n\r\x{{85}}\x{{2028}}\x{{2029}}]+?</target>') AS ms
      FROM a)
SELECT path, line_no, unnest(range(1, len(ms) + 1))::INT AS n, title AS src,
       replace(replace(unnest(ms), '<target>', ''), '</target>', '') AS dst
FROM m
"""

DISTINCT_LINKS_SQL = f"SELECT DISTINCT src, dst FROM ({EXTRACT_LINKS_SQL})"

ADJACENCY_LISTS_SQL = f"""
SELECT src, list_sort(list(dst)) AS dsts, count(*)::BIGINT AS out_degree
FROM ({DISTINCT_LINKS_SQL}) GROUP BY src
"""

LINK_STATS_SQL = f"""
WITH l AS ({EXTRACT_LINKS_SQL})
SELECT (SELECT count(*) FROM ({READ_ARTICLES_SQL}))::BIGINT AS n_articles,
       count(DISTINCT src)::BIGINT AS n_sources, count(*)::BIGINT AS n_links,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM l))::BIGINT AS n_distinct_links
FROM l
"""

LINK_IN_DEGREE_SQL = f"""
WITH l AS ({EXTRACT_LINKS_SQL}), t AS (SELECT DISTINCT title FROM ({READ_ARTICLES_SQL}))
SELECT dst, count(DISTINCT src)::BIGINT AS n_sources, count(*)::BIGINT AS n_links,
       dst IN (SELECT title FROM t) AS has_article
FROM l GROUP BY dst
"""

WANTED_PAGES_SQL = f"""
SELECT dst, n_sources, n_links FROM ({LINK_IN_DEGREE_SQL}) WHERE NOT has_article
"""

ORPHAN_PAGES_SQL = f"""
SELECT DISTINCT title FROM ({READ_ARTICLES_SQL})
WHERE title <> '' AND title NOT IN (SELECT dst FROM ({EXTRACT_LINKS_SQL}) WHERE src <> dst)
"""

DEAD_END_PAGES_SQL = f"""
WITH a AS ({READ_ARTICLES_SQL}), l AS (SELECT DISTINCT path, line_no FROM ({EXTRACT_LINKS_SQL}))
SELECT title, count(*)::BIGINT AS n_rows FROM a
WHERE title <> '' GROUP BY title
HAVING count(*) FILTER (WHERE (path, line_no) IN (SELECT (path, line_no) FROM l)) = 0
"""

SELF_LINKS_SQL = f"""
SELECT src, count(*)::BIGINT AS n_links FROM ({EXTRACT_LINKS_SQL}) WHERE src = dst GROUP BY src
"""

DUPLICATE_ARTICLE_IDS_SQL = f"""
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT (title, xml))::BIGINT AS n_versions,
       count(DISTINCT title)::BIGINT AS n_titles, count(DISTINCT dumped_at)::BIGINT AS n_snapshots
FROM ({READ_ARTICLES_SQL}) GROUP BY id HAVING count(*) >= 2
"""

TITLE_SPELLING_VARIANTS_SQL = f"""
WITH l AS ({EXTRACT_LINKS_SQL}), a AS ({READ_ARTICLES_SQL})
SELECT dst, replace(lower(dst), ' ', '') AS page_key, count(*)::BIGINT AS n_links FROM l
WHERE dst NOT IN (SELECT title FROM a)
  AND replace(lower(dst), ' ', '') IN (SELECT replace(lower(title), ' ', '') FROM a WHERE title <> '')
GROUP BY dst
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH a AS ({READ_ARTICLES_SQL}),
s AS (SELECT id, dumped_at, arg_max(title, (path, line_no)) AS title, arg_max(xml, (path, line_no)) AS xml
      FROM a GROUP BY id, dumped_at),
p AS (SELECT *, lag(title) OVER w AS p_title, lag(xml) OVER w AS p_xml, lag(dumped_at) OVER w AS p_at
      FROM s WINDOW w AS (PARTITION BY id ORDER BY dumped_at))
SELECT dumped_at, id,
       CASE WHEN p_at IS NULL THEN 'new' WHEN title <> p_title THEN 'renamed'
            WHEN xml <> p_xml THEN 'changed' ELSE 'unchanged' END AS change
FROM p WHERE dumped_at > (SELECT min(dumped_at) FROM a)
"""
