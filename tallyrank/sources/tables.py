"""Declared schemas of the raw tables and a reader for a folder of them.

Every table is read with its schema declared, never inferred. A folder holds
one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyrank.session import default_parallelism

CORPUS_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

ARTICLE_DUMP = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("dumped_at", T.TimestampType()),
    ]
)

DICTIONARY_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

TITLE_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
)

BENCHMARK = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "article_dump": ARTICLE_DUMP,
    "dictionary_lines": DICTIONARY_LINES,
    "title_lists": TITLE_LISTS,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
}

# Tables that grow with the data; their scans are spread over the cluster.
LARGE_TABLES = {"corpus_lines", "article_dump", "documents"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Give a scan at least the cluster's default parallelism.

    A large file stored as a single row group is read by one task; when the
    scan has fewer partitions than the cluster has cores, rows are spread
    round-robin. Scans that are already split finely are left alone.
    """
    target = default_parallelism(spark)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in LARGE_TABLES:
        df = spread(df, spark)
    return df
