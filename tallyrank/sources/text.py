"""Line-oriented text sources: raw text files, stored texts, dictionaries and title lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.tokens import boundary_tokens, split_lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file, folder or glob (UTF-8; LF, CR or CR LF end a line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_text_lines(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each stored text: id, line_no (1-based), line."""
    return texts.select(
        F.col(id_col), F.posexplode(split_lines(F.col(text_col))).alias("pos", "line")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def dictionary_tokens(dictionary_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct word-boundary tokens of a dictionary: one row per ``word``."""
    return (
        dictionary_lines.select(F.explode(boundary_tokens(F.col(line_col))).alias("word"))
        .distinct()
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Load a dictionary side file (one entry per line) into its token set.

    Raises when the file cannot be read, rather than running with an empty
    dictionary.
    """
    # Loading resolves the path at once, so a missing file raises here.
    return dictionary_tokens(read_text_lines(spark, path))


def read_title_list(spark: SparkSession, path: str) -> DataFrame:
    """One exact, untrimmed title per line of a list file, as ``title``."""
    return read_text_lines(spark, path).withColumnRenamed("line", "title")


def title_set(title_lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct titles of one named list, untrimmed."""
    return (
        title_lists.where(F.col("list_name") == F.lit(list_name)).select("title").distinct()
    )
