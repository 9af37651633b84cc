"""Exact duplicates through content-defined chunks, with built-in Spark functions only.

A text is cut into chunks at places that its own characters decide, so that
a passage gives the same chunks wherever it stands. Distinct chunks are
shuffled once, to verify that their identifiers are unique. From then on a
document is its recipe, the ordered list of its chunks' identifiers: two
texts are equal exactly if their recipes are, and no text moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import WHITE_SPACE
from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import store

# A chunk ends at the first of these marks after 256 characters, or after 4096.
_CHUNK = r"(?s).{256,4096}?[.!?;:|]|.{1,4096}"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE + "+", "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_CHUNK), 0)


def chunk_id(chunk: Column, salt: int) -> Column:
    """A 128-bit identifier of a chunk."""
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def verified_salt(texts: DataFrame, tries: int = 5) -> int:
    """A salt with which no two different chunks of column ``text`` share an identifier."""
    found = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for salt in range(tries):
        ids = found.select(chunk_id(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if ids.groupBy("id").count().where("count > 1").isEmpty():
            return salt
    raise RuntimeError(f"different chunks share an identifier under each of {tries} salts")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 of every row of ``docs`` (doc_id, text).

    Texts are equal if they are identical without white space. Of equal
    texts the one with the most characters stays, then the one with the
    smallest doc_id (null last); of repeated rows exactly one stays. Null and
    empty texts are equal. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", normalised(F.col("text")).alias("plain"))
    salt = verified_salt(texts.select(F.col("plain").alias("text")))
    rows = store(
        texts.select(
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            F.transform(chunks(F.col("plain")), lambda c: chunk_id(c, salt)).alias("recipe"),
            F.sha2("plain", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "recipes",
    ).df
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = rows.groupBy("recipe").agg(
        F.min(best).alias("best"), F.count("*").alias("group_size")
    )
    return rows.join(splittable(groups), "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
