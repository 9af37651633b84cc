"""Counting operators over line records.

All counts are partial-then-final hash aggregations: each task combines its
own occurrences before the shuffle, so a very frequent token costs one row
per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.tokens import adjacent_pairs, bigrams, boundary_tokens, whitespace_tokens
from tallyrank.operators.components import splittable
from tallyrank.operators.joins import bounded_broadcast

MICROS_PER_DAY = 86_400_000_000


def count_by_key(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie`` ascending."""
    return df.orderBy(F.desc(by), F.asc(tie)).limit(k)


def whitespace_token_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per whitespace token: path, byte_offset, token_no (1-based), token."""
    return lines.select(
        "path",
        "byte_offset",
        F.posexplode(whitespace_tokens(F.col(line_col))).alias("pos", "token"),
    ).select("path", "byte_offset", (F.col("pos") + 1).cast("int").alias("token_no"), "token")


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.select(F.explode(whitespace_tokens(F.col(line_col))).alias("word"))


def boundary_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.select(F.explode(boundary_tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, cnt for every whitespace token."""
    return count_by_key(words(lines, line_col), "word")


def bigram_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """bigram, cnt for every adjacent whitespace-token pair within a line."""
    pairs = lines.select(
        F.explode(bigrams(whitespace_tokens(F.col(line_col)))).alias("bigram")
    )
    return count_by_key(pairs, "bigram")


def pair_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """first_word, next_word, cnt for every adjacent whitespace-token pair within a line."""
    pairs = lines.select(
        F.explode(adjacent_pairs(whitespace_tokens(F.col(line_col)))).alias("p")
    ).select(F.col("p.first").alias("first_word"), F.col("p.second").alias("next_word"))
    return pairs.groupBy("first_word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))


def bigram_next_word_probability(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """first_word, next_word, cnt and the share of cnt among pairs starting with first_word."""
    counted = pair_count(lines, line_col)
    totals = counted.groupBy("first_word").agg(F.sum("cnt").alias("total"))
    return counted.join(splittable(totals), "first_word").select(
        "first_word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("prob")
    )


def boundary_token_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, cnt for every word-boundary token."""
    return count_by_key(boundary_words(lines, line_col), "word")


def dictionary_word_count(
    lines: DataFrame, dictionary: DataFrame, line_col: str = "line"
) -> DataFrame:
    """Boundary-token counts restricted to the dictionary's tokens.

    The dictionary filter is a semi join applied before the aggregation; the
    dictionary is broadcast when its measured size allows.
    """
    kept = boundary_words(lines, line_col).join(bounded_broadcast(dictionary), "word", "left_semi")
    return count_by_key(kept, "word")


def word_count_excluding_dictionary(
    lines: DataFrame, dictionary: DataFrame, line_col: str = "line"
) -> DataFrame:
    """Boundary-token counts of the tokens that are not in the dictionary (a stop list)."""
    kept = boundary_words(lines, line_col).join(bounded_broadcast(dictionary), "word", "left_anti")
    return count_by_key(kept, "word")


def dictionary_coverage(
    lines: DataFrame, dictionary: DataFrame, line_col: str = "line"
) -> DataFrame:
    """word, cnt (0 when unused) and in_corpus for every dictionary token."""
    small = bounded_broadcast(dictionary)
    counts = dictionary_word_count(lines, small, line_col)
    return (
        dictionary.join(counts, "word", "left")
        .select("word", F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"))
        .withColumn("in_corpus", F.col("cnt") > 0)
    )


def word_document_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, n_files (distinct paths containing it) and cnt (all occurrences)."""
    per_file = (
        lines.select("path", F.explode(whitespace_tokens(F.col(line_col))).alias("word"))
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("cnt")
    )


def corpus_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One-row profile: rows, null and blank lines, files, tokens, pairs, distinct values."""
    tokens = whitespace_tokens(F.col(line_col))
    with_n = lines.select("path", F.col(line_col).alias("line"), F.size(tokens).alias("n_tok"))
    per_line = with_n.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("line").isNull()).alias("n_null_lines"),
        F.count_if(F.col("line").isNotNull() & (F.col("n_tok") == 0)).alias("n_blank_lines"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.sum(F.greatest(F.col("n_tok") - 1, F.lit(0))).cast("bigint").alias("n_bigrams"),
        F.count_distinct("path").alias("n_files"),
    )
    n_words = word_count(lines, line_col).agg(F.count(F.lit(1)))
    n_pairs = bigram_count(lines, line_col).agg(F.count(F.lit(1)))
    return per_line.select(
        "n_rows",
        "n_null_lines",
        "n_blank_lines",
        "n_files",
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        n_words.scalar().alias("n_distinct_words"),
        F.coalesce(F.col("n_bigrams"), F.lit(0)).cast("bigint").alias("n_bigrams"),
        n_pairs.scalar().alias("n_distinct_bigrams"),
    )


def top_per_group(
    rows: DataFrame, group: str, item: str, best: list[Column], k: int, spread: int = 32
) -> DataFrame:
    """The ``k`` first rows of every group in the order ``best``, with their ``rank_no``.

    A group that holds a large share of all rows is not ranked in one task:
    its rows are first ranked within ``spread`` buckets of the hash of
    ``item``, and only the ``k`` first of each bucket (at most ``k`` x
    ``spread`` rows per group) meet in the final ranking.
    """
    bucket = F.pmod(F.xxhash64(item), F.lit(spread))
    local = Window.partitionBy(group, "_bucket").orderBy(*best)
    candidates = (
        rows.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    )
    final = Window.partitionBy(group).orderBy(*best)
    return (
        candidates.withColumn("rank_no", F.row_number().over(final))
        .where(F.col("rank_no") <= k)
        .drop("_bucket", "_r")
    )


def top_words_per_file(lines: DataFrame, k: int = 10, spread: int = 32, line_col: str = "line") -> DataFrame:
    """path, rank_no, word, cnt: the ``k`` most frequent whitespace tokens of each file.

    Ties are broken by the word's bytes.
    """
    per_file = (
        lines.select("path", F.explode(whitespace_tokens(F.col(line_col))).alias("word"))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return top_per_group(per_file, "path", "word", [F.desc("cnt"), F.asc("word")], k, spread).select(
        "path", F.col("rank_no").cast("int"), "word", "cnt"
    )


def words_per_day(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """event_day (UTC day of ``written_at``), word, cnt; rows without a time are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / MICROS_PER_DAY).cast("int"))
    return (
        lines.where(F.col("written_at").isNotNull())
        .select(day.alias("event_day"), F.explode(whitespace_tokens(F.col(line_col))).alias("word"))
        .groupBy("event_day", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words_per_day(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """event_day, word, cnt: the ``k`` most frequent whitespace tokens of each day of writing."""
    per_day = words_per_day(lines, line_col)
    return top_per_group(per_day, "event_day", "word", [F.desc("cnt"), F.asc("word")], k).select(
        "event_day", "word", "cnt"
    )
