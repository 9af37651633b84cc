"""Strings within two edits of each other, found without comparing all pairs.

Two strings are two edits apart at most if deleting up to two characters from
each can make them equal, so short strings meet in the hashes of what such
deletions leave. Their number grows with the square of the length; long strings
are cut into three parts instead, of which two edits leave one untouched. All
pairs that meet are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import splittable
from tallyrank.sources.scratch import store

MOST_EDITS = 2
# Strings with more characters than this are compared by their parts.
SHORT = 40


def _deleted_once(text: Column) -> Column:
    """array<string>: ``text`` without each of its characters in turn; ``text`` is not empty."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )


def _deletions(text: Column, depth: Column) -> Column:
    """array<bigint>: hashes of ``text`` without up to ``depth`` (1 or 2) of its characters."""
    once = F.when(text != "", _deleted_once(text)).otherwise(F.array().cast("array<string>"))
    twice = F.when(
        (depth > 1) & (F.length(text) > 1), F.flatten(F.transform(once, _deleted_once))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda t: F.xxhash64(t)))


def _part(text: Column, length: Column, number: Column, shift: Column) -> Column:
    """Hash of the ``number``-th third that a string of ``length`` has, taken from ``text`` at a shift."""
    start = F.floor(number * length / 3)
    size = F.floor((number + 1) * length / 3) - start
    place = start + shift + 1
    return F.when(
        (place > 0) & (place + size - 1 <= F.length(text)),
        F.xxhash64(length, number, F.substring(text, place.cast("int"), size.cast("int"))),
    )


def _numbers(first: int, last: int) -> Column:
    return F.sequence(F.lit(first), F.lit(last))


def _parts(text: Column) -> Column:
    length = F.length(text)
    return F.transform(_numbers(0, 2), lambda n: _part(text, length, n, F.lit(0)))


def _parts_nearby(text: Column) -> Column:
    """Where the parts of all strings within two edits of ``text`` may lie in it."""
    edits = _numbers(-MOST_EDITS, MOST_EDITS)
    return F.flatten(
        F.transform(
            edits,
            lambda longer: F.flatten(
                F.transform(
                    _numbers(0, 2),
                    lambda n: F.transform(edits, lambda shift: _part(text, F.length(text) + longer, n, shift)),
                )
            ),
        )
    )


def _meeting(asked: DataFrame, known: DataFrame) -> DataFrame:
    """wrong, edits, right: the pairs that share a key, among them all within the edits allowed."""
    text, length = F.col("wrong"), F.length("right")
    pairs = [
        (
            asked.where(F.length(text) <= SHORT).withColumn("key", F.explode(_deletions(text, F.col("edits")))),
            known.where(length <= SHORT + MOST_EDITS).withColumn(
                "key", F.explode(_deletions(F.col("right"), F.lit(MOST_EDITS)))
            ),
        ),
        (
            asked.where(F.length(text) > SHORT).withColumn("key", F.explode(_parts_nearby(text))),
            known.where(length > SHORT - MOST_EDITS).withColumn("key", F.explode(_parts(F.col("right")))),
        ),
    ]
    # Each string has hundreds of keys, which the planner's size estimate leaves out: it would broadcast them.
    one, two = (a.join(b.hint("merge"), "key").select("wrong", "edits", "right") for a, b in pairs)
    return one.union(two).distinct()


def nearest_spellings(wrong: DataFrame, right: DataFrame, edits: Column) -> DataFrame:
    """wrong, right, distance: for each wrong string the nearest right ones, all if several are equally near.

    Both tables have one column of distinct strings. ``edits`` tells how many
    characters may be inserted, deleted or replaced, as an expression over
    ``wrong``; two at most. Strings without a match, and nulls, give no row.
    """
    asked = wrong.toDF("wrong").withColumn("edits", F.least(edits, F.lit(MOST_EDITS)))
    near = store(
        _meeting(asked, right.toDF("right"))
        .withColumn("distance", F.levenshtein("wrong", "right", MOST_EDITS))
        .where(F.col("distance").between(0, F.col("edits"))),
        "spellings",
    ).df
    best = near.groupBy("wrong").agg(F.min("distance").alias("distance"))
    return near.join(splittable(best), ["wrong", "distance"]).select("wrong", "right", "distance")


def link_suggestions(titles: DataFrame, targets: DataFrame) -> DataFrame:
    """broken_key, suggested_key, title, distance, n_links: articles spelled almost like a broken link's target.

    ``titles`` has key and title of the articles, ``targets`` the key of every
    link. A link is broken if no article has its key. One edit is allowed for
    every four characters of the broken key, and two at most.
    """
    known = titles.groupBy("key").agg(F.min("title").alias("title"))
    broken = targets.groupBy("key").agg(F.count("*").alias("n_links")).join(known, "key", "left_anti")
    near = nearest_spellings(broken.select("key"), known.select("key"), F.floor(F.length("wrong") / 4).cast("int"))
    return (
        near.join(broken.withColumnRenamed("key", "wrong"), "wrong")
        .join(known.withColumnRenamed("key", "right"), "right")
        .select(
            F.col("wrong").alias("broken_key"), F.col("right").alias("suggested_key"), "title", "distance", "n_links"
        )
    )
