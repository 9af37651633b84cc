"""Phrases of any length that recur across many files."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.tokens import adjacent_pairs, whitespace_tokens
from tallyrank.operators.joins import bounded_broadcast
from tallyrank.sources.scratch import store


def _recurring(places: DataFrame, phrase: list[str], least_files: int) -> DataFrame:
    """The ``phrase`` columns, n_files, cnt of the phrases found in ``least_files`` files or more."""
    per_file = places.groupBy(*phrase, "file").agg(F.count("*").alias("n"))
    return (
        per_file.groupBy(*phrase)
        .agg(F.count("*").alias("n_files"), F.sum("n").alias("cnt"))
        .where(F.col("n_files") >= least_files)
    )


def _longer(named: DataFrame) -> DataFrame:
    """file, line, at, one, two: the places where a recurring phrase is followed by another one a token later."""
    in_line = Window.partitionBy("line").orderBy("at")
    following = F.when(F.lead("at").over(in_line) == F.col("at") + 1, F.lead("id").over(in_line))
    return named.select("file", "line", "at", F.col("id").alias("one"), following.alias("two")).where("two IS NOT NULL")


def repeated_phrases(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """phrase, n_tokens, n_files, cnt: runs of two or more tokens found in ``share`` of all files, and in two at least.

    A phrase is left out when one that is a token longer holds it and occurs
    in as many files. Phrases grow level by level: only where two recurring
    phrases overlap in all but their ends can a longer one begin, so all other
    places are dropped on the way. Recurring phrases are few, at most the
    tokens of an average file divided by ``share`` on each level, and are
    broadcast if their measured size allows.

    Files and recurring phrases are numbered, and a longer phrase is known by
    the numbers of the two that it joins. So places, of which there are as
    many as tokens, hold no text.
    """
    paths = lines.select("path").distinct()
    files = store(paths.select(F.col("path").alias("_path"), F.monotonically_increasing_id().alias("file")), "files").df
    least_files = max(2, math.ceil(round(files.count() * share, 6)))
    tokens = lines.join(bounded_broadcast(files), F.col("path").eqNullSafe(F.col("_path"))).select(
        "file", F.monotonically_increasing_id().alias("line"), whitespace_tokens(F.col("line")).alias("tokens")
    )
    words = _recurring(tokens.select("file", F.explode("tokens").alias("phrase")), ["phrase"], least_files)
    shorter = store(
        words.select(F.monotonically_increasing_id().alias("id"), "phrase", F.col("phrase").alias("last")), "phrases"
    ).df
    known = bounded_broadcast(shorter.select("id", "phrase"))
    places = store(
        tokens.select("file", "line", F.posexplode(adjacent_pairs(F.col("tokens"))).alias("at", "pair"))
        .select("file", "line", "at", "pair.*")
        .join(known.toDF("one", "first"), "first")
        .join(known.toDF("two", "second"), "second")
        .select("file", "line", "at", "one", "two"),
        "places",
    )
    found, n_tokens = [], 2
    while True:
        start = shorter.select(F.col("id").alias("one"), F.col("phrase").alias("start"))
        end = shorter.select(F.col("id").alias("two"), "last")
        recurring = store(
            _recurring(places.df, ["one", "two"], least_files)
            .join(start, "one")
            .join(end, "two")
            .select(
                F.monotonically_increasing_id().alias("id"),
                "one",
                "two",
                F.concat_ws(" ", "start", "last").alias("phrase"),
                "last",
                "n_files",
                "cnt",
            ),
            "phrases",
        ).df
        if n_tokens > 2:
            # A phrase gives way to a longer one that lies in as many files.
            inner = recurring.select(F.explode(F.array("one", "two")).alias("id"), "n_files").distinct()
            found.append(
                shorter.join(inner, ["id", "n_files"], "left_anti").select(
                    "phrase", F.lit(n_tokens - 1).alias("n_tokens"), "n_files", "cnt"
                )
            )
        if recurring.isEmpty():
            break
        named = places.df.join(bounded_broadcast(recurring.select("one", "two", "id")), ["one", "two"])
        longer = store(_longer(named.select("file", "line", "at", "id")), "places")
        places.drop()
        places, shorter, n_tokens = longer, recurring, n_tokens + 1
    places.drop()
    if not found:
        return recurring.select("phrase", F.lit(0).alias("n_tokens"), "n_files", "cnt")
    return reduce(DataFrame.union, found)
