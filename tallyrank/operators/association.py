"""Words that go together, or with a day, more often than their frequencies explain.

Both jobs score a count with the log-likelihood ratio: twice the sum of
``O ln(O / E)`` over the observed counts O and those expected by chance, E.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.components import splittable
from tallyrank.operators.counting import pair_count, top_k, top_per_group, words_per_day
from tallyrank.operators.joins import bounded_broadcast
from tallyrank.sources.scratch import store


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)


def _exceeds(a: Column, b: Column, c: Column, d: Column) -> Column:
    """a x b > c x d for counts, without overflow or rounding."""
    a, b, c, d = (x.cast("decimal(18,0)") for x in (a, b, c, d))
    return a * b > c * d


def collocations(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """first_word, next_word, cnt, score of the ``k`` adjacent pairs that go together most.

    Only pairs that occur more often than by chance are reported.
    """
    pairs = store(pair_count(lines, line_col), "pairs").df
    first = pairs.groupBy("first_word").agg(F.sum("cnt").alias("r"))
    second = pairs.groupBy("next_word").agg(F.sum("cnt").alias("s"))
    total = pairs.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    found = (
        pairs.join(splittable(first), "first_word")
        .join(splittable(second), "next_word")
        .where(_exceeds(F.col("cnt"), F.lit(total), F.col("r"), F.col("s")))
    )
    n, r, s, all_ = F.col("cnt").cast("double"), F.col("r").cast("double"), F.col("s").cast("double"), F.lit(float(total))
    score = 2 * (
        _surprise(n, r * s / all_)
        + _surprise(r - n, r * (all_ - s) / all_)
        + _surprise(s - n, (all_ - r) * s / all_)
        + _surprise(all_ - r - s + n, (all_ - r) * (all_ - s) / all_)
    )
    return top_k(found.select("first_word", "next_word", "cnt", score.alias("score")), "score", k, "first_word")


def trending_words(lines: DataFrame, k: int = 100, days: int = 7, line_col: str = "line") -> DataFrame:
    """event_day, word, cnt, cnt_before, score: up to ``k`` words used unusually often on a day.

    ``cnt_before`` counts the word on the ``days`` calendar days before. Days
    that follow on ``days`` days without any token have no row.
    """
    daily = store(words_per_day(lines, line_col), "daily-words").df

    def with_days_before(counts: DataFrame, keys: list[str]) -> DataFrame:
        """Each count also counts for the following days; only days with a count of their own stay."""
        later = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_later")
        return (
            counts.select(*keys, "cnt", F.lit(0).cast("long").alias("before"))
            .union(
                counts.select("*", later).select(
                    F.date_add("event_day", F.col("_later")), *keys[1:], F.lit(None).cast("long"), "cnt"
                )
            )
            .groupBy(*keys)
            .agg(F.sum("cnt").alias("cnt"), F.sum("before").alias("before"))
            .where(F.col("cnt").isNotNull())
        )

    totals = with_days_before(daily.groupBy("event_day").agg(F.sum("cnt").alias("cnt")), ["event_day"])
    totals = totals.select("event_day", F.col("cnt").alias("c"), F.col("before").alias("d"))
    found = (
        with_days_before(daily, ["event_day", "word"])
        .join(bounded_broadcast(totals), "event_day")
        .where((F.col("d") > 0) & _exceeds(F.col("cnt"), F.col("d"), F.col("before"), F.col("c")))
    )
    a, b, c, d = (F.col(x).cast("double") for x in ("cnt", "before", "c", "d"))
    score = 2 * (_surprise(a, c * (a + b) / (c + d)) + _surprise(b, d * (a + b) / (c + d)))
    found = found.select("event_day", "word", "cnt", F.col("before").alias("cnt_before"), score.alias("score"))
    return top_per_group(found, "event_day", "word", [F.desc("score"), F.asc("word")], k).drop("rank_no")
