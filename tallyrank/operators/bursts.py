"""Periods in which a word was in much heavier use than over the whole time span."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.counting import words_per_day
from tallyrank.sources.scratch import store


def best_bursts(days: Sequence[int], counts: Sequence[int], totals: Sequence[int]) -> list[tuple[int, int, int, float]]:
    """First and last day, count and score of the bursts that cost least together.

    ``days`` are the places in ``totals`` (tokens of each day) of the days on
    which the word occurs, in order, and ``counts`` its occurrences. In a burst
    a word is twice as likely as over all days. A day's gain is how much less
    likely its count is outside of a burst, in logarithms; every burst costs
    the logarithm of the number of days. Days without the word only lose, so
    no burst begins or ends there.
    """
    before = [0, *accumulate(totals)]
    p = sum(counts) / before[-1]
    q = min(1.0, 2 * p)
    up = math.log(q / p)
    down = math.log((1 - q) / (1 - p)) if q < 1 else -math.inf
    price = math.log(len(totals))

    def others(n: int) -> float:
        """Gain of ``n`` tokens that are other words."""
        return n * down if n else 0.0

    # The best so far with no burst open, as (gain, bursts), and with one open since a day.
    closed: tuple[float, tuple | None] = (0.0, None)
    opened: tuple[float, int, float, tuple | None] | None = None
    last = -1
    for place, (day, n) in enumerate(zip(days, counts, strict=True)):
        ended = closed
        if opened and opened[0] > closed[0]:
            ended = (opened[0], (opened[1], place - 1, opened[2], opened[3]))
        own = n * up + others(totals[day] - n)
        fresh = (ended[0] - price + own, place, own, ended[1])
        if opened:
            step = own + others(before[day] - before[last + 1])
            longer = (opened[0] + step, opened[1], opened[2] + step, opened[3])
            fresh = max(fresh, longer, key=lambda way: way[0])
        closed, opened, last = ended, fresh, day
    if opened and opened[0] > closed[0]:
        closed = (opened[0], (opened[1], len(days) - 1, opened[2], opened[3]))
    found, burst = [], closed[1]
    while burst:
        first, end, score, burst = burst
        found.append((days[first], days[end], sum(counts[first : end + 1]), score))
    return found[::-1]


_BURSTS = "array<struct<first: int, last: int, cnt: bigint, score: double>>"


def word_bursts(lines: DataFrame) -> DataFrame:
    """word, first_day, last_day, cnt, score of every burst; lines without a time of writing are left out.

    A day adds at most ln 2 for each occurrence, so words that are too rare to
    pay for one burst are dropped before their days are gathered. What goes
    through the driver is one total for each day.
    """
    counts = store(words_per_day(lines), "word-days").df
    by_day = sorted(counts.groupBy("event_day").agg(F.sum("cnt")).collect())
    days, totals = [d for d, _ in by_day], [n for _, n in by_day]
    least = math.ceil(math.log(max(1, len(days))) / math.log(2))

    def bursts(words: pa.Array) -> pa.Array:
        place = {d: i for i, d in enumerate(days)}
        found = []
        for word in words.to_pylist():
            own = best_bursts([place[d["event_day"]] for d in word], [d["cnt"] for d in word], totals)
            found.append([dict(zip(("first", "last", "cnt", "score"), b, strict=True)) for b in own])
        fields = [("first", pa.int32()), ("last", pa.int32()), ("cnt", pa.int64()), ("score", pa.float64())]
        return pa.array(found, pa.list_(pa.struct(fields)))

    calendar = F.array(*map(F.lit, days)).cast("array<date>")
    return (
        counts.groupBy("word")
        .agg(F.sum("cnt").alias("n"), F.array_sort(F.collect_list(F.struct("event_day", "cnt"))).alias("days"))
        .where(F.col("n") >= least)
        .select("word", F.inline(F.arrow_udf(bursts, _BURSTS)("days")))
        .select("word", F.get(calendar, "first").alias("first_day"), F.get(calendar, "last").alias("last_day"), "cnt", "score")
    )
