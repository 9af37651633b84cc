"""Words by day and word pairs, against plain Python over made-up lines."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from tallyrank.operators import association, counting

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def dated_lines():
    rng = random.Random(5)
    rows = [
        (dt.datetime(2026, 10, 1 + day, rng.randrange(24), tzinfo=UTC), " ".join(rng.choices("abcdefgh", range(1, 9), k=6)))
        for day in (0, 1, 2, 3, 5, 8, 9, 20)
        for _ in range(5)
    ]
    return [*rows, rows[0], (None, "a b"), (rows[1][0], None), (rows[2][0], "")]


def by_day(rows):
    counts = Counter()
    for time, line in rows:
        if time is not None:
            counts.update((time.date(), w) for w in (line or "").split())
    return counts


def test_top_words_per_day(spark, dated_lines):
    df = spark.createDataFrame(dated_lines, "written_at timestamp, line string")
    want = {}
    for (day, word), n in by_day(dated_lines).items():
        want.setdefault(day, []).append((-n, word))
    want = {(d, w): -n for d, words in want.items() for n, w in sorted(words)[:3]}
    got = counting.top_words_per_day(df, 3).collect()
    assert {(r["event_day"], r["word"]): r["cnt"] for r in got} == want and len(got) == len(want)


def ratio(*terms):
    return 2 * sum(o * math.log(o / e) for o, e in terms if o)


def test_trending_words(spark, dated_lines):
    df = spark.createDataFrame(dated_lines, "written_at timestamp, line string")
    counts = by_day(dated_lines)
    days = {d for d, _ in counts}
    want = {}
    for (day, word), a in counts.items():
        before = [day - dt.timedelta(i) for i in range(1, 8)]
        b = sum(counts[d, word] for d in before)
        c = sum(n for (d, _), n in counts.items() if d == day)
        d = sum(n for (other, _), n in counts.items() if other in before)
        if d and a * d > b * c:
            want[day, word] = (a, b, ratio((a, c * (a + b) / (c + d)), (b, d * (a + b) / (c + d))))
    got = {(r["event_day"], r["word"]): tuple(r)[2:] for r in association.trending_words(df).collect()}
    assert len(days) > len({d for d, _ in want}) and set(got) == set(want)
    assert all(got[key] == pytest.approx(want[key]) for key in want)


def test_collocations(spark, dated_lines):
    df = spark.createDataFrame(dated_lines, "written_at timestamp, line string")
    pairs = Counter()
    for _, line in dated_lines:
        words = (line or "").split()
        pairs.update(zip(words, words[1:]))
    total = sum(pairs.values())
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = {}
    for (a, b), n in pairs.items():
        r, s = first[a], second[b]
        if n * total > r * s:
            want[a, b] = (n, ratio(
                (n, r * s / total), (r - n, r * (total - s) / total), (s - n, (total - r) * s / total),
                (total - r - s + n, (total - r) * (total - s) / total),
            ))
    got = {(r["first_word"], r["next_word"]): (r["cnt"], r["score"]) for r in association.collocations(df).collect()}
    assert set(got) == set(want)
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    assert association.collocations(df.limit(0)).count() == 0
