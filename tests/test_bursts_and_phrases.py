"""Word bursts and repeated phrases against exhaustive searches over made-up lines."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest

from tallyrank.operators import phrases
from tallyrank.operators.bursts import best_bursts, word_bursts
from tallyrank.operators.phrases import repeated_phrases

LINES = "path string, byte_offset long, line string, written_at timestamp, seen_at timestamp"


def _cost(states, counts, totals):
    """Cost of a choice of days in bursts, by the definition."""
    p = sum(counts) / sum(totals)
    q = min(1.0, 2 * p)
    cost = 0.0
    for i, (burst, r, d) in enumerate(zip(states, counts, totals, strict=True)):
        share = q if burst else p
        for n, chance in ((r, share), (d - r, 1 - share)):
            if n:
                cost -= n * math.log(chance) if chance > 0 else -math.inf
        cost += math.log(len(totals)) * (burst and not (i and states[i - 1]))
    return cost


def test_bursts_cost_least_of_all_choices():
    rng = random.Random(7)
    some = 0
    for _ in range(150):
        totals = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 9))]
        counts = [min(d, rng.choice([0, 0, 1, 2, 9, 30])) for d in totals]
        if not sum(counts):
            continue
        days = [i for i, n in enumerate(counts) if n]
        found = best_bursts(days, [counts[i] for i in days], totals)
        states = [any(a <= i <= b for a, b, *_ in found) for i in range(len(totals))]
        least = min(_cost(s, counts, totals) for s in product([False, True], repeat=len(totals)))
        assert _cost(states, counts, totals) == pytest.approx(least)
        for first, last, n, score in found:
            some += 1
            assert n == sum(counts[first : last + 1])
            assert score >= math.log(len(totals)) - 1e-9
    assert some > 20


def test_word_bursts_over_lines(spark):
    start = datetime(2026, 10, 1, 12, tzinfo=UTC)
    rows = [("f", i, "calm sea " * 20 + "storm " * (30 if 4 <= i <= 6 else 0), start + timedelta(days=2 * i), start) for i in range(12)]
    rows += [("f", 99, "storm " * 50, None, start), ("f", 98, None, start, start)]
    (burst,) = word_bursts(spark.createDataFrame(rows, LINES)).collect()
    assert (burst["word"], str(burst["first_day"]), str(burst["last_day"]), burst["cnt"]) == ("storm", "2026-10-09", "2026-10-13", 90)
    assert word_bursts(spark.createDataFrame([], LINES)).collect() == []


def _phrases(rows, share):
    files, count = defaultdict(set), Counter()
    for path, line in rows:
        tokens = (line or "").split()
        for a in range(len(tokens)):
            for b in range(a + 2, len(tokens) + 1):
                files[" ".join(tokens[a:b])].add(path)
                count[" ".join(tokens[a:b])] += 1
    least = max(2, math.ceil(len({p for p, _ in rows}) * share))
    recurring = {p: len(f) for p, f in files.items() if len(f) >= least}
    covered = set()
    for phrase, n in recurring.items():
        for part in (phrase.split(" ", 1)[1], phrase.rsplit(" ", 1)[0]):
            if recurring.get(part) == n:
                covered.add(part)
    return {(p, p.count(" ") + 1, n, count[p]) for p, n in recurring.items() if p not in covered}


def test_phrases_match_a_count_of_all_runs(spark):
    rng = random.Random(2)
    notice = "all rights reserved by the authors of this text."
    rows = []
    for i in range(40):
        rows.append((f"f{i % 10}", " ".join(rng.choices("a b c d.".split(), k=rng.randrange(9)))))
        rows.append((f"f{i % 10}", rng.choice([notice, f"( {notice}", "a a a a a", "", None, notice[11:]])))
    frame = spark.createDataFrame([*rows, rows[0]], "path string, line string")
    assert {tuple(r) for r in repeated_phrases(frame, 0.35).collect()} == _phrases([*rows, rows[0]], 0.35)
    assert repeated_phrases(spark.createDataFrame([("f", "a b a b")], "path string, line string")).collect() == []


def test_places_of_phrases_hold_no_text(spark, monkeypatch):
    types, store = [], phrases.store

    def watched(df, name):
        if name == "places":
            types.append({kind for _, kind in df.dtypes})
        return store(df, name)

    monkeypatch.setattr(phrases, "store", watched)
    frame = spark.createDataFrame([("f", "a b c d"), ("g", "x a b c"), (None, "a b c")], "path string, line string")
    assert [tuple(r) for r in repeated_phrases(frame).collect()] == [("a b c", 3, 3, 3)]
    assert len(types) > 2
    assert set.union(*types) <= {"int", "bigint"}
