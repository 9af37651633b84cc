"""Importance resampling against plain Python over made-up rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tallyrank.llm.importance import key_at, resample, resampled_documents
from tallyrank.sources.scratch import store


def _buckets(text, longest, buckets):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def _expected(docs, target, percent, least, longest, buckets, seed):
    """(doc_id, n_features, weight, score, rank) by the definition."""
    found = [(d, *_buckets(t, longest, buckets)) for d, t in docs]
    s = Counter(b for *_, own in found for b in own)
    t = Counter(b for text in target for b in _buckets(text, longest, buckets)[1])
    all_s, all_t = s.total(), t.total()
    rows = []
    for doc, n_words, own in found:
        gain = [
            math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
            for b in own
        ]
        h = int(sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((n_words, doc, len(own), sum(gain), sum(gain) + noise))
    able = sorted((r[1:] for r in rows if r[0] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r[1:], rank.get(r[1])) for r in rows}


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 50)])
def test_resample_matches_plain_python(spark, longest, buckets):
    rng = random.Random(longest)
    words = [f"w{i}" for i in range(40)] + ["Éa", "ÉA", "x-y", "_"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "long " * 50_000)]
    target = [" ".join(rng.choices(words[:8], k=30)) for _ in range(5)] + [None]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(rows.selectExpr("*", "doc_id as rank", "'x' as score"), wanted, 30, 10, longest, buckets, 7)
    assert {tuple(r) for r in got.collect()} == _expected(docs, target, 30, 10, longest, buckets, 7)


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 10 + [(None, "a b c")] * 2, "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    rows = resample(docs, target, percent=50, least_words=3).collect()
    assert len(rows) == 12
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5, 6]


def test_nothing_to_draw(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    short = spark.createDataFrame([(1, "too short")], "doc_id long, text string")
    assert [r["rank"] for r in resample(short, empty, percent=100).collect()] == [None]


def test_drawn_documents_resemble_the_target(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(["sea", "ship"] if i % 4 == 0 else ["hill", "tree"], k=40)), i) for i in range(200)]
    target = spark.createDataFrame([("ship sea sea ship",)] * 20, "text string")
    drawn = resampled_documents(spark.createDataFrame(docs, "doc_id long, text string, rank int"), target, percent=20)
    assert drawn.columns == ["doc_id", "text", "rank"]
    assert all(r["doc_id"] % 4 == 0 for r in drawn.collect())
    assert drawn.count() == 40


def test_key_at_finds_every_position(spark):
    rng = random.Random(1)
    values = sorted(rng.sample(range(10_000), 300))
    keys = store(spark.createDataFrame([(v, v % 7) for v in values], "a long, b long").selectExpr("struct(a, b) as key")).df
    for k in (1, 2, 150, 299, 300):
        assert key_at(keys, k).first()["key"]["a"] == values[k - 1]
