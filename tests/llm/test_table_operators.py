"""Operators on whole tables, against plain Python over made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tallyrank.llm.exact_dedup import exact_duplicates
from tallyrank.llm.mixture import documents_by_length, fill_budget, mix_sources, mixed_documents, source_targets
from tallyrank.llm.repeated_passages import without_repeated_passages
from tallyrank.llm.simhash import fingerprint_links, near_duplicate_groups, simhash, without_near_duplicates

DOCS = "doc_id long, text string, source string"


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_duplicates_match_normalised_texts(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("ab. \n\té!") for _ in range(n)) for n in (0, 1, 300, 5000, 20_000)] + ["x" * 9000]
    texts = [t[:k] + " " * rng.randrange(3) + t[k:] for t in base for k in (0, 5, len(t) // 2)]
    texts += [None, "", " \u00a0", base[3] + "c", "c" + base[3]]
    rows = [(i * 3 % 101, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s")]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for doc, text, _ in rows:
        groups[plain(text)].append((-len(text or ""), doc))
    want = Counter(
        (doc, min(groups[plain(text)])[1], len(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest())
        for doc, text, _ in rows
    )
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def _plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_odd_texts():
    rng = random.Random(4)
    for text in ["", " ", "One", "one Two", "É é\u00a0x y", *(" ".join(rng.choices("abcdeF", k=n)) for n in range(40))]:
        assert simhash(text.encode()) % 2**64 == _plain_simhash(text)


@pytest.mark.parametrize("cell_rows", [20_000, 6])
def test_fingerprint_links_connect_all_pairs_in_range(spark, cell_rows):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):
            prints.add(seed)
            for _ in range(rng.randrange(6)):
                seed ^= 1 << rng.randrange(64)
    nodes = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    links = fingerprint_links(spark.createDataFrame(nodes, "node long, fingerprint long"), 3, cell_rows)
    found = [tuple(r) for r in links.collect()]
    close = [(a, b) for a, x in nodes for b, y in nodes if a < b and ((x ^ y) % 2**64).bit_count() <= 3]
    assert {(min(p), max(p)) for p in found} <= set(close)
    assert _components(range(len(nodes)), found) == _components(range(len(nodes)), close)


def test_near_duplicate_groups_of_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "a", "A"]
    for _ in range(30):
        words = [str(rng.randrange(500)) for _ in range(rng.choice([5, 80, 400]))]
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "new"
    rows = [(i + 10, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "a", "s")], DOCS).withColumnRenamed("source", "fingerprint")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {doc: _plain_simhash(t) for doc, t, _ in rows}
    want = _components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {d: got[d].component_id for d in prints} == want
    assert {d: got[d].fingerprint % 2**64 for d in prints} == prints
    assert got[None].component_id == want[13]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, *sorted(set(want.values()))]


def test_targets_fit_their_sources():
    assert source_targets({"a": 100, "b": 100}, {"a": 3, "b": 1}, 1.5, 2) == {"a": 200, "b": 100}
    assert source_targets({"a": 10, "b": 10, None: 0}, {"a": 3, "b": 1, None: 2}, 1, 2) == {None: 0, "a": 15, "b": 5}
    assert source_targets({}, {}) == {}


def test_budget_is_filled_exactly_where_a_subset_can():
    rng = random.Random(7)
    for _ in range(200):
        sizes = rng.sample(range(1, 30), rng.randrange(1, 6))
        counts = [rng.randrange(5) for _ in sizes]
        sums = {0}
        for size, count in zip(sizes, counts, strict=True):
            sums = {s + k * size for s in sums for k in range(count + 1)}
        budget = rng.randrange(60)
        taken = fill_budget(np.array(sizes), np.array(counts), budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))
        assert int(taken @ sizes) == max(s for s in sums if s <= budget)


def test_rare_lengths_are_taken_as_often_as_others():
    sizes, rng = np.arange(1, 1001), np.random.default_rng(12)
    counts, budget = np.ones(1000, np.int64), 150_000
    taken = np.zeros(1000)
    for _ in range(200):
        one = documents_by_length(sizes, counts, budget, rng.random(1000))
        assert one @ sizes == budget
        assert set(one) <= {0, 1}
        taken += one / 200
    for part in np.split(taken, 10):
        assert abs(part.mean() - 0.3) < 0.03


def test_mix_meets_the_targets_and_repeats(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([0, 1, 5, 17, 300]), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    rows += [(1000, None, "b"), (1001, None, "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"a": 3, "b": 1, "empty": 2, None: 3}
    runs = [mix_sources(d, weights, 1.5, 2.0, seed=9).collect() for d in (docs, docs.repartition(7))]
    assert sorted(runs[0], key=lambda r: r.doc_id) == sorted(runs[1], key=lambda r: r.doc_id)
    assert len(runs[0]) == len(rows)
    for source in weights:
        own = [r for r in runs[0] if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1
        assert all(0 <= r.copies <= 2 for r in own)
    mixed = mixed_documents(docs, weights, share=1.5, seed=9)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in runs[0] if r.copies})
    assert mix_sources(docs.limit(0), {}).count() == 0


def test_mix_of_many_lengths_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(11)
    rows = [(i, "w " * rng.randrange(1, 900), "a") for i in range(700)]
    runs = []
    for parts in (1, 3, 7):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, DOCS).repartition(parts)
        runs.append({r.doc_id: r.copies for r in mix_sources(docs, {"a": 1}, 0.4).collect()})
    assert runs[0] == runs[1] == runs[2]


@pytest.mark.parametrize("task_texts", [20_000, 3])
def test_repeated_passages_match_a_count_of_all_windows(spark, monkeypatch, task_texts):
    rng = random.Random(10)
    draw = lambda n: "".join(rng.choice("abcdefgh \x00é") for _ in range(n))
    shared = [draw(n) for n in (120, 199, 230, 260, 700)]
    texts = [None, "", "short", "ab" * 300, "z" * 450, draw(900)]
    texts += [draw(rng.randrange(300)) + rng.choice(shared) + draw(rng.randrange(300)) for _ in range(60)]
    texts += [texts[7], texts[8][:-3] + "!", texts[5][100:650]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    import tallyrank.llm.repeated_passages as module

    ranges = module.repeated_ranges
    monkeypatch.setattr(module, "repeated_ranges", lambda t, n: ranges(t, n, task_texts))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).withColumnRenamed("source", "id")
    got = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 199):
            if count[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        spans = int(np.count_nonzero(np.diff(gone.astype(int)) == 1) + gone[0])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), int(gone.sum()), spans), i
        assert got[i].kept == kept
