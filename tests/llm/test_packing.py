"""Packing of tokenized documents against plain Python over made-up rows."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyrank.llm.packing import LocalSearch, best_fit, least_sequences, pack, pack_lengths, packed_sequences, tokenized_pieces

WORD_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _fewest(lengths, capacity):
    """The least number of sequences, by trying every way to fill the first one."""
    if not lengths:
        return 0
    first, *rest = lengths
    best = len(lengths)
    for n in range(len(rest) + 1):
        for own in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in own) <= capacity:
                best = min(best, 1 + _fewest([r for i, r in enumerate(rest) if i not in own], capacity))
    return best


def _check_packing(lengths, home, offset, capacity):
    own = defaultdict(list)
    for n, h, o in zip(lengths, home.tolist(), offset.tolist(), strict=True):
        own[h].append((o, n))
    for parts in own.values():
        end = 0
        for o, n in sorted(parts):
            assert o == end
            end += n
        assert end <= capacity
    return len(own)


def test_bound_and_search_against_all_packings():
    rng = random.Random(4)
    best_fits = searched = fewest = 0
    for _ in range(150):
        lengths = [rng.choice([rng.randint(1, 20), rng.randint(5, 9)]) for _ in range(rng.randint(1, 8))]
        least = _fewest(lengths, 20)
        home, offset = pack_lengths(np.array(lengths), 20)
        assert least_sequences(np.array(lengths), 20) <= least <= _check_packing(lengths, home, offset, 20)
        best_fits += int(best_fit(np.array(lengths), 20).max()) + 1
        searched += len(set(home.tolist()))
        fewest += least
    assert fewest <= searched <= best_fits


def test_search_empties_a_sequence_that_best_fit_leaves():
    # 6 + 5 + 4 + 5 and 7 + 7 + 6 fill two sequences; best fit starts with 7 + 7 + 6 or needs a third.
    lengths = np.array([9, 7, 7, 6, 6, 5], np.int64)
    apart = np.arange(6)
    home = LocalSearch(lengths, apart.copy(), 20).run(least_sequences(lengths, 20))
    assert len(set(home.tolist())) == 2


def test_search_takes_few_sequences_of_middling_pieces():
    lengths = np.random.default_rng(0).integers(300, 1100, 3000)
    home, offset = pack_lengths(lengths, 2048)
    n = _check_packing(lengths.tolist(), home, offset, 2048)
    assert n < best_fit(lengths, 2048).max() + 1
    assert n <= 1.03 * least_sequences(lengths, 2048)


TEXTS = [
    None, "", " ", "\n\n", "Hello, World's \"best\" ÉTÉ été été İstanbul ΣΑΣ 12 3.4 don't", "a b c\x1cd\x85e",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "\U0001f600 _x_ x_ --- 'll we'll ''s ŉ ß ẞ ǅ ª", "word " * 3000, "x" * 5000,
    "日本語 текст", " lead", "trail \t\r\x0b\x0c",
]


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_pieces_hold_the_ids_of_whole_texts(spark, file):
    tokenizer = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "b", "x")], "doc_id long, text string, piece string")
    got = defaultdict(list)
    for r in tokenized_pieces(docs, file, end_id=9, capacity=64).collect():
        assert r["length"] == len(r["ids"]) // 4
        got[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for doc, text in [*enumerate(TEXTS), (None, "b")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        assert sorted(got[doc]) == [(i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)]


def test_packed_sequences_hold_every_piece_once(spark):
    rng = random.Random(2)
    rows = [(i % 50, " ".join(["word"] * rng.randrange(0, 90)), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long").select("doc_id", "text")
    placed = pack(tokenized_pieces(docs, WORD_TOKENIZER, 0, 64), 64).cache()
    sequences = {r["sequence_id"]: r for r in packed_sequences(placed).collect()}
    total = 0
    for r in placed.collect():
        ids = sequences[r["sequence_id"]]["ids"]
        assert ids[4 * r["offset"] : 4 * (r["offset"] + r["length"])] == r["ids"]
        total += r["length"]
    assert total == sum(s["length"] for s in sequences.values()) == sum(len(t.split()) + 1 for _, t, _ in rows)
    assert all(s["length"] <= 64 and 4 * s["length"] == len(s["ids"]) for s in sequences.values())
    assert len(sequences) <= -(-total // 64) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(tokenized_pieces(docs, WORD_TOKENIZER, 0)).collect() == []
