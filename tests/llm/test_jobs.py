"""Whole jobs over small data folders that the tests write, against plain Python."""

import hashlib
import os
import random
import re
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tallyrank.llm import queries

WORDS = {"en": "the sea and ship with of hill".split(), "de": "der und schiff mit von see über".split()}
ITEM = "ten words of a test item that no training text should hold"
DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, copies int"


def _documents():
    rng = random.Random(12)
    texts = [(lang, " ".join(rng.choices(WORDS[lang], k=rng.randrange(25, 60))) + ".") for lang in ["en", "de"] * 30]
    texts += [("en", texts[0][1])] * 3 + [("en", f"{texts[2][1]} {ITEM} {texts[4][1]}"), ("en", "MIT License"), (None, None)]
    texts += [(None, ""), ("de", " 12 "), (None, texts[1][1] + "\n")]
    return [(7 * i, t, lang, [None, "web", "books"][i % 3], 0, "x", 5) for i, (lang, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_documents(), DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [("a", ITEM), ("b", "MIT license"), ("c", None), ("c", ITEM), (None, "the sea")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "http://Shop.Example.org/es/x?q", "<article><p>One&amp;two.</p></article>"), (2, None, None), (2, "x", "<p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, kind in (
        ("documents", DOCS), ("benchmark", "item_id string, text string"), ("pages", "page_id long, url string, html string")
    ):
        spark.createDataFrame([], kind).write.parquet(f"{path}/{name}.parquet")
    return path


JOBS = [
    queries.url_verdicts, queries.exact_copies, queries.page_texts, queries.license_mentions, queries.near_copies,
    queries.document_languages, queries.stored_tokens, queries.benchmark_overlap, queries.source_mix,
    queries.unrepeated_texts, queries.packed_pieces, queries.documents_like_benchmark, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_over_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def _rows(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == len(_documents())
    return found


def test_page_jobs(spark, folder):
    verdicts = [tuple(r) for r in queries.url_verdicts(spark, folder).orderBy("page_id", "host").collect()]
    assert verdicts[0] == (1, "shop.example.org", "/es/x", "example.org/es/", "block")
    assert [v[1:3] for v in verdicts[1:]] == [("", ""), ("", "")]
    texts = sorted((r["page_id"], r["text"], r["n_chars"]) for r in queries.page_texts(spark, folder).collect())
    assert texts == [(1, "One&two.", 8), (2, "", 0), (2, "", 0)]


def test_copies_and_languages(spark, folder):
    copies = _rows(queries.exact_copies(spark, folder))
    for doc, text, *_ in _documents():
        plain = re.sub(r"[ \t-\r]", "", text or "")
        assert copies[doc]["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    assert (copies[0]["group_size"], copies[420]["keep_id"], copies[420]["kept"]) == (4, 0, False)
    near = _rows(queries.near_copies(spark, folder))
    for doc, text, *_ in _documents():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near[doc]["fingerprint"] == f"{bits:016x}"
    languages = _rows(queries.document_languages(spark, folder))
    for doc, text, lang, *_ in _documents():
        assert languages[doc]["held_out"] == (crc32(str(doc).encode()) % 4 == 2)
        if lang and len(text) > 50:
            assert languages[doc]["lang_pred"] == lang


def test_stored_and_packed_tokens(spark, folder):
    tokenizers = {n: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}

    def ids(name, text, end):
        return np.array([*tokenizers[name].encode(text or "", add_special_tokens=False).ids, end], "<u4")

    stored = _rows(queries.stored_tokens(spark, folder))
    packed = _rows(queries.packed_pieces(spark, folder))
    encoded = [ids("byte_bpe_50k.json", text, 2) for _, text, *_ in _documents()]
    for (doc, text, *_), own, start in zip(_documents(), encoded, accumulate(map(len, encoded), initial=0), strict=False):
        assert tuple(stored[doc]) == (doc, start, len(own), crc32(own))
        own = ids("word_bpe_49k.json", text, 0)
        assert tuple(packed[doc])[:5] == (doc, 0, 0, len(own), crc32(own))


def test_benchmarks_licenses_and_passages(spark, folder):
    found = _rows(queries.benchmark_overlap(spark, folder))
    hit = {doc: r for doc, r in found.items() if r["contaminated"]}
    assert {doc: (r["n_hit"], r["n_items"]) for doc, r in hit.items() if r["n_hit"] > 2} == {441: (12, 2)}
    assert hit[441]["items_sha256"] == hashlib.sha256(b"a,c").hexdigest()
    assert hit[448]["items_sha256"] == hashlib.sha256(b"b").hexdigest()
    assert tuple(_rows(queries.license_mentions(spark, folder))[448])[1:6] == (2, 1, 0, 0, "mit")
    cut = _rows(queries.unrepeated_texts(spark, folder))
    for doc, text, *_ in _documents():
        assert cut[doc]["n_bytes"] == len((text or "").encode())
        if not cut[doc]["n_removed"]:
            assert cut[doc]["kept_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_source_mix_and_draw(spark, folder):
    mix = _rows(queries.source_mix(spark, folder))
    size = {d: len(re.findall(r"[^ \t-\r]+", t or "")) for d, t, *_ in _documents()}
    for source in (None, "web", "books"):
        own = [d for d, _, _, s, *_ in _documents() if s == source]
        target = mix[own[0]]["target"]
        assert mix[own[0]]["source_size"] == sum(size[d] for d in own)
        assert abs(sum(mix[d]["taken"] for d in own) - target) <= max(size.values())
    drawn = queries.documents_like_benchmark(spark, folder).where("rank is not null")
    able = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t or "")) >= 20 for _, t, *_ in _documents())
    assert drawn.count() == able // 10


def test_pipeline_writes_tokens_of_what_it_keeps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept and not kept & {441, 455, 462, 469}
    assert len(kept & {0, 420, 427, 434}) <= 1
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near duplicates", "benchmarks", "mix", "tokens"]
