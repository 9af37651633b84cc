"""Operators on single texts and pages, against plain Python over made-up rows."""

import html
import itertools
import os
import random
import re
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrank.llm.decontaminate import WindowIndex, benchmark_hits, benchmark_index, without_benchmarks
from tallyrank.llm.language_id import fit_languages, language_column, with_known_language
from tallyrank.llm.license_wording import WORDING
from tallyrank.llm.licenses import license_column, scan
from tallyrank.llm.main_text import main_text, main_text_column, minimum_cut
from tallyrank.llm.token_store import CachedEncoder, PerfectHash, open_folder, read_token_store, write_token_store
from tallyrank.llm.url_rules import url_host, url_path, url_verdict

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("allow", "x.com", "/de/a"), ("block", "x.com", "/de/a"),
]


def test_url_rules_match_a_scan_of_all_rules(spark):
    hosts = ["example.org", "A.Example.org", "notexample.org", "x.com", "y.x.com", "org", "", "com:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/123/4", "/en/2", "/fr/?q=/de/", "/de/#a", "/de/abc", "//de/"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x://y") for h in hosts for p in paths] + [None, "", "org/"]
    df = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    got = df.select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    got = got.withColumn("f", url_verdict(spark, F.col("h"), F.col("p"), RULES, default="block")).collect()
    assert len(got) == len(urls)
    for url, host, path, found in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        assert (host, path) == ((re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", ""))
        fits = [r for r in RULES if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
        best = max(fits, key=lambda r: (r[1].count("."), len(r[2]), r[0] == "block"), default=None)
        assert tuple(found) == ((best[1] + best[2], best[0]) if best else (None, "block"))


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.uniform(-2, 2) for _ in range(rng.randrange(1, 9))]
        edges = [(i, j, rng.uniform(0, 1.5)) for i in range(len(scores)) for j in range(i) if rng.random() < 0.5]

        def cost(inside, scores=scores, edges=edges):
            own = sum(abs(s) for s, i in zip(scores, inside, strict=True) if (s > 0) != i)
            return own + sum(w for a, b, w in edges if inside[a] != inside[b])

        best = min(map(cost, itertools.product([False, True], repeat=len(scores))))
        assert cost(minimum_cut(scores, edges)) == pytest.approx(best)


# A made-up page with everything that is not part of the article.
PAGE = """<html><head><title>No</title><style>p{}</style></head><body>
<div class="cookie-notice">We use cookies. <button>Fine</button></div>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div id="content"><h1>The   title</h1><p>First &amp; <b>bo</b>ld<br>line of the article.<p>Second one.
<script>var a = "</p>";</script></p><form><p>Your name <input></p></form></div>
<div class="sidebar"><p>Related stories of today</p></div><div class="ads">Buy now!</div>
<div class="comments"><p>A reader thinks that this is a really good article, with many words in it.</p></div>
<footer>&copy; Site</footer></body>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    want = "The title\n\nFirst & bold line of the article.\n\nSecond one."
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), ("<!-- x",)], "html string")
    assert [r[0] for r in rows.select(main_text_column("html")).collect()][:4] == [want, "", "", ""]
    assert main_text("<div>" * 3000 + "A long sentence stands alone here, deep inside of the page.") != ""


def test_main_text_of_pages_inside_one_boilerplate_element():
    first = "The first paragraph of the article tells at some length what happened in the town on that day."
    article = f"<h1>The title of the article</h1><p>{first}</p><p>{first}</p>"
    want = f"The title of the article\n\n{first}\n\n{first}"
    around = '<div class="menu"><a href="/">Home</a></div>{}<div class="footer"><p>All about this site.</p></div>'
    for page in [
        f'<html class="no-js menu"><body class="no-sidebar" id="search"><article>{article}</article></body></html>',
        f"<body><form action='/'>{around.format(article)}</form></body>",
        f"<body>{around.format(f'<div class=no-sidebar>{article}</div>')}</body>",
        f"<form><div class='has-widgets'><article><header><h1>The title of the article</h1></header>"
        f"<p>{first}</p><p>{first}</p></article></div></form>",
    ]:
        assert main_text(page) == want, page
    # Long comments stay out, also inside a form around the whole page.
    comments = f"<div class='comments'>{'<p>A reader has a lot to say about all of this, as readers often do.</p>' * 20}</div>"
    assert main_text(f"<body>{article}{comments}</body>") == want
    assert main_text(f"<form>{comments}{article}</form>") == want


def test_main_text_never_takes_a_footer_or_sidebar_for_the_article():
    long = "This tells of something else at great length, and goes on for longer than the article. " * 3
    assert main_text(f"<body><footer>{long}</footer></body>") == ""
    assert main_text(f"<article><h1>Short.</h1></article><footer>{long}</footer>") == "Short."
    aside = f"<div class='sidebar'><h3>Other</h3><p>{long}</p></div>"
    assert main_text(f"<article><p>A short one.</p></article>{aside}") == "A short one."


def test_main_text_of_data_pages_is_their_article(data_root):
    """The pages mark their article as such; everything else around it has to go."""
    tags = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1>|(</?(?:p|h[1-6]|li|ul|div)\b[^>]*>)|<[^>]*>", re.S)
    for html_, in duckdb.sql(f"SELECT html FROM '{data_root}/sf0.1/pages.parquet'").fetchall():
        article = re.search(r"<article>(.*?)</article>", html_ or "", re.S)
        text = tags.sub(lambda m: "\0" if m[2] else " " * m[0].startswith("<br"), article[1]) if article else ""
        blocks = [" ".join(html.unescape(block).split()) for block in text.split("\0")]
        assert main_text(html_ or "") == "\n\n".join(b for b in blocks if b)


@pytest.mark.parametrize("part", ["<title ", "<b ", "<b a='", "<!", "</", "<", "<div>", "<p a=\"'>x"])
def test_broken_pages_take_time_in_proportion(part):
    started = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    main_text("<div>" * 50_000 + "</p>" * 50_000)
    assert time.process_time() - started < 20


def test_many_license_names_take_time_in_proportion():
    started = time.process_time()
    names = b"Released under the MIT license, version 2. All rights reserved. GNU GPL and the Apache License. " * 10_000
    found = scan(names, {"mit license": "mit"})
    assert (found["n_base"], found["labels"]) == (10_000, ["apache", "gpl", "mit", "proprietary"])
    assert time.process_time() - started < 40


def test_license_phrases_count_every_place(spark):
    texts = ["MIT License. The MIT\n license", "permit license", None, "", "GNU Lesser General Public License, v3",
             "Licensed under CC BY-NC 4.0."]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(license_column("text", phrases)).collect()]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in got] == [
        (5, 2, 0, 3), (2, 0, None, None), (0, 0, None, None), (0, 0, None, None), (6, 1, 2, 2), (7, 0, None, None),
    ]
    assert [r.base_labels for r in got] == [["mit"], [], [], [], ["gpl"], []]
    assert [r.labels for r in got] == [["mit"], [], [], [], ["gpl", "lgpl"], ["cc-by-nc"]]
    assert all(0 <= r.score <= 1 for r in got)


def test_license_texts_are_found_without_their_names():
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    bsd = """Copyright (c) 1999, A. Author
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided
 * that the following conditions are met: 1. Redistributions of source code must retain the above copyright
 * notice. 2. Redistributions in binary form must reproduce it in the materials provided with the distribution."""
    third = " 3. Neither the name of the author nor the names of others may be used to endorse or promote products."
    for text, labels in [
        (grant, ["mit"]),
        (f"{fee}, provided that the above copyright notice appears in all copies.", ["isc"]),
        (f"{fee}. THE SOFTWARE IS PROVIDED", ["0bsd"]),
        (f"{bsd} THIS SOFTWARE IS PROVIDED", ["bsd-2-clause"]),
        (bsd + third, ["bsd-3-clause"]),
        ("Copyright A. Author. All rights reserved.", ["proprietary"]),
        ("All rights reserved. " + "word " * 200 + grant, ["mit", "proprietary"]),
        (f"{grant}. All rights reserved.", ["mit", "proprietary"]),
    ]:
        assert scan(text.encode(), {})["labels"] == labels, text
    for label, wordings in WORDING.items():
        for wording in wordings:
            if wording.replace(" ", "").isalnum():
                assert label in scan(wording.encode(), {})["labels"], wording


def _brute_hits(text, items, window=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    hit, found = set(), set()
    for item, other in items:
        parts = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (other or "").lower())
        n = min(window, len(parts))
        for i in range(len(parts) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == parts[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_match_a_search_for_every_window(spark):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("a b c D é1 x".split()) for _ in range(n))
    items = [(i, draw(rng.choice([3, 7, 10, 14]))) for i in range(12)] + [(90, ""), (91, None), (2, draw(12))]
    texts = [draw(rng.randrange(60)) for _ in range(60)] + [None, "", "x-" + items[0][1] + "!", "zz"]
    index = benchmark_index(spark.createDataFrame(items, "item_id long, text string"))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in df.select("text", benchmark_hits("text", index, spark)).collect():
        assert tuple(found) == _brute_hits(text, items)
    clean = without_benchmarks(df, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.count() == sum(not _brute_hits(t, items)[1] for t in texts)
    with pytest.raises(ValueError, match="test items"):
        benchmark_index(spark.createDataFrame(items, "item_id long, text string"), max_bytes=5)


def test_window_index_is_small_for_large_test_sets():
    rng = random.Random(1)
    words = [f"w{i}".encode() for i in range(50_000)]
    items = [(str(i), b" ".join(rng.choices(words, k=2_000))) for i in range(500)]
    size = sum(len(t) for _, t in items)
    index = WindowIndex(items)
    held = index.ids.nbytes + sum(a.nbytes + b.nbytes for a, b, _ in index.windows.values())
    assert held < 4 * size
    inside = b" ".join(items[7][1].split()[100:130])
    assert index.scan(b"new " + inside + b" new") == (32, 30, {"7"})


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held), docs_per_language=200)
    got = docs.where(held).select("lang", language_column("text", model).alias("f")).where("lang is not null")
    assert got.where("f.lang = lang").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None, "en"), (2, " 12 !", None), (3, "the", None)], "doc_id long, text string, lang string")
    assert [r[0] for r in odd.select(language_column("text", model)["lang"]).collect()][:2] == ["und", "und"]
    assert with_known_language(odd.limit(0)).count() == 0
    few = docs.where("lang in ('en', 'de') and length(text) > 200").orderBy("doc_id").limit(300)
    kept = with_known_language(few, languages=["de"], least_score=0.6).select("lang").distinct().collect()
    assert [r[0] for r in kept] == ["de"]


def test_many_languages_are_learned_together(spark):
    """Twenty languages made up for this test, each with letters of its own."""
    rng = random.Random(3)
    names = [f"l{i:02}" for i in range(17)] + ["en", "de", "nl"]
    rows = [
        (n, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz"[i : i + 5], k=4)) for _ in range(20)), name)
        for i, name in enumerate(names)
        for n in range(100 * i, 100 * i + 12)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language_column("text", fit_languages(docs))["lang"].alias("found"))
    assert found.where("lang = found").count() >= 0.95 * len(rows)
    one = docs.where("lang = 'en'")
    assert with_known_language(one).count() == 12


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "Some words", None), (2, " 12 !", None), (3, "\u6f22\u5b57", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in with_known_language(docs).collect()) == [1, 3]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_folders_of_other_schemes():
    assert open_folder("file:///a/b")[1] == open_folder("/a/b")[1] == "/a/b"
    for scheme in ("s3", "s3a", "s3n"):
        try:
            assert open_folder(f"{scheme}://bucket/folder?region=eu-west-1")[1] == "bucket/folder"
        except NotImplementedError:  # built without S3
            pytest.skip("no S3 file system here")


def test_cached_encoder_equals_the_tokenizer(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = CachedEncoder(f.read(), "<u2")
    rng = random.Random(5)
    parts = ["a", "Foo", "é", " ", " ", " ", "\n", "\n", "\t", "'s", "'", ".", "!!", "12", "<|endoftext|>",
             "\u00a0", "漢字", "ß", "don't", ",", "\r\n", "\x1c", "²", "_"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == want, text


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False) - 10**11
        assert sorted(PerfectHash.of(keys).slots(keys).tolist()) == list(range(n))


def test_token_store_round_trip(spark, scratch, tokenizer_file):
    texts = {i * 7 - 30: f"text number {i} " * (i % 9) for i in range(300)} | {5000: None, 5001: "long " * 50_000}
    rows = [*texts.items(), (7, "again"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    write_token_store(docs, f"{scratch}/store", tokenizer_file, end_id=2, shards=4)
    keys = spark.createDataFrame([(k,) for k, _ in rows] + [(1,), (999_999,)], "doc_id long")
    got = read_token_store(spark, f"{scratch}/store", keys).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_file).encode
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    at = 0
    assert len(got) == len(order)
    for row, (key, text) in zip(got, order, strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (key, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    write_token_store(docs.limit(0), f"{scratch}/empty", tokenizer_file)
    assert read_token_store(spark, f"{scratch}/empty", keys).count() == 0
