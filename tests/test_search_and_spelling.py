"""Keyword search, keywords and spelling suggestions against plain Python over made-up articles."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyrank.operators.spelling import _meeting, link_suggestions, nearest_spellings
from tallyrank.plans import graph

ARTICLE = "path string, line_no long, id long, title string, xml string, page long"


def _articles(rng, n=80):
    words = ["Sea", "ship", "Élan", "HILL", "x_1", "ΣΑΣ", "the"]
    rows = []
    for i in range(n):
        body = " ".join(rng.choices(words, k=rng.randrange(6)))
        xml = rng.choice([body, f"<b class='the'>{body}</b>sea&amp;", f"the {body} < ship", "", None])
        rows.append(("f", i, i, rng.choice([*words, "Sea hill"]), xml, i % 30))
    return rows


def _words(row):
    text = f"{row[3]} {re.sub('<[^>]*>', ' ', row[4] or '')}"
    return Counter(w.lower() for w in re.findall(r"\w+", text))


def _distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _misspelled(rng, word):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(word) + 1)
        word = rng.choice([word[:at] + rng.choice("abé\U0001f600") + word[at:], word[:at] + word[at + 1 :], word[:at] + "b" + word[at + 1 :]])
    return word


def test_nearest_spellings_match_all_pairs(spark):
    rng = random.Random(9)
    right = {"".join(rng.choices("abcé", k=n)) for n in [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 38, 39, 40, 41, 42, 43, 44, 90] for _ in range(4)}
    wrong = {_misspelled(rng, rng.choice(sorted(right))) for _ in range(150)} | {"", "zzzz" * 100}
    got = nearest_spellings(
        spark.createDataFrame([(w,) for w in wrong] + [(None,)], "key string"),
        spark.createDataFrame([(r,) for r in right] + [(None,)], "key string"),
        F.floor(F.length("wrong") / 4).cast("int"),
    )
    expected = set()
    for w in wrong:
        near = {r: _distance(w, r) for r in right if abs(len(w) - len(r)) <= 2}
        best = min(near.values(), default=9)
        if best <= min(2, len(w) // 4):
            expected |= {(w, r, d) for r, d in near.items() if d == best}
    assert {tuple(r) for r in got.collect()} == expected
    assert len(expected) > 80


def test_keys_of_spellings_are_never_broadcast(spark, tmp_path):
    # A file of 300 words looks small to the planner, but the words have about 60,000 keys.
    spark.range(300).selectExpr("repeat(cast(id as string), 8) word").write.parquet(f"{tmp_path}/words")
    words = spark.read.parquet(f"{tmp_path}/words")
    asked = words.select(F.col("word").alias("wrong"), F.lit(2).alias("edits"))
    plan = _meeting(asked, words.toDF("right"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [key" not in plan
    assert plan.count("SortMergeJoin [key") >= 2


def test_suggestions_count_links(spark):
    titles = spark.createDataFrame([("battleofx", "Battle of X"), ("battleofx", "battle of x"), ("sea", "Sea")], "key string, title string")
    targets = spark.createDataFrame([("batleofx",), ("batleofx",), ("see",), ("battleofx",)], "key string")
    assert [tuple(r) for r in link_suggestions(titles, targets).collect()] == [("batleofx", "battleofx", "Battle of X", 1, 2)]


def test_title_lists_are_read_from_files(spark, tmp_path):
    tables = tmp_path / "tables"
    dump = [("d", i, line, None) for i, line in enumerate(["1\tAlpha\t-\t<target>Beta</target>", "2\tBeta\t-\t-", "3\tGamma \t-\t-"])]
    spark.createDataFrame(dump, "path string, line_no long, line string, dumped_at timestamp").write.parquet(f"{tables}/article_dump.parquet")
    (tmp_path / "greek.txt").write_bytes(b"Beta\r\nAlpha \nGamma\nBeta\n")
    (tmp_path / "none.txt").write_bytes(b"alpha\n")
    lists = {"greek": str(tmp_path / "greek.txt"), "none": str(tmp_path / "none.txt")}
    got = graph.title_list_reports(spark, str(tables), lists, reports=str(tmp_path / "reports")).collect()
    assert [(r["list_name"], r["title"]) for r in got] == [("greek", "Beta")]
    assert [r[0] for r in spark.read.text(f"{tmp_path}/reports/greek").collect()] == [f"Beta has rank : {got[0]['rank']}"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        graph.title_list_reports(spark, str(tables), {"gone": str(tmp_path / "gone.txt")})
