from pyspark.sql import functions as F

from tallyrank.functions.tokens import bigrams, boundary_tokens, split_lines, whitespace_tokens
from tallyrank.operators import counting
from tallyrank.sources.text import dictionary_tokens

CORPUS = ["the cat the hat", "The  cat,\tthe hat.", "", "solo", "the cat"]
DICTIONARY = ["the cat", "dog,", "the"]

# [line, whitespace tokens, boundary tokens]
EDGE_CASES = [
    ["", [], []],
    ["   ", [], ["   "]],
    ["don't stop", ["don't", "stop"], ["don", "'", "t", "stop"]],
    ["a - - b", ["a", "-", "-", "b"], ["a", "- -", "b"]],
    ["  (a", ["(a"], ["  (", "a"]],
    ["a.  ", ["a."], ["a", ".  "]],
    ["3.14", ["3.14"], ["3", ".", "14"]],
    ["café_1 über", ["café_1", "über"], ["café_1", "über"]],
    ["e\u0301t", ["e\u0301t"], ["e\u0301t"]],
    ["a\fb", ["a", "b"], ["a", "b"]],
    ["a\u000bb", ["a\u000bb"], ["a", "b"]],
    ["x\u00a0y", ["x\u00a0y"], ["x", "\u00a0", "y"]],
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")


def as_dict(df, key):
    return {r[key]: r["cnt"] for r in df.collect()}


def test_word_count_fixture(spark):
    got = as_dict(counting.word_count(lines_df(spark, CORPUS)), "word")
    assert got == {"The": 1, "cat": 2, "cat,": 1, "hat": 1, "hat.": 1, "solo": 1, "the": 4}


def test_bigram_count_fixture(spark):
    got = as_dict(counting.bigram_count(lines_df(spark, CORPUS)), "bigram")
    assert got == {
        "The cat,": 1,
        "cat the": 1,
        "cat, the": 1,
        "the cat": 2,
        "the hat": 1,
        "the hat.": 1,
    }


def test_dictionary_word_count_fixture(spark):
    dictionary = dictionary_tokens(lines_df(spark, DICTIONARY))
    got = as_dict(counting.dictionary_word_count(lines_df(spark, CORPUS), dictionary), "word")
    assert got == {",": 1, "cat": 3, "the": 4}


def test_tokenizer_edge_cases(spark):
    df = lines_df(spark, [c[0] for c in EDGE_CASES]).select(
        "line_no",
        whitespace_tokens(F.col("line")).alias("ws"),
        boundary_tokens(F.col("line")).alias("wb"),
    )
    got = {r["line_no"]: (list(r["ws"]), list(r["wb"])) for r in df.collect()}
    for i, (_, ws, wb) in enumerate(EDGE_CASES):
        assert got[i] == (ws, wb), EDGE_CASES[i]


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(
        whitespace_tokens(F.col("line")).alias("ws"),
        boundary_tokens(F.col("line")).alias("wb"),
        bigrams(whitespace_tokens(F.col("line"))).alias("bg"),
    ).first()
    assert (row["ws"], row["wb"], row["bg"]) == ([], [], [])


def test_split_lines(spark):
    texts = {
        1: "a\nb\r\nc\rd",
        2: "ends\n",
        3: "",
        4: None,
        5: "x\n\ny",
        6: "v\u000bt u\n",
        7: "\n",
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: list(r["l"]) for r in df.select("doc_id", split_lines(F.col("text")).alias("l")).collect()}
    assert got == {
        1: ["a", "b", "c", "d"],
        2: ["ends"],
        3: [],
        4: [],
        5: ["x", "", "y"],
        6: ["v\u000bt u"],
        7: [""],
    }


def test_corpus_stats_laws(spark):
    df = spark.createDataFrame(
        [("f1", 0, "the cat the hat"), ("f1", 16, None), ("f2", 0, "   "), ("f2", 4, "solo"), ("f2", 9, "the cat")],
        "path string, byte_offset long, line string",
    )
    row = counting.corpus_stats(df).first().asDict()
    assert row == {
        "n_rows": 5,
        "n_null_lines": 1,
        "n_blank_lines": 1,
        "n_files": 2,
        "n_tokens": 7,
        "n_distinct_words": 4,
        "n_bigrams": 4,
        "n_distinct_bigrams": 3,
    }


def test_bigram_probability_sums_to_one(spark):
    probs = counting.bigram_next_word_probability(lines_df(spark, CORPUS))
    sums = {r["first_word"]: r["s"] for r in probs.groupBy("first_word").agg(F.sum("prob").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())
    the = {r["next_word"]: r["prob"] for r in probs.where("first_word = 'the'").collect()}
    assert the == {"cat": 2 / 4, "hat": 1 / 4, "hat.": 1 / 4}


def test_top_words_per_file_matches_brute_force(spark):
    import collections

    rows = [("big", i, f"w{i % 11} w{i % 5} w{i % 5} z") for i in range(300)]
    rows += [("small", 0, "b a b a c"), ("small", 1, None), ("empty", 0, "   ")]
    df = spark.createDataFrame(rows, "path string, byte_offset long, line string")
    got = {(r["path"], r["rank_no"]): (r["word"], r["cnt"]) for r in counting.top_words_per_file(df, k=3, spread=4).collect()}
    want = {}
    per = collections.defaultdict(collections.Counter)
    for path, _, line in rows:
        if line:
            per[path].update(line.split())
    for path, c in per.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:3]
        for i, (w, n) in enumerate(ranked, start=1):
            want[(path, i)] = (w, n)
    assert got == want
