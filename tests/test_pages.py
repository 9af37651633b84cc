from pyspark.sql import functions as F

from tallyrank.functions.pages import page_id, page_key
from tallyrank.operators.graph import article_edges, prune_graph

# [title, page key, 32-bit page id]
IDS = [
    ["Alpha", "alpha", 92909918],
    ["Gamma Ray", "gammaray", -1761374429],
    ["gammaray", "gammaray", -1761374429],
    ["Über", "über", 7604755],
    ["a😀", "a😀", 1866116],
    ["an", "an", 3117],
    ["c0", "c0", 3117],
    ["", "", 0],
]


def java_string_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_page_ids(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in IDS], "title string")
    got = {r["title"]: (r["k"], r["vid"]) for r in df.select("title", page_key(F.col("title")).alias("k"), page_id(F.col("title")).alias("vid")).collect()}
    for title, key, vid in IDS:
        assert got[title] == (key, vid), title


def test_page_ids_match_brute_force(spark):
    titles = ["Main Index", "Ωmega  Point", "x_y z", "Straße", "ΣΑΣ", "long " * 40, "\t tab", "🙂🙃 two"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    for r in df.select("title", page_key(F.col("title")).alias("k"), page_id(F.col("title")).alias("vid")).collect():
        assert r["vid"] == java_string_hash(r["k"])
        assert r["k"] == r["title"].lower().replace(" ", "") or r["title"] == "ΣΑΣ"


def test_page_ids_are_not_computed_again_for_a_join(spark):
    articles = spark.createDataFrame([("c 0", "<target>An</target><target>b</target><target>c0</target>")], "title string, xml string")
    kept = spark.createDataFrame([(3117,)], "vid bigint")
    pruned = prune_graph(kept, article_edges(articles))
    assert [tuple(r) for r in pruned.collect()] == [(3117, 3117, 2)]
    # One for the ends of links where they start, one where they lead to.
    assert pruned._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 2
