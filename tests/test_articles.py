import pytest
from pyspark.sql import functions as F

from tallyrank.functions.articles import link_targets
from tallyrank.operators import links as L
from tallyrank.sources.articles import classify_dump_lines, read_articles

# [line, outcome]; outcome is (id, title, xml), "skipped" or "malformed".
RECORDS = [
    [" 7 \t Title \tx\t <p/> \textra", (7, "Title", "<p/>")],
    ["7\t\tx\t<p/>", (7, "", "<p/>")],
    ["", "skipped"],
    ["7\t\t\t", "skipped"],
    ["7\tTitle", "malformed"],
    ["7\tTitle\tx\t", "malformed"],
    ["seven\tTitle\tx\t<p/>", "malformed"],
    ["+8\tT\tx\ty", (8, "T", "y")],
    ["99999999999999999999\tT\tx\ty", "malformed"],
    ["# a comment without tab", "skipped"],
]

# [xml, targets]
LINKS = [
    ["<target>A</target><target> B </target>", ["A", " B "]],
    ["<target>A &amp; B</target>", ["A &amp; B"]],
    ["<target></target>", []],
    ["<target></target>x<target>B</target>", ["xB"]],
    ['<target id="1">A</target>', []],
    ["<target>a b</target>", []],
    ["<TARGET>A</TARGET>", []],
]


def dump_df(spark, lines):
    return spark.createDataFrame(
        [("d.tsv", i + 1, x) for i, x in enumerate(lines)], "path string, line_no long, line string"
    ).withColumn("dumped_at", F.lit("2026-10-15 03:00:00").cast("timestamp"))


def test_record_rules(spark):
    classified = {r["line_no"]: r for r in classify_dump_lines(dump_df(spark, [c[0] for c in RECORDS])).collect()}
    for i, (line, outcome) in enumerate(RECORDS, start=1):
        r = classified[i]
        if isinstance(outcome, tuple):
            assert r["status"] == "article", line
            assert (r["id"], r["title"], r["xml"]) == outcome
        else:
            assert r["status"] == outcome, line
            if outcome == "malformed":
                assert r["reason"]


def test_quarantine_written(spark, scratch):
    out = f"{scratch}/quarantine"
    rows = read_articles(dump_df(spark, [c[0] for c in RECORDS]), quarantine_path=out).collect()
    assert len(rows) == 3
    q = spark.read.parquet(out)
    assert sorted(r["line_no"] for r in q.collect()) == [5, 6, 7, 9]
    assert set(q.columns) >= {"path", "line_no", "reason"}


@pytest.mark.parametrize("xml,targets", LINKS)
def test_link_targets(spark, xml, targets):
    got = spark.createDataFrame([(xml,)], "xml string").select(link_targets(F.col("xml")).alias("t")).first()["t"]
    assert list(got) == targets


def test_extract_links_numbering(spark):
    arts = spark.createDataFrame(
        [("p", 1, "A", "<target>B</target><target>B</target>x<target>C</target>"), ("p", 2, "B", None)],
        "path string, line_no long, title string, xml string",
    )
    got = [tuple(r) for r in L.extract_links(arts).orderBy("line_no", "n").collect()]
    assert got == [("p", 1, 1, "A", "B"), ("p", 1, 2, "A", "B"), ("p", 1, 3, "A", "C")]


def test_lines_are_split_once(spark):
    dump = spark.createDataFrame([("1\tone\t\t<article/>",), ("1\t\t\t<article/>",), ("1\tone\t\t",), (None,)], "line string")
    titled = read_articles(dump).where("title != ''")
    assert [tuple(r) for r in titled.collect()] == [(1, "one", "<article/>")]
    assert titled._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
