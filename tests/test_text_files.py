"""Jobs over folders of plain text files, with rounds and result sizes chosen by the caller."""

import pytest

from tallyrank.plans import graph, text

# Made-up dump lines; the last two are malformed.
DUMP = [
    "1\tAlpha\t-\t<target>Beta</target><target>Gamma</target>",
    "2\tBeta\t-\t<target>Alpha</target>",
    "3\tGamma\t-\t<target>Alpha</target>",
    "no tab here",
    "4\tDelta\t-",
    "x\tEcho\t-\t<target>Alpha</target>",
]


@pytest.fixture()
def dump_folder(tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    (folder / "a.tsv").write_bytes("\r\n".join(DUMP[:3]).encode())
    (folder / "b.txt").write_bytes("\n".join(DUMP[3:]).encode())
    return str(folder)


def lines_of(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_words_and_pairs_of_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"a b a\r\nb\x0b c\ra b")
    out = str(tmp_path / "counts")
    words = {r["word"]: r["cnt"] for r in text.word_count_of_files(spark, str(tmp_path / "one.txt"), out).collect()}
    assert words == {"a": 3, "b": 2, "b\x0b": 1, "c": 1}
    assert lines_of(spark, out) == ["a\t3", "b\t2", "b\x0b\t1", "c\t1"]
    pairs = {r["bigram"]: r["cnt"] for r in text.bigram_count_of_files(spark, str(tmp_path / "one.txt")).collect()}
    assert pairs == {"a b": 2, "b a": 1, "b\x0b c": 1}


def test_both_rankings_of_a_dump_folder(spark, dump_folder, tmp_path):
    reports, bad = str(tmp_path / "reports"), str(tmp_path / "bad")
    rows = graph.rank_dump_files(spark, dump_folder, iterations=1, k=1, reports=reports, quarantine_path=bad).collect()
    # After one round Alpha has the whole ranks of both other pages.
    assert {(r["ranking"], r["title"]): r["rank"] for r in rows} == pytest.approx(
        {("link", "Alpha"): 1.85, ("graph", "Alpha"): 1.85}
    )
    for name, label in (("link", "Alpha has rank: "), ("graph", "Alpha has pagerank score: ")):
        (line,) = lines_of(spark, f"{reports}/{name}")
        assert line.startswith(label) and float(line.removeprefix(label)) == pytest.approx(1.85)
    reasons = {(r["path"].rsplit("/", 1)[1], r["line"], r["reason"]) for r in spark.read.parquet(bad).collect()}
    assert reasons == {
        ("b.txt", DUMP[4], "fewer than four fields"),
        ("b.txt", DUMP[5], "id is not a bigint"),
    }
