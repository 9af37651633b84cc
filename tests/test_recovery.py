"""Jobs that keep state: what they do with wrong clocks, lost files and other inputs."""

import datetime as dt
import os

import pytest

from tallyrank.operators.pagerank import (
    graph_edges,
    graph_pagerank_converged,
    iterate_to_convergence,
    link_pagerank_resumable,
)
from tallyrank.plans import graph
from tallyrank.sources.versioned import DeltaTable, read_if_present
from tallyrank.streaming import word_counts

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
CORPUS = "path string, byte_offset long, line string, written_at timestamp, seen_at timestamp"


def test_a_row_from_the_future_loses_no_later_row(spark, scratch):
    future = T0 + dt.timedelta(days=200)
    for i, at in enumerate([T0, future, T0, T0]):
        rows = spark.createDataFrame([("f", i, "a", at, at)], CORPUS)
        rows.write.mode("append").parquet(f"{scratch}/in")
        word_counts.run_daily_word_count(spark, f"{scratch}/in", f"{scratch}/state")
    got = {r.event_day: r.cnt for r in word_counts.daily_word_counts(spark, f"{scratch}/state").collect()}
    assert got == {T0.date(): 3, future.date(): 1}


def _table(spark, root):
    return DeltaTable(spark, root, "k long, n long", lambda rows: rows.groupBy("k").sum("n").toDF("k", "n"), 3)


def test_delta_table_merges_compacts_and_skips_repeats(spark, scratch):
    for i in range(9):
        table = _table(spark, scratch + "/t") if i % 4 == 0 else table
        assert table.apply(f"b{i}", spark.createDataFrame([(i % 2, 1)], "k long, n long"))
        assert not table.apply(f"b{i}", spark.createDataFrame([(0, 99)], "k long, n long"))
    assert {tuple(r) for r in _table(spark, scratch + "/t").read().collect()} == {(0, 5), (1, 4)}
    assert not os.path.exists(f"{scratch}/t/v=2")


def test_delta_table_without_its_log_is_refused(spark, scratch):
    _table(spark, scratch + "/t").apply("b", spark.createDataFrame([(1, 1)], "k long, n long"))
    os.rename(f"{scratch}/t/log", f"{scratch}/elsewhere")
    with pytest.raises(RuntimeError, match="no log"):
        _table(spark, scratch + "/t")


def test_only_a_missing_path_counts_as_empty(spark, scratch):
    assert read_if_present(spark, f"{scratch}/missing") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/x.parquet", "w") as f:
        f.write("no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, f"{scratch}/broken")


def test_unfinished_ranks_are_not_returned(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "vid long")
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 1)], "src_vid long, dst_vid long, multiplicity long")
    ranks = ids.selectExpr("vid", "1d AS rank")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        iterate_to_convergence(ids, graph_edges(edges), ranks, None, rounds_per_check=2, max_rounds=2)
    assert graph_pagerank_converged(ids.selectExpr("vid", "'t' AS title"), edges, tolerance=1e-3).count() == 3


def test_saved_rounds_belong_to_their_input(spark, scratch):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "src string, dst string")
    two = link_pagerank_resumable(spark, pairs, f"{scratch}/s", iterations=2).collect()
    link_pagerank_resumable(spark, pairs, f"{scratch}/s", iterations=4)
    assert link_pagerank_resumable(spark, pairs, f"{scratch}/s", iterations=2).collect() == two
    with pytest.raises(ValueError, match="other edges"):
        link_pagerank_resumable(spark, pairs.limit(1), f"{scratch}/s", iterations=4)


def test_whole_graph_report_follows_the_dump(spark, scratch):
    def dump(*titles):
        lines = [f"{i}\t{t}\t-\t" + "".join(f"<target>{o}</target>" for o in titles if o != t) for i, t in enumerate(titles)]
        rows = [("d", i, line, T0) for i, line in enumerate([*lines, "x\tBad\t-\tx"])]
        df = spark.createDataFrame(rows, "path string, line_no long, line string, dumped_at timestamp")
        df.write.mode("overwrite").parquet(f"{scratch}/article_dump.parquet")

    dump("A", "B")
    top = graph.top_pages_graph(spark, scratch, quarantine_path=f"{scratch}/bad")
    assert {r.title for r in top.collect()} == {"A", "B"}
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    dump("C", "D", "E")
    assert {r.title for r in graph.top_pages_graph(spark, scratch).collect()} == {"C", "D", "E"}
