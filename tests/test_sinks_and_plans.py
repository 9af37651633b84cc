import pytest
from pyspark.errors import AnalysisException

from tallyrank.operators import counting
from tallyrank.plans import graph, text
from tallyrank.sources.sinks import write_counts, write_rank_report
from tallyrank.sources.text import read_dictionary


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_write_counts_sorted_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame(
        [("b", 2), ("a", 1), ("é", 5), ("Z", 3), ("a b", 4)], "word string, cnt long"
    ).repartition(3)
    out = f"{scratch}/counts"
    write_counts(df, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert "a b\t4" in lines
    with pytest.raises(AnalysisException):
        write_counts(df, out)


def test_rank_report_lines(spark, scratch):
    df = spark.createDataFrame([("Alpha", 1.5), ("Beta", 2.25)], "title string, rank double")
    out = f"{scratch}/report"
    write_rank_report(df, out, "graph")
    write_rank_report(df, out, "list")
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines == ["Beta has rank : 2.25", "Alpha has rank : 1.5"]


def test_missing_dictionary_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_dictionary(spark, f"{scratch}/no-such-dictionary.txt")


def test_dictionary_join_is_broadcast_before_aggregation(spark, sf001):
    plan = physical_plan(text.dictionary_word_count(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_counts_aggregate_partially_and_prune_columns(spark, sf001):
    df = text.word_count(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = physical_plan(df)
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<line:string>" in plan
    assert "BatchEvalPython" not in plan


def test_top_k_is_bounded_sort(spark, sf001):
    plan = physical_plan(text.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"p{i % 3}", i, f"w{i % 7} w{i % 5} x") for i in range(200)]
    df = spark.createDataFrame(rows, "path string, byte_offset long, line string")
    a = {r["word"]: r["cnt"] for r in counting.word_count(df.repartition(1)).collect()}
    b = {r["word"]: r["cnt"] for r in counting.word_count(df.repartition(13)).collect()}
    assert a == b
    assert sum(a.values()) == 600


def test_report_of_graph_job(spark, sf001, scratch):
    top = graph.top_pages_graph(spark, sf001, report=f"{scratch}/graph")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/graph").collect()]
    assert len(lines) == top.count()
    assert all(" has pagerank score: " in line for line in lines)
    ranks = [float(line.rsplit(": ", 1)[1]) for line in lines]
    assert ranks == sorted(ranks, reverse=True)


def test_ranking_jobs_record_statistics(spark, sf001, scratch):
    graph.top_pages_link(spark, sf001, stats=f"{scratch}/link_stats", quarantine_path=f"{scratch}/q")
    row = spark.read.parquet(f"{scratch}/link_stats").first()
    assert row["n_articles"] > 0 and row["n_sources"] <= row["n_articles"]
    assert spark.read.parquet(f"{scratch}/q").count() > 0
    graph.top_pages_graph(spark, sf001, stats=f"{scratch}/graph_stats")
    g = spark.read.parquet(f"{scratch}/graph_stats").first()
    assert g["n_edges"] == g["n_triplets"] and g["n_raw_vertices"] == g["n_articles"]
