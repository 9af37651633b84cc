import datetime as dt

from pyspark.sql import functions as F

from tallyrank.operators.snapshots import latest_articles
from tallyrank.sources.articles import read_articles
from tallyrank.streaming import articles as article_stream
from tallyrank.streaming import merge, word_counts

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def corpus_rows(spark, rows):
    return spark.createDataFrame(
        rows, "path string, byte_offset long, line string, written_at timestamp, seen_at timestamp"
    )


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def counts_of(df, key="word"):
    return {r[key]: r["cnt"] for r in df.collect()}


def test_word_count_stream_restarts_without_loss_or_repeat(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    batch1 = [("f", 0, "a b a", T0, T0), ("f", 6, None, T0, T0)]
    batch2 = [("f", 12, "b c", T0, T0 + dt.timedelta(hours=1)), ("f", 12, "b c", T0, T0 + dt.timedelta(hours=2))]
    land(corpus_rows(spark, batch1), landing)
    word_counts.run_word_count(spark, landing, state)
    assert counts_of(word_counts.word_counts(spark, state)) == {"a": 2, "b": 1}
    land(corpus_rows(spark, batch2), landing)
    word_counts.run_word_count(spark, landing, state)
    word_counts.run_word_count(spark, landing, state)
    assert counts_of(word_counts.word_counts(spark, state)) == {"a": 2, "b": 3, "c": 2}


def test_dedup_stream_keeps_earliest_copy(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    h = dt.timedelta(hours=1)
    # Made-up lines: a later copy with other text in the same batch, and a re-delivery in a later batch.
    land(corpus_rows(spark, [("f", 0, "late text", T0, T0 + 2 * h), ("f", 0, "first text", T0, T0 + h), ("f", 9, "x y", T0, T0)]), landing)
    word_counts.run_deduplicated_word_count(spark, landing, state)
    land(corpus_rows(spark, [("f", 9, "x y", T0, T0 + 30 * 24 * h), ("g", 0, "y", T0, T0 + 31 * 24 * h)]), landing)
    word_counts.run_deduplicated_word_count(spark, landing, state)
    assert counts_of(word_counts.deduplicated_word_counts(spark, state)) == {"first": 1, "text": 1, "x": 1, "y": 2}


def test_daily_stream_accepts_rows_up_to_21_days_late(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    d = dt.timedelta(days=1)
    land(corpus_rows(spark, [("f", 0, "a", T0, T0), ("f", 1, "b", None, T0)]), landing)
    word_counts.run_daily_word_count(spark, landing, state)
    land(corpus_rows(spark, [("f", 2, "a c", T0, T0 + 20 * d), ("f", 3, "z", T0, T0 + 22 * d), ("f", 4, "c", T0 + 21 * d, T0 + 21 * d)]), landing)
    word_counts.run_daily_word_count(spark, landing, state)
    got = {(r["event_day"], r["word"]): r["cnt"] for r in word_counts.daily_word_counts(spark, state).collect()}
    day0, day21 = T0.date(), (T0 + 21 * d).date()
    assert got == {(day0, "a"): 2, (day0, "c"): 1, (day21, "c"): 1}


def test_daily_merge_is_idempotent(spark, scratch):
    rows = [("f", 0, "a b", T0, T0), ("f", 4, "b", T0, T0 + dt.timedelta(days=1)), ("f", 6, None, T0, T0 + dt.timedelta(days=1))]
    df = corpus_rows(spark, rows).withColumn("day", merge.utc_day(F.col("seen_at")))
    df.write.partitionBy("day").parquet(f"{scratch}/batches")
    merge.merge_daily_batches(spark, f"{scratch}/batches", f"{scratch}/table")
    again = merge.merge_daily_batches(spark, f"{scratch}/batches", f"{scratch}/table")
    got = {r["word"]: (r["cnt"], r["last_day"]) for r in again.collect()}
    assert got == {"a": (1, T0.date()), "b": (2, (T0 + dt.timedelta(days=1)).date())}


def test_article_upsert_stream_equals_latest(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"

    def dump(lines, stamp):
        return spark.createDataFrame(
            [("d.tsv", i + 1, x, stamp) for i, x in enumerate(lines)],
            "path string, line_no long, line string, dumped_at timestamp",
        )

    first = dump(["1\tA\t-\t<p/>", "2\tB\t-\tx", "bad\tC\t-\ty"], T0)
    later = dump(["2\tB2\t-\tz", "3\tC\t-\tw", "4\tD"], T0 + dt.timedelta(days=47))
    land(first, landing)
    article_stream.run_article_upsert(spark, landing, state)
    land(later, landing)
    article_stream.run_article_upsert(spark, landing, state)
    got = {r["id"]: (r["title"], r["xml"]) for r in article_stream.current_articles(spark, state).collect()}
    want = {r["id"]: (r["title"], r["xml"]) for r in latest_articles(read_articles(first.unionByName(later))).collect()}
    assert got == want == {1: ("A", "<p/>"), 2: ("B2", "z"), 3: ("C", "w")}
    reasons = {r["line_no"]: r["reason"] for r in article_stream.quarantined_lines(spark, state).collect()}
    assert set(reasons) == {3}
