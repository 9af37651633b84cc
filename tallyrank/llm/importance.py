"""Importance resampling: draw the documents that look most like a target text collection.

A feature is a run of words, hashed into a fixed number of buckets. Two arrays
of bucket counts, one of the documents and one of the target, give the gain of
each bucket: how much more likely the target uses it. A document's weight is
the sum of its features' gains. Seeded Gumbel noise on the weights makes the
highest scores a draw without replacement in proportion to likeness.

The draw is cut off by quickselect: random pivots split the keys still in
question, exact counts tell which part holds the last drawn key, and only the
documents above it are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.texts import letter_digit_words, utf8
from tallyrank.operators.ranking import global_positions
from tallyrank.sources.scratch import store

# Keys drawn as pivots in each pass of the quickselect.
_PIVOTS = 24


def feature_buckets(words: list[bytes], longest_run: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest_run`` words, repeats included."""
    runs = (
        words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
        for n in range(1, longest_run + 1)
    )
    return np.fromiter(map(crc32, chain.from_iterable(runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Features of all ``texts`` (one column) by bucket.

    Each task sums its own rows, so the shuffle and the driver get one number for each bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = letter_digit_words(text.as_py())
                counts += np.bincount(feature_buckets(words, longest_run, buckets), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(counts[used])})

    found = texts.select(utf8(texts[texts.columns[0]]).alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts one feature more than it has, so none has a share of 0.
    """
    buckets = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + buckets, int(target.sum()) + buckets
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weight_column(text: Column | str, gains: np.ndarray, longest_run: int = 1) -> Column:
    """n_words, n_features and weight of each text, as a struct; null has no words."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weights(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            words = letter_digit_words(text.as_py())
            features = feature_buckets(words, longest_run, len(gains))
            found[:, i] = len(words), len(features), gains[features].sum()
        return pa.StructArray.from_arrays([*map(pa.array, found)], ["n_words", "n_features", "weight"])

    return weights(utf8(text))


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id only, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def key_at(keys: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """One row with the k-th smallest (from 1) of the distinct values in ``key``.

    ``keys`` is a written table, read once for each pass. A pass draws
    pivots from the keys still in question and counts exactly how many keys
    lie below each of them.
    """
    low = high = None
    for turn in range(10_000):
        inside = keys
        if low is not None:
            inside = inside.where(F.col("key") > low)
        if high is not None:
            inside = inside.where(F.col("key") < high)
        drawn = store(
            inside.select("key").orderBy(F.xxhash64(F.lit(seed + turn), "key")).limit(_PIVOTS), "pivots"
        )
        pivots = [_literal(r["key"], keys) for r in drawn.df.orderBy("key").collect()]
        drawn.drop()
        below = keys.agg(*(F.count_if(F.col("key") < p).alias(f"p{i}") for i, p in enumerate(pivots))).first()
        for pivot, n in zip(pivots, below, strict=True):
            if n == k - 1:
                return keys.where(F.col("key") == pivot).select("key")
            if n >= k:
                high = pivot
                break
            low = pivot
    raise RuntimeError("the keys change while they are read")


def _literal(key, keys: DataFrame) -> Column:
    """A key as a constant of the column's type."""
    fields = keys.schema["key"].dataType.fields
    return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, fields, strict=True)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """doc_id, n_features, weight, score, rank of every row of ``docs`` (doc_id, text).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred
    are drawn, rounded down. ``rank`` counts them from the highest score;
    others have none. Ties go to the smaller doc_id, rows without doc_id
    first, then to the text with fewer features. Null texts have no words.
    ``target`` has a column ``text``; if it is empty, only the corpus decides.
    Rows that repeat a doc_id are separate documents. Equal seeds and rows
    give equal draws.
    """
    gains = bucket_gains(
        bucket_counts(docs.select("text"), longest_run, buckets),
        bucket_counts(target.select("text"), longest_run, buckets),
    )
    scored = store(
        docs.select("doc_id", weight_column("text", gains, longest_run).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
        .withColumn("row", F.monotonically_increasing_id()),
        "scores",
    ).df
    # The row number tells equal rows apart, so that every key is distinct.
    key = F.struct((-F.col("score")).alias("score"), "doc_id", "n_features", "row")
    eligible = F.col("n_words") >= least_words
    keys = scored.where(eligible).select(key.alias("key"))
    size = keys.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not size:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = _literal(key_at(keys, size, seed).first()["key"], keys)
    drawn = eligible & (key <= last)
    winners = global_positions(
        scored.where(drawn).withColumn("tie", F.struct("doc_id", "n_features", "row")), "score", "tie"
    )
    return winners.select(*columns, F.col("pos").alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long"))
    )


def resampled_documents(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns.

    Rows that share a doc_id are drawn together.
    """
    drawn = resample(docs, target, **settings).where("rank is not null")
    ids = drawn.select(F.col("doc_id").alias("_doc")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
