"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), relative
  standard deviation 1%, insensitive to repeated rows and to partitioning;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error
  at most N / accuracy;
* frequent items: exact counts, filtered by their share of all values.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    return df.agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame,
    col: str,
    probabilities: list[float],
    accuracy: int = 10_000,
    band: float = 0.01,
) -> DataFrame:
    """p, rank_estimate with #(values <= rank_estimate) within (p +- band) x N.

    Greenwald-Khanna estimates come first. Tied values can make an estimate
    cover many positions at once, so each estimate's exact position is then
    read from one histogram pass (a JVM bucketizer over the estimates and
    the doubles just above them); when the estimate itself misses the band
    but the values strictly below it hit it, the largest double below the
    estimate is returned instead.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    row = values.agg(F.percentile_approx("v", probabilities, accuracy).alias("q"), F.count(F.lit(1)).alias("n")).first()
    estimates, n = list(row["q"] or []), row["n"]
    cands = sorted(set(estimates))
    edges = sorted({-math.inf, math.inf, *cands, *[math.nextafter(c, math.inf) for c in cands]})
    hist = (
        Bucketizer(splits=edges, inputCol="v", outputCol="b")
        .transform(values)
        .groupBy("b")
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    per_bucket = {int(r["b"]): r["c"] for r in hist}
    below = {}  # edge value -> number of values strictly below it
    running = 0
    for i, e in enumerate(edges):
        below[e] = running
        running += per_bucket.get(i, 0)
    out = []
    for p, v in zip(probabilities, estimates):
        lo, hi = (p - band) * n, (p + band) * n
        at_most = below[math.nextafter(v, math.inf)]
        if not lo <= at_most <= hi and lo <= below[v] <= hi:
            v = math.nextafter(v, -math.inf)
        out.append((float(p), float(v)))
    return spark.createDataFrame(out, "p double, rank_estimate double")


def frequent_items(df: DataFrame, col: str, support: float) -> DataFrame:
    """Items that make up at least ``support`` of all non-null values, with their counts.

    The counts are exact: partial sums are taken before the shuffle, so
    counting moves one row per task and distinct item.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt_estimate"))
    total = counts.agg(F.sum("cnt_estimate")).scalar()
    return counts.where(F.col("cnt_estimate") >= F.lit(support) * total)
