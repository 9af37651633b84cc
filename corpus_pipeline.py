"""From raw documents to the token ids of a training set, in five stages.

Each stage takes the documents that the one before it returned, written as
Parquet and read again, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrank.llm.decontaminate import without_benchmarks
from tallyrank.llm.language_id import with_known_language
from tallyrank.llm.mixture import mixed_documents
from tallyrank.llm.queries import source_weights, token_summary
from tallyrank.llm.simhash import without_near_duplicates
from tallyrank.llm.texts import read
from tallyrank.sources.scratch import store


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told."""
    return with_known_language(docs, least_score=0.55)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 3 bits."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain ten words in a row of a benchmark item."""
    return without_benchmarks(docs, read(spark, data_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents up to its target, some of them twice."""
    return mixed_documents(docs, source_weights(docs), share=1.5, most=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids, and return where those of each document lie in the store.

    The Python workers still hold memory of the stages before, so they
    remember fewer words than in a job of its own.
    """
    return token_summary(spark, docs, remembered=50_000)


STAGES = [
    ("language", recognise_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmarks),
    ("mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-")).df
    return STAGES[-1][1](spark, docs, data_dir)
