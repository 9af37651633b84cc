"""The operators applied to whole tables of a data folder, one result row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.decontaminate import benchmark_hits, benchmark_index
from tallyrank.llm.exact_dedup import exact_duplicates
from tallyrank.llm.importance import resample
from tallyrank.llm.language_id import fit_languages, language_column
from tallyrank.llm.licenses import license_column
from tallyrank.llm.main_text import main_text_column
from tallyrank.llm.mixture import mix_sources
from tallyrank.llm.packing import pack, tokenized_pieces
from tallyrank.llm.repeated_passages import without_repeated_passages
from tallyrank.llm.simhash import near_duplicate_groups
from tallyrank.llm.texts import read
from tallyrank.llm.token_store import read_token_store, write_token_store
from tallyrank.llm.url_rules import url_host, url_path, url_verdict
from tallyrank.session import work_folder

# Verdict, host and beginning of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
PACKED_TOKENIZER = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, host, path, rule, verdict of every page's url."""
    pages = read(spark, data_dir, "pages").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    found = url_verdict(spark, F.col("host"), F.col("path"), URL_RULES)
    return pages.withColumn("found", found).select("page_id", "host", "path", "found.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, url, text, n_chars: the article on every page."""
    pages = read(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and how surely every document names a license."""
    found = license_column("text", LICENSE_PHRASES)
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", found.alias("found"))
        .select("doc_id", "found.*")
        .withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint in hexadecimal, component_id: near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score; a quarter of the documents is held out of the learning."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    )
    found = language_column("text", fit_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def token_summary(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, remembered: int = 500_000
) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of ``docs``, read back from a token store written for them.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names;
    ``remembered`` is that of ``write_token_store``.
    """
    path = work_folder(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_store(docs, path, os.path.join(folder, TOKENIZER), END_ID, remembered=remembered)
    stored = read_token_store(spark, path, docs.select("doc_id"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of every document lie in a token store, with a checksum of them."""
    return token_summary(spark, read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a window of a benchmark item, and of which items."""
    index = benchmark_index(read(spark, data_dir, "benchmark"))
    docs = read(spark, data_dir, "documents")
    return (
        docs.select("doc_id", benchmark_hits("text", index, spark).alias("found"))
        .select("doc_id", "found.*")
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def source_weights(docs: DataFrame) -> dict[str | None, float]:
    """Weights 3, 1, 2 in turn for the sources in code point order, null last."""
    names = [r[0] for r in docs.select("source").distinct().collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: a mix of 150% of all words by source weight."""
    docs = read(spark, data_dir, "documents")
    mixed = mix_sources(docs, source_weights(docs), share=1.5, most=2.0)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes, and a digest of the rest."""
    cut = without_repeated_passages(read(spark, data_dir, "documents"), 200)
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset: documents in sequences of 2048 tokens.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKED_TOKENIZER)
    pieces = tokenized_pieces(read(spark, data_dir, "documents"), tokenizer, end_id=0, capacity=2048)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), 2048)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_features, weight, score, rank: a tenth of the documents drawn for their likeness to the benchmark."""
    return resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=10, least_words=20, seed=2024
    )
