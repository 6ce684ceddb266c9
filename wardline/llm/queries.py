"""Queries that run the corpus operators on Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wardline.llm import bpe
from wardline.llm.decontamination import flag_contaminated
from wardline.llm.frames import text_of
from wardline.llm.jaccard import jaccard_components
from wardline.llm.language import identify_languages, train_languages
from wardline.llm.licenses import scan_licenses
from wardline.llm.substrings import remove_duplicate_substrings
from wardline.llm.toxicity import score_toxicity, train_toxicity
from wardline.llm.urls import Rule, filter_urls

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the terms of the most restrictive."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to host trust."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and links at Jaccard >= 0.85 on 4-word shingles."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), width=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = bpe.read_ranks()
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(text_of("kept_text"), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(docs, window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on data outside the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_languages(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
