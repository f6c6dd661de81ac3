"""Each operator applied to the whole tables of a landing, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    divergence,
    extraction,
    fill_in_middle,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    quality,
    sharding,
    suffixes,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mixture of given weights."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and slot for each document, with equal texts kept together."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=2)


def phrase_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of earlier documents, and a digest of the others."""
    found = phrases.without_repeated_passages(_table(spark, tables_dir, "documents"))
    spaces = r"[\x20\x09-\x0D]+"
    words = F.regexp_replace(F.regexp_replace("kept", f"^{spaces}|{spaces}$", ""), spaces, " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify(_table(spark, tables_dir, "documents"), held_out=held_out)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    found = extraction.extract(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def string_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand in strings of earlier documents, and a digest of the others."""
    found = suffixes.without_repeated_strings(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and which words set each apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether all quality rules let it pass."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form each document takes for learning to fill in the middle, with digests of the result and of what it restores to."""
    stored = fill_in_middle.compressed(_table(spark, tables_dir, "documents"))
    return fill_in_middle.fill_in_middle(stored).drop("output")
