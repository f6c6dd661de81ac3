"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  ``run`` applies the
stages to the ``documents`` table of a landing, writing each result before the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.language import UNDETERMINED, identify
from footfall.llm.lineage import cut, shared_folder
from footfall.llm.mixing import MIXTURE, attainable_share, document_items, mix
from footfall.llm.near_duplicates import near_duplicates
from footfall.llm.packing import pack
from footfall.llm.phrases import without_repeated_passages


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language of those that lack it.

    If no text has a language to learn from, all documents with letters stay, without one.
    """
    if docs.where("lang IS NOT NULL AND length(text) > 0").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs).where(F.col("lang_pred") != UNDETERMINED).select("doc_id", "lang_pred")
    kept = docs.join(found, "doc_id")
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing is left."""
    found = without_repeated_passages(docs).where("n_removed < n_words OR n_removed = 0")
    rest = docs.drop("text", "n_chars").join(found.select("doc_id", F.col("kept").alias("text")), "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains and languages come near their target weights.

    The mixture is as large as the weights allow: only what exceeds its target
    loses documents, and none is taken twice.
    """
    items = cut(document_items(docs))
    share = attainable_share(items, ["domain", "lang"], MIXTURE)
    mixed = mix(items, ["domain", "lang", "source"], MIXTURE, budget_share=share)
    return docs.join(mixed.where("copies > 0").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results between stages go to the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
