"""Turns a table of raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import exact_dedup, jaccard, packing, personal_data, quality
from cutover.llm.common import documents, stored
from cutover.llm.word_encoder import default_tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of poor quality, as learnt from the labels that are not held out."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(~quality.held_out(F.col("doc_id")))
    return quality.keep_good_texts(docs, labels, "doc_id", "text", "quality")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.keep_distinct_texts(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_of_similar(docs, "doc_id", "text")


def clean_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    return personal_data.remove_personal_data(docs, "doc_id", "text").withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the texts' token ids into sequences of 4096."""
    return packing.pack_documents(docs, "doc_id", "text", default_tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", clean_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet before the next one reads it."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
