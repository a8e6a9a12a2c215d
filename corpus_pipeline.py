"""From raw documents to token ids: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.llm import byte_pairs, decontamination, jaccard, language, private_data
from salesloom.sources.tables import new_work_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the byte network can name; it learns from their own labels."""
    return language.drop_unidentified(docs, language.train_on(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.drop_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item's text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return private_data.redact_private_data(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids and the text that they give back, of every document."""
    ranks = byte_pairs.read_ranks(byte_pairs.rank_file())
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", decoded["decoded"].cast("string").alias("text"))


STAGES = [
    ("language", identified),
    ("near copies", distinct),
    ("benchmark passages", decontaminated),
    ("personal data", redacted),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet in the shared work folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
