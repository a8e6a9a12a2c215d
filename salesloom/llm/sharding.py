"""Shards that all hold the corpus's mixture of sources, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source. A row's fractional rank,
(rank - 0.5) / rows of the source, spreads every source evenly over [0, 1], so sorting by it
interleaves the sources in proportion. The sorted rows are cut into equal runs, one for each
shard: their sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.ranking import global_row_number

SHARDS = 8
SEED = 17


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The shard of each document and its slot there, both counted from 0.

    docs has doc_id, text and source; other columns are ignored. A null source is a source
    of its own. Repeated rows are rows like any other. Only ids, sizes and checksums are
    sorted, never texts, and a source of any size spreads over many tasks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    ties = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = global_row_number(rows, [F.col("source"), F.xxhash64(F.lit(seed), "doc_id"), *ties], "number")
    sources = ranked.groupBy(F.col("source").alias("of")).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    total = sources.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        *rows.columns, ((F.col("number") - F.col("first") + 0.5) / F.col("rows")).alias("fraction"))
    placed = global_row_number(spread, [F.col("fraction"), F.col("source"), *ties], "number")
    place = F.col("number") - 1
    shard = F.expr(f"CAST((number - 1) * {shards} DIV {max(total, 1)} AS int)")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"),
                         (place - F.ceil(shard.cast("long") * total / shards)).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into shards."""
    return interleaved_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
