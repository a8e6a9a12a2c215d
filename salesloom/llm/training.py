"""Bounded, repeatable training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents whose id's CRC-32 is a multiple of FOLDS are held out of all training.
FOLDS = 5


def held_out() -> F.Column:
    """Whether a document is kept for measuring a model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About `rows` rows outside the held-out fold, or all if there are fewer.

    They are those whose ids have the smallest hashes, so every run takes the same rows.
    """
    order = F.xxhash64("doc_id")
    rest = labelled.where(F.col("doc_id").isNotNull() & ~held_out())
    last = rest.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return rest.where(order <= F.lit(last))
