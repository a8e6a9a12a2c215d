"""Deduplication: first line per key in file order, and distinct typed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.model import FILE_ORDER


def keep_first(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row that is first in ``order``.

    Expressed as a ``min_by`` aggregate, so it combines partially before the shuffle:
    a key that holds a third of all rows costs one partial row per map task, not a
    sorted window over all of its rows.
    """
    first = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def keep_last(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row that is last in ``order``."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def versions(df: DataFrame, keys: list[str], cols: list[str], latest: bool = False) -> DataFrame:
    """The distinct ``cols`` tuples of every key.

    With ``latest``, only the one whose first line comes last in file order: lines with
    versions A, B, A give B. Both steps combine before their shuffle.
    """
    if not latest:
        return df.select(*keys, *cols).distinct()
    first = df.groupBy(*keys, *cols).agg(F.min(F.struct(*FILE_ORDER)).alias("_first_line"))
    return keep_last(first, keys, ["_first_line"], cols)


def count_versions(df: DataFrame, keys: list[str], version_cols: list[str],
                   name: str = "versions") -> DataFrame:
    """Number of distinct ``version_cols`` tuples per key; nulls compare equal."""
    distinct = df.select(*keys, *version_cols).distinct()
    return distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
