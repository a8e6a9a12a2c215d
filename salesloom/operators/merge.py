"""Keyed writes: insert-or-overwrite of whole rows by key (type-1 history)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(current: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """``current`` with every row whose key appears in ``batch`` replaced by the batch rows.

    Attributes are overwritten as a whole, nulls included; rows never disappear. Several
    batch rows for one key all enter the result, which the uniqueness check then reports.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*current.columns))
