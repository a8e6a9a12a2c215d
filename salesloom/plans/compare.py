"""Comparing warehouse states table by table, counting duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.model import TABLE_ORDER


def table_difference(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """One row: table_name, rows before, rows after, and rows of either side without an
    equal row on the other (multiset difference both ways), in one aggregation."""
    cols = before.columns
    tagged = (before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a"))
              .unionByName(after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_b").alias("b"), F.sum("_a").alias("a"))
    return per_row.agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"),
        F.coalesce(F.sum(F.abs(F.col("b") - F.col("a"))), F.lit(0)).cast("bigint")
        .alias("changed_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def state_difference(before: dict, after: dict) -> DataFrame:
    """table_difference for the 11 warehouse tables, as one frame."""
    parts = [table_difference(before[t], after[t], t) for t in TABLE_ORDER]
    return reduce(lambda a, b: a.unionByName(b), parts)
