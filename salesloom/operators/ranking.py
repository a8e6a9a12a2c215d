"""Distributed ranking: global row numbers, quantile groups and top-k per group.

A window without a partition key moves every row into one task. These operators
rank through a range-partitioned sort and a small table of per-partition offsets
instead, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.sources.tables import work_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole frame.

    The sorted rows are stored once (checkpoint), because a second sort need not cut the
    rows into the same partitions. Each row then takes its index inside its stored
    partition plus the number of rows in all earlier partitions (one small aggregate with
    one row per partition, joined back).
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint().withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    # Within one partition the ids rise by one per row; the minimum marks its start.
    bounds = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = bounds.select(
        "_pid", "_m0",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    out = ordered.join(F.broadcast(offsets), "_pid")  # one row per partition
    number = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_m0")) + 1
    return out.withColumn(name, number.cast("bigint")).drop("_pid", "_mid", "_m0", "_before")


def equal_groups(df: DataFrame, order: list[Column], groups: int, name: str) -> DataFrame:
    """Cut the ordered rows into ``groups`` consecutive groups numbered 1..groups whose
    sizes differ by at most one, larger groups first (the rule of ``ntile``)."""
    numbered = global_row_number(df, order, "_rn")
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    numbered = numbered.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    r = F.col("_rn") - 1
    q = F.floor(F.col("_total") / groups)
    rem = F.col("_total") % groups
    big = rem * (q + 1)
    group = F.when(r < big, F.floor(r / (q + 1)) + 1).otherwise(
        rem + F.floor((r - big) / F.greatest(q, F.lit(1))) + 1)
    return numbered.withColumn(name, group.cast("int")).drop("_rn", "_k", "_total")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", spread: int = 32, spread_key: str | None = None
                    ) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k.

    Rows of one group are first spread over ``spread`` sub-groups (by a hash of
    ``spread_key``), each keeping its own top k; only those candidates meet in the final
    per-group ranking, so a group holding most rows never sits in one task whole.
    """
    if spread_key is not None and spread > 1:
        salt = F.pmod(F.hash(F.col(spread_key)), F.lit(spread))
        pre = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = pre.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop(
            "_salt", "_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(
        F.col(rank_name) <= k)
