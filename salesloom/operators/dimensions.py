"""Lookup dimensions: surrogate keys for new labels, label maps and campaign resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.cleaning import campaign_usable
from salesloom.model import LOOKUP_DIMS

MEMBER_COLUMNS = ["dimension", "member_id", "label"]


def surrogate_keys(existing: DataFrame, new: DataFrame, id_col: str, order: list[str],
                   group: list[str] | None = None) -> DataFrame:
    """Give ``new`` rows ids following the largest existing id of their group, in ``order``.

    Existing ids never change. New members are few (labels first seen in one batch), so
    ranking them within their group is a small window; the maximum is an aggregate.
    """
    if not group:
        # One group: an equi-join on a constant key against the one-row maximum.
        existing = existing.withColumn("_all", F.lit(0))
        new = new.withColumn("_all", F.lit(0))
        group = ["_all"]
    base = existing.groupBy(*group).agg(F.max(id_col).alias("_base"))
    ranked = new.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    ranked = ranked.join(base, group, "left")
    return ranked.withColumn(id_col, (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_rn"))
                             .cast("bigint")).drop("_base", "_rn", "_all")


def members_of(state: dict) -> DataFrame:
    """The six simple lookup dimensions as one (dimension, member_id, label) frame."""
    parts = [state[d.table].select(F.lit(d.dimension).alias("dimension"),
                                   F.col(d.id_col).alias("member_id"),
                                   F.col(d.label_col).alias("label"))
             for d in LOOKUP_DIMS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_labels(lines: DataFrame) -> DataFrame:
    """Distinct non-null (dimension, label) pairs the cleaned lines use, in one pass."""
    pairs = F.array(*[F.struct(F.lit(d.dimension).alias("dimension"),
                               F.col(d.source_col).alias("label")) for d in LOOKUP_DIMS])
    return (lines.select(F.explode(pairs).alias("m")).select("m.*")
            .where(F.col("label").isNotNull()).distinct())


def new_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels absent from their dimension, with ids max + 1, + 2, ... in code point order."""
    fresh = labels.join(members.select("dimension", "label"), ["dimension", "label"], "left_anti")
    return surrogate_keys(members, fresh, "member_id", ["label"], ["dimension"]).select(
        *MEMBER_COLUMNS)


def split_members(state: dict, added: DataFrame) -> dict:
    """The six lookup tables with ``added`` members appended."""
    out = {}
    for d in LOOKUP_DIMS:
        extra = added.where(F.col("dimension") == d.dimension).select(
            F.col("member_id").alias(d.id_col), F.col("label").alias(d.label_col))
        out[d.table] = state[d.table].unionByName(extra)
    return out


def campaign_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (channel label, campaign name) pairs with both present."""
    return (lines.where(F.col("channel").isNotNull() & campaign_usable("channel_campaigns"))
            .select(F.col("channel").alias("channel_name"),
                    F.col("channel_campaigns").alias("campaign_name"))
            .distinct())


def resolve_channels(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    """(channel_id, campaign_name) pairs; pairs whose channel is unknown drop out."""
    return pairs.join(channels, "channel_name", "inner").select(
        "channel_id", "campaign_name").distinct()


def new_campaigns(campaigns: DataFrame, resolved: DataFrame) -> DataFrame:
    fresh = resolved.join(campaigns.select("channel_id", "campaign_name"),
                          ["channel_id", "campaign_name"], "left_anti")
    return surrogate_keys(campaigns, fresh, "campaign_id", ["channel_id", "campaign_name"]).select(
        "campaign_id", "channel_id", "campaign_name")


def campaign_key_map(pairs: DataFrame, channels: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(channel_name, campaign_name, campaign_id) for label pairs with a known channel."""
    return (pairs.join(channels, "channel_name", "inner")
            .join(campaigns, ["channel_id", "campaign_name"], "inner")
            .select("channel_name", "campaign_name", "campaign_id"))
