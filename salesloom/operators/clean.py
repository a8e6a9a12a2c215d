"""Typing the raw extract: one cleaned line per raw line, with unreadable values flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions import cleaning as C
from salesloom.model import (
    CAMPAIGN_COLUMN, DATE_COLUMNS, EXTRACT_COLUMNS, FILE_ORDER, INT_COLUMNS, LABEL_COLUMNS,
    MONEY_COLUMNS, PRICE_COLUMNS,
)

CLEAN_COLUMNS = ["src_file", "src_line", "landed_at"] + EXTRACT_COLUMNS + ["bad_columns"]


def typed_column(name: str, raw: Column, strip: bool = True) -> tuple[Column, Column | None]:
    """The cleaned value of one extract column, and its "unreadable" flag if it can have one.

    ``strip`` removes outer white space from labels.
    """
    if name in INT_COLUMNS:
        value, bad = C.clean_int(raw)
        return (value.cast("int") if name == "quantity" else value), bad
    if name in MONEY_COLUMNS:
        return C.clean_money(raw, "0.00" if name in PRICE_COLUMNS else None)
    if name == "discount_percent":
        return C.clean_percent(raw)
    if name in DATE_COLUMNS:
        return C.clean_date(raw)[0], None
    if name == CAMPAIGN_COLUMN:
        return C.clean_campaign(raw), None
    if name in LABEL_COLUMNS:
        return C.clean_label(raw, strip), None
    return C.present(raw), None


def spread(raw: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores before CPU-heavy parsing.

    Parsing 24 text columns costs far more than reading them; an input that arrives in
    fewer splits than the cluster has cores (a few large row groups) is redistributed
    round-robin first. Streams and inputs with enough splits pass unchanged.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def clean_extract(raw: DataFrame, keep_raw: list[str] | None = None, strip: bool = True) -> DataFrame:
    """Type every extract line; ``bad_columns`` lists, sorted, the columns whose text is unreadable.

    Two projections and no shuffle: the second tells unreadable values from those that the first made.
    ``keep_raw`` names columns whose text is kept beside the typed value as ``raw_<name>``;
    ``strip=False`` stores labels exactly as written.
    """
    raw = spread(raw)
    typed = {name: typed_column(name, F.col(name), strip) for name in EXTRACT_COLUMNS}
    flagged = sorted(name for name, (_, bad) in typed.items() if bad is not None)
    kept = set(flagged) | set(keep_raw or [])
    values = raw.select("src_file", "src_line", "landed_at", *[v.alias(n) for n, (v, _) in typed.items()],
                        *[F.col(n).alias(f"raw_{n}") for n in EXTRACT_COLUMNS if n in kept])
    bad_cols = F.array_compact(F.array(*[
        F.when(C.unreadable(F.col(n), F.col(f"raw_{n}")), F.lit(n)) for n in flagged]))
    return values.select("src_file", "src_line", "landed_at", *EXTRACT_COLUMNS,
                         bad_cols.alias("bad_columns"), *[f"raw_{n}" for n in keep_raw or []])


def load_obstacles() -> Column:
    """The reasons a cleaned line cannot load, in a fixed order; empty for a loadable line."""
    required = ["item_id", "sale_id", "customer_id", "product_id", "quantity", "total_amount",
                "channel", "channel_campaigns", "product_name", "category", "brand", "color",
                "size"]
    return F.concat(
        F.array_compact(F.array(F.when(F.col("sale_date").isNull(), F.lit("sale_date")))),
        F.transform("bad_columns", lambda c: F.concat(F.lit("cast:"), c)),
        F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing:{c}"))
                                  for c in required])),
        F.array_compact(F.array(
            F.when(F.col("quantity") <= 0, F.lit("range:quantity")),
            F.when(F.col("total_amount") < 0, F.lit("range:total_amount")))))


def rule_obstacles() -> Column:
    """Further reasons, for loads that check no state afterwards: values that a table's rules refuse."""
    return F.array_compact(F.array(
        F.when(~C.campaign_usable("channel_campaigns"), F.lit("missing:channel_campaigns")),
        *[F.when(F.col(c) < 0, F.lit(f"range:{c}")) for c in PRICE_COLUMNS]))


def file_order() -> Column:
    """The position of a line in landing order; copies of one line share it."""
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def day_lines(cleaned: DataFrame, run_date) -> DataFrame:
    """Cleaned lines of one sale date, repeated deliveries kept."""
    return cleaned.where(F.col("sale_date") == F.lit(run_date))
