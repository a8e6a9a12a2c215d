"""Constraint checks on warehouse tables, returned as violation rows.

Every check yields (table_name, rule, key_value, value) rows, so checks can be
unioned into one report and a load rejected when the report is non-empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.model import RULES, TABLE_ORDER

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("key_value", T.StringType()), T.StructField("value", T.StringType()),
])
VIOLATION_COLUMNS = [f.name for f in VIOLATION_SCHEMA.fields]


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _spark(tables: dict) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _rows(tables: dict, focus: dict | None, t: str) -> DataFrame:
    """Rows to test with row-local rules: all rows, or only the focused (changed) ones."""
    return tables[t] if focus is None else focus[t]


def check_not_null(tables: dict, focus: dict | None = None) -> DataFrame:
    """One row per (row, required column) that is null; the key itself is required too.

    With ``focus`` (table -> rows written by a load) only those rows are tested, which is
    exact when the rest of the state already passed every rule.
    """
    parts = []
    for t in TABLE_ORDER:
        r = RULES[t]
        cols = [r.key] + r.not_null
        flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
                                          for c in cols]))
        parts.append(
            _rows(tables, focus, t).select(F.col(r.key).cast("string").alias("key_value"), flags.alias("_r"))
            .where(F.size("_r") > 0)
            .select(F.lit(t).alias("table_name"), F.explode("_r").alias("rule"), "key_value",
                    F.lit(None).cast("string").alias("value")))
    return _union(_spark(tables), parts).select(*VIOLATION_COLUMNS)


def _unique_keys(tables: dict) -> DataFrame:
    """(table_name, rule, key_value) for every non-null value of every uniqueness rule."""
    parts = []
    for t in TABLE_ORDER:
        r = RULES[t]
        for cols in [[r.key]] + r.unique:
            parts.append(tables[t].dropna(subset=cols).select(
                F.lit(t).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique(tables: dict, focus: dict | None = None) -> DataFrame:
    """One row per rule and value held by more than one row; nulls never collide.

    All rules are counted in one aggregation over (table, rule, value). With ``focus``
    only values that focused rows hold are counted, over the whole tables.
    """
    keys = _unique_keys(tables)
    if focus is not None:
        keys = keys.join(_unique_keys(focus).distinct(), ["table_name", "rule", "key_value"],
                         "left_semi")
    dup = (keys.groupBy("table_name", "rule", "key_value")
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return dup.select("table_name", "rule", "key_value", F.col("_n").cast("string").alias("value"))


def check_foreign_keys(tables: dict, focus: dict | None = None) -> DataFrame:
    """One row per child row whose non-null reference has no parent row.

    All ten references are tested by one anti-join of distinct (parent table, id) pairs, so
    that an id most rows refer to counts once; only absent ids are joined back to rows. With
    ``focus`` only focused child rows are tested, and parents are first cut down to the
    ids those children use, so a large parent table is scanned, not shuffled whole.
    """
    children, parents, seen = [], [], set()
    for t in TABLE_ORDER:
        r = RULES[t]
        for col, parent, pkey in r.foreign:
            children.append(_rows(tables, focus, t).where(F.col(col).isNotNull()).select(
                F.lit(t).alias("table_name"), F.lit(f"fk:{col}").alias("rule"),
                F.col(r.key).cast("string").alias("key_value"),
                F.col(col).cast("bigint").alias("ref"), F.lit(parent).alias("parent")))
            if parent not in seen:
                seen.add(parent)
                parents.append(tables[parent].where(F.col(pkey).isNotNull()).select(
                    F.lit(parent).alias("parent"), F.col(pkey).cast("bigint").alias("ref")))
    child = reduce(lambda a, b: a.unionByName(b), children)
    parent = reduce(lambda a, b: a.unionByName(b), parents)
    if focus is not None:
        parent = parent.join(child.select("parent", "ref").distinct(), ["parent", "ref"],
                             "left_semi")
    absent = child.select("parent", "ref").distinct().join(parent, ["parent", "ref"], "left_anti")
    orphans = child.join(absent, ["parent", "ref"], "left_semi")
    return orphans.select("table_name", "rule", "key_value",
                          F.col("ref").cast("string").alias("value"))


def check_ranges(tables: dict, focus: dict | None = None) -> DataFrame:
    """One row per (row, range rule) broken by a non-null value."""
    parts = []
    for t in TABLE_ORDER:
        r = RULES[t]
        for col, predicate in r.ranges:
            bad = _rows(tables, focus, t).where(F.col(col).isNotNull() & ~F.expr(predicate))
            parts.append(bad.select(
                F.lit(t).alias("table_name"), F.lit(f"range:{col}").alias("rule"),
                F.col(r.key).cast("string").alias("key_value"),
                F.col(col).cast("string").alias("value")))
    return _union(_spark(tables), parts).select(*VIOLATION_COLUMNS)


def none_found(df: DataFrame) -> bool:
    """Whether a report has no rows, decided by one aggregate job.

    ``isEmpty`` takes one row with growing partition scans, which on an empty union of
    many branches launches many jobs; a single count runs every branch once.
    """
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"] == 0


def check_state(tables: dict, focus: dict | None = None) -> DataFrame:
    """Every declared rule of the warehouse: not null, unique, foreign keys and ranges."""
    return (check_not_null(tables, focus).unionByName(check_unique(tables, focus))
            .unionByName(check_foreign_keys(tables, focus))
            .unionByName(check_ranges(tables, focus)))
