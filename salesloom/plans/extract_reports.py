"""Reports over the raw and cleaned extract: value maps, profiles, duplicates, drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions import cleaning as C
from salesloom.model import (
    CUSTOMER_ATTRS, DATE_COLUMNS, EXTRACT_COLUMNS, FILE_ORDER, INT_COLUMNS, LOOKUP_DIMS,
    MISSING_TOKENS, MONEY_COLUMNS, PRICE_COLUMNS,
)
from salesloom.operators.clean import load_obstacles
from salesloom.operators.dedupe import count_versions, keep_first, keep_last


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _distinct_raw(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct (column_name, raw) over ``cols`` in one pass, null raw included."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols])
    return raw.select(F.explode(arr).alias("m")).select("m.*").distinct()


# --------------------------------------------------------------------------- value maps

def clean_dates(raw: DataFrame) -> DataFrame:
    d = _distinct_raw(raw, DATE_COLUMNS)
    value, _ = C.clean_date(F.col("raw"))
    return d.select("column_name", "raw", value.alias("value"))


def clean_percent(raw: DataFrame) -> DataFrame:
    d = raw.select(F.col("discount_percent").alias("raw")).distinct()
    value, bad = C.clean_percent(F.col("raw"))
    return d.select("raw", value.alias("value"), (~bad).alias("valid"))


def clean_money(raw: DataFrame) -> DataFrame:
    d = _distinct_raw(raw, MONEY_COLUMNS)
    price_value, price_bad = C.clean_money(F.col("raw"), "0.00")
    total_value, total_bad = C.clean_money(F.col("raw"), None)
    is_price = F.col("column_name").isin(PRICE_COLUMNS)
    return d.select("column_name", "raw",
                    F.when(is_price, price_value).otherwise(total_value).alias("value"),
                    (~F.when(is_price, price_bad).otherwise(total_bad)).alias("valid"))


def clean_int(raw: DataFrame) -> DataFrame:
    d = _distinct_raw(raw, INT_COLUMNS)
    value, bad = C.clean_int(F.col("raw"))
    return d.select("column_name", "raw", value.alias("value"), (~bad).alias("valid"))


def clean_text(raw: DataFrame) -> DataFrame:
    cols = [d.source_col for d in LOOKUP_DIMS] + ["channel_campaigns"]
    order = ["channel", "channel_campaigns", "category", "brand", "color", "size", "country"]
    d = _distinct_raw(raw, [c for c in order if c in cols])
    value = F.when(F.col("column_name") == "channel_campaigns", C.clean_campaign("raw")).otherwise(
        C.clean_label("raw"))
    return d.select("column_name", "raw", value.alias("value"))


# --------------------------------------------------------------------------- extract shape

def column_profile(raw: DataFrame) -> DataFrame:
    """Per data column: rows, real nulls, missing tokens, distinct raw values, unreadable
    values and the longest raw value, all from one aggregation plus one distinct count."""
    joined = raw.select(*EXTRACT_COLUMNS, _bad_columns())
    aggs = []
    for c in EXTRACT_COLUMNS:
        col = F.col(c)
        aggs += [
            F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(col.isin(MISSING_TOKENS), 1).otherwise(0)).alias(f"{c}__tokens"),
            F.sum(F.when(F.array_contains("bad_columns", c), 1).otherwise(0)).alias(f"{c}__invalid"),
            F.max(F.length(col)).alias(f"{c}__maxlen"),
        ]
    totals = joined.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                 F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                 F.col(f"{c}__tokens").cast("bigint").alias("tokens"),
                 F.col(f"{c}__invalid").cast("bigint").alias("invalid"),
                 F.col(f"{c}__maxlen").cast("int").alias("max_length"))
        for c in EXTRACT_COLUMNS])).alias("p")).select("p.*")
    distinct = (_distinct_raw(raw, EXTRACT_COLUMNS).where(F.col("raw").isNotNull())
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_raw")))
    out = stacked.join(distinct, "column_name", "left")
    return out.select("column_name", "rows", F.coalesce("nulls", F.lit(0)).alias("nulls"),
                      F.coalesce("tokens", F.lit(0)).alias("tokens"),
                      F.coalesce("distinct_raw", F.lit(0)).cast("bigint").alias("distinct_raw"),
                      F.coalesce("invalid", F.lit(0)).alias("invalid"), "max_length")


def _bad_columns():
    """The bad_columns expression of the cleaning, evaluated on the raw row."""
    from salesloom.operators.clean import typed_column
    flags = []
    for name in EXTRACT_COLUMNS:
        _, bad = typed_column(name, F.col(name))
        if bad is not None:
            flags.append((name, bad))
    return F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in sorted(flags)])).alias(
        "bad_columns")


def extract_file_manifest(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("src_line").alias("distinct_lines"),
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    ).select("src_file", "lines", "distinct_lines",
             (F.col("lines") - F.col("distinct_lines")).alias("repeated"),
             "first_sale_date", "last_sale_date", "first_landed", "last_landed")


def distinct_lines(df: DataFrame) -> DataFrame:
    """One copy of each landed line: copies are equal in every column."""
    return df.dropDuplicates(["src_file", "src_line"])


def late_rows_report(cleaned: DataFrame) -> DataFrame:
    lines = distinct_lines(cleaned).where(F.col("sale_date").isNotNull())
    lag = F.datediff(C.utc_date("landed_at"), F.col("sale_date"))
    return lines.select("sale_date", lag.alias("lag")).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("lag") > 1, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max("lag").cast("int").alias("max_lag_days"))


def duplicate_item_report(cleaned: DataFrame) -> DataFrame:
    lines = distinct_lines(cleaned).where(F.col("item_id").isNotNull())
    version_cols = ["sale_id", "sale_date", "product_id", "quantity", "discount_percent"]
    counts = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines")).where(
        F.col("lines") >= 2)
    versions = count_versions(lines, ["item_id"], version_cols)
    first = keep_first(lines, ["item_id"], FILE_ORDER, ["src_file", "src_line"])
    return (counts.join(versions, "item_id").join(first, "item_id")
            .select("item_id", "lines", "versions", F.col("src_file").alias("kept_file"),
                    F.col("src_line").alias("kept_line")))


# --------------------------------------------------------------------------- per-day steps

def null_key_filter(cleaned: DataFrame) -> DataFrame:
    lines = cleaned.where(F.col("sale_date").isNotNull())
    cust = (lines.select("sale_date", "customer_id", *CUSTOMER_ATTRS, "country").distinct()
            .where(F.col("customer_id").isNull()).groupBy("sale_date").count()
            .withColumn("entity", F.lit("customer")))
    prod = (lines.select("sale_date", "product_id", "product_name", "category", "brand", "color",
                         "size", "cost_price", "original_price").distinct()
            .where(F.col("product_id").isNull()).groupBy("sale_date").count()
            .withColumn("entity", F.lit("product")))
    sale = (keep_first(lines, ["sale_date", "sale_id"], FILE_ORDER, ["customer_id"])
            .where(F.col("sale_id").isNull() | F.col("customer_id").isNull())
            .groupBy("sale_date").count().withColumn("entity", F.lit("sale")))
    item = (keep_first(lines, ["sale_date", "item_id"], FILE_ORDER, ["sale_id", "product_id"])
            .where(F.col("item_id").isNull() | F.col("sale_id").isNull()
                   | F.col("product_id").isNull())
            .groupBy("sale_date").count().withColumn("entity", F.lit("item")))
    return _union([cust, prod, sale, item]).select(
        "sale_date", "entity", F.col("count").alias("skipped")).where(F.col("skipped") > 0)


def blank_label_filter(cleaned: DataFrame) -> DataFrame:
    lines = cleaned.where(F.col("sale_date").isNotNull())
    aggs = [F.sum(F.when(F.col(d.source_col).isNull(), 1).otherwise(0)).alias(d.dimension)
            for d in LOOKUP_DIMS]
    blank_campaign = (F.col("channel").isNull() | ~C.campaign_usable("channel_campaigns"))
    aggs.append(F.sum(F.when(blank_campaign, 1).otherwise(0)).alias("campaign"))
    totals = lines.agg(*aggs)
    names = [d.dimension for d in LOOKUP_DIMS] + ["campaign"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"),
                 F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("blank_lines"))
        for n in names])).alias("r")).select("r.*")


def distinct_members(cleaned: DataFrame) -> DataFrame:
    from salesloom.operators.dimensions import campaign_pairs, line_labels
    lines = cleaned.where(F.col("sale_date").isNotNull())
    simple = line_labels(lines).select("dimension", "label",
                                       F.lit(None).cast("string").alias("channel_label"))
    camp = campaign_pairs(lines).select(F.lit("campaign").alias("dimension"),
                                        F.col("campaign_name").alias("label"),
                                        F.col("channel_name").alias("channel_label"))
    return simple.unionByName(camp)


def distinct_entities(cleaned: DataFrame) -> DataFrame:
    lines = cleaned.where(F.col("sale_date").isNotNull())
    cust = count_versions(lines.where(F.col("customer_id").isNotNull()),
                          ["sale_date", "customer_id"], CUSTOMER_ATTRS + ["country"])
    prod = count_versions(lines.where(F.col("product_id").isNotNull()),
                          ["sale_date", "product_id"],
                          ["product_name", "category", "brand", "color", "size", "cost_price",
                           "original_price"])
    return (cust.select("sale_date", F.lit("customer").alias("entity"),
                        F.col("customer_id").alias("entity_id"), "versions")
            .unionByName(prod.select("sale_date", F.lit("product").alias("entity"),
                                     F.col("product_id").alias("entity_id"), "versions")))


def keep_first_lines(cleaned: DataFrame) -> DataFrame:
    lines = cleaned.where(F.col("sale_date").isNotNull())
    parts = []
    for entity, key in [("sale", "sale_id"), ("item", "item_id")]:
        first = keep_first(lines.where(F.col(key).isNotNull()), ["sale_date", key], FILE_ORDER,
                           ["src_file", "src_line"])
        parts.append(first.select(F.lit(entity).alias("entity"), "sale_date",
                                  F.col(key).alias("id"), "src_file", "src_line"))
    return _union(parts)


def quarantine_reasons(cleaned: DataFrame) -> DataFrame:
    """Every line with the reasons it cannot load, in a fixed order; copies give one row."""
    return distinct_lines(cleaned).select("*", load_obstacles().alias("reasons"))


# --------------------------------------------------------------------------- drift and conflicts

def email_pairs(cleaned: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, email_key) from the warehouse and the extract, both non-null; the key is
    the e-mail without outer white space, lower-cased."""
    pairs = (customers.select("customer_id", "email")
             .unionByName(cleaned.select("customer_id", "email"))
             .where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()))
    return pairs.select("customer_id", F.lower(C.trim_ws("email")).alias("email_key")).distinct()


def email_conflicts(cleaned: DataFrame, customers: DataFrame) -> DataFrame:
    pairs = email_pairs(cleaned, customers)
    return pairs.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids")).where(
        F.col("customers") >= 2)


def label_variants(cleaned: DataFrame, members: DataFrame) -> DataFrame:
    """Labels of one dimension that differ only in case or outer white space."""
    from salesloom.operators.dimensions import line_labels
    ext = line_labels(cleaned)
    camp = (cleaned.where(F.col("channel_campaigns").isNotNull())
            .select(F.lit("campaign").alias("dimension"),
                    F.col("channel_campaigns").alias("label")))
    wh = members.select("dimension", "label")
    labels = ext.unionByName(camp).unionByName(wh).where(F.col("label").isNotNull()).distinct()
    keyed = labels.select("dimension", "label", F.lower(C.trim_ws("label")).alias("label_key"))
    return keyed.groupBy("dimension", "label_key").agg(
        F.array_sort(F.collect_list("label")).alias("variants")).where(
        F.size("variants") >= 2)


def campaign_name_collisions(cleaned: DataFrame, member: DataFrame) -> DataFrame:
    channels = member.where(F.col("dimension") == "channel").select(
        F.col("member_id").alias("parent_id"), F.col("label").alias("channel"))
    wh = (member.where(F.col("dimension") == "campaign")
          .join(channels, "parent_id").select("channel", F.col("label").alias("campaign_name")))
    ext = cleaned.where(F.col("channel").isNotNull() & F.col("channel_campaigns").isNotNull()).select(
        "channel", F.col("channel_campaigns").alias("campaign_name"))
    pairs = wh.unionByName(ext).distinct()
    return pairs.groupBy("campaign_name").agg(
        F.array_sort(F.collect_list("channel")).alias("channels")).where(F.size("channels") >= 2)


def sale_date_moves(cleaned: DataFrame, sales: DataFrame) -> DataFrame:
    ext = (cleaned.where(F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull())
           .groupBy("sale_id").agg(F.array_sort(F.collect_set("sale_date")).alias("extract_dates")))
    joined = ext.join(sales.select("sale_id", F.col("sale_date").alias("wh_sale_date")),
                      "sale_id", "left")
    moved = (F.size("extract_dates") >= 2) | (
        F.col("wh_sale_date").isNotNull() & ~F.array_contains("extract_dates", F.col("wh_sale_date")))
    return joined.where(moved).select("sale_id", "wh_sale_date", "extract_dates")


def customer_change_log(cleaned: DataFrame, customers: DataFrame, member: DataFrame) -> DataFrame:
    latest = keep_last(cleaned.where(F.col("customer_id").isNotNull()
                                     & F.col("sale_date").isNotNull()),
                       ["customer_id"], FILE_ORDER, CUSTOMER_ATTRS + ["country"])
    countries = member.where(F.col("dimension") == "country").select(
        F.col("member_id").alias("country_id"), F.col("label").alias("wh_country"))
    wh = customers.join(countries, "country_id", "left").select(
        "customer_id", *[F.col(c).alias(f"wh_{c}") for c in CUSTOMER_ATTRS], "wh_country")
    j = wh.join(latest, "customer_id", "inner")
    names = CUSTOMER_ATTRS + ["country"]
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"wh_{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in names]))
    return j.select("customer_id", changed.alias("changed")).where(F.size("changed") > 0)


def repricing_impact(cleaned: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    latest = keep_last(cleaned.where(F.col("product_id").isNotNull()
                                     & F.col("sale_date").isNotNull()
                                     & F.col("original_price").isNotNull()),
                       ["product_id"], FILE_ORDER, ["original_price"])
    p = products.select("product_id", F.col("original_price").alias("old_price")).join(
        latest.select("product_id", F.col("original_price").alias("new_price")), "product_id")
    p = p.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    per_item = items.select(
        "product_id", "quantity",
        (F.lit(1) - F.col("discount_percent")).alias("keep"))
    j = p.join(per_item, "product_id", "left")
    change = F.col("quantity") * (F.col("new_price") - F.col("old_price")) * F.col("keep")
    return j.groupBy("product_id", "old_price", "new_price").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(change), F.lit(0)).cast("decimal(38,6)").alias("net_change"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables computing the same reports independently.

def _over_clean(body: str) -> str:
    from salesloom.operators.clean_sql import CLEAN_EXTRACT_SQL
    return f"WITH c AS ({CLEAN_EXTRACT_SQL})\n{body}"


_FIRST_ORDER = "(landed_at, src_file, src_line)"

EXTRACT_FILE_MANIFEST_SQL = _over_clean("""
SELECT src_file, COUNT(*) AS lines, COUNT(DISTINCT src_line) AS distinct_lines,
       COUNT(*) - COUNT(DISTINCT src_line) AS repeated,
       MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed
FROM c GROUP BY src_file
""")

LATE_ROWS_REPORT_SQL = _over_clean("""
SELECT sale_date, COUNT(*) AS lines, CAST(SUM(CASE WHEN lag > 1 THEN 1 ELSE 0 END) AS BIGINT)
       AS late_lines, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT ON (src_file, src_line) src_file, src_line, sale_date,
             date_diff('day', sale_date, CAST(timezone('UTC', landed_at) AS DATE)) AS lag
      FROM c) WHERE sale_date IS NOT NULL
GROUP BY sale_date
""")

KEEP_FIRST_SQL = _over_clean(f"""
SELECT 'sale' AS entity, sale_date, sale_id AS id,
       arg_min(src_file, {_FIRST_ORDER}) AS src_file, arg_min(src_line, {_FIRST_ORDER}) AS src_line
FROM c WHERE sale_date IS NOT NULL AND sale_id IS NOT NULL GROUP BY sale_date, sale_id
UNION ALL
SELECT 'item', sale_date, item_id,
       arg_min(src_file, {_FIRST_ORDER}), arg_min(src_line, {_FIRST_ORDER})
FROM c WHERE sale_date IS NOT NULL AND item_id IS NOT NULL GROUP BY sale_date, item_id
""")

DUPLICATE_ITEM_REPORT_SQL = _over_clean(f"""
SELECT item_id, COUNT(*) AS lines,
       COUNT(DISTINCT (sale_id, sale_date, product_id, quantity, discount_percent)) AS versions,
       arg_min(src_file, {_FIRST_ORDER}) AS kept_file, arg_min(src_line, {_FIRST_ORDER}) AS kept_line
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM c) WHERE item_id IS NOT NULL
GROUP BY item_id HAVING COUNT(*) >= 2
""")

SALE_DATE_MOVES_SQL = _over_clean("""
SELECT e.sale_id, w.sale_date AS wh_sale_date, e.extract_dates
FROM (SELECT sale_id, list_sort(list_distinct(list(sale_date))) AS extract_dates
      FROM c WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY sale_id) e
LEFT JOIN wh_sale w ON w.sale_id = e.sale_id
WHERE len(e.extract_dates) >= 2
   OR (w.sale_date IS NOT NULL AND NOT list_contains(e.extract_dates, w.sale_date))
""")

EXTRACT_REPORT_SQL = {
    "extract_file_manifest": EXTRACT_FILE_MANIFEST_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "keep_first": KEEP_FIRST_SQL,
    "duplicate_item_report": DUPLICATE_ITEM_REPORT_SQL,
    "sale_date_moves": SALE_DATE_MOVES_SQL,
}


def _labels_sql(dims: list[str], where: str) -> str:
    return " UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS label FROM c WHERE {where}"
                              for d in dims)


_SIMPLE = ["channel", "category", "brand", "color", "size", "country"]

SURROGATE_KEYS_SQL = _over_clean(f"""
, labels AS (SELECT DISTINCT dimension, label FROM ({_labels_sql(_SIMPLE, "sale_date IS NOT NULL")})
             WHERE label IS NOT NULL),
fresh AS (SELECT l.dimension, l.label FROM labels l
          WHERE NOT EXISTS (SELECT 1 FROM wh_member m
                            WHERE m.dimension = l.dimension AND m.label = l.label)),
base AS (SELECT dimension, MAX(member_id) AS base FROM wh_member GROUP BY dimension)
SELECT f.dimension, f.label,
       CAST(coalesce(b.base, 0) + ROW_NUMBER() OVER (PARTITION BY f.dimension ORDER BY f.label)
            AS BIGINT) AS member_id
FROM fresh f LEFT JOIN base b ON f.dimension = b.dimension
""".replace("\n, labels", ", labels", 1))

DIMENSION_LOOKUP_SQL = _over_clean(f"""
, labels AS (SELECT DISTINCT dimension, label
             FROM ({_labels_sql(["country", "category", "brand", "color", "size"], "true")})
             WHERE label IS NOT NULL)
SELECT l.dimension, l.label, m.member_id FROM labels l
LEFT JOIN wh_member m ON m.dimension = l.dimension AND m.label = l.label
""".replace("\n, labels", ", labels", 1))

CAMPAIGN_NAME_COLLISIONS_SQL = _over_clean("""
, pairs AS (
  SELECT ch.label AS channel, ca.label AS campaign_name FROM wh_member ca
  JOIN wh_member ch ON ch.dimension = 'channel' AND ch.member_id = ca.parent_id
  WHERE ca.dimension = 'campaign'
  UNION SELECT channel, channel_campaigns FROM c
  WHERE channel IS NOT NULL AND channel_campaigns IS NOT NULL)
SELECT campaign_name, list_sort(list(channel)) AS channels FROM pairs
GROUP BY campaign_name HAVING COUNT(*) >= 2
""".replace("\n, pairs", ", pairs", 1))


def _email_pairs_sql() -> str:
    from salesloom.operators.clean_sql import trimmed
    return f"""
, pairs AS (SELECT DISTINCT customer_id, lower({trimmed('email')}) AS email_key FROM (
    SELECT customer_id, email FROM wh_customer UNION ALL SELECT customer_id, email FROM c)
  WHERE customer_id IS NOT NULL AND email IS NOT NULL)"""


EMAIL_CONFLICTS_SQL = _over_clean(_email_pairs_sql().lstrip("\n") + """
SELECT email_key, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM pairs GROUP BY email_key HAVING COUNT(*) >= 2
""")

NULL_KEY_FILTER_SQL = _over_clean(f"""
, l AS (SELECT * FROM c WHERE sale_date IS NOT NULL),
cust AS (SELECT sale_date, 'customer' AS entity, COUNT(*) AS skipped FROM
          (SELECT DISTINCT sale_date, customer_id, first_name, last_name, email, gender, age_range,
                  signup_date, country FROM l) WHERE customer_id IS NULL GROUP BY sale_date),
prod AS (SELECT sale_date, 'product', COUNT(*) FROM
          (SELECT DISTINCT sale_date, product_id, product_name, category, brand, color, size,
                  cost_price, original_price FROM l) WHERE product_id IS NULL GROUP BY sale_date),
sale AS (SELECT sale_date, 'sale', COUNT(*) FROM
          (SELECT sale_date, sale_id, arg_min_null(customer_id, {_FIRST_ORDER}) AS customer_id
           FROM l GROUP BY sale_date, sale_id)
         WHERE sale_id IS NULL OR customer_id IS NULL GROUP BY sale_date),
item AS (SELECT sale_date, 'item', COUNT(*) FROM
          (SELECT sale_date, item_id, arg_min((sale_id, product_id), {_FIRST_ORDER}) AS f
           FROM l GROUP BY sale_date, item_id)
         WHERE item_id IS NULL OR f[1] IS NULL OR f[2] IS NULL GROUP BY sale_date)
SELECT * FROM cust UNION ALL SELECT * FROM prod UNION ALL SELECT * FROM sale
UNION ALL SELECT * FROM item
""".replace("\n, l AS", ", l AS", 1))

DISTINCT_ENTITIES_SQL = _over_clean("""
SELECT sale_date, 'customer' AS entity, customer_id AS entity_id,
       COUNT(DISTINCT (first_name, last_name, email, gender, age_range, signup_date, country))
         AS versions
FROM c WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY sale_date, customer_id
UNION ALL
SELECT sale_date, 'product', product_id,
       COUNT(DISTINCT (product_name, category, brand, color, size, cost_price, original_price))
FROM c WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY sale_date, product_id
""")

EXTRACT_REPORT_SQL.update({
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "dimension_lookup": DIMENSION_LOOKUP_SQL,
    "campaign_name_collisions": CAMPAIGN_NAME_COLLISIONS_SQL,
    "email_conflicts": EMAIL_CONFLICTS_SQL,
    "null_key_filter": NULL_KEY_FILTER_SQL,
    "distinct_entities": DISTINCT_ENTITIES_SQL,
})


def _more_sql() -> dict:
    from salesloom.operators.clean_sql import trimmed
    blank = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, COUNT(*) FILTER (WHERE {d} IS NULL) AS blank_lines FROM l"
        for d in _SIMPLE)
    blank_sql = _over_clean(f"""
, l AS (SELECT * FROM c WHERE sale_date IS NOT NULL)
{blank}
UNION ALL SELECT 'campaign', COUNT(*) FILTER (WHERE channel IS NULL OR channel_campaigns IS NULL
                                              OR {trimmed('channel_campaigns')} = '') FROM l
""".replace("\n, l AS", ", l AS", 1))
    variants_sql = _over_clean(f"""
, labels AS (
  SELECT DISTINCT dimension, label FROM (
    SELECT dimension, label FROM wh_member
    UNION ALL {_labels_sql(_SIMPLE, "true")}
    UNION ALL SELECT 'campaign', channel_campaigns FROM c)
  WHERE label IS NOT NULL)
SELECT dimension, lower({trimmed('label')}) AS label_key, list_sort(list(label)) AS variants
FROM labels GROUP BY 1, 2 HAVING COUNT(*) >= 2
""".replace("\n, labels", ", labels", 1))
    attrs = ["first_name", "last_name", "email", "gender", "age_range", "signup_date", "country"]
    pack = ", ".join(f"{a} := {a}" for a in attrs)
    changed = ", ".join(f"CASE WHEN w.{a} IS DISTINCT FROM l.v.{a} THEN '{a}' END" for a in attrs)
    change_sql = _over_clean(f"""
, l AS (SELECT customer_id, arg_max_null(struct_pack({pack}), {_FIRST_ORDER}) AS v
        FROM c WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id),
w AS (SELECT wc.*, m.label AS country FROM wh_customer wc
      LEFT JOIN wh_member m ON m.dimension = 'country' AND m.member_id = wc.country_id)
SELECT customer_id, changed FROM (
  SELECT w.customer_id, list_filter(list_value({changed}), lambda x: x IS NOT NULL) AS changed
  FROM w JOIN l ON w.customer_id = l.customer_id)
WHERE len(changed) > 0
""".replace("\n, l AS", ", l AS", 1))
    reprice_sql = _over_clean(f"""
, l AS (SELECT product_id, arg_max_null(original_price, {_FIRST_ORDER}) AS new_price
        FROM c WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
                 AND original_price IS NOT NULL GROUP BY product_id),
p AS (SELECT w.product_id, w.original_price AS old_price, l.new_price FROM wh_product w
      JOIN l ON w.product_id = l.product_id WHERE w.original_price IS DISTINCT FROM l.new_price)
SELECT p.product_id, p.old_price, p.new_price,
       CAST(coalesce(SUM(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(SUM(i.quantity * (p.new_price - p.old_price) * (1 - i.discount_percent)), 0)
            AS DECIMAL(38,6)) AS net_change
FROM p LEFT JOIN wh_sale_item i ON i.product_id = p.product_id
GROUP BY p.product_id, p.old_price, p.new_price
""".replace("\n, l AS", ", l AS", 1))
    return {"blank_label_filter": blank_sql, "label_variants": variants_sql,
            "customer_change_log": change_sql, "repricing_impact": reprice_sql}


EXTRACT_REPORT_SQL.update(_more_sql())
BLANK_LABEL_FILTER_SQL = EXTRACT_REPORT_SQL["blank_label_filter"]
LABEL_VARIANTS_SQL = EXTRACT_REPORT_SQL["label_variants"]
CUSTOMER_CHANGE_LOG_SQL = EXTRACT_REPORT_SQL["customer_change_log"]
REPRICING_IMPACT_SQL = EXTRACT_REPORT_SQL["repricing_impact"]


def _member_and_quarantine_sql() -> dict:
    from salesloom.operators.clean_sql import trimmed
    simple = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS label, CAST(NULL AS VARCHAR) AS channel_label FROM l"
        for d in _SIMPLE)
    members = _over_clean(f""", l AS (SELECT * FROM c WHERE sale_date IS NOT NULL)
SELECT DISTINCT dimension, label, channel_label FROM (
  {simple}
  UNION ALL SELECT 'campaign', channel_campaigns, channel FROM l
  WHERE channel IS NOT NULL AND channel_campaigns IS NOT NULL
    AND {trimmed('channel_campaigns')} <> '')
WHERE label IS NOT NULL
""")
    required = ["item_id", "sale_id", "customer_id", "product_id", "quantity", "total_amount",
                "channel", "channel_campaigns", "product_name", "category", "brand", "color",
                "size"]
    missing = ", ".join(f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in required)
    quarantine = _over_clean(f""", q AS (SELECT src_file, src_line,
              list_filter(list_value(CASE WHEN sale_date IS NULL THEN 'sale_date' END),
                          lambda x: x IS NOT NULL)
              || list_transform(bad_columns, lambda b: 'cast:' || b)
              || list_filter(list_value({missing}), lambda x: x IS NOT NULL)
              || list_filter(list_value(CASE WHEN quantity <= 0 THEN 'range:quantity' END,
                                        CASE WHEN total_amount < 0 THEN 'range:total_amount' END),
                             lambda x: x IS NOT NULL) AS reasons
        FROM (SELECT DISTINCT ON (src_file, src_line) * FROM c))
SELECT src_file, src_line, reasons FROM q WHERE len(reasons) > 0
""")
    return {"distinct_members": members, "quarantine_bad_rows": quarantine}


EXTRACT_REPORT_SQL.update(_member_and_quarantine_sql())
DISTINCT_MEMBERS_SQL = EXTRACT_REPORT_SQL["distinct_members"]
QUARANTINE_BAD_ROWS_SQL = EXTRACT_REPORT_SQL["quarantine_bad_rows"]
