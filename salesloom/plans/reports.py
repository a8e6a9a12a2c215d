"""Analytics over the star view and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.ranking import equal_groups, top_k_per_group

NET = "decimal(38,6)"
GROSS = "decimal(38,2)"


def _net(col: str = "item_total"):
    return F.sum(col).cast(NET)


def daily_revenue(star: DataFrame) -> DataFrame:
    """Per sale date: sales, items, units, gross, net and discount given."""
    g = star.groupBy("sale_date").agg(
        F.countDistinct("sale_id").alias("sales"), F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount").cast(GROSS).alias("gross"), _net().alias("net"))
    return g.select("*", (F.col("gross") - F.col("net")).cast(NET).alias("discount"))


def revenue_by_category_month(star: DataFrame) -> DataFrame:
    return star.groupBy(F.trunc("sale_date", "month").alias("month"), "category_name").agg(
        F.sum("quantity").cast("bigint").alias("units"), _net().alias("net"))


def revenue_by_brand(star: DataFrame) -> DataFrame:
    """Brands ranked by net revenue, with their share of all net revenue.

    The total is a one-row aggregate joined back on a constant key; the rank is a
    window over one row per brand.
    """
    g = star.groupBy("brand_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount").cast(GROSS).alias("gross"), _net().alias("net"))
    total = g.agg(F.sum("net").alias("_total")).withColumn("_k", F.lit(1))
    g = g.withColumn("_k", F.lit(1)).join(total, "_k")
    rank = F.row_number().over(Window.orderBy(F.desc("net"), F.asc("brand_name")))
    return g.select("brand_name", "units", "gross", "net",
                    (F.col("net").cast("double") / F.col("_total").cast("double")).alias("share"),
                    rank.cast("int").alias("rank"))


def revenue_by_channel_campaign(star: DataFrame) -> DataFrame:
    g = star.groupBy("channel_name", "campaign_name").agg(
        F.countDistinct("sale_id").alias("sales"), F.count(F.lit(1)).alias("items"),
        _net().alias("net"))
    return g.select("*", (F.col("net").cast("double") / F.col("sales")).alias("avg_net_per_sale"))


def revenue_by_country(star: DataFrame) -> DataFrame:
    return star.groupBy("country_name").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("sale_id").alias("sales"), _net().alias("net"))


def discount_effect(star: DataFrame) -> DataFrame:
    return star.groupBy("category_name", "discounted").agg(
        F.count(F.lit(1)).alias("items"), F.sum("quantity").cast("bigint").alias("units"),
        F.avg(F.col("discount_percent").cast("double")).alias("avg_discount"),
        _net().alias("net"))


def product_margin(star: DataFrame) -> DataFrame:
    cost = F.col("quantity") * F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)"))
    g = star.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), _net().alias("net"),
        F.sum(cost).cast(GROSS).alias("cost"))
    margin = (F.col("net") - F.col("cost")).cast(NET)
    rate = F.when(F.col("net") != 0, margin.cast("double") / F.col("net").cast("double"))
    return g.select("product_id", "units", "net", "cost", margin.alias("margin"),
                    rate.alias("margin_rate"))


def top_products_by_category(star: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net revenue per category (a top-k report)."""
    g = star.groupBy("category_name", "product_id").agg(
        F.first("product_name").alias("product_name"), _net().alias("net"))
    ranked = top_k_per_group(g, ["category_name"], [F.desc("net"), F.asc("product_id")], n,
                             spread_key="product_id")
    return ranked.select("category_name", "rank", "product_id", "product_name", "net")


def customer_summary(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_id").agg(
        F.countDistinct("sale_id").alias("sales"), F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"), _net().alias("net"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))


def rfm_scores(star: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Each score cuts the customers, ordered worst to best with ties by customer id, into
    five groups differing in size by at most one; the ordering is a distributed sort.
    """
    summary = customer_summary(star)
    last_day = star.agg(F.max("sale_date").alias("_last")).withColumn("_k", F.lit(1))
    s = summary.withColumn("_k", F.lit(1)).join(last_day, "_k")
    s = s.select("customer_id",
                 F.datediff("_last", "last_sale").cast("int").alias("recency_days"),
                 F.col("sales").alias("frequency"), F.col("net").alias("monetary"))
    s = equal_groups(s, [F.desc("recency_days"), F.asc("customer_id")], 5, "r_score")
    s = equal_groups(s, [F.asc("frequency"), F.asc("customer_id")], 5, "f_score")
    # Unknown spend (a product without a list price) ranks as the lowest.
    s = equal_groups(s, [F.asc_nulls_first("monetary"), F.asc("customer_id")], 5, "m_score")
    return s.select("customer_id", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score")


def signup_cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    c = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = c.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.months_between(F.trunc("sale_date", "month"), F.col("cohort_month"))
              .cast("int"))
    act = (sales.select("customer_id", "sale_date").join(c, "customer_id")
           .select("customer_id", "cohort_month", offset.alias("month_offset"))
           .where(F.col("month_offset") >= 0)
           .groupBy("cohort_month", "month_offset")
           .agg(F.countDistinct("customer_id").alias("active")))
    return act.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active")


def basket_size_distribution(sales: DataFrame, items: DataFrame) -> DataFrame:
    per_sale = items.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    s = sales.select("sale_id").join(per_sale, "sale_id", "left")
    return s.groupBy(F.coalesce("n", F.lit(0)).cast("int").alias("items_per_sale")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("units"))


def sale_total_reconciliation(sales: DataFrame, items: DataFrame, products: DataFrame):
    from salesloom.operators.star import line_measures
    lines = line_measures(items.join(products.select("product_id", "original_price"),
                                     "product_id"))
    per_sale = lines.groupBy("sale_id").agg(F.sum("item_total").cast(NET).alias("items_total"))
    return sales.select("sale_id", "total_amount").join(per_sale, "sale_id").select(
        "sale_id", "total_amount", "items_total",
        (F.col("total_amount") - F.col("items_total")).cast(NET).alias("difference"))


def view_exclusions(t: dict) -> DataFrame:
    """Warehouse items the star view drops, with the first link that fails.

    Every link is a left join that records whether it matched, so an item's reason is
    the first unmatched link in view order.
    """
    item = t["fact_sale_item"].select("item_id", "sale_id", "product_id")
    sale = t["fact_sale"].select("sale_id", "customer_id", "campaign_id", F.lit(True).alias("_sale"))
    cust = t["dim_customer"].select("customer_id", "country_id", F.lit(True).alias("_customer"))
    country = t["dim_country"].select("country_id", F.lit(True).alias("_country"))
    prod = t["dim_product"].select("product_id", "category_id", "brand_id", "color_id",
                                   "size_id", F.lit(True).alias("_product"))
    camp = t["dim_campaign"].select("campaign_id", "channel_id", F.lit(True).alias("_campaign"))
    chan = t["dim_channel"].select("channel_id", F.lit(True).alias("_channel"))
    df = (item.join(sale, "sale_id", "left").join(cust, "customer_id", "left")
          .join(country, "country_id", "left").join(prod, "product_id", "left"))
    for name, key in [("category", "category_id"), ("brand", "brand_id"), ("color", "color_id"),
                      ("size", "size_id")]:
        dim = t[f"dim_{name}"].select(key, F.lit(True).alias(f"_{name}"))
        df = df.join(dim, key, "left")
    df = df.join(camp, "campaign_id", "left").join(chan, "channel_id", "left")
    order = ["sale", "customer", "country", "product", "category", "brand", "color", "size",
             "campaign", "channel"]
    reason = None
    for name in reversed(order):
        cond = F.col(f"_{name}").isNull()
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return df.select("item_id", "sale_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the given tables that compute the same reports independently;
# ``{star}`` is replaced by the star view statement.

def _over_star(body: str) -> str:
    from salesloom.operators.star import SALES_STAR_SQL
    return f"WITH star AS ({SALES_STAR_SQL})\n{body}"


DAILY_REVENUE_SQL = _over_star("""
SELECT sale_date, COUNT(DISTINCT sale_id) AS sales, COUNT(*) AS items,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross,
       CAST(SUM(item_total) AS DECIMAL(38,6)) AS net,
       CAST(SUM(gross_amount) - SUM(item_total) AS DECIMAL(38,6)) AS discount
FROM star GROUP BY sale_date
""")

REVENUE_BY_CATEGORY_MONTH_SQL = _over_star("""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category_name,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(item_total) AS DECIMAL(38,6)) AS net
FROM star GROUP BY 1, 2
""")

REVENUE_BY_BRAND_SQL = _over_star("""
SELECT brand_name, units, gross, net, CAST(net AS DOUBLE) / CAST(SUM(net) OVER () AS DOUBLE) AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY net DESC, brand_name) AS INTEGER) AS rank
FROM (SELECT brand_name, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(gross_amount) AS DECIMAL(38,2)) AS gross,
             CAST(SUM(item_total) AS DECIMAL(38,6)) AS net
      FROM star GROUP BY brand_name)
""")

REVENUE_BY_CHANNEL_CAMPAIGN_SQL = _over_star("""
SELECT channel_name, campaign_name, COUNT(DISTINCT sale_id) AS sales, COUNT(*) AS items,
       CAST(SUM(item_total) AS DECIMAL(38,6)) AS net,
       CAST(SUM(item_total) AS DOUBLE) / COUNT(DISTINCT sale_id) AS avg_net_per_sale
FROM star GROUP BY 1, 2
""")

REVENUE_BY_COUNTRY_SQL = _over_star("""
SELECT country_name, COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT sale_id) AS sales,
       CAST(SUM(item_total) AS DECIMAL(38,6)) AS net
FROM star GROUP BY 1
""")

DISCOUNT_EFFECT_SQL = _over_star("""
SELECT category_name, discounted, COUNT(*) AS items, CAST(SUM(quantity) AS BIGINT) AS units,
       AVG(CAST(discount_percent AS DOUBLE)) AS avg_discount,
       CAST(SUM(item_total) AS DECIMAL(38,6)) AS net
FROM star GROUP BY 1, 2
""")

PRODUCT_MARGIN_SQL = _over_star("""
SELECT product_id, units, net, cost, CAST(net - cost AS DECIMAL(38,6)) AS margin,
       CASE WHEN net <> 0 THEN CAST(net - cost AS DOUBLE) / CAST(net AS DOUBLE) END AS margin_rate
FROM (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(item_total) AS DECIMAL(38,6)) AS net,
             CAST(SUM(quantity * COALESCE(cost_price, 0)) AS DECIMAL(38,2)) AS cost
      FROM star GROUP BY product_id)
""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _over_star("""
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, net
FROM (SELECT category_name, product_id, product_name, net,
             ROW_NUMBER() OVER (PARTITION BY category_name ORDER BY net DESC, product_id) AS rank
      FROM (SELECT category_name, product_id, MIN(product_name) AS product_name,
                   CAST(SUM(item_total) AS DECIMAL(38,6)) AS net
            FROM star GROUP BY 1, 2))
WHERE rank <= 10
""")

CUSTOMER_SUMMARY_SQL = _over_star("""
SELECT customer_id, COUNT(DISTINCT sale_id) AS sales, COUNT(*) AS items,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(item_total) AS DECIMAL(38,6)) AS net,
       MIN(sale_date) AS first_sale, MAX(sale_date) AS last_sale
FROM star GROUP BY customer_id
""")

RFM_SCORES_SQL = _over_star("""
SELECT customer_id, recency_days, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
FROM (SELECT customer_id,
             CAST(date_diff('day', MAX(sale_date), (SELECT MAX(sale_date) FROM star)) AS INTEGER)
               AS recency_days,
             COUNT(DISTINCT sale_id) AS frequency,
             CAST(SUM(item_total) AS DECIMAL(38,6)) AS monetary
      FROM star GROUP BY customer_id)
""")

SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM wh_customer WHERE signup_date IS NOT NULL),
     sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
     act AS (SELECT c.cohort_month,
                    CAST(date_diff('month', c.cohort_month,
                                   CAST(date_trunc('month', s.sale_date) AS DATE)) AS INTEGER)
                      AS month_offset,
                    s.customer_id
             FROM wh_sale s JOIN c ON s.customer_id = c.customer_id)
SELECT a.cohort_month, a.month_offset, z.cohort_size, COUNT(DISTINCT a.customer_id) AS active
FROM act a JOIN sizes z ON a.cohort_month = z.cohort_month
WHERE a.month_offset >= 0
GROUP BY 1, 2, 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(COALESCE(n, 0) AS INTEGER) AS items_per_sale, COUNT(*) AS sales,
       CAST(COALESCE(SUM(q), 0) AS BIGINT) AS units
FROM wh_sale s LEFT JOIN (SELECT sale_id, COUNT(*) AS n, SUM(quantity) AS q
                          FROM wh_sale_item GROUP BY sale_id) i ON s.sale_id = i.sale_id
GROUP BY 1
"""

SALE_TOTAL_RECONCILIATION_SQL = """
SELECT s.sale_id, s.total_amount, t.items_total,
       CAST(s.total_amount - t.items_total AS DECIMAL(38,6)) AS difference
FROM wh_sale s
JOIN (SELECT i.sale_id,
             CAST(SUM((p.original_price - i.discount_percent * p.original_price) * i.quantity)
                  AS DECIMAL(38,6)) AS items_total
      FROM wh_sale_item i JOIN wh_product p ON i.product_id = p.product_id
      GROUP BY i.sale_id) t ON s.sale_id = t.sale_id
"""

VIEW_EXCLUSIONS_SQL = """
WITH m AS (SELECT dimension, member_id FROM wh_member)
SELECT item_id, sale_id, reason FROM (
  SELECT i.item_id, i.sale_id,
    CASE WHEN s.sale_id IS NULL THEN 'sale'
         WHEN c.customer_id IS NULL THEN 'customer'
         WHEN co.member_id IS NULL THEN 'country'
         WHEN p.product_id IS NULL THEN 'product'
         WHEN cat.member_id IS NULL THEN 'category'
         WHEN br.member_id IS NULL THEN 'brand'
         WHEN col.member_id IS NULL THEN 'color'
         WHEN sz.member_id IS NULL THEN 'size'
         WHEN ca.member_id IS NULL THEN 'campaign'
         WHEN ch.member_id IS NULL THEN 'channel' END AS reason
  FROM wh_sale_item i
  LEFT JOIN wh_sale s ON i.sale_id = s.sale_id
  LEFT JOIN wh_customer c ON s.customer_id = c.customer_id
  LEFT JOIN m co ON co.dimension = 'country' AND co.member_id = c.country_id
  LEFT JOIN wh_product p ON i.product_id = p.product_id
  LEFT JOIN m cat ON cat.dimension = 'category' AND cat.member_id = p.category_id
  LEFT JOIN m br ON br.dimension = 'brand' AND br.member_id = p.brand_id
  LEFT JOIN m col ON col.dimension = 'color' AND col.member_id = p.color_id
  LEFT JOIN m sz ON sz.dimension = 'size' AND sz.member_id = p.size_id
  LEFT JOIN (SELECT member_id, parent_id FROM wh_member WHERE dimension = 'campaign') ca
         ON ca.member_id = s.campaign_id
  LEFT JOIN m ch ON ch.dimension = 'channel' AND ch.member_id = ca.parent_id
) WHERE reason IS NOT NULL
"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS count_estimate FROM wh_sale_item GROUP BY product_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM wh_sale_item)
"""


def warehouse_growth(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per fact table and month of sale date: rows and the id span they cover.

    Ids that grow with time keep each month in few storage ranges, so a daily load
    rewrites few of them; this report shows whether that holds.
    """
    s = sales.select(F.trunc("sale_date", "month").alias("month"), F.col("sale_id").alias("id"))
    i = items.join(sales.select("sale_id", "sale_date"), "sale_id").select(
        F.trunc("sale_date", "month").alias("month"), F.col("item_id").alias("id"))
    parts = [s.withColumn("table_name", F.lit("fact_sale")),
             i.withColumn("table_name", F.lit("fact_sale_item"))]
    return parts[0].unionByName(parts[1]).groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))


WAREHOUSE_GROWTH_SQL = """
SELECT table_name, month, COUNT(*) AS rows, MIN(id) AS min_id, MAX(id) AS max_id FROM (
  SELECT 'fact_sale' AS table_name, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sale_id AS id FROM wh_sale
  UNION ALL
  SELECT 'fact_sale_item', CAST(date_trunc('month', s.sale_date) AS DATE), i.item_id
  FROM wh_sale_item i JOIN wh_sale s ON i.sale_id = s.sale_id)
GROUP BY 1, 2
"""
