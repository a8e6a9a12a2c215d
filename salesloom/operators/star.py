"""The star view over the warehouse and its exact decimal measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAR_COLUMNS = [
    "sale_id", "item_id", "sale_date", "quantity", "discount_percent", "total_amount",
    "discounted", "discount_applied", "unit_price", "gross_amount", "item_total",
    "customer_id", "first_name", "last_name", "email", "gender", "age_range", "signup_date",
    "country_name", "product_id", "product_name", "category_name", "brand_name", "color_name",
    "size_label", "cost_price", "original_price", "channel_name", "campaign_name",
]


def discount_applied() -> Column:
    """Discount per unit, exact: decimal(5,4) x decimal(10,2) gives decimal(16,6)."""
    return F.col("discount_percent") * F.col("original_price")


def unit_price() -> Column:
    return F.col("original_price") - discount_applied()


def discount_measures(df: DataFrame) -> DataFrame:
    """Add discounted (0/1), discount_applied and unit_price from the current list price."""
    return df.select("*",
                     F.when(F.col("discount_percent") > 0, 1).otherwise(0).alias("discounted"),
                     discount_applied().alias("discount_applied"),
                     unit_price().alias("unit_price"))


def line_measures(df: DataFrame) -> DataFrame:
    """Add gross_amount = quantity x list price and item_total = unit price x quantity."""
    return df.select("*",
                     (F.col("quantity") * F.col("original_price")).alias("gross_amount"),
                     (unit_price() * F.col("quantity")).alias("item_total"))


def sales_star(t: dict) -> DataFrame:
    """One row per sale item whose every link exists: ten inner joins, no outer matching.

    The snowflake branches are joined to their small lookup tables first (customer with
    country, product with its four labels, campaign with channel); the two fact tables
    are then joined on sale_id, and the enriched product and customer tables last.
    Lookup tables are tiny; AQE turns their joins, and any other join whose runtime
    side is small, into broadcast joins.
    """
    customer = (t["dim_customer"].join(t["dim_country"], "country_id", "inner")
                .drop("country_id"))
    product = t["dim_product"]
    for dim, key in [("dim_category", "category_id"), ("dim_brand", "brand_id"),
                     ("dim_color", "color_id"), ("dim_size", "size_id")]:
        product = product.join(t[dim], key, "inner").drop(key)
    campaign = (t["dim_campaign"].join(t["dim_channel"], "channel_id", "inner")
                .drop("channel_id"))
    sale = t["fact_sale"].join(campaign, "campaign_id", "inner").drop("campaign_id")
    rows = (t["fact_sale_item"].join(sale, "sale_id", "inner")
            .join(product, "product_id", "inner")
            .join(customer, "customer_id", "inner"))
    return line_measures(discount_measures(rows)).select(*STAR_COLUMNS)


# Reference SQL for the star view over the given warehouse tables (lookup members from
# wh_member), used to test sales_star against an independent engine.
SALES_STAR_SQL = """
SELECT s.sale_id, i.item_id, s.sale_date, i.quantity, i.discount_percent, s.total_amount,
       CASE WHEN i.discount_percent > 0 THEN 1 ELSE 0 END AS discounted,
       CAST(i.discount_percent * p.original_price AS DECIMAL(16,6)) AS discount_applied,
       CAST(p.original_price - i.discount_percent * p.original_price AS DECIMAL(17,6)) AS unit_price,
       CAST(i.quantity * p.original_price AS DECIMAL(21,2)) AS gross_amount,
       CAST((p.original_price - i.discount_percent * p.original_price) * i.quantity
            AS DECIMAL(28,6)) AS item_total,
       c.customer_id, c.first_name, c.last_name, c.email, c.gender, c.age_range,
       c.signup_date, co.label AS country_name,
       p.product_id, p.product_name, cat.label AS category_name, br.label AS brand_name,
       col.label AS color_name, sz.label AS size_label, p.cost_price, p.original_price,
       ch.label AS channel_name, ca.label AS campaign_name
FROM wh_sale s
JOIN wh_sale_item i ON s.sale_id = i.sale_id
JOIN wh_customer c ON s.customer_id = c.customer_id
JOIN wh_member co ON co.dimension = 'country' AND co.member_id = c.country_id
JOIN wh_product p ON i.product_id = p.product_id
JOIN wh_member cat ON cat.dimension = 'category' AND cat.member_id = p.category_id
JOIN wh_member br ON br.dimension = 'brand' AND br.member_id = p.brand_id
JOIN wh_member col ON col.dimension = 'color' AND col.member_id = p.color_id
JOIN wh_member sz ON sz.dimension = 'size' AND sz.member_id = p.size_id
JOIN wh_member ca ON ca.dimension = 'campaign' AND ca.member_id = s.campaign_id
JOIN wh_member ch ON ch.dimension = 'channel' AND ch.member_id = ca.parent_id
"""

# Per-item measures from the current product price (items whose product exists).
DISCOUNT_MEASURES_SQL = """
SELECT i.item_id, CASE WHEN i.discount_percent > 0 THEN 1 ELSE 0 END AS discounted,
       CAST(i.discount_percent * p.original_price AS DECIMAL(16,6)) AS discount_applied,
       CAST(p.original_price - i.discount_percent * p.original_price AS DECIMAL(17,6)) AS unit_price
FROM wh_sale_item i JOIN wh_product p ON i.product_id = p.product_id
"""

LINE_MEASURES_SQL = """
SELECT i.item_id, CAST(i.quantity * p.original_price AS DECIMAL(21,2)) AS gross_amount,
       CAST((p.original_price - i.discount_percent * p.original_price) * i.quantity
            AS DECIMAL(28,6)) AS item_total
FROM wh_sale_item i JOIN wh_product p ON i.product_id = p.product_id
"""
