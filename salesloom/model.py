"""The retail warehouse model: extract columns, the 11 warehouse tables and their rules.

One declaration drives the schemas, the keyed merges and the data-quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 24 data columns of the raw sales extract, in their landed order.
EXTRACT_COLUMNS = [
    "item_id", "sale_id", "sale_date", "quantity", "discount_percent", "total_amount",
    "channel", "channel_campaigns", "customer_id", "first_name", "last_name", "email",
    "gender", "age_range", "signup_date", "country", "product_id", "product_name",
    "category", "brand", "color", "size", "cost_price", "original_price",
]

# Columns that describe where and when a line landed.
LANDING_COLUMNS = ["src_file", "src_line", "landed_at"]

# Text that stands for a missing value (the default NA strings of pandas 2.x CSV parsing),
# compared exactly: untrimmed and case-sensitive.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

INT_COLUMNS = ["item_id", "sale_id", "customer_id", "product_id", "quantity"]
MONEY_COLUMNS = ["total_amount", "cost_price", "original_price"]
PRICE_COLUMNS = ["cost_price", "original_price"]  # missing means 0.00
DATE_COLUMNS = ["sale_date", "signup_date"]
LABEL_COLUMNS = ["channel", "channel_campaigns", "category", "brand", "color", "size", "country"]
CAMPAIGN_COLUMN = "channel_campaigns"

# File order of extract lines: copies of one line share a position.
FILE_ORDER = ["landed_at", "src_file", "src_line"]


@dataclass(frozen=True)
class LookupDim:
    """A simple lookup dimension: generated id and a unique label."""

    dimension: str  # name used in member listings
    table: str
    id_col: str
    label_col: str
    source_col: str  # extract column holding the label


LOOKUP_DIMS = [
    LookupDim("channel", "dim_channel", "channel_id", "channel_name", "channel"),
    LookupDim("category", "dim_category", "category_id", "category_name", "category"),
    LookupDim("brand", "dim_brand", "brand_id", "brand_name", "brand"),
    LookupDim("color", "dim_color", "color_id", "color_name", "color"),
    LookupDim("size", "dim_size", "size_id", "size_label", "size"),
    LookupDim("country", "dim_country", "country_id", "country_name", "country"),
]
LOOKUP_BY_DIMENSION = {d.dimension: d for d in LOOKUP_DIMS}

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "gender", "age_range", "signup_date"]
PRODUCT_DIMS = ["category", "brand", "color", "size"]

TABLE_ORDER = [
    "dim_channel", "dim_campaign", "dim_category", "dim_brand", "dim_color", "dim_size",
    "dim_country", "dim_customer", "dim_product", "fact_sale", "fact_sale_item",
]

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()
MONEY = T.DecimalType(10, 2)
FRACTION = T.DecimalType(5, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "dim_channel": _schema(("channel_id", _L), ("channel_name", _S)),
    "dim_campaign": _schema(("campaign_id", _L), ("channel_id", _L), ("campaign_name", _S)),
    "dim_category": _schema(("category_id", _L), ("category_name", _S)),
    "dim_brand": _schema(("brand_id", _L), ("brand_name", _S)),
    "dim_color": _schema(("color_id", _L), ("color_name", _S)),
    "dim_size": _schema(("size_id", _L), ("size_label", _S)),
    "dim_country": _schema(("country_id", _L), ("country_name", _S)),
    "dim_customer": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("gender", _S), ("age_range", _S), ("signup_date", _D), ("country_id", _L)),
    "dim_product": _schema(
        ("product_id", _L), ("product_name", _S), ("category_id", _L), ("brand_id", _L),
        ("color_id", _L), ("size_id", _L), ("cost_price", MONEY), ("original_price", MONEY)),
    "fact_sale": _schema(
        ("sale_id", _L), ("sale_date", _D), ("total_amount", MONEY), ("customer_id", _L),
        ("campaign_id", _L)),
    "fact_sale_item": _schema(
        ("item_id", _L), ("sale_id", _L), ("product_id", _L), ("quantity", _I),
        ("discount_percent", FRACTION)),
}


@dataclass(frozen=True)
class TableRules:
    """Constraints of one warehouse table."""

    key: str
    not_null: list[str] = field(default_factory=list)  # besides the key
    unique: list[list[str]] = field(default_factory=list)  # besides the key
    foreign: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent, parent key)
    ranges: list[tuple[str, str]] = field(default_factory=list)  # (column, SQL predicate)


RULES: dict[str, TableRules] = {
    "dim_campaign": TableRules(
        "campaign_id", ["channel_id", "campaign_name"], [["channel_id", "campaign_name"]],
        [("channel_id", "dim_channel", "channel_id")]),
    "dim_customer": TableRules(
        "customer_id", [], [["email"]], [("country_id", "dim_country", "country_id")]),
    "dim_product": TableRules(
        "product_id", ["product_name", "category_id", "brand_id", "color_id", "size_id"], [],
        [("category_id", "dim_category", "category_id"), ("brand_id", "dim_brand", "brand_id"),
         ("color_id", "dim_color", "color_id"), ("size_id", "dim_size", "size_id")],
        [("cost_price", "cost_price >= 0"), ("original_price", "original_price >= 0")]),
    "fact_sale": TableRules(
        "sale_id", ["sale_date", "total_amount", "customer_id", "campaign_id"], [],
        [("customer_id", "dim_customer", "customer_id"),
         ("campaign_id", "dim_campaign", "campaign_id")],
        [("total_amount", "total_amount >= 0")]),
    "fact_sale_item": TableRules(
        "item_id", ["sale_id", "product_id", "quantity", "discount_percent"], [],
        [("sale_id", "fact_sale", "sale_id"), ("product_id", "dim_product", "product_id")],
        [("quantity", "quantity > 0"),
         ("discount_percent", "discount_percent >= 0 AND discount_percent <= 1")]),
}
for _d in LOOKUP_DIMS:
    RULES[_d.table] = TableRules(_d.id_col, [_d.label_col], [[_d.label_col]])

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("src_file", _S), T.StructField("src_line", _L),
     T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(c, _S) for c in EXTRACT_COLUMNS])
