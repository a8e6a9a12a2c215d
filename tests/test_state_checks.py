"""The exact violations of a small made-up warehouse state with planted faults of every kind."""

import datetime as dt
from decimal import Decimal

from salesloom.model import SCHEMAS
from salesloom.operators import quality

DAY, PRICE = dt.date(2025, 1, 1), Decimal("5.00")
ROWS = {
    "dim_channel": [(1, "web"), (2, "web"), (3, None)],
    "dim_campaign": [(1, 1, "spring"), (2, 9, "spring")],
    "dim_category": [(1, "shoes")], "dim_brand": [(1, "own")], "dim_color": [(1, "red")],
    "dim_size": [(1, "M")], "dim_country": [(1, "Spain")],
    "dim_customer": [(1, None, None, "a@x.example", None, None, None, 1), (2, None, None, "a@x.example", None, None, None, None)],
    "dim_product": [(1, "boot", 1, 1, 1, 1, PRICE, -PRICE)],
    "fact_sale": [(1, DAY, PRICE, 1, 1), (2, DAY, PRICE, 7, 1), (3, DAY, PRICE, 7, 1)],
    "fact_sale_item": [(1, 1, 1, 0, Decimal(0)), (2, 2, 1, 1, Decimal(0)), (2, 2, 1, None, Decimal(0))],
}
EXPECTED = {
    ("dim_channel", "not_null:channel_name", "3", None), ("fact_sale_item", "not_null:quantity", "2", None),
    ("dim_channel", "unique:channel_name", "web", "2"), ("dim_customer", "unique:email", "a@x.example", "2"),
    ("fact_sale_item", "unique:item_id", "2", "2"),
    ("dim_campaign", "fk:channel_id", "2", "9"), ("fact_sale", "fk:customer_id", "2", "7"), ("fact_sale", "fk:customer_id", "3", "7"),
    ("dim_product", "range:original_price", "1", "-5.00"), ("fact_sale_item", "range:quantity", "1", "0"),
}


def test_every_planted_fault_is_one_row(spark):
    tables = {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in ROWS.items()}
    got = [tuple(r) for r in quality.check_state(tables).select("table_name", "rule", "key_value", "value").collect()]
    assert len(got) == len(EXPECTED) and set(got) == EXPECTED
