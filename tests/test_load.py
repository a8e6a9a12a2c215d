import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden as G
from salesloom.model import TABLE_ORDER
from salesloom.operators.star import sales_star
from salesloom.plans import load as L
from salesloom.plans.compare import state_difference
from salesloom.sources.tables import MissingColumnsError, bind_extract, new_work_dir
from salesloom.sources.warehouse import empty_state


def sequential(spark, raw, days, base=None):
    raw, missing = bind_extract(raw)
    runner = L.LoadRunner(spark, new_work_dir(spark, "test-wh"),
                          lambda d: L.clean_with_raw(L.day_filter(raw, d)),
                          base or empty_state(spark), missing_columns=missing)
    outcomes = [runner.load_day(d) for d in days]
    return runner, outcomes


def star_rows(state):
    return {r["item_id"]: r for r in sales_star(state).collect()}


def test_golden_first_day(spark):
    runner, [o] = sequential(spark, G.extract(spark), [G.DAY1])
    assert (o.status, o.raw_rows) == ("OK", 5)
    st = runner.state()
    ch = {r["channel_name"]: r["channel_id"] for r in st["dim_channel"].collect()}
    assert ch == {"Online": 1, "Store": 2}
    assert st["dim_campaign"].count() == 2
    assert st["fact_sale"].count() == 3 and st["fact_sale_item"].count() == 4
    assert st["dim_customer"].count() == 3 and st["dim_product"].count() == 2
    sale = {r["sale_id"]: r for r in st["fact_sale"].collect()}
    assert sale[101]["total_amount"] == Decimal("41.98")
    item = {r["item_id"]: r for r in st["fact_sale_item"].collect()}
    assert item[3]["quantity"] == 3 and item[3]["discount_percent"] == Decimal("0.3000")
    prod = {r["product_id"]: r for r in st["dim_product"].collect()}
    assert prod[11]["cost_price"] == Decimal("0.00")
    view = star_rows(st)
    assert set(view) == {1, 2, 3}  # item 4's customer has no country
    assert view[1]["discount_applied"] == Decimal("2.498750")
    assert view[1]["unit_price"] == Decimal("17.491250")
    assert view[1]["gross_amount"] == Decimal("39.98")
    assert view[1]["item_total"] == Decimal("34.982500")
    assert view[3]["item_total"] == Decimal("41.979000")
    assert view[2]["discounted"] == 0


def test_golden_second_day_and_reloads(spark):
    runner, outs = sequential(spark, G.extract(spark), [G.DAY1, G.DAY2])
    assert [(o.status, o.raw_rows) for o in outs] == [("OK", 5), ("OK", 1)]
    st = runner.state()
    ch = {r["channel_name"]: r["channel_id"] for r in st["dim_channel"].collect()}
    assert ch["App"] == 3
    cust = {r["customer_id"]: r for r in st["dim_customer"].collect()}
    assert cust[1]["last_name"] is None
    view = star_rows(st)
    assert view[1]["discount_applied"] == Decimal("3.123750")
    assert view[1]["item_total"] == Decimal("43.732500")
    assert view[3]["item_total"] == Decimal("52.479000")
    assert view[5]["discount_applied"] == Decimal("24.990000")
    assert view[5]["item_total"] == Decimal("0.000000")
    before = runner.state()
    again = runner.load_day(G.DAY2)
    assert again.status == "OK"
    diff = {r["table_name"]: r["changed_rows"]
            for r in state_difference(before, runner.state()).collect()}
    assert set(diff.values()) == {0}
    runner.load_day(G.DAY1)
    st = runner.state()
    prod = {r["product_id"]: r for r in st["dim_product"].collect()}
    assert prod[10]["original_price"] == Decimal("19.99")
    assert {r["customer_id"]: r for r in st["dim_customer"].collect()}[1]["last_name"] == "Roy"
    assert 5 in {r["item_id"] for r in st["fact_sale_item"].collect()}
    assert runner.load_day(dt.date(2025, 6, 18)).status == "NO_DATA"


FAULTS = [
    ("brand", G.with_change(1, "brand", "")),
    ("email", G.with_change(4, "email", "ana@example.com")),
    ("price", G.with_change(2, "original_price", "21.00")),
    ("orphan", G.with_change(0, "customer_id", "")),
    ("quantity", G.with_change(0, "quantity", "0")),
    ("total", G.with_change(4, "total_amount", "-1")),
    ("discount", G.with_change(0, "discount_percent", "abc")),
    ("item id", G.with_change(0, "item_id", "abc")),
]
FAULTS[0][1][4][G.HEADER.index("brand")] = ""  # both day-1 lines of product 11


def fault_days():
    """Day-1 lines once per fault, each copy moved to its own date, then day 1 unchanged."""
    rows, days = [], []
    for k, (_, fault_rows) in enumerate(FAULTS):
        day = G.DAY1 + dt.timedelta(days=10 + k)
        for r in fault_rows[:5]:
            r = list(r)
            r[G.HEADER.index("sale_date")] = day.isoformat()
            rows.append(r)
        days.append(day)
    rows += [list(r) for r in G.ROWS[:5]]
    return rows, days + [G.DAY1]


@pytest.mark.parametrize("name", ["email", "price", "orphan", "item id"])
def test_rejected_day_changes_nothing(spark, name):
    rows = dict(FAULTS)[name]
    runner, [o] = sequential(spark, G.extract(spark, rows), [G.DAY1])
    assert o.status == "REJECTED", name
    assert all(runner.state()[t].count() == 0 for t in TABLE_ORDER)


def test_missing_sale_date_column_fails(spark):
    raw = G.extract(spark).drop("sale_date")
    with pytest.raises(MissingColumnsError):
        bind_extract(raw)


def test_missing_other_column_rejects(spark):
    raw = G.extract(spark).drop("color")
    runner, [o] = sequential(spark, raw, [G.DAY1])
    assert o.status == "REJECTED"


def test_small_key_ranges_keep_untouched_ranges(spark, monkeypatch):
    import salesloom.sources.warehouse as W
    days = [G.DAY1, G.DAY2, G.DAY1]
    wide, _ = sequential(spark, G.extract(spark), days)
    monkeypatch.setattr(W, "RANGE_WIDTH", 2)
    narrow, outs = sequential(spark, G.extract(spark), days)
    assert [o.status for o in outs] == ["OK", "OK", "OK"]
    ranges = narrow.published.locations["fact_sale_item"]["ranges"]
    assert len(ranges) >= 3  # items 1..5 in ranges of two ids
    diff = state_difference(wide.state(), narrow.state()).collect()
    assert all(r["changed_rows"] == 0 for r in diff)


def test_only_lines_with_unreadable_values_keep_their_text(spark):
    lines = L.clean_with_raw(bind_extract(G.extract(spark).limit(1))[0])
    assert [r["raw_quantity"] for r in lines.collect()] == [None]
    unreadable = G.extract(spark).limit(1).withColumn("quantity", F.lit("two"))  # made up for the test
    assert [r["raw_quantity"] for r in L.clean_with_raw(bind_extract(unreadable)[0]).collect()] == ["two"]
