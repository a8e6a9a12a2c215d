import re
from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from salesloom.functions import cleaning as C


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    value, bad = fn(F.col("raw"))
    return {r["raw"]: (r["v"], r["b"]) for r in df.select("raw", value.alias("v"), bad.alias("b")).collect()}


def test_percent_values(spark):
    out = _apply(spark, C.clean_percent, ["12.50%", "12,5%", " 30 % ", "0.3", "12.345%", None, "%",
                                          "-5%", "150%", "abc", "5%%", "1,234.5%", "NA", "0%"])
    assert out["12.50%"] == (Decimal("0.1250"), False)
    assert out["12,5%"] == (Decimal("0.1250"), False)
    assert out[" 30 % "] == (Decimal("0.3000"), False)
    assert out["0.3"] == (Decimal("0.0030"), False)
    assert out["12.345%"] == (Decimal("0.1235"), False)
    assert out[None] == (Decimal("0.0000"), False)
    assert out["%"] == (Decimal("0.0000"), False)
    assert out["-5%"] == (Decimal("0.0000"), False)
    assert out["150%"] == (Decimal("1.0000"), False)
    assert out["NA"] == (Decimal("0.0000"), False)
    for junk in ["abc", "5%%", "1,234.5%"]:
        assert out[junk] == (None, True)


def test_money_values(spark):
    out = _apply(spark, lambda c: C.clean_money(c, None), ["1.005", "-0.004", "85", "8.5",
                                                          "99999999.995", "abc", None, " 7.10 "])
    assert out["1.005"] == (Decimal("1.01"), False)
    assert out["-0.004"] == (Decimal("0.00"), False)
    assert out["85"] == (Decimal("85.00"), False)
    assert out["8.5"] == (Decimal("8.50"), False)
    assert out[" 7.10 "] == (Decimal("7.10"), False)
    assert out["99999999.995"] == (None, True)
    assert out["abc"] == (None, True)
    assert out[None] == (None, False)
    prices = _apply(spark, lambda c: C.clean_money(c, "0.00"), [None, "nan"])
    assert prices[None] == (Decimal("0.00"), False)
    assert prices["nan"] == (Decimal("0.00"), False)


def test_int_values(spark):
    out = _apply(spark, C.clean_int, ["2", "2.0", "2.9", "123.0", "-2.9", "0", "2147483647",
                                      "2147483648", "-2147483648", "abc", "", None, " 7 "])
    for k in ["2", "2.0", "2.9"]:
        assert out[k] == (2, False)
    assert out["123.0"] == (123, False)
    assert out["-2.9"] == (-2, False)
    assert out["0"] == (0, False)
    assert out["2147483647"] == (2147483647, False)
    assert out["-2147483648"] == (-2147483648, False)
    assert out[" 7 "] == (7, False)
    assert out["2147483648"] == (None, True)
    assert out["abc"] == (None, True)
    assert out[""] == (None, False)
    assert out[None] == (None, False)


def test_date_values(spark):
    out = _apply(spark, C.clean_date, ["2025-06-16", "2025-06-16 10:00:00", "2025-02-30", "2025",
                                       "16/06/2025", "0000-00-00", "junk", "NaN"])
    assert out["2025-06-16"][0] == dt.date(2025, 6, 16)
    assert out["2025-06-16 10:00:00"][0] == dt.date(2025, 6, 16)
    for k in ["2025-02-30", "2025", "16/06/2025", "0000-00-00", "junk", "NaN"]:
        assert out[k][0] is None
    assert out["2025-02-30"][1] is False and out["0000-00-00"][1] is False
    assert out["junk"][1] is True and out["2025"][1] is True
    assert out["NaN"][1] is False


def test_labels(spark):
    df = spark.createDataFrame([(" Red\t",), ("Red",), ("red",), (" Navy ",), ("  ",),
                                ("NULL",), (None,)], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", C.clean_label("raw").alias("v")).collect()}
    assert got[" Red\t"] == "Red" and got["Red"] == "Red" and got["red"] == "red"
    assert got[" Navy "] == "Navy"
    assert got["  "] is None and got["NULL"] is None and got[None] is None
    camp = df.select("raw", C.clean_campaign("raw").alias("v")).collect()
    assert {r["raw"]: r["v"] for r in camp}[" Red\t"] == " Red\t"


def test_flags_come_from_typed_values(spark, small):
    """A column's text is held against two patterns at most: it is not parsed again to flag it."""
    from salesloom.operators.clean import clean_extract
    from salesloom.sources.tables import read_table
    parsed = ["item_id", "sale_id", "customer_id", "product_id", "quantity", "discount_percent", "total_amount",
              "cost_price", "original_price"]
    lines = clean_extract(read_table(spark, small, "extract_lines")).select(*parsed, "bad_columns")
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("RLIKE(") + plan.count("regexp_extract(") <= 2 * len(parsed)


def test_cleaning_code_is_small_enough_to_compile(spark, capsys):
    """The JVM never compiles a method of more than 8000 bytes."""
    from salesloom.model import EXTRACT_SCHEMA
    from salesloom.operators.clean import clean_extract
    raw = spark.range(0, 99, 1, spark.sparkContext.defaultParallelism).select(
        *[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA])
    clean_extract(raw).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
