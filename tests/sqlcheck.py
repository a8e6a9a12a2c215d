"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["wh_member", "wh_customer", "wh_product", "wh_sale", "wh_sale_item",
          "extract_lines", "load_requests"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir, sql):
    cols, drows = duck(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    srows = rows_of([tuple(r) for r in spark_df.collect()])
    assert srows == rows_of(drows)
