"""A seven-line sales extract over two days, with expected load results.

The rows are made up for the tests: three customers, two products, one line with an
unreadable sale date and one with an unreadable discount.
"""

import datetime as dt

from salesloom.model import EXTRACT_COLUMNS, EXTRACT_SCHEMA

HEADER = EXTRACT_COLUMNS
ROWS = [
    ["1", "100", "2025-06-16", "2", "12.50%", "84.98", "Online", "Email", "1", "Ana", "Roy",
     "ana@example.com", "F", "26-35", "2025-01-05", "France", "10", "Wrap dress", "Dresses",
     "Acme", "Red", "M", "8.00", "19.99"],
    ["2", "100", "2025-06-16", "1", "", "84.98", "Online", "Email", "1", "Ana", "Roy",
     "ana@example.com", "F", "26-35", "2025-01-05", "France", "11", "Loafer", "Shoes", "Acme",
     "Black", "38", "", "50.00"],
    ["3", "101", "2025-06-16", "3", "30,0%", "41.98", "Store", "Email", "2", "Bo", "Li", "",
     "M", "36-45", "2025-02-01", "Italy", "10", "Wrap dress", "Dresses", "Acme", "Red", "M",
     "8.00", "19.99"],
    ["3", "101", "2025-06-16", "9", "0%", "999.00", "Store", "Email", "2", "Bo", "Li", "", "M",
     "36-45", "2025-02-01", "Italy", "10", "Wrap dress", "Dresses", "Acme", "Red", "M", "8.00",
     "19.99"],
    ["4", "102", "2025-06-16", "1", "0%", "50.00", "Online", "Email", "3", "Cy", "Ng", "", "F",
     "18-25", "", "", "11", "Loafer", "Shoes", "Acme", "Black", "38", "", "50.00"],
    ["5", "103", "2025-06-17", "1", "150%", "0.00", "App", "Push", "1", "Ana", "",
     "ana@example.com", "F", "36-45", "2025-01-05", "France", "10", "Wrap dress", "Dresses",
     "Acme", "Red", "M", "8.00", "24.99"],
    ["6", "104", "not-a-date", "1", "abc", "10.00", "Online", "Email", "2", "Bo", "Li", "", "M",
     "36-45", "2025-02-01", "Italy", "11", "Loafer", "Shoes", "Acme", "Black", "38", "",
     "50.00"],
]

DAY1 = dt.date(2025, 6, 16)
DAY2 = dt.date(2025, 6, 17)


def extract(spark, rows=None):
    """The extract as landed lines: one file, line numbers from 2, landing an hour apart."""
    rows = ROWS if rows is None else rows
    base = dt.datetime(2025, 6, 18, 1, 0, tzinfo=dt.timezone.utc)
    data = []
    for i, r in enumerate(rows):
        vals = [None if v == "" else v for v in r]
        data.append(("landing/sales.csv", i + 2, base + dt.timedelta(minutes=i)) + tuple(vals))
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def with_change(row_index, column, value):
    """The rows with one field of one line replaced."""
    rows = [list(r) for r in ROWS]
    rows[row_index][HEADER.index(column)] = value
    return rows
