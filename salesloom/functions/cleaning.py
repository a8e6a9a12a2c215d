"""Column expressions that type raw extract text.

Every function maps a string Column to a typed Column and, where text can be
unreadable, a boolean "bad" Column. All of them are built-in Spark expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.model import MISSING_TOKENS

# Every white-space character: the Unicode White_Space property plus the ASCII
# information separators U+001C..U+001F. Trimmed from both ends of text.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

_NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?\z"
_PERCENT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
# How nearly all values are written. They are read directly; other text goes through every rule.
_PLAIN_INT = r"^\d{1,9}\z"
_PLAIN_MONEY = r"^\d{1,8}(\.\d{1,2})?\z"
_PLAIN_PERCENT = r"^\d{1,9}([.,]\d{1,9})?%?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when the raw value is null or exactly one of the missing-value tokens."""
    c = _c(col)
    return c.isNull() | c.isin(MISSING_TOKENS)


def present(col: Column | str) -> Column:
    """The raw value, or null when it is missing."""
    c = _c(col)
    return F.when(~is_missing(c), c)


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, tabs and no-break spaces included."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def clean_label(col: Column | str, strip: bool = True) -> Column:
    """A dimension label as stored: missing to null, outer white space removed, empty to null.

    With ``strip=False`` a label that is not blank keeps its outer white space.
    """
    p = present(col)
    t = trim_ws(p)
    return F.when(t != "", t if strip else p)


def clean_campaign(col: Column | str) -> Column:
    """A campaign name as stored: missing to null, otherwise kept verbatim."""
    return present(col)


def campaign_usable(col: Column | str) -> Column:
    """True when a cleaned campaign name can form a campaign: present and not only white space."""
    c = _c(col)
    return c.isNotNull() & (trim_ws(c) != "")


def unreadable(value: Column, raw: Column) -> Column:
    """True when text is present but gave no value (for ids, quantities, money and percents)."""
    return value.isNull() & ~is_missing(raw)


def clean_int(col: Column | str) -> tuple[Column, Column]:
    """(value bigint, bad) for an id or quantity: fraction truncated toward zero, 32-bit range."""
    c = _c(col)
    t = trim_ws(c)
    value = (F.when(c.rlike(_PLAIN_INT), c.try_cast("int"))
             .when(t.rlike(_NUMBER_TEXT), F.substring_index(t, ".", 1).try_cast("int"))).cast("bigint")
    return value, unreadable(value, c)


def clean_money(col: Column | str, missing_default: str | None = None) -> tuple[Column, Column]:
    """(value decimal(10,2), bad): rounded half away from zero; absolute value below 10^8.

    ``missing_default`` is the value a missing text takes (``"0.00"`` for prices, none for totals).
    """
    c = _c(col)
    t = trim_ws(c)
    value = (F.when(c.rlike(_PLAIN_MONEY), c.try_cast("decimal(10,2)"))
             .when(t.rlike(_NUMBER_TEXT), F.round(t.try_cast("decimal(38,18)"), 2).try_cast("decimal(10,2)")))
    if missing_default is not None:
        value = value.when(is_missing(c), F.lit(missing_default).cast("decimal(10,2)"))
    return value, unreadable(value, c)


def clean_percent(col: Column | str) -> tuple[Column, Column]:
    """(value decimal(5,4), bad) for discount text such as ``12,50%``.

    Missing or empty text is 0. One trailing % is removed; the number is always a
    percent, so it is divided by 100, clamped to [0, 1] and rounded to 4 places.
    """
    c = _c(col)
    hundredth = F.lit(0.01).cast("decimal(3,2)")
    plain = F.rtrim(F.replace(c, F.lit(","), F.lit(".")), F.lit("%")).try_cast("decimal(18,9)") * hundredth

    def by_all_rules(c: Column) -> Column:
        t1 = trim_ws(c)
        without_sign = F.substring(t1, F.lit(1), F.length(t1) - 1)  # one trailing % removed
        t = trim_ws(F.when(t1.endswith("%"), without_sign).otherwise(t1))
        t = F.translate(t, ",", ".")
        fraction = t.try_cast("decimal(38,18)") * hundredth
        clamped = F.least(F.greatest(fraction, F.lit(0)), F.lit(1))
        return (F.when(is_missing(c) | (t == ""), F.lit(0).cast("decimal(5,4)"))
                .when(t.rlike(_PERCENT_TEXT) & fraction.isNotNull(), F.round(clamped, 4).cast("decimal(5,4)")))

    # The long rules stand in a lambda. Inlined, they and the other columns' rules make one method
    # that is too large for the JVM to compile, and every line would be cleaned by interpreted code.
    value = (F.when(c.rlike(_PLAIN_PERCENT), F.round(F.least(plain, F.lit(1)), 4).cast("decimal(5,4)"))
             .otherwise(F.transform(F.array(c), by_all_rules)[0]))
    return value, unreadable(value, c)


def clean_date(col: Column | str) -> tuple[Column, Column]:
    """(value date, bad): ``YYYY-MM-DD`` with an optional `` HH:MM:SS`` that is ignored.

    Text of that shape that names no calendar day (``2025-02-30``, ``0000-00-00``) is null
    but not unreadable; text of any other shape is null and unreadable.
    """
    c = _c(col)
    well_formed = c.rlike(_DATE_TEXT)
    value = F.when(well_formed & ~c.startswith("0000"), F.substring(c, 1, 10).try_cast("date"))
    return value, ~is_missing(c) & ~well_formed


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)
