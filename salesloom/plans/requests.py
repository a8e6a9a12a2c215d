"""Load requests: resolving each request's run date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference SQL (DuckDB) for the same resolution, used to test it.
RESOLVE_RUN_DATES_SQL = r"""
WITH r AS (
  SELECT request_id,
         CASE WHEN conf_run_date IS NOT NULL AND conf_run_date <> '' THEN conf_run_date
              ELSE strftime(logical_date, '%Y%m%d') END AS t,
         CASE WHEN conf_run_date IS NOT NULL AND conf_run_date <> '' THEN 'conf'
              ELSE 'logical' END AS source
  FROM load_requests),
p AS (SELECT *, CASE WHEN regexp_full_match(substr(t, 5, 2), '0[1-9]|1[0-2]') THEN 2 ELSE 1 END AS ml
      FROM r),
q AS (SELECT request_id, source,
             CASE WHEN regexp_full_match(t, '\d{5,8}') AND regexp_full_match(substr(t, 5 + ml), '\d{1,2}')
                       AND substr(t, 1, 4) <> '0000'
                  THEN CAST(try_strptime(substr(t, 1, 4) || '-' || lpad(substr(t, 5, ml), 2, '0') || '-'
                                         || lpad(substr(t, 5 + ml), 2, '0'), '%Y-%m-%d') AS DATE)
             END AS run_date
      FROM p)
SELECT request_id, run_date, run_date IS NOT NULL AS valid, source FROM q
"""


def resolve_run_dates(requests: DataFrame) -> DataFrame:
    """request_id, run_date, valid, source for every load request.

    The raw run date is conf_run_date unless null or empty, else logical_date as
    YYYYMMDD. It must be four year digits, a month (two digits when they form 01..12,
    else one), a day of one or two digits, no white space, and a real calendar day.
    """
    conf = F.col("conf_run_date")
    use_conf = conf.isNotNull() & (conf != "")
    text = F.when(use_conf, conf).otherwise(F.date_format("logical_date", "yyyyMMdd"))
    df = requests.select("request_id", text.alias("_t"),
                         F.when(use_conf, "conf").otherwise("logical").alias("source"))
    t = F.col("_t")
    shaped = t.rlike(r"^\d{5,8}\z")
    month_len = "CASE WHEN substring(_t, 5, 2) RLIKE '^(0[1-9]|1[0-2])$' THEN 2 ELSE 1 END"
    month = F.expr(f"substring(_t, 5, {month_len})")
    rest = F.expr(f"substring(_t, 5 + {month_len})")
    day_ok = rest.rlike(r"^\d{1,2}\z")
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.lpad(month, 2, "0"), F.lpad(rest, 2, "0"))
    parsed = F.when(shaped & day_ok, F.try_to_date(iso, "yyyy-MM-dd"))
    parsed = F.when(F.substring(t, 1, 4) != "0000", parsed)
    return df.select("request_id", parsed.alias("run_date"),
                     parsed.isNotNull().alias("valid"), "source")
