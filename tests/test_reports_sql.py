import pytest

import sqlcheck
from salesloom import jobs
from salesloom.operators import star
from salesloom.plans import reports

CASES = {
    "sales_star": (jobs.sales_star, star.SALES_STAR_SQL),
    "discount_measures": (jobs.discount_measures, star.DISCOUNT_MEASURES_SQL),
    "line_measures": (jobs.line_measures, star.LINE_MEASURES_SQL),
    "daily_revenue": (jobs.daily_revenue, reports.DAILY_REVENUE_SQL),
    "revenue_by_category_month": (jobs.revenue_by_category_month,
                                  reports.REVENUE_BY_CATEGORY_MONTH_SQL),
    "revenue_by_brand": (jobs.revenue_by_brand, reports.REVENUE_BY_BRAND_SQL),
    "revenue_by_channel_campaign": (jobs.revenue_by_channel_campaign,
                                    reports.REVENUE_BY_CHANNEL_CAMPAIGN_SQL),
    "revenue_by_country": (jobs.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    "discount_effect": (jobs.discount_effect, reports.DISCOUNT_EFFECT_SQL),
    "product_margin": (jobs.product_margin, reports.PRODUCT_MARGIN_SQL),
    "top_products_by_category": (jobs.top_products_by_category,
                                 reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "customer_summary": (jobs.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    "rfm_scores": (jobs.rfm_scores, reports.RFM_SCORES_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention,
                                reports.SIGNUP_COHORT_RETENTION_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution,
                                 reports.BASKET_SIZE_DISTRIBUTION_SQL),
    "sale_total_reconciliation": (jobs.sale_total_reconciliation,
                                  reports.SALE_TOTAL_RECONCILIATION_SQL),
    "view_exclusions": (jobs.view_exclusions, reports.VIEW_EXCLUSIONS_SQL),
    "approx_top_products": (jobs.approx_top_products, reports.APPROX_TOP_PRODUCTS_SQL),
    "warehouse_growth": (jobs.warehouse_growth, reports.WAREHOUSE_GROWTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small, name):
    fn, sql = CASES[name]
    sqlcheck.assert_same(fn(spark, small), small, sql)


@pytest.mark.parametrize("name", ["sales_star", "view_exclusions", "rfm_scores"])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    import os
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fn, sql = CASES[name]
    sqlcheck.assert_same(fn(spark, odd), odd, sql)


@pytest.mark.parametrize("name", ["extract_file_manifest", "late_rows_report", "keep_first",
                                  "duplicate_item_report", "sale_date_moves", "surrogate_keys",
                                  "dimension_lookup", "campaign_name_collisions",
                                  "email_conflicts", "null_key_filter", "distinct_entities",
                                  "distinct_members", "quarantine_bad_rows"])
def test_extract_reports_match_reference_sql(spark, data_dir, name):
    import os
    from salesloom.plans.extract_reports import EXTRACT_REPORT_SQL
    for folder in ["sf0.001", "odd"]:
        d = os.path.join(data_dir, folder)
        sqlcheck.assert_same(getattr(jobs, name)(spark, d), d, EXTRACT_REPORT_SQL[name])


def test_run_dates_match_reference_sql(spark, data_dir):
    import os
    from salesloom.plans.requests import RESOLVE_RUN_DATES_SQL
    for folder in ["sf0.001", "odd"]:
        d = os.path.join(data_dir, folder)
        sqlcheck.assert_same(jobs.resolve_run_dates(spark, d), d, RESOLVE_RUN_DATES_SQL)


def test_run_date_rules(spark):
    import datetime as dt
    from salesloom.plans.requests import resolve_run_dates
    texts = ["20250616", "2025061", "202512", "2025131", "20250230", " 20250510", "latest",
             "2025-06-16", "", None]
    rows = [(i, dt.date(2025, 5, 9), t, "manual", dt.datetime(2025, 7, 1))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id bigint, logical_date date, conf_run_date string, "
                                     "trigger string, requested_at timestamp")
    got = {r["request_id"]: (r["run_date"], r["source"]) for r in resolve_run_dates(df).collect()}
    assert got[0] == (dt.date(2025, 6, 16), "conf")
    assert got[1] == (dt.date(2025, 6, 1), "conf")
    assert got[2] == (None, "conf")
    assert got[3] == (dt.date(2025, 1, 31), "conf")
    assert got[4][0] is None and got[5][0] is None and got[6][0] is None and got[7][0] is None
    assert got[8] == (dt.date(2025, 5, 9), "logical") and got[9] == (dt.date(2025, 5, 9), "logical")


def test_load_status_matches_reference_sql(spark, data_dir):
    import os
    for folder in ["sf0.001", "odd"]:
        d = os.path.join(data_dir, folder)
        sqlcheck.assert_same(jobs.load_status(spark, d), d, jobs.LOAD_STATUS_SQL)
