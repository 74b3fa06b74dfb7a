"""Jobs against reference SQL stating what they return over the raw, silver
and gold relations, on the smallest table set and on the odd one."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from starwright.plans import checks, reports, standardise

JOBS = [
    (standardise.split_product_key, standardise.SPLIT_PRODUCT_KEY_SQL),
    (standardise.parse_sales_dates, standardise.PARSE_SALES_DATES_SQL),
    (standardise.strip_line_breaks, standardise.STRIP_LINE_BREAKS_SQL),
    (standardise.normalise_erp_customer_key, standardise.NORMALISE_ERP_CUSTOMER_KEY_SQL),
    (standardise.birthdate_in_range, standardise.BIRTHDATE_IN_RANGE_SQL),
    (standardise.latest_customer_record, standardise.LATEST_CUSTOMER_RECORD_SQL),
    (standardise.product_validity_intervals, standardise.PRODUCT_VALIDITY_INTERVALS_SQL),
    (standardise.current_product_versions, standardise.CURRENT_PRODUCT_VERSIONS_SQL),
    (standardise.customer_surrogate_keys, standardise.CUSTOMER_SURROGATE_KEYS_SQL),
    (standardise.product_surrogate_keys, standardise.PRODUCT_SURROGATE_KEYS_SQL),
    (reports.gold_sales_wide, reports.GOLD_SALES_WIDE_SQL),
    (reports.order_summary, reports.ORDER_SUMMARY_SQL),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.monthly_sales_trend, reports.MONTHLY_SALES_TREND_SQL),
    (reports.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    (reports.sales_by_product_line_year, reports.SALES_BY_PRODUCT_LINE_YEAR_SQL),
    (reports.sales_by_country_year, reports.SALES_BY_COUNTRY_YEAR_SQL),
    (reports.sales_by_category_month, reports.SALES_BY_CATEGORY_MONTH_SQL),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    (reports.product_sales_summary, reports.PRODUCT_SALES_SUMMARY_SQL),
    (checks.dq_customer_pk, checks.DQ_CUSTOMER_PK_SQL),
    (checks.dq_product_pk, checks.DQ_PRODUCT_PK_SQL),
    (checks.dq_untrimmed_customer_key, checks.DQ_UNTRIMMED_CUSTOMER_KEY_SQL),
    (checks.dq_untrimmed_product_name, checks.DQ_UNTRIMMED_PRODUCT_NAME_SQL),
    (checks.dq_untrimmed_categories, checks.DQ_UNTRIMMED_CATEGORIES_SQL),
    (checks.dq_product_cost, checks.DQ_PRODUCT_COST_SQL),
    (checks.dq_inverted_intervals, checks.DQ_INVERTED_INTERVALS_SQL),
    (checks.dq_int_date_format, checks.DQ_INT_DATE_FORMAT_SQL),
    (checks.dq_birthdate_range, checks.DQ_BIRTHDATE_RANGE_SQL),
    (checks.dq_sales_date_order, checks.DQ_SALES_DATE_ORDER_SQL),
    (checks.dq_sales_consistency, checks.DQ_SALES_CONSISTENCY_SQL),
    (checks.dq_value_profile, checks.DQ_VALUE_PROFILE_SQL),
    (checks.dq_erp_key_duplicates, checks.DQ_ERP_KEY_DUPLICATES_SQL),
    (checks.dq_unmatched_erp_customers, checks.DQ_UNMATCHED_ERP_CUSTOMERS_SQL),
    (checks.dq_unique_surrogate_keys, checks.DQ_UNIQUE_SURROGATE_KEYS_SQL),
    (checks.dq_fact_orphans, checks.DQ_FACT_ORPHANS_SQL),
    (checks.dq_not_null, checks.DQ_NOT_NULL_SQL),
    (checks.dq_unique, checks.DQ_UNIQUE_SQL),
    (checks.dq_accepted_values, checks.DQ_ACCEPTED_VALUES_SQL),
    (checks.silver_check_script, checks.SILVER_CHECK_SCRIPT_SQL),
    (checks.gold_check_script, checks.GOLD_CHECK_SCRIPT_SQL),
    (checks.model_test_suite, checks.MODEL_TEST_SUITE_SQL),
    (reports.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (reports.customer_repeat_purchase_gaps, reports.CUSTOMER_REPEAT_PURCHASE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_small(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_sales_consistency_is_sorted(spark, small):
    rows = checks.dq_sales_consistency(spark, small).collect()
    keys = [tuple((v is not None, v or 0) for v in r) for r in rows]
    assert keys == sorted(keys)


def test_value_profile_is_sorted(spark, small):
    rows = checks.dq_value_profile(spark, small).collect()
    keys = [(r.column_name, r.value is not None, r.value or "") for r in rows]
    assert keys == sorted(keys)


def test_model_suite_has_thirty_nine_tests(spark, small):
    names = [r.test_name for r in checks.model_test_suite(spark, small).collect()]
    assert len(names) == 39 and len(set(names)) == 39


@pytest.mark.parametrize("job,most", [(checks.model_test_suite, 2), (checks.silver_check_script, 1)], ids=["suite", "script"])
def test_suites_read_the_order_lines_few_times(spark, small, job, most):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "sls_ord_num" in line for line in plan.splitlines()) == most
