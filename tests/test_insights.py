"""Margins, baskets, reconciliation and cleansing impact against reference
SQL and plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from conftest import assert_matches_sql, rows_of
from starwright.operators.history import as_of_lookup
from starwright.plans import insights as I

JOBS = [
    (I.product_margin_by_year, I.PRODUCT_MARGIN_BY_YEAR_SQL),
    (I.products_bought_together, I.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (I.product_cost_history, I.PRODUCT_COST_HISTORY_SQL),
    (I.sales_reconciliation, I.SALES_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_version_of_the_day(spark):
    d = dt.date
    # made-up versions: equal starts, a missing start, one that begins too late
    versions = [("a", 1, d(2020, 1, 1), 10), ("a", 2, d(2020, 6, 1), 20), ("a", 3, d(2020, 6, 1), 30), ("a", 4, None, 40), ("b", 5, d(2021, 1, 1), 50), ("c", 6, d(2020, 1, 1), None)]
    versions = spark.createDataFrame(versions, "number string, id long, start date, cost int")
    rows = [("a", d(2019, 12, 31)), ("a", d(2020, 1, 1)), ("a", d(2020, 6, 1)), ("a", None), ("b", d(2020, 12, 31)), ("c", d(2020, 2, 2)), (None, d(2020, 2, 2)), ("x", d(2020, 2, 2))]
    found = as_of_lookup(spark.createDataFrame(rows, "number string, day date"), versions, "number", "day", "start", "id", ["cost"]).collect()
    want = [(*rows[0], False, None), (*rows[1], True, 10), (*rows[2], True, 30), (*rows[3], False, None), (*rows[4], False, None), (*rows[5], True, None), (*rows[6], False, None), (*rows[7], False, None)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_large_orders_are_paired_in_blocks(spark):
    # made-up orders: one of 90 products among small ones, with repeated lines
    orders = {"big": [f"p{k:02d}" for k in range(90)], "small": ["p01", "p02", "p02"], "one": ["p01"], "other": ["p02", "P01", " p01"]}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "o string, p string")
    want = Counter(pair for ps in orders.values() for pair in combinations(sorted(set(ps)), 2))
    for basket in (7, 1000):
        got = I.bought_together(lines, "o", "p", basket=basket).collect()
        assert {(r["product_a"], r["product_b"]): r["orders"] for r in got} == want and len(got) == len(want)
        row = next(r for r in got if (r["product_a"], r["product_b"]) == ("p01", "p02"))
        assert (row["orders"], row["orders_a"], row["orders_b"], row["share_a"]) == (2, 3, 3, 2 / 3)
        assert row["lift"] == pytest.approx(2 * 4 / 9)


def test_cleansing_outcomes_add_up(spark, odd):
    rows = I.cleansing_impact(spark, odd).collect()
    assert len(rows) == 17
    assert all(r["rows"] == sum(r[o] for o in I.OUTCOMES) for r in rows)


def test_cleansing_outcomes(spark, small):
    from starwright.sources.tables import read_raw

    raw = read_raw(spark, small)
    raw["crm_cust_info"] = spark.createDataFrame(
        # made-up records
        [(1, "k", " Ann", "Lee", "S", "M", None), (1, "k", None, "", "Single", None, None), (None, "k", "Bo", "Y ", None, "x", None)], raw["crm_cust_info"].schema
    )
    raw["crm_sales_details"] = spark.createDataFrame([("o", "p", 1, 20200131, 0, None, 10, 2, 5), ("o", "p", 1, 20201341, 20200101, None, None, 2, 5), ("o", "p", 1, None, None, None, 7, 2, None)], raw["crm_sales_details"].schema)
    got = {(r["relation"], r["column_name"]): tuple(r[o] for o in I.OUTCOMES) for r in I.impact_of_cleansing(raw).collect()}
    # kept, changed, lost, filled, missing
    assert got["stg_customers", "cst_firstname"] == (1, 1, 0, 0, 1)
    assert got["stg_customers", "cst_lastname"] == (2, 1, 0, 0, 0)
    assert got["stg_customers", "cst_gndr"] == (0, 1, 1, 0, 1)
    assert got["stg_sales", "sls_order_dt"] == (1, 0, 1, 0, 1)
    assert got["stg_sales", "sls_ship_dt"] == (1, 0, 1, 0, 1)
    assert got["stg_sales", "sls_due_dt"] == (0, 0, 0, 0, 3)
    assert got["stg_sales", "sls_sales"][3] == 1
