"""The history star, the quarantine and the order forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, rows_of
from starwright.plans import history_star as H
from starwright.plans import models, propensity, quarantine as Q
from starwright.plans.load import warehouse_store


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_sales_as_they_were(spark, request, tables):
    folder = request.getfixturevalue(tables)
    out = H.history_star_build(spark, folder)
    assert_matches_sql(out.drop("marital_status", "gender"), folder, H.HISTORY_STAR_SQL)


def test_labels_are_those_of_the_day(spark):
    d = dt.date
    # made-up records
    records = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    customers = spark.createDataFrame([(1, "k", "A", "B", "S", "F", d(2020, 1, 1)), (1, "k", "A", "C", "M", "F", d(2021, 1, 1)), (1, "k", "A", "C", "M", "M", None), (None, "k", "A", "C", "M", "M", d(2019, 1, 1))], records)
    sales = "sls_ord_num string, sls_order_dt date, sls_cust_id long, sls_prd_key string, sls_quantity int, sls_sales int"
    days = [d(2019, 6, 1), d(2020, 6, 1), d(2021, 1, 1), None]
    sales = spark.createDataFrame([(str(k), day, 1, "p", 1, 1) for k, day in enumerate(days)], sales)
    products = spark.createDataFrame([], "prd_id long, prd_key string, prd_name string, prd_line string, prd_cost int, prd_start_dt date, prd_end_dt date")
    out = H.build_history_star(warehouse_store(spark), sales, products, customers)
    got = {r["order_number"]: (r["marital_status"], r["gender"], r["product_id"]) for r in out.collect()}
    assert got == {"0": (None, None, None), "1": ("Single", "Female", None), "2": ("Married", "Female", None), "3": (None, None, None)}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_quarantine(spark, request, tables):
    folder = request.getfixturevalue(tables)
    store, sales = warehouse_store(spark), models.stg_sales(spark, folder)
    customers, products = models.stg_customers(spark, folder), models.stg_products(spark, folder)
    Q.check_sales(store, sales, customers.limit(0), products)
    assert Q.trusted_sales(store, sales).isEmpty()
    Q.check_sales(store, sales, customers, products)  # the customers have arrived
    held = Q.quarantined_sales(store, sales)
    assert_matches_sql(held, folder, Q.SALES_QUARANTINE_SQL)
    columns = [c for c in sales.columns if c != "dws_create_date"]
    assert rows_of(Q.trusted_sales(store, sales).unionByName(held.drop("reasons"))) == rows_of(sales, columns)


def better_ranked(rows, score):
    """Share of pairs of a buyer and another customer that ``score`` ranks right."""
    yes, no = ([score(r) for r in rows if r["ordered"] == kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_ranks_customers(spark, small):
    sales, start = models.stg_sales(spark, small), dt.date(2025, 7, 1)
    rows = propensity.order_propensity(spark, small).collect()
    before = sales.filter(sales.sls_order_dt < start)
    counts = {r[0]: r[1] for r in before.groupBy("sls_cust_id").agg({"sls_ord_num": "count"}).collect()}
    assert {r["customer_id"] for r in rows} == set(counts) and len(rows) == len(counts)
    assert better_ranked(rows, lambda r: r["probability"]) >= better_ranked(rows, lambda r: counts[r["customer_id"]]) - 0.03
    assert abs(sum(r["probability"] - r["ordered"] for r in rows)) <= 0.1 * len(rows)
    # what comes later changes no probability
    blind = {r["customer_id"]: r["probability"] for r in propensity.predict_orders(before, start).collect()}
    assert blind == pytest.approx({r["customer_id"]: r["probability"] for r in rows}, abs=1e-9)


def test_forecast_without_earlier_periods(spark, small):
    sales = models.stg_sales(spark, small)
    assert propensity.predict_orders(sales.limit(0), dt.date(2025, 7, 1)).count() == 0
