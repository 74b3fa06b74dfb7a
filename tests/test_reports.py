"""Report helpers on small hand-built facts, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import types as T

from starwright.plans import reports

FACT = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
])
CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])


def _band(days):
    label = None
    for name, start in reports.GAP_BANDS:
        if days >= start:
            label = (name, start)
    return label


def _brute_gaps(fact, customers):
    ids = {key: i for key, i, _ in customers}
    country = {i: min((c for _, j, c in customers if i == j and c), default=None) for i in ids.values()}
    days = defaultdict(set)
    for key, d in fact:
        if key in ids and d is not None:
            days[ids[key]].add(d)
    cells = defaultdict(list)
    for key, ds in days.items():
        ordered = sorted(ds)
        for a, b in zip(ordered, ordered[1:]):
            gap = (b - a).days
            cells[(country.get(key), *_band(gap))].append((key, gap))
    totals = defaultdict(int)
    for (c, _, _), v in cells.items():
        totals[c] += len(v)
    out = set()
    for (c, name, start), v in cells.items():
        gaps = [g for _, g in v]
        out.add((c, name, start, len(gaps), len({k for k, _ in v}), round(sum(gaps) / len(gaps), 9),
                 min(gaps), max(gaps), round(len(gaps) / totals[c], 9)))
    return out


def test_repeat_purchase_gaps_matches_brute_force(spark):
    d = dt.date
    # made-up fact lines: repeats on one day, a null date, a null customer,
    # gaps on the band edges and a customer without a country
    fact = [
        (1, d(2020, 1, 1)), (1, d(2020, 1, 1)), (1, d(2020, 1, 31)), (1, d(2020, 3, 1)),
        (1, None), (None, d(2020, 5, 5)),
        (2, d(2019, 1, 1)), (2, d(2019, 4, 1)), (2, d(2020, 4, 1)), (2, d(2021, 4, 2)),
        (3, d(2021, 6, 1)),
        (4, d(2020, 2, 28)), (4, d(2020, 3, 1)), (4, d(2020, 8, 28)),
        (5, d(2020, 2, 28)), (5, d(2020, 3, 1)), (5, d(2020, 8, 28)),
        (9, d(2020, 1, 1)), (9, d(2020, 1, 2)),
    ]
    # keys 4 and 5 are one customer, whom the ERP lists twice
    customers = [(1, 10, "France"), (2, 20, "France"), (3, 30, "Canada"), (4, 40, None), (5, 40, "Italy"), (9, 90, None)]
    got = reports.repeat_purchase_gaps(
        spark.createDataFrame(fact, FACT), spark.createDataFrame(customers, CUSTOMERS), len(customers)
    )
    rows = {
        (r.country, r.gap_band, r.band_floor_days, r.gaps, r.customers, round(r.avg_gap_days, 9),
         r.min_gap_days, r.max_gap_days, round(r.share_of_country_gaps, 9))
        for r in got.collect()
    }
    assert rows == _brute_gaps(fact, customers)
    assert got.count() == len(rows)


def test_gap_bands_on_every_edge(spark):
    from pyspark.sql import functions as F

    edges = [1, 30, 31, 90, 91, 180, 181, 365, 366, 5000]
    label, floor = reports._gap_band(F.col("d"))
    got = {r.d: (r.gap_band, r.floor) for r in spark.createDataFrame([(d,) for d in edges], "d int")
           .select("d", label.alias("gap_band"), floor.alias("floor")).collect()}
    assert got == {d: _band(d) for d in edges}
    assert got[30] == ("1-30", 1) and got[31] == ("31-90", 31) and got[365] == ("181-365", 181)
    assert got[366] == ("366+", 366)


def test_cohorts_run_to_the_last_month_and_count_customers_once(spark):
    d = dt.date
    # made-up: keys 1 and 2 are one customer; customer 30 orders once only
    customers = [(1, 10, "France"), (2, 10, "Italy"), (3, 30, None), (4, 40, None)]
    fact = [(1, d(2020, 1, 5)), (2, d(2020, 1, 5)), (1, d(2020, 3, 1)), (2, d(2020, 3, 1)), (3, d(2020, 1, 31)), (4, d(2020, 2, 2)), (4, None), (None, d(2021, 1, 1))]
    got = reports.cohort_retention(spark.createDataFrame(fact, FACT), spark.createDataFrame(customers, CUSTOMERS))
    assert sorted(map(tuple, got.collect())) == [
        (d(2020, 1, 1), 0, 2, 2, 1.0), (d(2020, 1, 1), 1, 2, 0, 0.0), (d(2020, 1, 1), 2, 2, 1, 0.5),
        (d(2020, 2, 1), 0, 1, 1, 1.0), (d(2020, 2, 1), 1, 1, 0, 0.0),
    ]


def test_monthly_trend_fills_months_without_orders(spark):
    day = dt.date
    rows = [("a", 1, day(2024, 11, 30), 10), ("a", 1, day(2024, 11, 1), 5), ("b", 2, day(2025, 2, 3), 7), ("c", None, None, 9)]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, order_date date, sales_amount int")
    got = [tuple(r) for r in reports.monthly_trend(fact).orderBy("order_month").collect()]
    assert got == [
        (day(2024, 11, 1), 2, 1, 1, 15, None, None, 15),
        (day(2024, 12, 1), 0, 0, 0, 0, 15, -15, 15),
        (day(2025, 1, 1), 0, 0, 0, 0, 0, 0, 15),
        (day(2025, 2, 1), 1, 1, 1, 7, 0, 7, 22),
    ]
    assert reports.monthly_trend(fact.limit(0)).count() == 0


def test_top_customers_are_named_and_ranked(spark):
    fact = spark.createDataFrame([("a", 1, 5), ("b", 2, 9), ("c", 3, 5), ("d", 2, None), ("e", None, 99)], "order_number string, customer_key long, sales_amount int")
    customers = spark.createDataFrame([(1, "CK-1"), (2, "CK-2"), (3, None)], "customer_key long, customer_number string")
    got = [tuple(r) for r in reports.top_customers_by_sales(fact, customers, k=2).orderBy("rank").collect()]
    assert got == [(1, 2, "CK-2", 9, 2), (2, 1, "CK-1", 5, 1)]
