"""History and key operators against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from starwright.operators.history import dedup_latest, next_start_end
from starwright.operators import keys
from starwright.operators.keys import left_join_spread, lookup_key, number_rows, small_enough
from starwright.plans.propensity import customer_periods
from starwright.plans.reports import orders_rollup, sales_by_country_and_year
from starwright.plans.silver import stg_sales
from starwright.plans.star import build_star
from starwright.sources.tables import read_table

from conftest import rows_of


def test_dedup_latest_null_dates_rank_lowest(spark):
    d = dt.date
    rows = [
        (1, "a", d(2020, 1, 1)), (1, "b", d(2021, 1, 1)), (1, "c", None),  # latest date wins
        (2, "x", None), (2, "y", None),                                     # only null dates: one is kept
        (3, "p", d(2022, 2, 2)), (3, "p", d(2022, 2, 2)),                   # exact repeats collapse
        (None, "n", d(2020, 1, 1)), (None, "m", d(2021, 1, 1)),             # null key is its own group
    ]
    df = spark.createDataFrame(rows, "k long, v string, t date")
    got = {r.k: (r.v, r.t) for r in dedup_latest(df, ["k"], "t").collect()}
    assert got[1] == ("b", d(2021, 1, 1))
    assert got[2][1] is None and got[2][0] in ("x", "y")
    assert got[3] == ("p", d(2022, 2, 2))
    assert got[None] == ("m", d(2021, 1, 1))
    assert len(got) == 4


def test_dedup_latest_is_independent_of_batching(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(50), rng.choice(["a", "b", "c"]),
             None if rng.random() < 0.2 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(30)))
            for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, v string, t date")
    whole = sorted(map(tuple, dedup_latest(df, ["k"], "t").collect()))
    state = None
    for i in range(0, len(rows), 97):
        part = spark.createDataFrame(rows[i:i + 97], "k long, v string, t date")
        merged = part if state is None else state.unionByName(part)
        state = spark.createDataFrame(dedup_latest(merged, ["k"], "t").collect(), "k long, v string, t date")
    assert sorted(map(tuple, state.collect())) == whole
    # brute force: per key the greatest (has date, date, value)
    best = {}
    for k, v, t in rows:
        key = (t is not None, t or dt.date.min, v)
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, v, t))
    assert whole == sorted(b for _, b in best.values())


def test_next_start_end_closes_intervals(spark):
    d = dt.date
    rows = [
        (1, "P", d(2020, 1, 1)), (2, "P", d(2020, 6, 1)), (3, "P", d(2021, 1, 1)),
        (4, "Q", d(2020, 1, 1)), (5, "Q", d(2020, 1, 1)),   # tied start: the first ends before it starts
        (6, "R", d(2020, 1, 1)), (7, "R", None),             # null start sorts last and stays open
        (8, None, d(2020, 1, 1)), (9, None, d(2020, 2, 1)),  # null numbers form one group
    ]
    df = spark.createDataFrame(rows, "id long, num string, start date")
    out = df.withColumn("end", next_start_end([F.col("num")], "start", ["id"]))
    got = {r.id: r.end for r in out.collect()}
    assert got == {1: d(2020, 5, 31), 2: d(2020, 12, 31), 3: None, 4: d(2019, 12, 31), 5: None,
                   6: None, 7: None, 8: d(2020, 1, 31), 9: None}


def brute_force_keys(rows, key):
    return {r: i + 1 for i, r in enumerate(sorted(rows, key=key))}


def test_number_rows_equals_sorted_position(spark):
    rng = random.Random(11)
    rows = [(i, None if rng.random() < 0.1 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(40)))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, start date")
    expected = brute_force_keys(rows, key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0]))
    for parts in (1, 3, 7):
        keyed, n = number_rows(df, [F.col("start").asc_nulls_last(), F.col("id").asc()], "k", parts)
        got = {(r.id, r.start): r.k for r in keyed.collect()}
        assert n == len(rows)
        assert got == expected


def test_number_rows_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    keyed, _ = number_rows(df, [F.col("g"), F.col("id")], "k", 4)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 1001))


def test_number_rows_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    keyed, n = number_rows(df, [F.col("id")], "k", 3)
    assert n == 0 and keyed.count() == 0


def test_lookup_key_keeps_unmatched_and_multiplies(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "id long, v string")
    dim = spark.createDataFrame([(1, 10), (2, 20), (2, 21)], "id long, key long")
    for rows in (None, 3, 10**9):
        out = lookup_key(fact, dim, "id", "id", "key", rows)
        got = sorted((r.v, r.key) for r in out.collect())
        assert got == [("a", 10), ("b", 20), ("b", 21), ("c", None), ("d", None)]


def test_heavy_and_null_keys_are_spread(spark, monkeypatch):
    monkeypatch.setattr(keys, "BROADCAST_MAX_BYTES", 64)  # nearly every table counts as large
    rows = [(7, k) for k in range(400)] + [(None, k) for k in range(400)] + [(k, k) for k in range(1000, 1200)]
    fact = spark.createDataFrame(rows, "id long, v long")
    dim = spark.createDataFrame([(7, "x"), (7, "y"), (1001, "z"), (None, "n")], "id long, name string")
    assert keys.heavy_keys(fact, "id", share=0.1) == [7]
    out = left_join_spread(fact, dim.withColumn("name", F.lit(1)), "id", 4)
    assert out.columns == ["id", "v", "name"]
    assert out.count() == len(rows) + 400
    found = left_join_spread(fact, dim, "id", None).groupBy("id", "name").count().collect()
    assert {(r[0], r[1]): r[2] for r in found if r[1] or r[0] is None} == {(7, "x"): 400, (7, "y"): 400, (1001, "z"): 1, (None, None): 400}


def test_broadcast_is_bounded_by_bytes(spark):
    keys = spark.createDataFrame([], "a long, b long")
    texts = spark.createDataFrame([], "a long, b string, c string, d string, e string")
    assert small_enough(keys, 500_000) and not small_enough(texts, 500_000)
    assert not small_enough(keys, None)
    assert not small_enough(keys, 2_000_000)  # as a hash table, hundreds of MB in the driver


def test_tasks_of_a_large_table_stay_small(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    monkeypatch.setattr(keys, "BROADCAST_MAX_BYTES", 64)
    fact = spark.range(2000).select(F.when(F.col("id") >= 1000, F.col("id")).alias("id"), F.col("id").alias("v"))
    dim = spark.range(0, 2000, 2).withColumn("name", F.col("id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = left_join_spread(fact, dim, "id", 1000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(out) == 2000 and sum(r["name"] is not None for r in out) == 500
    # half of the rows have no key; the session would deal over 4 tasks
    assert max(Counter(r["task"] for r in out).values()) < 250
    assert keys.deal_rows(fact, 399, "id") is fact


def test_reports_over_dealt_rows_are_the_same(spark, small, monkeypatch):
    star = build_star(spark, small)
    fact, customers = star["fact_sales"].checkpoint(), star["dim_customers"]
    lines = read_table(spark, small, "crm_sales_details")
    reports = {
        "orders": lambda n: orders_rollup(fact, n),
        "countries": lambda n: sales_by_country_and_year(fact, customers, None, n),
        "periods": lambda n: customer_periods(stg_sales(lines), [dt.date(2024, 1, 1)]),
    }
    whole = {name: rows_of(report(0)) for name, report in reports.items()}
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    for name, report in reports.items():
        dealt = report(fact.count())
        assert rows_of(dealt) == whole[name]
        assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
