"""Streaming merges: independent of batch sizes and exactly once across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.plans.star import build_silver_from
from starwright.sources.layers import TableStore
from starwright.sources.tables import read_table
from starwright.streaming import merges as M


def cut_into_files(spark, df, out, pieces):
    """Write ``df`` in its row order as ``pieces`` files of consecutive rows,
    with increasing modification times."""
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    staging = out + "-staging"
    ordered.repartitionByRange(pieces, "_row").sortWithinPartitions("_row").drop("_row").write.parquet(staging)
    os.makedirs(out)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    for i, p in enumerate(parts):
        target = os.path.join(out, f"{i:05d}.parquet")
        os.link(os.path.join(staging, p), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return out


def test_customer_upsert_equals_batch_result(spark, odd, tmp_path):
    raw = read_table(spark, odd, "crm_cust_info")
    expected = rows_of(S.stg_customers(raw))
    for pieces in (1, 4):
        src = cut_into_files(spark, raw, str(tmp_path / f"src{pieces}"), pieces)
        store = TableStore(spark, str(tmp_path / f"wh{pieces}"))
        out = M.customers_latest_upsert(spark, src, store, str(tmp_path / f"ck{pieces}"))
        assert rows_of(out) == expected
        stored = store.read(*M.CUSTOMER_STATE)
        assert stored.count() == stored.select("cst_id").distinct().count() == len(expected)


def test_customer_merge_reapplied_batch_changes_nothing(spark, small, tmp_path):
    raw = read_table(spark, small, "crm_cust_info")
    store = TableStore(spark, str(tmp_path / "wh"))
    M.merge_customer_batch(store, raw, 0)
    before = rows_of(M.latest_customers(store))
    M.merge_customer_batch(store, raw, 0)  # replay after a restart
    assert store.part_ids(*M.CUSTOMER_STATE) == [0]
    assert rows_of(M.latest_customers(store)) == before


def test_customer_compaction_keeps_the_result(spark, odd, tmp_path):
    raw = read_table(spark, odd, "crm_cust_info").withColumn("_row", F.monotonically_increasing_id())
    store = TableStore(spark, str(tmp_path / "wh"))
    expected = rows_of(S.stg_customers(raw.drop("_row")))
    cuts = raw.approxQuantile("_row", [0.3, 0.6], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    for i in range(3):
        part = raw.filter((F.col("_row") > bounds[i]) & (F.col("_row") <= bounds[i + 1])).drop("_row")
        M.merge_customer_batch(store, part, i)
        if i == 1:
            M.compact_customers(store)
    assert rows_of(M.latest_customers(store).select(*S.customer_columns())) == expected
    M.compact_customers(store)
    assert rows_of(M.latest_customers(store).select(*S.customer_columns())) == expected


def test_customer_stream_restart_resumes(spark, small, tmp_path):
    raw = read_table(spark, small, "crm_cust_info")
    src = cut_into_files(spark, raw, str(tmp_path / "src"), 4)
    store = TableStore(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    # first run sees only two files, the restart sees all four
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for name in sorted(os.listdir(src))[:2]:
        os.link(os.path.join(src, name), os.path.join(partial, name))
    M.customers_latest_upsert(spark, partial, store, ck)
    for name in sorted(os.listdir(src))[2:]:
        os.link(os.path.join(src, name), os.path.join(partial, name))
    out = M.customers_latest_upsert(spark, partial, store, ck)
    assert rows_of(out) == rows_of(S.stg_customers(raw))


def test_product_history_equals_batch_result(spark, odd, tmp_path):
    raw = read_table(spark, odd, "crm_prd_info")
    expected = rows_of(S.stg_products(raw))
    for pieces in (1, 3):
        src = cut_into_files(spark, raw, str(tmp_path / f"src{pieces}"), pieces)
        store = TableStore(spark, str(tmp_path / f"wh{pieces}"))
        out = M.product_history_merge(spark, src, store, str(tmp_path / f"ck{pieces}"))
        assert rows_of(out) == expected


def test_product_merge_closes_earlier_versions(spark, tmp_path):
    import datetime as dt

    schema = "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
    store = TableStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "AB-CD-P1", "n", 1, "M", dt.date(2020, 1, 1), None),
                                   (2, "AB-CD-P2", "n", 1, "R", dt.date(2020, 1, 1), None)], schema)
    M.merge_product_batch(store, first, 0)
    later = spark.createDataFrame([(3, "AB-CD-P1", "n", 2, "M", dt.date(2021, 1, 1), None)], schema)
    M.merge_product_batch(store, later, 1)
    got = {r.prd_id: r.prd_end_dt for r in store.read(*M.PRODUCT_STATE).select(*S.product_columns()).collect()}
    assert got == {1: dt.date(2020, 12, 31), 2: None, 3: None}


def test_sales_stream_equals_fact(spark, small, tmp_path):
    silver = build_silver_from(spark, small)
    dc, nc = G.dim_customers_counted(silver["stg_customers"], silver["stg_demographics"], silver["stg_locations"])
    dp, np_ = G.dim_products_counted(silver["stg_products"], silver["stg_categories"])
    raw = read_table(spark, small, "crm_sales_details")
    src = cut_into_files(spark, raw, str(tmp_path / "src"), 3)
    out = M.sales_stream_to_fact(spark, src, dc, dp, str(tmp_path / "sink"), str(tmp_path / "ck"),
                                 customer_dim_rows=nc, product_dim_rows=np_)
    assert rows_of(out) == rows_of(G.fact_sales(silver["stg_sales"], dc, dp, nc, np_))
    # a restart with nothing new writes nothing twice
    again = M.sales_stream_to_fact(spark, src, dc, dp, str(tmp_path / "sink"), str(tmp_path / "ck"))
    assert again.count() == out.count()
