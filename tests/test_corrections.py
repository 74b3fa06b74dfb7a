"""A year's order lines sent again: only that year changes, in all layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from starwright.functions.clean import parse_int_date
from starwright.plans import corrections as K
from starwright.plans import load as L
from starwright.plans.gold import build_gold
from starwright.plans.silver import build_silver
from starwright.sources.layers import TableStore
from starwright.sources.tables import read_raw


def test_corrected_year_equals_a_full_load(spark, small):
    raw, store = read_raw(spark, small), L.warehouse_store(spark)
    text = F.lit(None).cast("string")
    store.replace(raw["crm_sales_details"].withColumns({"_source_file": text, "_line": text, L.LOAD_STATUS: F.lit("loaded")}), *K.RAW)
    L.silver_load(spark, raw, store, load_ts="2026-01-01")
    L.gold_build(spark, L.read_silver(store), store)
    K.deal_by_year(store)
    before, shares = L.read_gold(store)["fact_sales"], store.last_commit(*K.FACT)["shares"]

    of_2022 = F.coalesce(F.year(parse_int_date("sls_order_dt")) == 2022, F.lit(False))
    # a made-up correction
    sent = raw["crm_sales_details"].filter(of_2022 & (F.col("sls_sales") > 50)).withColumn("sls_price", F.col("sls_price") + 1)
    with pytest.raises(ValueError):
        K.correct_year(store, 2021, sent, "wrong year")
    K.correct_year(store, 2022, sent, "again")
    whole = raw | {"crm_sales_details": raw["crm_sales_details"].filter(~of_2022).unionByName(sent)}
    silver = build_silver(whole)
    want = rows_of(build_gold(silver)["fact_sales"])
    assert rows_of(L.read_bronze_table(store, "crm_sales_details")) == rows_of(whole["crm_sales_details"])
    assert rows_of(store.read(*K.SILVER)) == rows_of(silver["stg_sales"])
    assert rows_of(L.read_gold(store)["fact_sales"]) == want

    now = store.last_commit(*K.FACT)
    assert {s for s in shares if now["shares"][s] != shares[s]} == {"2022"}
    K.correct_year(store, 2022, sent, "again")
    assert store.last_commit(*K.FACT) == now
    report = {r["order_year"]: r for r in K.compare_years(before, L.read_gold(store)["fact_sales"]).collect()}
    assert {y for y, r in report.items() if (r["lines_before"], r["sales_before"]) != (r["lines_after"], r["sales_after"])} == {2022}

    K.correct_year(store, 2022, sent.limit(0), "withdrawn")
    assert L.read_gold(store)["fact_sales"].filter(F.year("order_date") == 2022).isEmpty()


def test_dealing_by_year_moves_no_line(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    L.gold_build(spark, build_silver(read_raw(spark, small)), store)
    store.replace(build_silver(read_raw(spark, small))["stg_sales"], *K.SILVER)
    text = F.lit(None).cast("string")
    store.replace(read_raw(spark, small)["crm_sales_details"].withColumns({"_source_file": text, "_line": text, L.LOAD_STATUS: F.lit("loaded")}), *K.RAW)
    before = {r: store.read(*r).inputFiles() for r in K.YEAR_SHARE}
    K.deal_by_year(store)
    assert {r: store.read(*r).inputFiles() for r in K.YEAR_SHARE} == before


def test_raw_lines_get_the_year_of_their_parsed_date(spark):
    # made-up dates, many of them impossible
    dates = [None, 0, -1234567, 1234567, 123456789, 10000101, 99991231, 20230230, 20240229, 20230229, 20231301, 20230001, 20230100, 20230132, 20221231]
    df = spark.createDataFrame([(d,) for d in dates], "sls_order_dt int")
    want = F.coalesce(F.year(parse_int_date("sls_order_dt")).cast("string"), F.lit("none"))
    assert df.filter(~F.expr(K.YEAR_SHARE[K.RAW]).eqNullSafe(want)).collect() == []
