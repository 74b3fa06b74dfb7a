"""Delimited reading, the versioned store, the layer loads and the audit."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from starwright.plans import load as L
from starwright.plans import silver as S
from starwright.sources.delimited import read_delimited
from starwright.sources.layers import TableStore
from starwright.sources.schemas import BRONZE_SCHEMAS, ERP_LOC_A101
from starwright.sources.tables import read_raw


def write_bytes(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "wb") as f:
        f.write(data)
    return path


def test_read_delimited_keeps_values_exactly(spark, tmp_path):
    # made-up extract lines: CR and CR+LF inside quoted fields, blanks, an
    # empty string, a null, a doubled quote and a comma inside a field
    data = (
        b'cid,cntry\r\n'
        b'CK-1,"US\r"\r\n'
        b'CK-2,"Australia\r\n"\r\n'
        b'CK-3, DE \r\n'
        b'CK-4,""\r\n'
        b'CK-5,\r\n'
        b'CK-6,"say ""hi"", ok"\r\n'
        b'CK-7,\tx\r\n'
    )
    path = write_bytes(str(tmp_path), "loc", data)
    got = {r.cid: r.cntry for r in read_delimited(spark, path, ERP_LOC_A101).collect()}
    assert got == {"CK-1": "US\r", "CK-2": "Australia\r\n", "CK-3": " DE ", "CK-4": "", "CK-5": None,
                   "CK-6": 'say "hi", ok', "CK-7": "\tx"}


def test_read_delimited_sets_bad_lines_aside(spark, tmp_path):
    # made-up lines: the third does not parse as the declared integer id
    data = b"prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n" \
           b"1,AB-CD-X1,Name,10,M ,2020-01-01,\r\n" \
           b"2,AB-CD-X2,Name,,R ,2021-01-01,2020-01-01\r\n" \
           b"three,AB-CD-X3,Name,5,S ,2021-01-01,\r\n"
    path = write_bytes(str(tmp_path), "prd", data)
    df = read_delimited(spark, path, BRONZE_SCHEMAS["crm_prd_info"])
    good = df.filter(~F.col("_rejected")).collect()
    bad = df.filter(F.col("_rejected")).collect()
    assert sorted(r.prd_id for r in good) == [1, 2]
    assert len(bad) == 1 and bad[0]._line.startswith("three,") and bad[0]._source_file.endswith("part.csv")


def test_store_ignores_uncommitted_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    assert not store.exists("silver", "t")
    n = store.replace(spark.range(5), "silver", "t", run_id="r1")
    assert n == 5 and store.last_commit("silver", "t")["run_id"] == "r1"
    # a write that stopped before its commit leaves a folder readers ignore
    spark.range(100).write.parquet(store.location("silver", "t") + "/version=2")
    assert store.read("silver", "t").count() == 5
    store.replace(spark.range(7), "silver", "t", run_id="r2")
    assert store.read("silver", "t").count() == 7
    assert store.last_commit("silver", "t")["version"] == 3


def delimited_copy(spark, folder, out):
    """Write each raw table as a delimited extract (header, CRLF, quoting)."""
    from pyspark.sql.types import StringType

    files = {}
    for name in BRONZE_SCHEMAS:
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        fields = []
        for c in df.columns:
            col = F.col(c)
            if isinstance(df.schema[c].dataType, StringType):
                quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
                fields.append(F.when(col.isNull(), "").when(col.rlike('[,"\r\n]') | (col == ""), quoted).otherwise(col))
            else:
                fields.append(F.coalesce(col.cast("string"), F.lit("")))
        header = spark.createDataFrame([(0, ",".join(df.columns))], "_o int, value string")
        lines = df.select(F.lit(1).alias("_o"), F.concat_ws(",", *fields).alias("value"))
        path = os.path.join(out, name)
        header.unionByName(lines).orderBy("_o").coalesce(1).select("value").write.option("lineSep", "\r\n").text(path)
        files[name] = path
    return files


def test_bronze_load_round_trips_the_tables(spark, odd, tmp_path):
    files = delimited_copy(spark, odd, str(tmp_path / "extracts"))
    store = TableStore(spark, str(tmp_path / "wh"))
    report = {r.table_name: r for r in L.bronze_load(spark, files, store).collect()}
    raw = read_raw(spark, odd)
    for name in BRONZE_SCHEMAS:
        loaded = L.read_bronze_table(store, name)
        assert report[name].rows_loaded == raw[name].count() and report[name].rows_rejected == 0
        assert loaded.exceptAll(raw[name]).count() == 0 and raw[name].exceptAll(loaded).count() == 0


def test_refresh_resumes_after_a_stop(spark, small, tmp_path):
    files = delimited_copy(spark, small, str(tmp_path / "extracts"))
    store = TableStore(spark, str(tmp_path / "wh"))
    run = "run-1"
    L.bronze_load(spark, files, store, run)
    L.silver_load(spark, L.read_bronze(store), store, run_id=run)
    # a first attempt that stopped after one dimension
    silver = L.read_silver(store)
    layer = L.LayerLoad(store, "gold", run)
    from starwright.plans import gold as G
    layer.write("dim_products", lambda: G.dim_products(silver["stg_products"], silver["stg_categories"]))
    before = store.last_commit("gold", "dim_products")["version"]
    out = {(r.layer, r.relation): r.rows_written for r in L.warehouse_refresh(spark, files, store, run).collect()}
    assert store.last_commit("gold", "dim_products")["version"] == before  # not written twice
    assert len(out) == 15
    sales = S.stg_sales(read_raw(spark, small)["crm_sales_details"], store.run_started(run))
    assert rows_of(store.read("silver", "stg_sales")) == rows_of(sales)
    fact = store.read("gold", "fact_sales")
    dims = {n: store.read("gold", n) for n in ("dim_customers", "dim_products")}
    orphans = fact.join(dims["dim_products"], "product_key", "left_anti").filter(F.col("product_key").isNotNull())
    assert orphans.count() == 0
    tests = store.read("tests", "model_test_report")
    assert tests.count() == 39


def test_relations_are_read_by_name_and_stamped_with_the_start(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    before = dt.datetime.now()
    L.silver_load(spark, read_raw(spark, small), store, run_id="run-v")
    L.gold_build(spark, L.read_silver(store), store, "run-v")
    L.create_views(store)
    assert rows_of(spark.table("gold.fact_sales")) == rows_of(L.read_gold(store)["fact_sales"])
    stamps = [r[0] for r in spark.sql("SELECT DISTINCT dws_create_date FROM silver.stg_sales").collect()]
    assert len(stamps) == 1 and before <= stamps[0] <= dt.datetime.now()
    assert store.run_started("run-v").timestamp() == stamps[0].timestamp()  # a restart keeps it


def test_gold_names_switch_together(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, small)
    files = delimited_copy(spark, small, str(tmp_path / "extracts"))
    L.warehouse_refresh(spark, files, store, "first")
    L.create_views(store)
    counts = lambda: [spark.table(f"gold.{n}").count() for n in L.GOLD_RELATIONS]
    before = counts()
    silver = S.build_silver(raw)
    few = {**silver, "stg_customers": silver["stg_customers"].limit(3), "stg_products": silver["stg_products"].limit(2), "stg_sales": silver["stg_sales"].limit(5)}
    L.gold_build(spark, few, store, "second")
    assert counts() == before
    # the one statement by which all three move
    versions = store.last_commit("gold", L.STAR)["versions"]
    spark.sql(f"CREATE OR REPLACE VIEW gold.{L.CURRENT} AS SELECT " + ", ".join(f"{v} AS {n}" for n, v in versions.items()))
    assert counts() == [df.count() for df in L.read_gold(store).values()] != before
    L.create_views(store)
    rows = L.sql_catalog(spark).collect()
    assert len({(r["layer"], r["relation"]) for r in rows}) == 15
    assert {r["rows"] for r in rows if r["relation"] == "crm_sales_details"} == {raw["crm_sales_details"].count()}
    assert [r["column_name"] for r in rows if r["relation"] == "crm_cust_info"] == raw["crm_cust_info"].columns


def test_load_stamp_keeps_its_offset(spark):
    stamp = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert spark.range(1).select(S.load_ts_col(stamp).cast("long")).first()[0] == int(stamp.timestamp())


def test_stopped_build_leaves_the_last_star_schema_readable(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    silver = S.build_silver(read_raw(spark, small))
    L.gold_build(spark, silver, store, "first")
    before = {name: df.count() for name, df in L.read_gold(store).items()}
    # fewer customers, so other keys, and sales that cannot be read
    broken = {**silver, "stg_customers": silver["stg_customers"].limit(3), "stg_sales": silver["stg_sales"].drop("sls_cust_id")}
    with pytest.raises(L.LoadFailed):
        L.gold_build(spark, broken, store, "second")
    assert store.last_commit("gold", "dim_customers")["run_id"] == "second"
    assert {name: df.count() for name, df in L.read_gold(store).items()} == before


def test_load_audit_rows(spark, small, tmp_path):
    files = delimited_copy(spark, small, str(tmp_path / "extracts"))
    store = TableStore(spark, str(tmp_path / "wh"))
    audit = L.load_bronze_and_silver(spark, files, store, "run-a").collect()
    assert len(audit) == 14
    by = {(r.layer, r.table_name): r for r in audit}
    for layer in ("bronze", "silver"):
        total = by[(layer, "*")]
        parts = [r for r in audit if r.layer == layer and r.table_name != "*"]
        assert total.rows_written == sum(r.rows_written for r in parts)
        assert total.started == min(r.started for r in parts) and total.finished == max(r.finished for r in parts)
        assert all(r.status == "ok" and r.finished >= r.started and r.error is None for r in audit)
        assert all(r.seconds == int((r.finished - r.started).total_seconds()) for r in audit)


def test_restart_audits_each_relation_once(spark, small, tmp_path):
    files = delimited_copy(spark, small, str(tmp_path / "extracts"))
    store = TableStore(spark, str(tmp_path / "wh"))
    first, again = (sorted(map(str, L.load_bronze_and_silver(spark, files, store, "run-r").collect())) for _ in range(2))
    assert len(first) == 14 and first == again


def test_long_error_is_kept_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))

    def broken():
        raise ValueError("x" * 5000 + " the cause")

    with pytest.raises(L.LoadFailed):
        L.LayerLoad(store, "silver", "run-l").write("bad", broken)
    assert L.audit_rows(store, "run-l").where("table_name = 'bad'").first().error.endswith("x the cause")


def test_empty_extract_loads_as_an_empty_relation(spark, small, tmp_path):
    files = delimited_copy(spark, small, str(tmp_path / "extracts"))
    files["erp_loc_a101"] = write_bytes(str(tmp_path), "loc", b"cid,cntry\r\n")
    store = TableStore(spark, str(tmp_path / "wh"))
    L.bronze_load(spark, files, store)
    table = L.read_bronze_table(store, "erp_loc_a101")
    assert table.columns == ["cid", "cntry"] and table.count() == 0 and L.bronze_rejects(store, "erp_loc_a101").count() == 0


def test_columns_are_matched_by_name(spark, tmp_path):
    # made-up extracts
    path = write_bytes(str(tmp_path), "loc", b"cntry,extra,cid\r\nDE,1,CK-1\r\n")
    assert [(r.cid, r.cntry) for r in read_delimited(spark, path, ERP_LOC_A101).collect()] == [("CK-1", "DE")]
    with pytest.raises(ValueError, match="cntry"):
        read_delimited(spark, write_bytes(str(tmp_path), "short", b"cid\r\nCK-1\r\n"), ERP_LOC_A101)


def test_empty_marker_counts_as_absent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    marker = tmp_path / "wh" / "state" / "t" / "_parts" / f"{3:012d}"
    marker.parent.mkdir(parents=True)
    marker.touch()
    df = spark.range(4)
    assert store.read_parts("state", "t", df.schema).count() == 0
    assert store.write_part(df, "state", "t", 3) == 4 == store.write_part(spark.range(9), "state", "t", 3)
    assert store.read_parts("state", "t", df.schema).count() == 4


def test_failed_relation_is_audited_then_raised(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    load = L.LayerLoad(store, "silver", "run-f")
    load.write("ok_one", lambda: spark.range(3))

    def broken():
        raise ValueError("made-up failure")

    with pytest.raises(L.LoadFailed):
        load.write("bad_one", broken)
    rows = {r.table_name: r for r in L.audit_rows(store, "run-f").collect()}
    assert rows["bad_one"].status == "failed" and "made-up failure" in rows["bad_one"].error
    assert rows["*"].status == "failed"
    assert store.read("silver", "ok_one").count() == 3


def test_profile_counts_within_tolerance(spark, small):
    from starwright.plans.profile import approx_column_profile

    raw = read_raw(spark, small)
    for r in approx_column_profile(spark, small).collect():
        df = raw[r.table_name]
        assert r.rows == df.count()
        assert r.nulls == df.filter(F.col(r.column_name).isNull()).count()
        exact = df.select(r.column_name).dropna().distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
