"""Deliveries applied one after another against one load of all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from starwright.plans import deliveries as D
from starwright.plans.gold import build_gold
from starwright.plans.load import STAR
from starwright.plans.silver import build_silver
from starwright.sources.layers import TableStore
from starwright.sources.tables import read_raw

ORDER = {"crm_cust_info": "cst_create_date", "crm_prd_info": "prd_start_dt", "crm_sales_details": "sls_order_dt"}


def split(raw, cuts):
    """Raw tables dealt by date; rows without one and the ERP tables come first."""
    out = []
    for k in range(len(cuts) + 1):
        part = {}
        for name, df in raw.items():
            if name in ORDER:
                day = F.col(ORDER[name])
                if name == "crm_sales_details":
                    day = F.make_date((day / 10000).cast("int"), F.lit(1), F.lit(1))
                at = sum((F.coalesce(day >= F.lit(c).cast("date"), F.lit(False)).cast("int") for c in cuts), F.lit(0))
                part[name] = df.where(at == k)
            elif k == 0:
                part[name] = df
        out.append(part)
    return out


def without_keys(gold):
    """The fact with the rows of its dimensions in place of their keys."""
    f = gold["fact_sales"]
    for name, (_, key) in D.DIMENSION_KEYS.items():
        d = gold[name]
        f = f.join(d.select(key, F.to_json(F.struct(*[c for c in d.columns if c != key])).alias(f"{name}_row")), key, "left").drop(key)
    return f


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_deliveries_equal_one_load(spark, request, tmp_path, tables):
    raw = read_raw(spark, request.getfixturevalue(tables))
    store = TableStore(spark, str(tmp_path / "wh"))
    parts, keys = split(raw, ["2021-01-01", "2023-01-01"]), []
    for k, part in enumerate(parts):
        assert D.apply_delivery(store, f"day {k}", part)
        keys.append({n: store.read_group("gold", STAR)[n].select(i, key).collect() for n, (i, key) in D.DIMENSION_KEYS.items()})

    silver = build_silver(raw)
    for name, df in D.read_silver(store).items():
        assert df.columns == silver[name].columns
        assert rows_of(df) == rows_of(silver[name]), name
    gold, expected = store.read_group("gold", STAR), build_gold(silver)
    assert rows_of(without_keys(gold)) == rows_of(without_keys(expected))
    for name, (id_col, key) in D.DIMENSION_KEYS.items():
        assert gold[name].columns == expected[name].columns
        assert rows_of(gold[name].drop(key)) == rows_of(expected[name].drop(key))
        assert gold[name].select(key).distinct().count() == gold[name].count()
        for before, after in zip(keys, keys[1:]):
            once = [{i: k for i, k in rows if Counter(r[0] for r in rows)[i] == 1} for rows in (before[name][:300], after[name])]
            repeated = {i for i, n in Counter(r[0] for r in before[name]).items() if n > 1}
            assert all(once[1][i] == k for i, k in once[0].items() if i in once[1] and i not in repeated)


def test_a_delivery_counts_once_and_resumes(spark, small, tmp_path, monkeypatch):
    raw = read_raw(spark, small)
    store = TableStore(spark, str(tmp_path / "wh"))
    first, second = split(raw, ["2023-01-01"])
    D.apply_delivery(store, "first", first)
    before = rows_of(store.read_group("gold", STAR)["fact_sales"])
    with monkeypatch.context() as m:
        m.setattr(D.G, "fact_sales", lambda *a, **k: 1 / 0)  # stops half-way
        with pytest.raises(ZeroDivisionError):
            D.apply_delivery(store, "second", second)
    assert rows_of(store.read_group("gold", STAR)["fact_sales"]) == before
    with pytest.raises(RuntimeError, match="second is unfinished"):
        D.apply_delivery(store, "third", second)
    assert D.apply_delivery(store, "second", second)
    counts = D.row_counts(store)
    assert counts["stg_sales"] == raw["crm_sales_details"].count()
    assert not D.apply_delivery(store, "second", second) and not D.apply_delivery(store, "first", first)
    assert D.row_counts(store) == counts


def test_only_touched_shares_are_written(spark, small, tmp_path):
    raw = read_raw(spark, small)
    store = TableStore(spark, str(tmp_path / "wh"))
    D.apply_delivery(store, "first", raw)
    one = raw["crm_cust_info"].where("cst_id is not null").limit(1)
    D.apply_delivery(store, "second", {"crm_cust_info": one.withColumn("cst_create_date", F.lit("2030-01-01").cast("date"))})
    shares = store.last_commit("silver", "stg_customers")["shares"]
    assert Counter(shares.values())[max(shares.values())] == 1
    assert set(store.last_commit("gold", "fact_sales")["shares"].values()) == {1}


def test_order_lines_are_written_without_moving_them(spark, small, tmp_path):
    lines = read_raw(spark, small)["crm_sales_details"].limit(400).coalesce(1)
    store = TableStore(spark, str(tmp_path / "wh"))
    D.apply_delivery(store, "first", {"crm_sales_details": lines})
    info = store.last_commit("silver", "stg_sales")
    assert len(info["shares"]) > 1 and len(store.read("silver", "stg_sales").inputFiles()) == 1
    one = sorted(info["shares"])[0]
    year = F.coalesce(F.year("sls_order_dt").cast("string"), F.lit("none"))
    held = store.read_shares("silver", "stg_sales", [one])
    assert {r[0] for r in held.select(year).distinct().collect()} == {one.split("-")[1]}
    assert held.count() == store.read("silver", "stg_sales").filter(year == one.split("-")[1]).count()
