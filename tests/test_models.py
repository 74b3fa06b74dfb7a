"""Silver and gold models on a few made-up raw rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starwright.plans import models, standardise
from starwright.sources.schemas import BRONZE_SCHEMAS

D = dt.date
RAW = {
    "crm_cust_info": [
        (2, "CK2", " Ann ", "Old", "S", "F", D(2024, 1, 1)),
        (2, "CK2", "Ann", "New ", " m ", None, D(2025, 1, 1)),
        (1, "CK1", "Bo", None, "x", "M", None),
        (1, "CK1", "Bo", "Zed", "S", "M", None),
        (None, "CK9", "No", "Id", "S", "M", D(2025, 1, 1)),
    ],
    "crm_prd_info": [
        (10, "AB-CD-P-1", "Wheel", None, "R ", D(2020, 1, 1), None),
        (11, "AB-CD-P-1", "Wheel", 7, "s", D(2021, 5, 1), D(2020, 1, 1)),
        (12, "XX-YY-P-2", "Bell", 3, None, D(2019, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "P-1", 2, 20240105, 20240107, 0, 30, 3, 10),
        ("SO1", "P-1", 2, 0, 2024, None, None, 2, -4),
        ("SO2", "none", 7, 20241301, 20240107, 20240108, 9, 3, None),
    ],
    "erp_cust_az12": [
        ("NASCK2", D(1980, 2, 2), "F\r"),
        ("CK1", D(1900, 1, 1), "male"),
    ],
    "erp_loc_a101": [("CK-2", "DE\r\n"), ("CK-2", "USA"), ("CK-3", " ")],
    "erp_px_cat_g1v2": [("AB_CD", "Parts", "Wheels", "YES\r"), ("ZZ_ZZ", "Other", "None", "maybe")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("raw"))
    for name, rows in RAW.items():
        spark.createDataFrame(rows, BRONZE_SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_silver_customers(spark, folder):
    got = rows(models.stg_customers(spark, folder), "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    assert got == [(1, "Bo", "Zed", "Single", "Male"), (2, "Ann", "New", "Married", "N/A")]


def test_silver_products(spark, folder):
    got = rows(models.stg_products(spark, folder), "prd_id", "cat_id", "prd_key", "prd_cost", "prd_line", "prd_end_dt")
    assert got == [(10, "AB_CD", "P-1", 0, "Road", D(2021, 4, 30)), (11, "AB_CD", "P-1", 7, "Other sales", None), (12, "XX_YY", "P-2", 3, "N/A", None)]


def test_silver_sales(spark, folder):
    got = rows(models.stg_sales(spark, folder), "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity")
    assert got == [("SO1", None, None, None, 8, 2), ("SO1", D(2024, 1, 5), D(2024, 1, 7), None, 30, 3), ("SO2", None, D(2024, 1, 7), D(2024, 1, 8), 9, 3)]


def test_silver_erp_relations(spark, folder):
    assert rows(models.stg_demographics(spark, folder), "cid", "bdate", "gen") == [("CK1", None, "Male"), ("CK2", D(1980, 2, 2), "Female")]
    assert rows(models.stg_locations(spark, folder), "cid", "cntry") == [("CK2", "Germany"), ("CK2", "United States"), ("CK3", "N/A")]
    assert rows(models.stg_categories(spark, folder), "id", "maintenance") == [("AB_CD", "Yes"), ("ZZ_ZZ", "maybe")]


def test_star_schema(spark, folder):
    got = rows(models.dim_customers(spark, folder), "customer_key", "customer_id", "country", "gender", "birthdate")
    assert [r[:2] for r in got] == [(1, 1), (2, 2), (3, 2)]
    assert got[0][2:] == (None, "Male", None) and {r[2:] for r in got[1:]} == {("Germany", "Female", D(1980, 2, 2)), ("United States", "Female", D(1980, 2, 2))}
    got = rows(models.dim_products(spark, folder), "product_key", "product_id", "category", "maintenance")
    assert got == [(1, 12, None, None), (2, 11, "Parts", "Yes")]
    got = rows(models.fact_sales(spark, folder), "order_number", "product_key", "customer_key", "sales_amount")
    assert got == [("SO1", 2, 2, 30), ("SO1", 2, 2, 8), ("SO1", 2, 3, 30), ("SO1", 2, 3, 8), ("SO2", None, None, 9)]


def test_code_mappings(spark, folder):
    assert rows(standardise.map_marital_status(spark, folder), "raw_value", "label", "rows") == [(" m ", "Married", 1), ("S", "Single", 3), ("x", "N/A", 1)]
    assert rows(standardise.map_customer_gender(spark, folder), "raw_value", "label", "rows") == [("F", "Female", 1), ("M", "Male", 3), (None, "N/A", 1)]
    assert rows(standardise.map_product_line(spark, folder), "raw_value", "label", "rows") == [("R ", "Road", 1), ("s", "Other sales", 1), (None, "N/A", 1)]
    assert rows(standardise.map_erp_gender(spark, folder), "raw_value", "label", "rows") == [("F\r", "Female", 1), ("male", "Male", 1)]
    assert rows(standardise.map_country(spark, folder), "raw_value", "label", "rows") == [(" ", "N/A", 1), ("DE\r\n", "Germany", 1), ("USA", "United States", 1)]
    assert rows(standardise.map_maintenance(spark, folder), "raw_value", "label", "rows") == [("YES\r", "Yes", 1), ("maybe", "maybe", 1)]


def test_customer_history_has_one_current_version(spark, folder):
    got = rows(standardise.customer_name_history(spark, folder), "cst_id", "version", "last_name", "valid_to", "is_current")
    assert got == [(1, 1, "Zed", None, False), (1, 2, None, None, True), (2, 1, "Old", D(2024, 12, 31), False), (2, 2, "New", None, True)]
