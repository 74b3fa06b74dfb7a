"""The silver and gold relations as jobs over a folder of raw tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the six raw
extracts as ``<name>.parquet``, and returns the relation as a DataFrame
with the default parameters (``as_of`` 2026-01-01, a fixed load
timestamp). The DataFrame-level builders live in ``silver`` and ``gold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import silver as S
from starwright.plans.star import build_star
from starwright.sources.tables import read_table


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers: latest record per id, names trimmed, codes labelled."""
    return S.stg_customers(read_table(spark, folder, "crm_cust_info"))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product versions with derived end dates."""
    return S.stg_products(read_table(spark, folder, "crm_prd_info"))


def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order lines: dates parsed, amounts and prices repaired."""
    return S.stg_sales(read_table(spark, folder, "crm_sales_details"))


def stg_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ERP demographics."""
    return S.stg_demographics(read_table(spark, folder, "erp_cust_az12"))


def stg_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ERP locations."""
    return S.stg_locations(read_table(spark, folder, "erp_loc_a101"))


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ERP product categories."""
    return S.stg_categories(read_table(spark, folder, "erp_px_cat_g1v2"))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of one build."""
    return build_star(spark, folder)["dim_customers"]


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of one build."""
    return build_star(spark, folder)["dim_products"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact of one build."""
    return build_star(spark, folder)["fact_sales"]
