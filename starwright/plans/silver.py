"""Silver layer: the six cleansed relations built from the raw extracts.

Each model is a pure function ``DataFrame -> DataFrame`` composed of the
column functions in ``starwright.functions.clean`` and the operators in
``starwright.operators``; nothing here triggers a Spark action.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.history import dedup_latest, next_start_end

DEFAULT_LOAD_TS = "2026-01-01 00:00:00"
SILVER_RELATIONS = ("stg_customers", "stg_products", "stg_sales", "stg_demographics", "stg_locations", "stg_categories")


def load_ts_col(load_ts=DEFAULT_LOAD_TS):
    """The load timestamp as a timestamp literal; without an offset of its
    own it is read in the session time zone."""
    if isinstance(load_ts, _dt.datetime):
        load_ts = load_ts.isoformat()
    return F.lit(str(load_ts)).cast("timestamp").alias("dws_create_date")


def latest_customer_records(cust: DataFrame) -> DataFrame:
    """Most recent raw record per non-null ``cst_id`` (null dates rank lowest)."""
    return dedup_latest(cust.filter(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date")


def customer_columns() -> list[Column]:
    """The cleansed columns of a raw customer record."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        F.col("cst_create_date"),
        C.trim_blanks("cst_firstname").alias("cst_firstname"),
        C.trim_blanks("cst_lastname").alias("cst_lastname"),
        C.marital_status_label("cst_marital_status").alias("cst_marital_status"),
        C.customer_gender_label("cst_gndr").alias("cst_gndr"),
    ]


def stg_customers(cust: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Latest record per customer id, names trimmed, codes mapped to labels."""
    return latest_customer_records(cust).select(*customer_columns(), load_ts_col(load_ts))


def product_intervals(prd: DataFrame) -> DataFrame:
    """Raw product versions with ``product_number``, ``cat_id`` and the
    derived ``valid_to`` (next start of the same product number minus a day).

    Versions tied on a start date are ordered by ``prd_id``.
    """
    with_num = prd.withColumn("product_number", C.product_number("prd_key"))
    return with_num.withColumn(
        "valid_to", next_start_end([F.col("product_number")], "prd_start_dt", ["prd_id"])
    ).withColumn("cat_id", C.category_id("prd_key"))


def product_columns() -> list[Column]:
    """The cleansed columns of a raw product version with its ``valid_to``."""
    return [
        F.col("prd_id"),
        F.col("prd_start_dt"),
        F.col("prd_nm").alias("prd_name"),
        F.col("valid_to").alias("prd_end_dt"),
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.product_line_label("prd_line").alias("prd_line"),
    ]


def stg_products(prd: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Key split into category id and product number, end dates derived
    from the next version's start, cost defaulted to 0, line mapped."""
    return product_intervals(prd).select(*product_columns(), load_ts_col(load_ts))


def sales_columns() -> list[Column]:
    """The cleansed columns of a raw order line; the price rule reads the raw amount."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        F.col("sls_quantity"),
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def stg_sales(sales: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Dates parsed, amounts and prices repaired, in one projection."""
    return sales.select(*sales_columns(), load_ts_col(load_ts))


def erp_demographics_key(c="cid"):
    """ERP demographics id -> CRM customer number (drop the NAS prefix)."""
    return C.strip_prefix(c, "NAS")


def erp_location_key(c="cid"):
    """ERP location id -> CRM customer number (drop every dash)."""
    return C.remove_char(c, "-")


def demographics_columns(as_of=C.DEFAULT_AS_OF) -> list[Column]:
    """The cleansed columns of a raw ERP demographics row."""
    return [
        erp_demographics_key("cid").alias("cid"),
        C.null_outside("bdate", C.EARLIEST_BIRTHDATE, as_of).alias("bdate"),
        C.erp_gender_label("gen").alias("gen"),
    ]


def stg_demographics(az: DataFrame, as_of=C.DEFAULT_AS_OF, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Ids normalised, implausible birth dates nulled, gender mapped."""
    return az.select(*demographics_columns(as_of), load_ts_col(load_ts))


def location_columns() -> list[Column]:
    """The cleansed columns of a raw ERP location."""
    return [erp_location_key("cid").alias("cid"), C.country_label("cntry").alias("cntry")]


def stg_locations(loc: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Ids without dashes, country codes and debris standardised."""
    return loc.select(*location_columns(), load_ts_col(load_ts))


def category_columns() -> list[Column]:
    """The cleansed columns of a raw product category."""
    return [F.col("id"), F.col("cat"), F.col("subcat"), C.maintenance_label("maintenance").alias("maintenance")]


def stg_categories(cat: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Maintenance flag normalised to Yes/No, unknown values passed raw."""
    return cat.select(*category_columns(), load_ts_col(load_ts))


def build_silver(raw: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF, load_ts=DEFAULT_LOAD_TS) -> dict[str, DataFrame]:
    """All six silver relations from the six raw relations (lazy)."""
    return {
        "stg_customers": stg_customers(raw["crm_cust_info"], load_ts),
        "stg_products": stg_products(raw["crm_prd_info"], load_ts),
        "stg_sales": stg_sales(raw["crm_sales_details"], load_ts),
        "stg_demographics": stg_demographics(raw["erp_cust_az12"], as_of, load_ts),
        "stg_locations": stg_locations(raw["erp_loc_a101"], load_ts),
        "stg_categories": stg_categories(raw["erp_px_cat_g1v2"], load_ts),
    }
