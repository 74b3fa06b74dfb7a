"""A star schema that keeps history: every sale is linked to the product
version and the customer record that were valid on its order date, so a
report over last year shows last year's product lines and customer data.

A version or record dated after a sale never changes that sale's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.history import as_of_lookup
from starwright.operators.keys import surrogate_key
from starwright.plans import silver as S
from starwright.plans.load import warehouse_store
from starwright.sources.layers import TableStore
from starwright.sources.tables import read_table

LAYER, STAR = "history", "star"
RELATIONS = ["dim_product_versions", "dim_customer_records", "fact_sales_history"]


def product_versions(products: DataFrame) -> DataFrame:
    """Product dimension with a row per version; ``product_id`` is its key."""
    return products.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        "prd_line",
        "prd_cost",
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
    ).withColumnsRenamed({"prd_line": "product_line", "prd_cost": "cost"})


def customer_records(customers: DataFrame) -> DataFrame:
    """Customer dimension with a row per raw CRM record, cleansed and numbered
    by customer and date; ``record_key`` is its key."""
    records = customers.select(*S.customer_columns()).withColumnsRenamed(
        {
            "cst_id": "customer_id",
            "cst_key": "customer_number",
            "cst_create_date": "record_date",
            "cst_firstname": "first_name",
            "cst_lastname": "last_name",
            "cst_marital_status": "marital_status",
            "cst_gndr": "gender",
        }
    )
    order = ["customer_id", "record_date", *[c for c in records.columns if c not in ("customer_id", "record_date")]]
    return surrogate_key(records, [F.col(c).asc_nulls_first() for c in order], "record_key")


def sales_as_they_were(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per silver order line with the keys and labels of its product
    version and customer record, null where none was valid yet."""
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
    )
    linked = as_of_lookup(lines, products, "product_number", "order_date", "valid_from", "product_id", ["product_id", "product_line"]).drop("found")
    labels = ["record_key", "record_date", "marital_status", "gender"]
    return as_of_lookup(linked, customers, "customer_id", "order_date", "record_date", "record_key", labels, lines).drop("found")


def build_history_star(store: TableStore, sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Write both dimensions, then the fact linked to the written rows, and
    publish the three together. ``sales`` and ``products`` are silver
    relations, ``customers`` the raw CRM records. Returns the fact."""
    store.replace(product_versions(products), LAYER, RELATIONS[0])
    store.replace(customer_records(customers), LAYER, RELATIONS[1])
    store.replace(sales_as_they_were(sales, *(store.read(LAYER, n) for n in RELATIONS[:2])), LAYER, RELATIONS[2])
    store.publish(LAYER, STAR, RELATIONS)
    return store.read_group(LAYER, STAR)[RELATIONS[2]]


def history_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """The history star of the raw tables in ``folder``, written to a fresh
    store; returns its sales with what was valid on their day."""
    sales, products = S.stg_sales(read_table(spark, folder, "crm_sales_details")), S.stg_products(read_table(spark, folder, "crm_prd_info"))
    fact = build_history_star(warehouse_store(spark), sales, products, read_table(spark, folder, "crm_cust_info"))
    return fact.drop("record_key")


# of several records of one day any may be taken: those days show no labels here
HISTORY_STAR_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date, s.sls_cust_id AS customer_id,
       s.sls_prd_key AS product_number, s.sls_quantity AS quantity, s.sls_sales AS sales_amount,
       (SELECT max_by(p.prd_id, (p.prd_start_dt, p.prd_id)) FROM stg_products p
        WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt) AS product_id,
       (SELECT max_by(p.prd_line, (p.prd_start_dt, p.prd_id)) FROM stg_products p
        WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt) AS product_line,
       (SELECT max(c.cst_create_date) FROM crm_cust_info c
        WHERE c.cst_id = s.sls_cust_id AND c.cst_create_date <= s.sls_order_dt) AS record_date
FROM stg_sales s
"""
