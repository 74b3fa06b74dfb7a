"""Gold layer: the star schema (customer dimension, current-product
dimension, sales fact) built from the silver relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.keys import lookup_key, number_rows
from starwright.plans import silver as S

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "birthdate", "country", "marital_status", "create_date", "gender",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "product_cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date, country and fallback gender.

    Left joins on the exact customer number; ERP repeats multiply rows,
    customers without ERP rows keep nulls.
    """
    c = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_create_date", "cst_gndr",
    )
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    j = c.join(d, c["cst_key"] == d["_d_cid"], "left").join(loc, c["cst_key"] == loc["_l_cid"], "left")
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("bdate").alias("birthdate"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_create_date").alias("create_date"),
        C.prefer("cst_gndr", "_erp_gen").alias("gender"),
    )


def dim_customers_counted(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> tuple[DataFrame, int]:
    """Customer dimension numbered 1..n by customer id, and its row count.

    Rows sharing a customer id (ERP repeats) are numbered consecutively,
    ordered by their remaining columns so every build numbers them alike.
    """
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    keyed, n = number_rows(rows, order, "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS), n


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..n by customer id."""
    return dim_customers_counted(customers, demographics, locations)[0]


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open validity interval) with category data."""
    p = products.filter(F.col("prd_end_dt").isNull())
    g = categories.select(F.col("id").alias("_g_id"), "cat", "subcat", "maintenance")
    j = p.join(g, p["cat_id"] == g["_g_id"], "left")
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_name").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products_counted(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """Product dimension numbered 1..n by start date (nulls last), then id,
    and its row count."""
    rows = product_rows(products, categories)
    order = [F.col("start_date").asc_nulls_last(), F.col("product_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in rows.columns if c not in ("start_date", "product_id")
    ]
    keyed, n = number_rows(rows, order, "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS), n


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1..n by start date (nulls last), then id."""
    return dim_products_counted(products, categories)[0]


def fact_sales(
    sales: DataFrame,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    customer_dim_rows: int | None = None,
    product_dim_rows: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per silver order line with both surrogate keys looked up.

    Unmatched lines keep a null key; several matching dimension rows
    multiply the line. Every line meets the current product version. The
    columns of the lines named in ``carry`` are kept as they are.
    """
    f = lookup_key(sales, products_dim, "sls_prd_key", "product_number", "product_key", product_dim_rows)
    f = lookup_key(f, customers_dim, "sls_cust_id", "customer_id", "customer_key", customer_dim_rows, counted=sales)
    return f.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *carry,
    )


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold relations from the silver relations.

    The dimensions are materialised by their surrogate-key step, so the
    fact, and every report joining fact and dimensions, sees the same keys.
    The fact stays lazy; its lookups broadcast a dimension only when the
    dimension's counted size allows it.
    """
    dc, nc = dim_customers_counted(silver["stg_customers"], silver["stg_demographics"], silver["stg_locations"])
    dp, np_ = dim_products_counted(silver["stg_products"], silver["stg_categories"])
    fs = fact_sales(silver["stg_sales"], dc, dp, customer_dim_rows=nc, product_dim_rows=np_)
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fs}
