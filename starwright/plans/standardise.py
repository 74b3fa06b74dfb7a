"""Single cleansing rules applied on their own to the raw tables.

Each job shows one rule of the silver layer at work over a whole raw
table: how the codes of a column map to labels, how integer dates parse,
how amounts are repaired, how ERP ids become CRM customer numbers, how
validity intervals close and how surrogate keys are numbered. The
profile-style jobs aggregate first (a partial aggregate runs before the
shuffle) and apply the rule to the distinct values only.

Every job takes ``(spark, folder)``, where ``folder`` holds the raw tables
as ``<name>.parquet``; reference SQL for DuckDB sits beside each job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.history import next_start_end
from starwright.operators.keys import number_rows
from starwright.plans import silver as S
from starwright.sources.tables import read_table


# -- key split, dates, amounts -------------------------------------------------


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version's key split into category id and product number."""
    prd = read_table(spark, folder, "crm_prd_info")
    return prd.select(
        "prd_id",
        "prd_key",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("product_number"),
    )


SPLIT_PRODUCT_KEY_SQL = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS product_number
FROM crm_prd_info
"""


def parse_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct integer date of the order lines and the date it parses to."""
    sales = read_table(spark, folder, "crm_sales_details")
    values = (
        sales.select(F.explode(F.array("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("raw_value"))
        .filter(F.col("raw_value").isNotNull())
        .distinct()
    )
    return values.select("raw_value", C.parse_int_date("raw_value").alias("parsed_date"))


PARSE_SALES_DATES_SQL = """
WITH v AS (
  SELECT sls_order_dt AS raw_value FROM crm_sales_details UNION
  SELECT sls_ship_dt FROM crm_sales_details UNION
  SELECT sls_due_dt FROM crm_sales_details)
SELECT raw_value,
  CASE WHEN raw_value > 0 AND length(CAST(raw_value AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') AS DATE) END AS parsed_date
FROM v WHERE raw_value IS NOT NULL
"""


def repair_sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw (sales, quantity, price) triple and its repair."""
    sales = read_table(spark, folder, "crm_sales_details")
    triples = sales.select(
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("raw_price"),
    ).distinct()
    return triples.select(
        "raw_sales",
        "quantity",
        "raw_price",
        C.repair_sales("raw_sales", "quantity", "raw_price").alias("sales"),
        C.repair_price("raw_sales", "quantity", "raw_price").alias("price"),
    )


# -- code mappings ---------------------------------------------------------------


def code_mapping(df: DataFrame, column: str, label: Callable[[Column], Column]) -> DataFrame:
    """Distinct raw values of ``column`` (null included) with their label and
    row count. The count is aggregated before the label is computed, so the
    rule runs once per distinct value."""
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", label(F.col("raw_value")).alias("label"), "rows")


def map_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CRM marital status codes, their labels and row counts."""
    return code_mapping(read_table(spark, folder, "crm_cust_info"), "cst_marital_status", C.marital_status_label)


def map_customer_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CRM gender codes, their labels and row counts."""
    return code_mapping(read_table(spark, folder, "crm_cust_info"), "cst_gndr", C.customer_gender_label)


def map_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product line codes, their names and row counts."""
    return code_mapping(read_table(spark, folder, "crm_prd_info"), "prd_line", C.product_line_label)


def map_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ERP gender texts, their labels and row counts."""
    return code_mapping(read_table(spark, folder, "erp_cust_az12"), "gen", C.erp_gender_label)


def map_country(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ERP country values, their standard names and row counts."""
    return code_mapping(read_table(spark, folder, "erp_loc_a101"), "cntry", C.country_label)


def map_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw maintenance flags, their normalised values and row counts."""
    return code_mapping(read_table(spark, folder, "erp_px_cat_g1v2"), "maintenance", C.maintenance_label)


# Text fields that end ERP file lines and so carry CR/LF debris.
LINE_END_FIELDS = (
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def strip_line_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null value of the line-ending ERP fields, stripped of
    CR, LF and then surrounding blanks."""
    parts = []
    for table, column in LINE_END_FIELDS:
        values = (
            read_table(spark, folder, table)
            .select(F.col(column).alias("raw_value"))
            .filter(F.col("raw_value").isNotNull())
            .distinct()
        )
        parts.append(
            values.select(
                F.lit(f"{table}.{column}").alias("source"),
                "raw_value",
                C.strip_line_breaks("raw_value").alias("stripped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STRIP_LINE_BREAKS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}.{c}' AS source, {c} AS raw_value, "
    f"trim(translate({c}, chr(13) || chr(10), '')) AS stripped FROM {t} WHERE {c} IS NOT NULL"
    for t, c in LINE_END_FIELDS
)


# -- ERP keys, birth dates, gender preference ----------------------------------------


def normalise_erp_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw ERP customer ids, the CRM customer number each becomes and
    whether that number exists in the CRM."""
    crm_keys = (
        read_table(spark, folder, "crm_cust_info")
        .select(F.col("cst_key").alias("_crm_key"))
        .filter(F.col("_crm_key").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    az = read_table(spark, folder, "erp_cust_az12").select(
        F.lit("erp_cust_az12").alias("source"), F.col("cid").alias("raw_value")
    ).distinct()
    loc = read_table(spark, folder, "erp_loc_a101").select(
        F.lit("erp_loc_a101").alias("source"), F.col("cid").alias("raw_value")
    ).distinct()
    ids = az.select("source", "raw_value", S.erp_demographics_key("raw_value").alias("customer_number")).unionByName(
        loc.select("source", "raw_value", S.erp_location_key("raw_value").alias("customer_number"))
    )
    joined = ids.join(crm_keys, ids["customer_number"] == crm_keys["_crm_key"], "left")
    return joined.select("source", "raw_value", "customer_number", F.coalesce("_hit", F.lit(False)).alias("matched"))


NORMALISE_ERP_CUSTOMER_KEY_SQL = """
WITH ids AS (
  SELECT DISTINCT 'erp_cust_az12' AS source, cid AS raw_value,
         CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS customer_number
  FROM erp_cust_az12
  UNION ALL
  SELECT DISTINCT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101)
SELECT source, raw_value, customer_number,
       coalesce(customer_number IN (SELECT cst_key FROM crm_cust_info WHERE cst_key IS NOT NULL), false) AS matched
FROM ids
"""


def birthdate_in_range(spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Each distinct raw birth date, kept or nulled by the plausibility range,
    with its row count."""
    az = read_table(spark, folder, "erp_cust_az12").filter(F.col("bdate").isNotNull())
    counts = az.groupBy(F.col("bdate").alias("raw_bdate")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "raw_bdate", C.null_outside("raw_bdate", C.EARLIEST_BIRTHDATE, as_of).alias("bdate"), "rows"
    )


BIRTHDATE_IN_RANGE_SQL = """
SELECT bdate AS raw_bdate,
  CASE WHEN bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
  count(*) AS rows
FROM erp_cust_az12 WHERE bdate IS NOT NULL GROUP BY bdate
"""


def preferred_gender(spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Each (CRM gender, ERP gender) pair met when silver customers join ERP
    demographics, the gender the dimension keeps, and its row count."""
    cust = S.stg_customers(read_table(spark, folder, "crm_cust_info")).select("cst_key", "cst_gndr")
    demo = S.stg_demographics(read_table(spark, folder, "erp_cust_az12"), as_of).select(
        F.col("cid").alias("_d_cid"), F.col("gen").alias("erp_gender")
    )
    j = cust.join(demo, cust["cst_key"] == demo["_d_cid"], "left")
    counts = j.groupBy(F.col("cst_gndr").alias("crm_gender"), "erp_gender").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("crm_gender", "erp_gender", C.prefer("crm_gender", "erp_gender").alias("gender"), "rows")


# -- history: latest record, validity intervals, current versions ------------------------


def latest_customer_record(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent raw record of every customer id."""
    return S.latest_customer_records(read_table(spark, folder, "crm_cust_info"))


LATEST_CUSTOMER_RECORD_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
             cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
             cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM ranked WHERE rn = 1
"""


def product_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version with its derived validity interval."""
    iv = S.product_intervals(read_table(spark, folder, "crm_prd_info"))
    return iv.select(
        "prd_id", "product_number", F.col("prd_start_dt").alias("valid_from"), "valid_to"
    )


_INTERVALS_SQL = """
SELECT prd_id, substring(prd_key, 7) AS product_number,
  replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY substring(prd_key, 7)
       ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC) - 1 AS DATE) AS valid_to
FROM crm_prd_info
"""

PRODUCT_VALIDITY_INTERVALS_SQL = (
    f"WITH iv AS ({_INTERVALS_SQL}) "
    "SELECT prd_id, product_number, prd_start_dt AS valid_from, valid_to FROM iv"
)


def current_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose derived validity interval is still open (the filter is
    applied after the window, never pushed below it)."""
    iv = S.product_intervals(read_table(spark, folder, "crm_prd_info"))
    return iv.filter(F.col("valid_to").isNull()).select("prd_id", "product_number", "cat_id", "prd_start_dt")


CURRENT_PRODUCT_VERSIONS_SQL = (
    f"WITH iv AS ({_INTERVALS_SQL}) "
    "SELECT prd_id, product_number, cat_id, prd_start_dt FROM iv WHERE valid_to IS NULL"
)


# -- surrogate keys -------------------------------------------------------------


def customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..n for silver customers in customer id order."""
    cust = S.latest_customer_records(read_table(spark, folder, "crm_cust_info")).select("cst_id")
    keyed, _ = number_rows(cust, [F.col("cst_id").asc()], "customer_key")
    return keyed.select("cst_id", "customer_key")


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
"""


def product_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys 1..n for current product versions by start date (nulls last),
    then version id."""
    iv = S.product_intervals(read_table(spark, folder, "crm_prd_info"))
    current = iv.filter(F.col("valid_to").isNull()).select("prd_id", "prd_start_dt")
    keyed, _ = number_rows(
        current, [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last()], "product_key"
    )
    return keyed.select("prd_id", "prd_start_dt", "product_key")


PRODUCT_SURROGATE_KEYS_SQL = (
    f"WITH iv AS ({_INTERVALS_SQL}) "
    "SELECT prd_id, prd_start_dt, CAST(row_number() OVER (ORDER BY prd_start_dt ASC NULLS LAST, "
    "prd_id ASC NULLS LAST) AS BIGINT) AS product_key FROM iv WHERE valid_to IS NULL"
)


# -- customer record history --------------------------------------------------------


def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct CRM record of each customer id as a version with a
    validity interval: a customer's records are ordered by create date (a
    null date first, as the oldest), and each version is valid until the
    day before the next one starts; the latest version is open. Shows how
    names, marital status and gender of a customer changed over time,
    which the silver layer collapses to the latest record.

    Rows without a customer id are left out; exact repeats count once.
    Versions sharing a create date are ordered by their cleaned values.
    """
    cust = read_table(spark, folder, "crm_cust_info").filter(F.col("cst_id").isNotNull())
    cleaned = cust.select(
        "cst_id",
        "cst_key",
        C.trim_blanks("cst_firstname").alias("first_name"),
        C.trim_blanks("cst_lastname").alias("last_name"),
        C.marital_status_label("cst_marital_status").alias("marital_status"),
        C.customer_gender_label("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
    ).distinct()
    tiebreak = ["cst_key", "first_name", "last_name", "marital_status", "gender"]
    ended = cleaned.withColumn(
        "valid_to", next_start_end([F.col("cst_id")], "valid_from", tiebreak, null_starts_first=True)
    )
    w = Window.partitionBy("cst_id").orderBy(
        F.col("valid_from").asc_nulls_first(), *[F.col(t).asc_nulls_last() for t in tiebreak]
    )
    return ended.select(
        "cst_id", F.row_number().over(w).cast("int").alias("version"), "cst_key", "first_name", "last_name",
        "marital_status", "gender", "valid_from", "valid_to", F.lead(F.lit(True)).over(w).isNull().alias("is_current"),
    )
