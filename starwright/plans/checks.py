"""Data-quality checks over the raw, silver and gold relations.

Row-returning checks (``dq_*``) list what fails; an empty result passes.
The check scripts and the model test suite count failures per check:
row-level rules of one relation are evaluated together in a single scan
(``count_rule_failures``), grouped rules are one aggregate each, and all
counts are unioned into one result so a single Spark job computes the
whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.keys import BROADCAST_MAX_ROWS
from starwright.operators.quality import (
    count_rule_failures,
    duplicate_value_counts,
    mark_missing_references,
    missing_references,
    repeated_keys,
    untrimmed_rows,
    value_profile,
    values_outside,
)
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.plans.star import build_silver_from, build_star
from starwright.sources.tables import read_table

# Declared model tests: columns that must not be null, columns whose
# non-null values must be unique, and code columns with their allowed values.
NOT_NULL_TARGETS = (
    ("stg_customers", "cst_id"),
    ("stg_customers", "cst_key"),
    ("stg_products", "prd_id"),
    ("stg_products", "prd_key"),
    ("stg_products", "prd_cost"),
    ("stg_sales", "sls_ord_num"),
    ("stg_sales", "sls_prd_key"),
    ("stg_sales", "sls_cust_id"),
    ("stg_demographics", "cid"),
    ("stg_locations", "cid"),
    ("stg_categories", "id"),
    ("dim_customers", "customer_key"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_number"),
    ("fact_sales", "order_number"),
    ("fact_sales", "sales_amount"),
    ("fact_sales", "quantity"),
    ("fact_sales", "price"),
)
UNIQUE_TARGETS = (
    ("stg_customers", "cst_id"),
    ("stg_categories", "id"),
    ("dim_customers", "customer_key"),
    ("dim_customers", "customer_id"),
    ("dim_products", "product_key"),
    ("dim_products", "product_number"),
)
ACCEPTED_VALUES = (
    ("stg_customers", "cst_marital_status", ("Single", "Married", "N/A")),
    ("stg_customers", "cst_gndr", ("Male", "Female", "N/A")),
    ("stg_products", "prd_line", ("Mountain", "Road", "Other sales", "Touring", "N/A")),
    ("stg_demographics", "gen", ("Male", "Female", "N/A")),
    ("stg_categories", "maintenance", ("Yes", "No")),
)
# Standardised code columns whose distinct values are profiled.
PROFILED_COLUMNS = (
    ("stg_customers", "cst_marital_status"),
    ("stg_customers", "cst_gndr"),
    ("stg_products", "prd_line"),
    ("stg_demographics", "gen"),
    ("stg_locations", "cntry"),
    ("stg_categories", "maintenance"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- rules shared by the row checks and the counting scripts ----------------------


def inverted_interval(end: str, start: str) -> Column:
    """End date before start date; null dates never qualify."""
    return F.col(end) < F.col(start)


def order_after_ship_or_due(order: str = "sls_order_dt", ship: str = "sls_ship_dt", due: str = "sls_due_dt") -> Column:
    """Order date later than the ship date or the due date."""
    return (F.col(order) > F.col(ship)) | (F.col(order) > F.col(due))


def sales_inconsistent(sales: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price") -> Column:
    """Missing or non-positive parts, or sales differing from quantity x price."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("long") != q.cast("long") * p.cast("long"))
    )


def birthdate_out_of_range(c: str, as_of) -> Column:
    """Before 1924-01-01 or after ``as_of``; both bounds pass."""
    return (F.col(c) < F.lit(C.EARLIEST_BIRTHDATE)) | (F.col(c) > F.lit(as_of))


def negative_or_missing_cost(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


# -- raw-table checks ---------------------------------------------------------------


def dq_customer_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that repeat or are null in the raw customer records."""
    return repeated_keys(read_table(spark, folder, "crm_cust_info"), "cst_id")


def dq_product_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Version ids that repeat or are null in the raw product versions."""
    return repeated_keys(read_table(spark, folder, "crm_prd_info"), "prd_id")


def dq_untrimmed_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer records whose customer number has leading or trailing blanks."""
    return untrimmed_rows(read_table(spark, folder, "crm_cust_info"), ["cst_key"]).select("cst_id", "cst_key")


def dq_untrimmed_product_name(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product versions whose name has leading or trailing blanks."""
    return untrimmed_rows(read_table(spark, folder, "crm_prd_info"), ["prd_nm"]).select("prd_id", "prd_nm")


def dq_untrimmed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows with a blank at either end of category, subcategory or
    maintenance."""
    return untrimmed_rows(read_table(spark, folder, "erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"])


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions whose cost is null or negative."""
    prd = read_table(spark, folder, "crm_prd_info")
    return prd.filter(negative_or_missing_cost("prd_cost")).select("prd_id", "prd_cost")


def dq_inverted_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions ending before they start, on the source end date and
    on the derived one."""
    prd = read_table(spark, folder, "crm_prd_info")
    source = prd.filter(inverted_interval("prd_end_dt", "prd_start_dt")).select(
        F.lit("source").alias("basis"), "prd_id", "prd_start_dt", F.col("prd_end_dt").alias("end_date")
    )
    derived = (
        S.product_intervals(prd)
        .filter(inverted_interval("valid_to", "prd_start_dt"))
        .select(F.lit("derived").alias("basis"), "prd_id", "prd_start_dt", F.col("valid_to").alias("end_date"))
    )
    return source.unionByName(derived)


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def dq_int_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed raw integer dates per column with their row counts (0 shown
    as null)."""
    sales = read_table(spark, folder, "crm_sales_details")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SALES_DATE_COLUMNS])
    long = sales.select(F.inline(pairs)).filter(C.int_date_is_malformed("value"))
    return long.groupBy("column_name", F.nullif(F.col("value"), F.lit(0)).alias("shown_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def dq_birthdate_range(spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw birth dates outside 1924-01-01 .. as_of."""
    az = read_table(spark, folder, "erp_cust_az12")
    return az.select("bdate").filter(birthdate_out_of_range("bdate", as_of)).distinct()


# -- silver checks ----------------------------------------------------------------


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order lines ordered after they ship or fall due."""
    sales = S.stg_sales(read_table(spark, folder, "crm_sales_details"))
    return sales.filter(order_after_ship_or_due()).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def sales_consistency_failures(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) triples of silver lines that fail the
    consistency rule, ordered ascending with nulls first."""
    triples = sales.filter(sales_inconsistent()).select("sls_sales", "sls_quantity", "sls_price").distinct()
    return triples.orderBy(
        F.col("sls_sales").asc_nulls_first(), F.col("sls_quantity").asc_nulls_first(), F.col("sls_price").asc_nulls_first()
    )


def dq_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired sales triples that are still missing, non-positive or inconsistent."""
    return sales_consistency_failures(S.stg_sales(read_table(spark, folder, "crm_sales_details")))


def dq_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of the standardised silver code columns with counts."""
    rel = build_silver_from(spark, folder)
    parts = [
        value_profile(rel[r], c).select(F.lit(f"{r}.{c}").alias("column_name"), "value", "rows")
        for r, c in PROFILED_COLUMNS
    ]
    return _union(parts).orderBy("column_name", F.col("value").asc_nulls_first())


def erp_key_duplicates(relation: str, df: DataFrame) -> DataFrame:
    """Normalised ERP ids held by more than one row, with how many distinct
    rows (ignoring the load timestamp) they carry."""
    cols = [c for c in df.columns if c not in ("cid", "dws_create_date")]
    g = (
        df.filter(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
        )
        .filter(F.col("occurrences") > 1)
    )
    return g.select(F.lit(relation).alias("relation"), "cid", "occurrences", "distinct_rows")


def dq_erp_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """ERP customer ids that occur more than once after normalisation."""
    demo = S.stg_demographics(read_table(spark, folder, "erp_cust_az12"))
    loc = S.stg_locations(read_table(spark, folder, "erp_loc_a101"))
    return erp_key_duplicates("stg_demographics", demo).unionByName(erp_key_duplicates("stg_locations", loc))


def dq_unmatched_erp_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised ERP ids matching no silver CRM customer number."""
    cust = S.stg_customers(read_table(spark, folder, "crm_cust_info")).select(F.col("cst_key").alias("_k")).distinct()
    parts = []
    for source, df in (
        ("demographics", S.stg_demographics(read_table(spark, folder, "erp_cust_az12"))),
        ("locations", S.stg_locations(read_table(spark, folder, "erp_loc_a101"))),
    ):
        counts = df.groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
        unmatched = counts.join(cust, counts["cid"] == cust["_k"], "left_anti")
        parts.append(unmatched.select(F.lit(source).alias("source"), "cid", "rows"))
    return _union(parts)


# -- gold checks --------------------------------------------------------------------


def surrogate_key_repeats(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surrogate key values occurring more than once in each dimension."""
    parts = [
        repeated_keys(df, key, "occurrences", include_null=False).select(
            F.lit(name).alias("dimension"), F.col(key).cast("long").alias("key_value"), "occurrences"
        )
        for name, (df, key) in dims.items()
    ]
    return _union(parts)


def dq_unique_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys that are not unique in their dimension."""
    s = build_star(spark, folder)
    return surrogate_key_repeats(
        {"dim_customers": (s["dim_customers"], "customer_key"), "dim_products": (s["dim_products"], "product_key")}
    )


def _fact_references(customers: DataFrame, products: DataFrame) -> dict[str, tuple[DataFrame, str, str]]:
    return {"customer": (customers, "customer_key", "customer_key"), "product": (products, "product_key", "product_key")}


def fact_orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key is null or unmatched."""
    out = missing_references(fact, _fact_references(customers, products), BROADCAST_MAX_ROWS)
    return out.select(*G.FACT_COLUMNS, "missing")


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that do not reach both dimensions."""
    s = build_star(spark, folder)
    return fact_orphans(s["fact_sales"], s["dim_customers"], s["dim_products"])


# -- generic model tests --------------------------------------------------------


def not_null_report(rel: dict[str, DataFrame]) -> DataFrame:
    """Null rows per declared not-null column; one scan per relation."""
    parts = []
    for relation in dict.fromkeys(r for r, _ in NOT_NULL_TARGETS):
        cols = [c for r, c in NOT_NULL_TARGETS if r == relation]
        counts = count_rule_failures(rel[relation], {c: F.col(c).isNull() for c in cols})
        parts.append(
            counts.select(
                F.lit(relation).alias("relation"),
                F.col("check_name").alias("column_name"),
                F.col("failures").alias("null_rows"),
                (F.col("failures") == 0).alias("passed"),
            )
        )
    return _union(parts)


def unique_report(rel: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-null values per declared unique column."""
    parts = [
        duplicate_value_counts(rel[r], c).select(
            F.lit(r).alias("relation"),
            F.lit(c).alias("column_name"),
            "duplicate_values",
            "duplicate_rows",
            (F.col("duplicate_values") == 0).alias("passed"),
        )
        for r, c in UNIQUE_TARGETS
    ]
    return _union(parts)


def accepted_values_report(rel: dict[str, DataFrame]) -> DataFrame:
    """Values outside each declared list, with their row counts."""
    parts = [
        values_outside(rel[r], c, allowed).select(
            F.lit(r).alias("relation"), F.lit(c).alias("column_name"), "value", "rows"
        )
        for r, c, allowed in ACCEPTED_VALUES
    ]
    return _union(parts)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the nineteen declared not-null columns."""
    return not_null_report(build_star(spark, folder))


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of the six declared unique columns."""
    return unique_report(build_star(spark, folder))


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the five declared code columns outside their lists."""
    return accepted_values_report(build_silver_from(spark, folder))


# -- scripts and suite ------------------------------------------------------------


def _count_rows(name: str, df: DataFrame, label: str = "check_name", value: str = "result_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)


def _inconsistent_amounts() -> Column:
    """The amounts of a line that fails ``sales_inconsistent``, else null."""
    return F.when(sales_inconsistent(), F.struct("sls_sales", "sls_quantity", "sls_price"))


def silver_check_report(rel: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Rows returned by each of the sixteen manual silver checks.

    Each relation is read once for its row rules and its counts of different
    values. The order lines are cleansed from the raw ones on the way, since
    one check reads their raw due date.
    """
    cust, prd = rel["stg_customers"], rel["stg_products"]
    sales = rel["crm_sales_details"].select(*S.sales_columns(), F.col("sls_due_dt").alias("_raw_due"))
    each = lambda c: F.struct(c)  # a struct is never null, so a null value counts too
    demo, loc, cat = rel["stg_demographics"], rel["stg_locations"], rel["stg_categories"]
    row_rules = _union(
        [
            count_rule_failures(cust, {"customer_key_untrimmed": C.is_untrimmed("cst_key")}, {"marital_values": each("cst_marital_status")}),
            count_rule_failures(
                prd,
                {
                    "product_name_untrimmed": C.is_untrimmed("prd_name"),
                    "product_cost": negative_or_missing_cost("prd_cost"),
                    "product_dates": inverted_interval("prd_end_dt", "prd_start_dt"),
                },
                {"product_line_values": each("prd_line")},
            ),
            count_rule_failures(
                sales,
                {"due_date_format": C.int_date_is_malformed("_raw_due"), "sales_date_order": order_after_ship_or_due()},
                {"sales_consistency": _inconsistent_amounts()},
            ),
            count_rule_failures(demo, {}, {"birthdate_range": F.when(birthdate_out_of_range("bdate", as_of), F.col("bdate")), "gender_values": each("gen")}),
            count_rule_failures(loc, {}, {"country_values": each("cntry")}),
            count_rule_failures(
                cat,
                {
                    "category_untrimmed": C.is_untrimmed("cat")
                    | C.is_untrimmed("subcat")
                    | C.is_untrimmed("maintenance")
                },
                {"maintenance_values": each("maintenance")},
            ),
        ]
    ).select("check_name", F.col("failures").alias("result_rows"))
    grouped = [
        _count_rows("customer_pk", repeated_keys(cust, "cst_id")),
        _count_rows("product_pk", repeated_keys(prd, "prd_id")),
    ]
    return _union([row_rules, *grouped])


def silver_check_script(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the sixteen manual silver quality queries."""
    return silver_check_report(build_silver_from(spark, folder))


def gold_check_report(rel: dict[str, DataFrame]) -> DataFrame:
    """Failures of the three gold checks."""
    dims = {"dim_customers": (rel["dim_customers"], "customer_key"), "dim_products": (rel["dim_products"], "product_key")}
    parts = [
        _count_rows(check, surrogate_key_repeats({name: dims[name]}), value="failures")
        for check, name in (("customer_key_unique", "dim_customers"), ("product_key_unique", "dim_products"))
    ]
    parts.append(
        _count_rows(
            "fact_connectivity",
            fact_orphans(rel["fact_sales"], rel["dim_customers"], rel["dim_products"]),
            value="failures",
        )
    )
    return _union(parts).select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


def gold_check_script(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate-key uniqueness in both dimensions and fact connectivity."""
    return gold_check_report(build_star(spark, folder))


def model_test_report(rel: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Failures and pass/fail of every declared model test (39 tests).

    All tests of a relation but the uniqueness ones run in one scan: not-null,
    accepted values (rows outside the list), singular rules, counts of
    different failing values and, for the fact, missing dimension rows.
    """
    rules: dict[str, dict[str, Column]] = {}
    for r, c in NOT_NULL_TARGETS:
        rules.setdefault(r, {})[f"not_null:{r}.{c}"] = F.col(c).isNull()
    for r, c, allowed in ACCEPTED_VALUES:
        rules.setdefault(r, {})[f"accepted_values:{r}.{c}"] = F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))
    singular = {
        "stg_customers": {"untrimmed_cst_key": C.is_untrimmed("cst_key")},
        "stg_products": {
            "untrimmed_prd_name": C.is_untrimmed("prd_name"),
            "negative_prd_cost": negative_or_missing_cost("prd_cost"),
            "prd_dates_valid": inverted_interval("prd_end_dt", "prd_start_dt"),
        },
        "stg_categories": {
            "untrimmed_erp_categories": C.is_untrimmed("cat") | C.is_untrimmed("subcat") | C.is_untrimmed("maintenance")
        },
        "stg_sales": {"sales_order_dates_valid": order_after_ship_or_due()},
    }
    for r, extra in singular.items():
        rules.setdefault(r, {}).update(extra)
    rules["fact_sales"]["fact_dim_connectivity"] = F.col("missing").isNotNull()
    values = {
        "stg_sales": {"sales_consistency": _inconsistent_amounts()},
        "stg_demographics": {"erp_birthdates_valid": F.when(birthdate_out_of_range("bdate", as_of), F.col("bdate"))},
    }
    fact = mark_missing_references(rel["fact_sales"], _fact_references(rel["dim_customers"], rel["dim_products"]), BROADCAST_MAX_ROWS)
    parts = [
        count_rule_failures(fact if r == "fact_sales" else rel[r], rs, values.get(r)).select(F.col("check_name").alias("test_name"), "failures")
        for r, rs in rules.items()
    ]
    for r, c in UNIQUE_TARGETS:
        parts.append(duplicate_value_counts(rel[r], c).select(F.lit(f"unique:{r}.{c}").alias("test_name"), F.col("duplicate_values").alias("failures")))
    return _union(parts).select(
        "test_name", "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    )


def model_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared model test over silver and gold of one build."""
    return model_test_report(build_star(spark, folder))


# Reference SQL (DuckDB dialect) for the checks, over the raw, silver and gold
# relations by name.

_UNTRIMMED = "({c} <> trim({c}))"
_MALFORMED = "({c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} > 20500101 OR {c} < 19000101)"
_INCONSISTENT = (
    "(sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 "
    "OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price)"
)
_BDATE_OUT = "(bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01')"
_DATE_ORDER = "(sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)"

DQ_CUSTOMER_PK_SQL = (
    "SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id "
    "HAVING count(*) > 1 OR cst_id IS NULL"
)
DQ_PRODUCT_PK_SQL = (
    "SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL"
)
DQ_UNTRIMMED_CUSTOMER_KEY_SQL = f"SELECT cst_id, cst_key FROM crm_cust_info WHERE {_UNTRIMMED.format(c='cst_key')}"
DQ_UNTRIMMED_PRODUCT_NAME_SQL = f"SELECT prd_id, prd_nm FROM crm_prd_info WHERE {_UNTRIMMED.format(c='prd_nm')}"
DQ_UNTRIMMED_CATEGORIES_SQL = (
    "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2 WHERE "
    + " OR ".join(_UNTRIMMED.format(c=c) for c in ("cat", "subcat", "maintenance"))
)
DQ_PRODUCT_COST_SQL = "SELECT prd_id, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"
DQ_INVERTED_INTERVALS_SQL = """
SELECT 'source' AS basis, prd_id, prd_start_dt, prd_end_dt AS end_date
FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'derived', prd_id, prd_start_dt, prd_end_dt FROM stg_products WHERE prd_end_dt < prd_start_dt
"""
DQ_INT_DATE_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, nullif({c}, 0) AS shown_value, count(*) AS rows "
    f"FROM crm_sales_details WHERE {_MALFORMED.format(c=c)} GROUP BY nullif({c}, 0)"
    for c in SALES_DATE_COLUMNS
)
DQ_BIRTHDATE_RANGE_SQL = f"SELECT DISTINCT bdate FROM erp_cust_az12 WHERE {_BDATE_OUT}"
DQ_SALES_DATE_ORDER_SQL = (
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt "
    f"FROM stg_sales WHERE {_DATE_ORDER}"
)
DQ_SALES_CONSISTENCY_SQL = (
    f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM stg_sales WHERE {_INCONSISTENT} "
    "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"
)
DQ_VALUE_PROFILE_SQL = (
    " UNION ALL ".join(
        f"SELECT '{r}.{c}' AS column_name, {c} AS value, count(*) AS rows FROM {r} GROUP BY {c}"
        for r, c in PROFILED_COLUMNS
    )
    + " ORDER BY column_name, value NULLS FIRST"
)
DQ_ERP_KEY_DUPLICATES_SQL = """
SELECT 'stg_demographics' AS relation, cid, count(*) AS occurrences,
       count(DISTINCT struct_pack(bdate := bdate, gen := gen)) AS distinct_rows
FROM stg_demographics WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'stg_locations', cid, count(*), count(DISTINCT struct_pack(cntry := cntry))
FROM stg_locations WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
"""
DQ_UNMATCHED_ERP_CUSTOMERS_SQL = """
SELECT 'demographics' AS source, cid, count(*) AS rows FROM stg_demographics d
WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.cst_key = d.cid) GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*) FROM stg_locations l
WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.cst_key = l.cid) GROUP BY cid
"""
DQ_UNIQUE_SURROGATE_KEYS_SQL = """
SELECT 'dim_customers' AS dimension, customer_key AS key_value, count(*) AS occurrences
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
"""
_ORPHANS = """
orphans AS (
  SELECT f.*,
    CASE WHEN cm AND pm THEN 'both' WHEN cm THEN 'customer' ELSE 'product' END AS missing
  FROM (SELECT f.*,
          f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS cm,
          f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS pm
        FROM fact_sales f) f
  WHERE cm OR pm)"""
DQ_FACT_ORPHANS_SQL = (
    "SELECT * FROM (WITH " + _ORPHANS.strip() + "\nSELECT order_number, product_key, customer_key, order_date, "
    "shipping_date, due_date, sales_amount, quantity, price, missing FROM orphans)"
)
DQ_NOT_NULL_SQL = (
    " UNION ALL ".join(
        f"SELECT '{r}' AS relation, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {r}"
        for r, c in NOT_NULL_TARGETS
    )
)
DQ_UNIQUE_SQL = (
    " UNION ALL ".join(
        f"SELECT '{r}' AS relation, '{c}' AS column_name, count(*) AS duplicate_values, "
        f"coalesce(sum(n), 0)::BIGINT AS duplicate_rows, count(*) = 0 AS passed "
        f"FROM (SELECT {c}, count(*) AS n FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        for r, c in UNIQUE_TARGETS
    )
)
DQ_ACCEPTED_VALUES_SQL = (
    " UNION ALL ".join(
        f"SELECT '{r}' AS relation, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {r} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
        for r, c, allowed in ACCEPTED_VALUES
    )
)


def _count(name: str, from_sql: str, label: str = "check_name", value: str = "result_rows") -> str:
    return f"SELECT '{name}' AS {label}, count(*) AS {value} FROM ({from_sql})"


SILVER_CHECK_SCRIPT_SQL = (" UNION ALL ".join([
    _count("customer_pk", "SELECT cst_id FROM stg_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"),
    _count("customer_key_untrimmed", f"SELECT 1 FROM stg_customers WHERE {_UNTRIMMED.format(c='cst_key')}"),
    _count("marital_values", "SELECT DISTINCT cst_marital_status FROM stg_customers"),
    _count("product_pk", "SELECT prd_id FROM stg_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"),
    _count("product_name_untrimmed", f"SELECT 1 FROM stg_products WHERE {_UNTRIMMED.format(c='prd_name')}"),
    _count("product_cost", "SELECT 1 FROM stg_products WHERE prd_cost IS NULL OR prd_cost < 0"),
    _count("product_line_values", "SELECT DISTINCT prd_line FROM stg_products"),
    _count("product_dates", "SELECT 1 FROM stg_products WHERE prd_end_dt < prd_start_dt"),
    _count("due_date_format", f"SELECT 1 FROM crm_sales_details WHERE {_MALFORMED.format(c='sls_due_dt')}"),
    _count("sales_date_order", f"SELECT 1 FROM stg_sales WHERE {_DATE_ORDER}"),
    _count("sales_consistency", f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM stg_sales WHERE {_INCONSISTENT}"),
    _count("birthdate_range", f"SELECT DISTINCT bdate FROM stg_demographics WHERE {_BDATE_OUT}"),
    _count("gender_values", "SELECT DISTINCT gen FROM stg_demographics"),
    _count("country_values", "SELECT DISTINCT cntry FROM stg_locations"),
    _count("category_untrimmed", "SELECT 1 FROM stg_categories WHERE "
           + " OR ".join(_UNTRIMMED.format(c=c) for c in ("cat", "subcat", "maintenance"))),
    _count("maintenance_values", "SELECT DISTINCT maintenance FROM stg_categories"),
]))

GOLD_CHECK_SCRIPT_SQL = (
    "WITH " + _ORPHANS.strip() + "\nSELECT check_name, failures, failures = 0 AS passed FROM ("
    + " UNION ALL ".join([
        _count("customer_key_unique", "SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL "
               "GROUP BY customer_key HAVING count(*) > 1", value="failures"),
        _count("product_key_unique", "SELECT product_key FROM dim_products WHERE product_key IS NOT NULL "
               "GROUP BY product_key HAVING count(*) > 1", value="failures"),
        _count("fact_connectivity", "SELECT 1 FROM orphans", value="failures"),
    ]) + ")"
)


def _model_test_sql() -> str:
    parts = []
    for r, c in NOT_NULL_TARGETS:
        parts.append(_count(f"not_null:{r}.{c}", f"SELECT 1 FROM {r} WHERE {c} IS NULL", "test_name", "failures"))
    for r, c in UNIQUE_TARGETS:
        parts.append(_count(f"unique:{r}.{c}", f"SELECT {c} FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} "
                            "HAVING count(*) > 1", "test_name", "failures"))
    for r, c, allowed in ACCEPTED_VALUES:
        vals = ", ".join(repr(v) for v in allowed)
        parts.append(_count(f"accepted_values:{r}.{c}", f"SELECT 1 FROM {r} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})",
                            "test_name", "failures"))
    singular = [
        ("untrimmed_cst_key", f"SELECT 1 FROM stg_customers WHERE {_UNTRIMMED.format(c='cst_key')}"),
        ("untrimmed_prd_name", f"SELECT 1 FROM stg_products WHERE {_UNTRIMMED.format(c='prd_name')}"),
        ("untrimmed_erp_categories", "SELECT 1 FROM stg_categories WHERE "
         + " OR ".join(_UNTRIMMED.format(c=c) for c in ("cat", "subcat", "maintenance"))),
        ("negative_prd_cost", "SELECT 1 FROM stg_products WHERE prd_cost IS NULL OR prd_cost < 0"),
        ("prd_dates_valid", "SELECT 1 FROM stg_products WHERE prd_end_dt < prd_start_dt"),
        ("sales_order_dates_valid", f"SELECT 1 FROM stg_sales WHERE {_DATE_ORDER}"),
        ("sales_consistency", f"SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM stg_sales WHERE {_INCONSISTENT}"),
        ("erp_birthdates_valid", f"SELECT DISTINCT bdate FROM stg_demographics WHERE {_BDATE_OUT}"),
        ("fact_dim_connectivity", "SELECT 1 FROM orphans"),
    ]
    parts += [_count(n, q, "test_name", "failures") for n, q in singular]
    return (
        "WITH " + _ORPHANS.strip() + "\nSELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
        + " UNION ALL ".join(parts) + ")"
    )


MODEL_TEST_SUITE_SQL = _model_test_sql()
