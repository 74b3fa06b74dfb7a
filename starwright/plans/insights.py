"""Reports over the raw extracts and the silver relations: margins at the
cost of the day, products bought together, cost drift, and what cleansing
and key lookups do to the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.history import as_of_lookup
from starwright.operators.keys import left_join_spread
from starwright.plans import silver as S
from starwright.plans.star import build_star
from starwright.sources.tables import read_raw, read_table

BASKET = 256  # products of an order that are paired in one task at most


def _sum(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


# -- products ---------------------------------------------------------------------


def margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product number and order year, each line at
    the cost of the product version valid on its order date. Lines without a
    version, an amount or a quantity are counted but not costed."""
    lines = sales.select(F.col("sls_prd_key").alias("product_number"), "sls_order_dt", F.col("sls_sales").cast("long").alias("amount"), F.col("sls_quantity").cast("long").alias("units"))
    versions = products.select(F.col("prd_key").alias("product_number"), "prd_id", "prd_start_dt", F.col("prd_cost").cast("long").alias("unit_cost"))
    lines = as_of_lookup(lines, versions, "product_number", "sls_order_dt", "prd_start_dt", "prd_id", ["unit_cost"])
    costed = F.col("found") & F.col("amount").isNotNull() & F.col("units").isNotNull()
    out = lines.groupBy("product_number", F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costed).alias("costed_lines"),
        _sum(F.when(costed, F.col("amount"))).alias("sales"),
        _sum(F.when(costed, F.col("units") * F.coalesce("unit_cost", F.lit(0)))).alias("cost"),
    )
    out = out.withColumn("margin", F.col("sales") - F.col("cost"))
    return out.withColumn("margin_share", F.col("margin") / F.nullif("sales", F.lit(0)))


def product_margin_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Margin per product and order year over the raw tables in ``folder``."""
    return margin_by_year(S.stg_sales(read_table(spark, folder, "crm_sales_details")), S.stg_products(read_table(spark, folder, "crm_prd_info")))


PRODUCT_MARGIN_BY_YEAR_SQL = """
WITH costed AS (
  SELECT s.sls_prd_key, s.sls_order_dt, s.sls_sales, s.sls_quantity,
         v.prd_cost, v.prd_id IS NOT NULL AND s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL AS costed
  FROM stg_sales s
  LEFT JOIN LATERAL (
    SELECT prd_id, prd_cost FROM stg_products p
    WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
    ORDER BY prd_start_dt DESC, prd_id DESC LIMIT 1
  ) v ON true
), summed AS (
  SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
         count(*) AS lines, count(*) FILTER (costed) AS costed_lines,
         CAST(coalesce(sum(sls_sales) FILTER (costed), 0) AS BIGINT) AS sales,
         CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (costed), 0) AS BIGINT) AS cost
  FROM costed GROUP BY ALL
)
SELECT *, sales - cost AS margin, (sales - cost) / nullif(sales, 0) AS margin_share FROM summed
"""


def bought_together(lines: DataFrame, order: str, product: str, basket: int = BASKET) -> DataFrame:
    """Pairs of products that share orders, with how often and how much more
    often than by chance.

    An order is paired within one task if it has at most ``basket`` products.
    The products of a larger one are dealt into blocks, and each two blocks
    meet in a task of their own, so an order of any size is spread out.
    """
    items = lines.select(F.col(order).alias("order"), F.col(product).alias("product")).distinct().checkpoint()
    large = items.groupBy("order").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > basket).checkpoint()
    dealt = left_join_spread(items, large.select("order", F.ceil(F.col("_n") * 2 / basket).cast("int").alias("_blocks")), "order", large.count())
    dealt = dealt.withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64("product"), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    dealt = dealt.select("order", "_block", "product", other)
    cell = dealt.groupBy("order", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"))
    cell = cell.agg(F.collect_list(F.struct("_block", "product")).alias("held")).filter(F.size("held") > 1)
    first = cell.select("_low", "_high", "held", F.explode("held").alias("a"))
    # in a cell of two blocks, pairs within one of them belong to another cell
    partner = F.filter("held", lambda b: (b["product"] > F.col("a.product")) & ((F.col("_low") == F.col("_high")) | (b["_block"] != F.col("a._block"))))
    pairs = first.select(F.col("a.product").alias("product_a"), F.explode(partner).alias("b")).select("product_a", F.col("b.product").alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))

    n_orders = items.select("order").distinct().count()
    counts = items.groupBy("product").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    n_products = counts.count()
    for side in ("a", "b"):
        pairs = left_join_spread(pairs, counts.select(F.col("product").alias(f"product_{side}"), F.col("_n").alias(f"orders_{side}")), f"product_{side}", n_products)
    return pairs.select(
        "product_a", "product_b", "orders", "orders_a", "orders_b",
        (F.col("orders") / F.col("orders_a")).alias("share_a"),
        (F.col("orders") / F.col("orders_b")).alias("share_b"),
        (F.col("orders").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs over all order lines in ``folder``."""
    return bought_together(read_table(spark, folder, "crm_sales_details"), "sls_ord_num", "sls_prd_key")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
     counts AS (SELECT p, count(*) AS n FROM items GROUP BY p),
     pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
               FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       orders / x.n AS share_a, orders / y.n AS share_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT o) FROM items) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN counts x ON x.p = product_a JOIN counts y ON y.p = product_b
"""


def cost_history(products: DataFrame) -> DataFrame:
    """Cost of each product version and its change from the one before."""
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_last(), "prd_id")
    before = F.lag("prd_cost").over(w)
    return products.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        F.row_number().over(w).alias("version"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_cost").alias("cost"),
        before.alias("previous_cost"),
        (F.col("prd_cost").cast("long") - before).alias("cost_change"),
    )


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cost history of the product versions in ``folder``."""
    return cost_history(S.stg_products(read_table(spark, folder, "crm_prd_info")))


PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, prd_key AS product_number, CAST(row_number() OVER w AS INTEGER) AS version, prd_start_dt AS start_date,
       prd_cost AS cost, lag(prd_cost) OVER w AS previous_cost,
       CAST(prd_cost AS BIGINT) - lag(prd_cost) OVER w AS cost_change
FROM stg_products
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt NULLS LAST, prd_id)
"""


# -- what the build does to the data ---------------------------------------------------


def reconcile_sales(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly sales of the raw lines, after amount repair and in the fact, with
    the part that repair changes and the part that repeated dimension rows
    count again. Each side is summed by itself, then both by month."""
    zero = F.lit(0).cast("long")
    month = lambda day: F.trunc(day, "month").alias("order_month")
    repaired = C.repair_sales("sls_sales", "sls_quantity", "sls_price").cast("long")
    lines = raw.select(month(C.parse_int_date("sls_order_dt")), F.col("sls_sales").cast("long").alias("raw"), repaired.alias("repaired"))
    lines = lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("source_lines"), zero.alias("fact_lines"), _sum("raw").alias("source_sales"), _sum("repaired").alias("silver_sales"), zero.alias("gold_sales")
    )
    rows = fact.groupBy(month("order_date")).agg(
        zero.alias("source_lines"), F.count(F.lit(1)).alias("fact_lines"), zero.alias("source_sales"), zero.alias("silver_sales"), _sum(F.col("sales_amount").cast("long")).alias("gold_sales")
    )
    both = lines.unionByName(rows).groupBy("order_month").agg(*[F.sum(c).alias(c) for c in lines.columns if c != "order_month"])
    return both.select("*", (F.col("silver_sales") - F.col("source_sales")).alias("repair_change"), (F.col("gold_sales") - F.col("silver_sales")).alias("multiplied_sales"))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reconciliation of raw lines and sales fact of one build."""
    star = build_star(spark, folder)
    return reconcile_sales(star["crm_sales_details"], star["fact_sales"])


SALES_RECONCILIATION_SQL = """
WITH months AS (
  SELECT date_trunc('month', s.sls_order_dt) AS order_month, count(*) AS source_lines, sum(s.sls_sales) AS silver_sales
  FROM stg_sales s GROUP BY 1
), source AS (
  SELECT date_trunc('month', CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231
                                  THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END) AS order_month,
         sum(sls_sales) AS source_sales
  FROM crm_sales_details GROUP BY 1
), fact AS (
  SELECT date_trunc('month', order_date) AS order_month, count(*) AS fact_lines, sum(sales_amount) AS gold_sales
  FROM fact_sales GROUP BY 1
), joined AS (
  SELECT CAST(m.order_month AS DATE) AS order_month, source_lines, fact_lines, CAST(coalesce(source_sales, 0) AS BIGINT) AS source_sales,
         CAST(coalesce(silver_sales, 0) AS BIGINT) AS silver_sales, CAST(coalesce(gold_sales, 0) AS BIGINT) AS gold_sales
  FROM months m JOIN source s ON m.order_month IS NOT DISTINCT FROM s.order_month JOIN fact f ON m.order_month IS NOT DISTINCT FROM f.order_month
)
SELECT *, silver_sales - source_sales AS repair_change, gold_sales - silver_sales AS multiplied_sales FROM joined
"""

# silver relation -> its raw relation and the columns that cleansing can change
CLEANSED_COLUMNS = {
    "stg_customers": ("crm_cust_info", ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]),
    "stg_products": ("crm_prd_info", ["prd_cost", "prd_line"]),
    "stg_sales": ("crm_sales_details", ["sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_price"]),
    "stg_demographics": ("erp_cust_az12", ["cid", "bdate", "gen"]),
    "stg_locations": ("erp_loc_a101", ["cid", "cntry"]),
    "stg_categories": ("erp_px_cat_g1v2", ["maintenance"]),
}
OUTCOMES = ("kept", "changed", "lost", "filled", "missing")


def _outcome(raw: Column, result: Column, raw_type: str, result_type: str) -> Column:
    """What cleansing made of a value, as one of ``OUTCOMES``."""
    absent = result.isNull() | ((result == "N/A") if result_type == "string" else F.lit(False))
    if raw_type == "int" and result_type == "date":
        result = F.year(result) * 10000 + F.month(result) * 100 + F.day(result)
    return (
        F.when(raw.isNull(), F.when(absent, "missing").otherwise("filled"))
        .when(absent, "lost")
        .when(raw == result, "kept")
        .otherwise("changed")
    )


def impact_of_cleansing(raw: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Per cleansed column, in how many raw rows its value is kept, changed,
    lost, filled or missing. Each raw relation is read once."""
    cleansed = {
        "stg_customers": S.customer_columns(),
        "stg_products": S.product_columns(),
        "stg_sales": S.sales_columns(),
        "stg_demographics": S.demographics_columns(as_of),
        "stg_locations": S.location_columns(),
        "stg_categories": S.category_columns(),
    }
    report = None
    for relation, (source, columns) in CLEANSED_COLUMNS.items():
        rows = raw[source].withColumn("valid_to", F.lit(None).cast("date")) if relation == "stg_products" else raw[source]
        both = rows.select(F.struct(*raw[source].columns).alias("raw"), F.struct(*cleansed[relation]).alias("result"))
        types = {side: {f.name: f.dataType.simpleString() for f in both.schema[side].dataType.fields} for side in ("raw", "result")}
        outcomes = both.select(*[_outcome(F.col(f"raw.{c}"), F.col(f"result.{c}"), types["raw"][c], types["result"][c]).alias(c) for c in columns])
        counts = outcomes.agg(
            F.array(*[F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c) == o).alias(o) for o in OUTCOMES]) for c in columns]).alias("columns")
        ).select(F.inline("columns"))
        report = counts if report is None else report.unionByName(counts)
    return report


def cleansing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Impact of the silver cleansing on the raw tables in ``folder``."""
    return impact_of_cleansing(read_raw(spark, folder))
