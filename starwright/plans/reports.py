"""Analytical reports over the star schema.

Every report reads the fact and the dimensions of one build, so surrogate
keys agree. Fact-to-dimension joins carry only the dimension columns a
report needs and go through ``attach``, which broadcasts a dimension only
when its counted size is bounded; aggregations are hash aggregates with a
partial step before the shuffle, so a customer holding a large share of
all lines is pre-summed on every map task instead of landing whole in one.
Distinct counts per group (orders per customer, say) are computed by
first grouping on (group, order) and then counting, which Spark plans as a
two-level aggregate with partial aggregation at both levels.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.keys import deal_rows, left_join_spread, small_enough
from starwright.plans import gold as G
from starwright.plans.star import build_star


def attach(fact: DataFrame, dim: DataFrame, key: str, columns: list[str], dim_rows: int | None = None) -> DataFrame:
    """Left-join the named dimension columns onto the fact by surrogate key.

    Surrogate keys are unique in their dimension, so no fact row multiplies.
    """
    d = dim.select(F.col(key).alias("_at_key"), *columns)
    if small_enough(d, dim_rows):
        d = F.broadcast(d)
    return fact.join(d, fact[key] == d["_at_key"], "left").drop("_at_key")


def _long_sum(c: str):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0).cast("long"))


# -- wide read -------------------------------------------------------------------


def sales_wide(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_rows: int | None = None,
    product_rows: int | None = None,
) -> DataFrame:
    """Every fact line with customer and product attributes attached."""
    w = attach(fact, customers, "customer_key", ["customer_number", "country", "gender"], customer_rows)
    w = attach(
        w, products, "product_key",
        ["product_number", "product_name", "category", "subcategory", "product_line"], product_rows,
    )
    return w.select(
        *G.FACT_COLUMNS,
        "customer_number", "country", "gender",
        "product_number", "product_name", "category", "subcategory", "product_line",
    )


def gold_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of one build with its dimension attributes attached."""
    s = build_star(spark, folder)
    return sales_wide(
        s["fact_sales"], s["dim_customers"], s["dim_products"], s.rows("dim_customers"), s.rows("dim_products")
    )


# -- per order / per customer / per product -------------------------------------------


def orders_rollup(fact: DataFrame, rows: int = 0) -> DataFrame:
    """One row per order number: lines, distinct products, units, amount,
    smallest customer key, order date, last ship date and days to ship.
    The number of ``rows``, if given, keeps the tasks of a large fact small."""
    g = deal_rows(fact, rows, "order_number").groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("products"),
        _long_sum("quantity").alias("quantity"),
        _long_sum("sales_amount").alias("sales"),
        F.min("customer_key").alias("customer_key"),
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_ship_date"),
    )
    return g.select(
        "order_number", "lines", "products", "quantity", "sales", "customer_key", "order_date",
        "last_ship_date", F.datediff("last_ship_date", "order_date").alias("days_to_ship"),
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact rolled up to one row per order number."""
    star = build_star(spark, folder)
    return orders_rollup(star["fact_sales"], star["stg_sales"].count())


def customer_rollup(fact: DataFrame, customers: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """One row per customer dimension row with its order history."""
    per_order = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_number")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            _long_sum("quantity").alias("_qty"),
            _long_sum("sales_amount").alias("_sales"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_qty").alias("quantity"),
        F.sum("_sales").alias("sales"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    d = customers.select("customer_key", "customer_number")
    j = d.join(per_customer, "customer_key", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "customer_key",
        "customer_number",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("quantity", zero).alias("quantity"),
        F.coalesce("sales", zero).alias("sales"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Order history of every customer dimension row, as of 2026-01-01."""
    s = build_star(spark, folder)
    return customer_rollup(s["fact_sales"], s["dim_customers"])


def product_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product dimension row with its sales."""
    per_product = (
        fact.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _long_sum("quantity").alias("quantity"),
            _long_sum("sales_amount").alias("sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    d = products.select("product_key", "product_number")
    j = d.join(per_product, "product_key", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "product_key",
        "product_number",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("quantity", zero).alias("quantity"),
        F.coalesce("sales", zero).alias("sales"),
        "first_order_date",
        "last_order_date",
    )


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every current product of the product dimension."""
    s = build_star(spark, folder)
    return product_rollup(s["fact_sales"], s["dim_products"])


def top_customers_by_sales(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer keys with the highest total sales (ties: smaller key).

    The ranking runs over one row per customer after aggregation, and
    ``orderBy().limit(k)`` plans as a top-k that keeps only k rows per task.
    """
    per_order = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_number")
        .agg(F.sum(F.col("sales_amount").cast("long")).alias("_sales"))
    )
    totals = per_order.groupBy("customer_key").agg(
        _long_sum("_sales").alias("total_sales"), F.count(F.lit(1)).alias("orders")
    )
    top = totals.orderBy(F.col("total_sales").desc(), F.col("customer_key").asc()).limit(k)
    # k rows travel to the dimension, which is not shuffled
    named = customers.select("customer_key", "customer_number").join(F.broadcast(top), "customer_key")
    w = Window.orderBy(F.col("total_sales").desc(), F.col("customer_key").asc())
    return named.select(
        F.row_number().over(w).alias("rank"), "customer_key", "customer_number", "total_sales", "orders"
    )


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest total sales."""
    s = build_star(spark, folder)
    return top_customers_by_sales(s["fact_sales"], s["dim_customers"])


# -- time series and breakdowns -------------------------------------------------------


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly sales from the first to the last order month, gap months
    included, with month-over-month change and running total.

    The months are aggregated first, in one pass over the fact; each is then
    followed by the empty months up to the next one. The windows work on one
    row per month, so they are bounded by the calendar, not by the data.
    """
    dated = fact.filter(F.col("order_date").isNotNull()).withColumn("order_month", F.trunc("order_date", "month"))
    per_month = dated.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        _long_sum("sales_amount").alias("sales"),
    )
    w = Window.orderBy("order_month")
    until = F.coalesce(F.add_months(F.lead("order_month").over(w), -1), F.col("order_month"))
    months = per_month.withColumn("_until", until).withColumn(
        "_month", F.explode(F.sequence("order_month", "_until", F.expr("INTERVAL 1 MONTH")))
    )
    zero = F.lit(0).cast("long")
    full = months.select(
        F.col("_month").alias("order_month"),
        *[
            F.when(F.col("_month") == F.col("order_month"), F.col(c)).otherwise(zero).alias(c)
            for c in ("lines", "orders", "customers", "sales")
        ],
    )
    prev = F.lag("sales").over(w)
    return full.select(
        "order_month", "lines", "orders", "customers", "sales",
        prev.alias("prev_month_sales"),
        (F.col("sales") - prev).alias("sales_change"),
        F.sum("sales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_sales"),
    )


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales series of the star schema."""
    return monthly_trend(build_star(spark, folder)["fact_sales"])


def age_years(birthdate, as_of) -> "F.Column":
    """Whole years from ``birthdate`` to ``as_of``; a birthday on ``as_of``
    counts as reached, a 29 February birthday is reached on 1 March in
    non-leap years."""
    b = F.col(birthdate) if isinstance(birthdate, str) else birthdate
    a = F.lit(as_of) if not hasattr(as_of, "alias") else as_of
    years = F.year(a) - F.year(b)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return years - F.when(before_birthday, 1).otherwise(0)


def age_band(age) -> "F.Column":
    """'unknown' for a null age, else 'under 30', '30-39', '40-49', '50-59'
    or '60 and over'."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 30, "under 30")
        .when(age < 40, "30-39")
        .when(age < 50, "40-49")
        .when(age < 60, "50-59")
        .otherwise("60 and over")
    )


def segment_customers(customers: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension rows counted by country, gender and age band."""
    banded = customers.select("country", "gender", "customer_id", age_band(age_years("birthdate", as_of)).alias("age_band"))
    return banded.groupBy("country", "gender", "age_band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts by country, gender and age band as of 2026-01-01."""
    return segment_customers(build_star(spark, folder)["dim_customers"])


def sales_by_line_and_year(fact: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Units and sales by product line and order year, with each line's
    share of its year's sales."""
    f = attach(fact, products, "product_key", ["product_line"], product_rows)
    g = f.groupBy("product_line", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        _long_sum("quantity").alias("quantity"),
        _long_sum("sales_amount").alias("sales"),
    )
    year_total = F.sum("sales").over(Window.partitionBy("order_year"))
    return g.select(
        "product_line", "order_year", "lines", "quantity", "sales",
        (F.col("sales") / F.nullif(year_total, F.lit(0))).cast("double").alias("year_share"),
    )


def sales_by_product_line_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by product line and order year with yearly shares."""
    s = build_star(spark, folder)
    return sales_by_line_and_year(s["fact_sales"], s["dim_products"], s.rows("dim_products"))


def sales_by_country_and_year(fact: DataFrame, customers: DataFrame, customer_rows: int | None = None, rows: int = 0) -> DataFrame:
    """Lines, orders, units and sales by customer country and order year.
    The number of ``rows``, if given, keeps the tasks of a large fact small."""
    f = left_join_spread(fact, customers.select("customer_key", "country"), "customer_key", customer_rows).withColumn("order_year", F.year("order_date"))
    per_order = deal_rows(f, rows, "order_number").groupBy("country", "order_year", "order_number").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast("long")).alias("_qty"),
        F.sum(F.col("sales_amount").cast("long")).alias("_sales"),
    )
    return per_order.groupBy("country", "order_year").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_qty").alias("quantity"),
        F.sum("_sales").alias("sales"),
    )


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by customer country and order year."""
    s = build_star(spark, folder)
    return sales_by_country_and_year(s["fact_sales"], s["dim_customers"], s.rows("dim_customers"), s["stg_sales"].count())


def sales_by_category_and_month(fact: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Lines, units and sales by product category and order month."""
    f = attach(fact, products, "product_key", ["category"], product_rows)
    return f.groupBy("category", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(F.col("sales_amount").cast("long")).alias("sales"),
    )


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by product category and order month."""
    s = build_star(spark, folder)
    return sales_by_category_and_month(s["fact_sales"], s["dim_products"], s.rows("dim_products"))


# Reference SQL (DuckDB dialect), written over the star schema's CTEs.

GOLD_SALES_WIDE_SQL = """
SELECT f.*, c.customer_number, c.country, c.gender,
       p.product_number, p.product_name, p.category, p.subcategory, p.product_line
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

ORDER_SUMMARY_SQL = """
SELECT order_number, count(*) AS lines, count(DISTINCT product_key) AS products,
  coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales,
  min(customer_key) AS customer_key, min(order_date) AS order_date,
  max(shipping_date) AS last_ship_date,
  CAST(max(shipping_date) - min(order_date) AS INTEGER) AS days_to_ship
FROM fact_sales GROUP BY order_number
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_key, c.customer_number,
  count(DISTINCT f.order_number) AS orders, count(f.order_number) AS lines,
  coalesce(sum(f.quantity), 0)::BIGINT AS quantity, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales,
  min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
  CAST(DATE '2026-01-01' - max(f.order_date) AS INTEGER) AS recency_days
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_number
"""

PRODUCT_SALES_SUMMARY_SQL = """
SELECT p.product_key, p.product_number, count(f.order_number) AS lines,
  coalesce(sum(f.quantity), 0)::BIGINT AS quantity, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales,
  min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_number
"""

TOP_CUSTOMERS_SQL = """
SELECT * FROM (
WITH t AS (
  SELECT customer_key, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
         count(DISTINCT order_number) AS orders
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_key ASC) AS INTEGER) AS rank, *
  FROM t)
SELECT r.rank, r.customer_key, c.customer_number, r.total_sales, r.orders
FROM r LEFT JOIN dim_customers c ON c.customer_key = r.customer_key
WHERE r.rank <= 10)
"""

MONTHLY_SALES_TREND_SQL = """
SELECT * FROM (
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
    count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH)) AS DATE) AS order_month
  FROM m HAVING count(*) > 0),
full_m AS (
  SELECT s.order_month, coalesce(m.lines, 0) AS lines, coalesce(m.orders, 0) AS orders,
    coalesce(m.customers, 0) AS customers, coalesce(m.sales, 0)::BIGINT AS sales
  FROM spine s LEFT JOIN m ON s.order_month = m.order_month)
SELECT order_month, lines, orders, customers, sales,
  lag(sales) OVER (ORDER BY order_month) AS prev_month_sales,
  sales - lag(sales) OVER (ORDER BY order_month) AS sales_change,
  sum(sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_sales
FROM full_m)
"""

CUSTOMER_SEGMENTS_SQL = """
SELECT country, gender, age_band, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM (
  SELECT country, gender, customer_id,
    CASE WHEN birthdate IS NULL THEN 'unknown'
         WHEN age < 30 THEN 'under 30' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
         WHEN age < 60 THEN '50-59' ELSE '60 and over' END AS age_band
  FROM (SELECT *, 2026 - year(birthdate)
          - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1 AND day(birthdate) > 1) THEN 1 ELSE 0 END AS age
        FROM dim_customers))
GROUP BY country, gender, age_band
"""

SALES_BY_PRODUCT_LINE_YEAR_SQL = """
SELECT product_line, order_year, lines, quantity, sales,
  CAST(sales AS DOUBLE) / nullif(sum(sales) OVER (PARTITION BY order_year), 0) AS year_share
FROM (
  SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS lines,
    coalesce(sum(f.quantity), 0)::BIGINT AS quantity, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1, 2)
"""

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS lines,
  count(DISTINCT f.order_number) AS orders, sum(f.quantity)::BIGINT AS quantity,
  sum(f.sales_amount)::BIGINT AS sales
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_MONTH_SQL = """
SELECT p.category, date_trunc('month', f.order_date)::DATE AS order_month, count(*) AS lines,
  sum(f.quantity)::BIGINT AS quantity, sum(f.sales_amount)::BIGINT AS sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
"""


# -- cohorts -----------------------------------------------------------------------


def _customer_days(fact: DataFrame, customers: DataFrame, customer_rows: int | None) -> DataFrame:
    """Distinct (customer_id, order_date); a customer whose ERP rows repeat
    has several keys and counts once."""
    days = fact.select("customer_key", "order_date").where("customer_key is not null and order_date is not null").distinct()
    return attach(days, customers, "customer_key", ["customer_id"], customer_rows).where("customer_id is not null").select("customer_id", "order_date").distinct()


def cohort_retention(fact: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Monthly customer cohorts and how many of them order again.

    A customer's cohort is the month of its first dated order. For
    every cohort and every month offset from 0 (the cohort month) to the
    last month with any order at all: cohort_customers, the
    customers active in that month (at least one dated fact line) and
    their share of the cohort. Lines without a customer key or an order
    date are left out. The distinct (customer, month) pairs are reduced
    before the shuffle, the first month comes from a window per customer
    over those pairs, and the rest are small aggregates per cohort and month.
    """
    days = _customer_days(fact, customers, customer_rows)
    months = days.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    # after the distinct a customer has at most one row per calendar month,
    # so the window per customer is small even for the busiest customer
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    active = months.select(
        first_month.alias("cohort_month"),
        F.months_between("order_month", first_month).cast("int").alias("month_offset"),
        "customer_id",
    )
    per_cell = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter(F.col("month_offset") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_customers")
    )
    # one row per cohort, so this window holds as many rows as there are months
    last_month = F.max("_last").over(Window.partitionBy(F.lit(0)))
    spine = per_cell.groupBy("cohort_month").agg(F.max(F.add_months("cohort_month", F.col("month_offset"))).alias("_last")).select(
        "cohort_month", F.months_between(last_month, "cohort_month").cast("int").alias("_months")
    ).select("cohort_month", F.explode(F.sequence(F.lit(0), F.col("_months"))).alias("month_offset"))
    full = spine.join(per_cell, ["cohort_month", "month_offset"], "left").join(sizes, "cohort_month")
    active_n = F.coalesce(F.col("active_customers"), F.lit(0).cast("long"))
    return full.select(
        "cohort_month", "month_offset", "cohort_customers", active_n.alias("active_customers"),
        (active_n / F.col("cohort_customers")).cast("double").alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of the customers in the sales fact."""
    s = build_star(spark, folder)
    return cohort_retention(s["fact_sales"], s["dim_customers"], s.rows("dim_customers"))


# -- repeat purchases --------------------------------------------------------------

# Bands of days between consecutive order days of a customer: label and the
# first day of each band, in ascending order (the last band is open-ended).
GAP_BANDS = [("1-30", 1), ("31-90", 31), ("91-180", 91), ("181-365", 181), ("366+", 366)]


def _gap_band(days):
    label = F.lit(GAP_BANDS[-1][0])
    floor = F.lit(GAP_BANDS[-1][1])
    for (name, start), (_, nxt) in reversed(list(zip(GAP_BANDS, GAP_BANDS[1:]))):
        label = F.when(days < nxt, F.lit(name)).otherwise(label)
        floor = F.when(days < nxt, F.lit(start)).otherwise(floor)
    return label, floor


def repeat_purchase_gaps(fact: DataFrame, customers: DataFrame, customer_rows: int | None = None) -> DataFrame:
    """Days between consecutive order days of each customer, banded per country.

    A customer's order days are the distinct dates of its dated fact lines;
    each day after the first gives one gap, the days since the previous
    order day. Gaps are grouped by the customer's country (the first in
    alphabetical order if ERP rows name several) and by band (GAP_BANDS): gaps,
    customers with at least one gap in the band, average, shortest and
    longest gap, and the band's share of the country's gaps.

    The (customer, day) pairs are made distinct before the window, so the
    window per customer holds at most one row per calendar day even for a
    customer with a large share of all lines; the country is attached to
    the gaps, not the lines, and the aggregates are partial before the
    shuffle.
    """
    days = _customer_days(fact, customers, customer_rows)
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = (
        days.select("customer_id", F.datediff("order_date", prev).alias("gap_days"))
        .filter(F.col("gap_days").isNotNull())
    )
    label, floor = _gap_band(F.col("gap_days"))
    banded = attach(gaps, countries, "customer_id", ["country"], customer_rows).select(
        "country", label.alias("gap_band"), floor.alias("band_floor_days"), "customer_id", "gap_days"
    )
    per_customer = banded.groupBy("country", "gap_band", "band_floor_days", "customer_id").agg(
        F.count(F.lit(1)).alias("_gaps"),
        F.sum("gap_days").alias("_days"),
        F.min("gap_days").alias("_min"),
        F.max("gap_days").alias("_max"),
    )
    per_band = per_customer.groupBy("country", "gap_band", "band_floor_days").agg(
        F.sum("_gaps").alias("gaps"),
        F.count(F.lit(1)).alias("customers"),
        (F.sum("_days") / F.sum("_gaps")).alias("avg_gap_days"),
        F.min("_min").alias("min_gap_days"),
        F.max("_max").alias("max_gap_days"),
    )
    # one row per country and band, so this window is at most five rows wide
    country_gaps = F.sum("gaps").over(Window.partitionBy("country"))
    return per_band.withColumn("share_of_country_gaps", (F.col("gaps") / country_gaps).cast("double"))


def customer_repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between repeat purchases of customers, banded per country."""
    s = build_star(spark, folder)
    return repeat_purchase_gaps(s["fact_sales"], s["dim_customers"], s.rows("dim_customers"))


CUSTOMER_COHORT_RETENTION_SQL = """
SELECT * FROM (
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month
  FROM fact_sales JOIN dim_customers USING (customer_key) WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY customer_id),
a AS (
  SELECT f.cohort_month,
    CAST((year(m.order_month) - year(f.cohort_month)) * 12 + month(m.order_month) - month(f.cohort_month) AS INTEGER)
      AS month_offset,
    count(*) AS active_customers
  FROM m JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY 1),
spine AS (
  SELECT cohort_month, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(order_month) FROM m)) + 1)) AS INTEGER) AS month_offset
  FROM s)
SELECT spine.cohort_month, spine.month_offset, s.cohort_customers,
  coalesce(a.active_customers, 0) AS active_customers,
  coalesce(a.active_customers, 0) / s.cohort_customers AS retention
FROM spine JOIN s USING (cohort_month)
LEFT JOIN a ON a.cohort_month = spine.cohort_month AND a.month_offset = spine.month_offset)
"""

CUSTOMER_REPEAT_PURCHASE_GAPS_SQL = """
SELECT * FROM (
WITH d AS (
  SELECT DISTINCT customer_id, order_date FROM fact_sales JOIN dim_customers USING (customer_key)
  WHERE order_date IS NOT NULL),
g AS (
  SELECT customer_id,
    datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap_days
  FROM d),
b AS (
  SELECT c.country, g.customer_id, g.gap_days,
    CASE WHEN gap_days <= 30 THEN '1-30' WHEN gap_days <= 90 THEN '31-90' WHEN gap_days <= 180 THEN '91-180'
         WHEN gap_days <= 365 THEN '181-365' ELSE '366+' END AS gap_band,
    CASE WHEN gap_days <= 30 THEN 1 WHEN gap_days <= 90 THEN 31 WHEN gap_days <= 180 THEN 91
         WHEN gap_days <= 365 THEN 181 ELSE 366 END AS band_floor_days
  FROM g JOIN (SELECT customer_id, min(country) AS country FROM dim_customers GROUP BY customer_id) c USING (customer_id)
  WHERE g.gap_days IS NOT NULL)
SELECT country, gap_band, band_floor_days, count(*) AS gaps, count(DISTINCT customer_id) AS customers,
  avg(gap_days) AS avg_gap_days, min(gap_days) AS min_gap_days, max(gap_days) AS max_gap_days,
  count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_of_country_gaps
FROM b GROUP BY country, gap_band, band_floor_days)
"""
