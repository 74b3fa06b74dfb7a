"""Which customers will order in the coming half-year, learned from what
customers did in the half-years before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.keys import deal_rows
from starwright.plans import silver as S
from starwright.sources.tables import read_table

HALF_YEAR = 6  # months
LEARNED_PERIODS = 2  # half-years before the predicted one: one of each season
FEATURES = ["orders", "orders_half_year", "orders_year", "since_last", "since_first"]


def customer_periods(sales: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Per customer and period start: habits known on that day, and whether the
    customer ``ordered`` in the half-year from it. Customers without an order
    before the start are left out."""
    lines = sales.filter("sls_order_dt is not null").select(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", F.col("sls_order_dt").alias("day"))
    orders = deal_rows(lines, sales.count(), "customer_id").distinct()
    start, day = F.col("start"), F.col("day")
    past = day < start

    def recent(months: int):
        return F.log1p(F.count_if(past & (day >= F.add_months(start, -months))))

    return (
        orders.withColumn("start", F.explode(F.array(*[F.lit(s) for s in starts])))
        .groupBy("start", "customer_id")
        .agg(
            F.log1p(F.count_if(past)).alias("orders"),
            recent(HALF_YEAR).alias("orders_half_year"),
            recent(2 * HALF_YEAR).alias("orders_year"),
            F.log1p(F.date_diff(start, F.max(F.when(past, day)))).alias("since_last"),
            F.log1p(F.date_diff(start, F.min(F.when(past, day)))).alias("since_first"),
            F.max(~past & (day < F.add_months(start, HALF_YEAR))).alias("ordered"),
        )
        .filter("orders > 0")
    )


def predict_orders(sales: DataFrame, start: dt.date) -> DataFrame:
    """Each customer's chance to order in the half-year from ``start``, the first
    day of a month, beside whether it happened.

    The model sees the periods before ``start`` only, so later lines change no
    probability. Without any customer in those periods it is 0.5 for all.
    """
    starts = [_months_before(start, k * HALF_YEAR) for k in range(LEARNED_PERIODS + 1)]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(customer_periods(sales, starts)).checkpoint()
    known, now = rows.filter(F.col("start") < start), rows.filter(F.col("start") == start)
    if known.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), "ordered")
    model = LogisticRegression(regParam=0.001).fit(known.select("features", F.col("ordered").cast("double").alias("label")))
    # the fitted model as an expression of the columns
    odds = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("probability"), "ordered")


def _months_before(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(years, month + 1, day.day)


def order_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Chances to order in the second half of 2025, from the order lines in ``folder``."""
    return predict_orders(S.stg_sales(read_table(spark, folder, "crm_sales_details")), dt.date(2025, 7, 1))
