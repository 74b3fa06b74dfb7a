"""A trusted sales table: order lines that fail a sales check are held back
in a quarantine, each with every reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starwright.operators.keys import left_join_spread
from starwright.plans import silver as S
from starwright.plans.load import warehouse_store
from starwright.sources.layers import TableStore
from starwright.sources.tables import read_table

LAYER, RELATION, VERDICT = "checked", "sales", "_verdict"


def _mark_known(lines: DataFrame, known: DataFrame, key: str, name: str, counted: DataFrame) -> DataFrame:
    keys = known.filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True)).checkpoint()
    return left_join_spread(lines, keys, key, keys.count(), counted)


def judge_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order lines with ``reasons``: the names of the rules that a line
    fails, joined by commas, or null for a sound line.

    ``amount``: amount, quantity and price are positive and fit each other.
    ``date``: no order after its shipping or due date. ``customer`` and
    ``product``: both are known in silver, compared exactly.
    """
    lines = _mark_known(sales.drop("dws_create_date"), customers.select(F.col("cst_id").alias("sls_cust_id")), "sls_cust_id", "_customer", sales)
    lines = _mark_known(lines, products.select(F.col("prd_key").alias("sls_prd_key")), "sls_prd_key", "_product", sales)
    amount, units, price = (F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    sound = {
        "amount": (amount > 0) & (units > 0) & (price > 0) & (amount == units * price),
        "date": F.coalesce(F.col("sls_order_dt") <= F.col("sls_ship_dt"), F.lit(True)) & F.coalesce(F.col("sls_order_dt") <= F.col("sls_due_dt"), F.lit(True)),
        "customer": F.col("_customer"),
        "product": F.col("_product"),
    }
    failed = F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in sound.items()])
    return lines.withColumn("reasons", F.nullif(failed, F.lit(""))).drop("_customer", "_product")


def check_sales(store: TableStore, sales: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Write the trusted lines and the quarantine. Both are replaced in one
    step, so a line whose customer or product has arrived since is released,
    and no reader finds a line in both tables or in neither."""
    judged = judge_sales(sales, customers, products)
    verdict = F.when(F.col("reasons").isNull(), "trusted").otherwise("quarantined")
    store.replace_observed(judged.withColumn(VERDICT, verdict), LAYER, RELATION, {"held": F.count("reasons")}, partition_by=(VERDICT,))


def _read(store: TableStore, sales: DataFrame, verdict: str) -> DataFrame:
    lines = sales.drop("dws_create_date").schema.fields
    # by a given schema: a table without lines leaves no file to take it from
    schema = StructType([*lines, *[StructField(c, StringType()) for c in ("reasons", VERDICT)]])
    return store.read(LAYER, RELATION, schema).filter(F.col(VERDICT) == verdict).drop(VERDICT)


def trusted_sales(store: TableStore, sales: DataFrame) -> DataFrame:
    """The sound lines, in the columns of ``sales``."""
    return _read(store, sales, "trusted").drop("reasons")


def quarantined_sales(store: TableStore, sales: DataFrame) -> DataFrame:
    """The lines held back, in the columns of ``sales``, with their reasons."""
    return _read(store, sales, "quarantined")


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Check the order lines of the raw tables in ``folder``, write both tables
    to a fresh store and return the quarantine."""
    store, sales = warehouse_store(spark), S.stg_sales(read_table(spark, folder, "crm_sales_details"))
    check_sales(store, sales, S.stg_customers(read_table(spark, folder, "crm_cust_info")), S.stg_products(read_table(spark, folder, "crm_prd_info")))
    return quarantined_sales(store, sales)


SALES_QUARANTINE_SQL = """
WITH judged AS (
  SELECT s.* EXCLUDE (dws_create_date), concat_ws(',',
    CASE WHEN least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
              AND sls_price IS NOT NULL AND sls_sales = CAST(sls_quantity AS BIGINT) * sls_price THEN NULL ELSE 'amount' END,
    CASE WHEN sls_order_dt > least(sls_ship_dt, sls_due_dt) THEN 'date' END,
    CASE WHEN NOT EXISTS (FROM stg_customers c WHERE c.cst_id = s.sls_cust_id) THEN 'customer' END,
    CASE WHEN NOT EXISTS (FROM stg_products p WHERE p.prd_key = s.sls_prd_key) THEN 'product' END) AS reasons
  FROM stg_sales s
)
SELECT * FROM judged WHERE reasons <> ''
"""
