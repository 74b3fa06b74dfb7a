"""Streaming loads of the CRM extracts.

Raw records arrive as files in a folder, read with Structured Streaming.

* ``customers_latest_upsert`` keeps the latest raw record per customer
  id; the cleansed customer table is that state passed through the silver
  cleansing.
* ``product_history_merge`` merges each micro-batch into a version history
  keyed by version id and re-derives the validity intervals of the product
  numbers the batch touched; untouched product numbers are carried over.
* ``sales_stream_to_fact`` cleanses order lines and appends them, keyed
  against dimensions built before the stream starts, to the sales fact.

Picking the latest record is associative (a maximum under a total
order), so the customer state never has to be rewritten: each micro-batch
writes only its own latest records as one part keyed by the batch id
(``TableStore.write_part``), and readers take the latest over the parts
after the last compaction and the compacted table. A batch costs what the
batch holds, not what the table holds; the parts are folded into one table,
one row per customer id, at the end of a run and every ``FOLD_EVERY`` batches.

The product history lies in buckets by product number, of which a micro-batch
rewrites those that it touches, with the batch id in the commit marker. Structured Streaming replays the last uncommitted batch
with the same id after a restart; a part or version already committed for
that id is not written again, so every batch takes effect exactly once.
The fact append uses the file sink, whose own metadata log gives
exactly-once output. No result depends on how the stream is cut into
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.history import dedup_latest, next_start_end
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.sources.layers import TableStore, bucket_of
from starwright.sources.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS

CUSTOMER_STATE = ("stream", "customer_latest")
PRODUCT_STATE = ("stream", "product_history")
FOLD_EVERY = 50


def _already_applied(store: TableStore, state: tuple[str, str], batch_id: int) -> bool:
    last = store.last_commit(*state)
    return last is not None and last.get("batch_id") is not None and int(last["batch_id"]) >= batch_id


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- customers ------------------------------------------------------------------------


def merge_customer_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Record one batch of raw customer records: its latest record per
    customer id becomes part ``batch_id`` of the customer state."""
    incoming = batch.filter(F.col("cst_id").isNotNull()).select(*CRM_CUST_INFO.fieldNames())
    store.write_part(dedup_latest(incoming, ["cst_id"], "cst_create_date"), *CUSTOMER_STATE, batch_id)
    if (batch_id + 1) % FOLD_EVERY == 0:
        compact_customers(store)


def latest_customers(store: TableStore) -> DataFrame:
    """The latest raw record per customer id over the compacted table and
    every part committed after it."""
    base = store.last_commit(*CUSTOMER_STATE)
    through = -1 if base is None else int(base["batch_id"])
    records = store.read_parts(*CUSTOMER_STATE, CRM_CUST_INFO, after=through)
    if base is not None:
        records = store.read(*CUSTOMER_STATE).unionByName(records)
    return dedup_latest(records, ["cst_id"], "cst_create_date")


def compact_customers(store: TableStore) -> None:
    """Fold the committed parts into a new compacted customer table."""
    parts = store.part_ids(*CUSTOMER_STATE)
    base = store.last_commit(*CUSTOMER_STATE)
    if not parts or (base is not None and int(base["batch_id"]) >= parts[-1]):
        return
    store.replace(latest_customers(store), *CUSTOMER_STATE, batch_id=parts[-1])


def customers_latest_upsert(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream raw customer files from ``source`` into the latest-record table;
    returns the cleansed customer table after the available files."""
    stream = spark.readStream.schema(CRM_CUST_INFO).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, lambda df, bid: merge_customer_batch(store, df, bid), checkpoint)
    compact_customers(store)
    return latest_customers(store).select(*S.customer_columns())


# -- products ----------------------------------------------------------------------


def merge_product_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw product versions into the version history.

    A version id already stored is replaced by its newest arrival. The
    history lies in buckets by product number; those of the product numbers
    in the batch, and of a version that leaves its product number, are read,
    their end dates derived anew by the silver rule, and written back.
    """
    if _already_applied(store, PRODUCT_STATE, batch_id):
        return
    bucket = bucket_of("product_number")
    incoming = batch.select(*CRM_PRD_INFO.fieldNames(), F.lit(batch_id).cast("long").alias("_arrival"))
    # Newest arrival of a version id within the batch: the greatest row.
    incoming = dedup_latest(incoming, ["prd_id"], "_arrival").withColumn("product_number", C.product_number("prd_key"))
    touched = incoming.withColumn("share", bucket)
    if store.exists(*PRODUCT_STATE):
        known = store.read(*PRODUCT_STATE).drop("valid_to")
        # the newest arrival counts, so a stored version may come in again
        touched = touched.unionByName(known.join(incoming.select("prd_id"), "prd_id", "left_semi").withColumn("share", bucket))

    def merge(stored: DataFrame | None, versions: DataFrame) -> DataFrame:
        if stored is not None:
            versions = versions.unionByName(stored.drop("valid_to"))
        latest = dedup_latest(versions, ["prd_id"], "_arrival")
        end = next_start_end([F.col("product_number")], "prd_start_dt", ["prd_id"])
        return latest.withColumn("valid_to", end).withColumn("share", bucket)

    store.merge_shares(touched, *PRODUCT_STATE, merge, batch_id=batch_id)


def product_history_merge(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream raw product files from ``source`` into the version history;
    returns the history after the available files."""
    stream = spark.readStream.schema(CRM_PRD_INFO).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    _run(stream, lambda df, bid: merge_product_batch(store, df, bid), checkpoint)
    return store.read(*PRODUCT_STATE).select(*S.product_columns())


# -- sales -----------------------------------------------------------------------


def sales_stream_to_fact(
    spark: SparkSession,
    source: str,
    customers_dim: DataFrame,
    products_dim: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    customer_dim_rows: int | None = None,
    product_dim_rows: int | None = None,
) -> DataFrame:
    """Stream raw order-line files from ``source``, cleanse them as silver
    does and append them with surrogate keys to the fact at ``sink``.

    Lines dated before lines already seen are processed like any other:
    no watermark is set and nothing is dropped. The dimensions are static
    DataFrames built before the stream starts; the stream-static left
    joins keep unmatched lines with null keys. Returns the fact as the
    file sink committed it.
    """
    raw = spark.readStream.schema(CRM_SALES_DETAILS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    lines = S.stg_sales(raw).drop("dws_create_date")
    fact = G.fact_sales(lines, customers_dim, products_dim, customer_dim_rows, product_dim_rows)
    query = (
        fact.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
