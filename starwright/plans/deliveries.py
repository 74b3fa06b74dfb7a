"""Keep the warehouse up to date with deliveries of new raw rows.

``apply_delivery`` brings silver and gold to what a full load of all
deliveries so far would give, but reads and writes only what a delivery
changes:

* order lines and ERP rows are cleansed one by one, so each delivery adds
  shares of its own;
* customers and product versions lie in buckets by key, of which those with
  new records are merged again;
* dimension rows keep their surrogate keys, new ones are numbered on;
* fact rows are written for the new lines, and for those earlier shares in
  which a line's customer or product got other dimension rows.

A share of order lines holds one order year of one delivery. The gold
relations and the list of applied deliveries become visible in one step;
a delivery that stopped half-way is applied again under its name, and the
relations it finished are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions import clean as C
from starwright.operators.history import dedup_latest
from starwright.operators.keys import carry_keys, small_enough, surrogate_key
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.plans.load import GOLD_RELATIONS, STAR
from starwright.sources.layers import TableStore, bucket_of
from starwright.sources.schemas import BRONZE_SCHEMAS, CRM_CUST_INFO, CRM_PRD_INFO

RECORD = "_record"  # the raw record behind a cleansed row, to merge later ones with
DIMENSION_KEYS = {"dim_customers": ("customer_id", "customer_key"), "dim_products": ("product_number", "product_key")}


def _raw_records(stored: DataFrame | None, incoming: DataFrame, load_ts) -> DataFrame:
    """Stored and new raw records, each with the time of its load."""
    records = incoming.withColumn("dws_create_date", S.load_ts_col(load_ts))
    return records if stored is None else records.unionByName(stored.select(f"{RECORD}.*", "dws_create_date"))


def _merge_silver(store: TableStore, extracts: dict[str, DataFrame], delivery: str, number: str, as_of, load_ts) -> None:
    def customers(stored, incoming):
        latest = dedup_latest(_raw_records(stored, incoming, load_ts), ["cst_id"], "cst_create_date")
        record = F.struct(*CRM_CUST_INFO.fieldNames()).alias(RECORD)
        return latest.select(*S.customer_columns(), "dws_create_date", record, bucket_of("cst_id").alias("share"))

    def products(stored, incoming):
        versions = S.product_intervals(_raw_records(stored, incoming, load_ts))
        record = F.struct(*CRM_PRD_INFO.fieldNames()).alias(RECORD)
        return versions.select(*S.product_columns(), "dws_create_date", record, bucket_of("product_number").alias("share"))

    def raw(name: str) -> DataFrame:
        columns = BRONZE_SCHEMAS[name].fieldNames()
        return extracts[name].select(*columns) if name in extracts else store.spark.createDataFrame([], BRONZE_SCHEMAS[name])

    def added(df: DataFrame):
        return lambda name: store.replace_shares(df.withColumn("share", F.lit(number)), "silver", name, run_id=delivery, mixed=True)

    numbered = raw("crm_prd_info").withColumn("product_number", C.product_number("prd_key"))
    lines = S.stg_sales(raw("crm_sales_details"), load_ts)
    year = F.coalesce(F.year("sls_order_dt").cast("string"), F.lit("none"))
    steps = {
        "stg_customers": lambda name: store.merge_shares(
            raw("crm_cust_info").filter("cst_id is not null").withColumn("share", bucket_of("cst_id")), "silver", name, customers, run_id=delivery
        ),
        "stg_products": lambda name: store.merge_shares(
            numbered.withColumn("share", bucket_of("product_number")).drop("product_number"), "silver", name, products, run_id=delivery
        ),
        "stg_sales": lambda name: store.replace_shares(
            lines.withColumn("share", F.concat(F.lit(f"{number}-"), year)), "silver", name, run_id=delivery, mixed=True
        ),
        "stg_demographics": added(S.stg_demographics(raw("erp_cust_az12"), as_of, load_ts)),
        "stg_locations": added(S.stg_locations(raw("erp_loc_a101"), load_ts)),
        "stg_categories": added(S.stg_categories(raw("erp_px_cat_g1v2"), load_ts)),
    }
    for name, step in steps.items():
        if (store.last_commit("silver", name) or {}).get("run_id") != delivery:
            step(name)


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    """The six silver relations after the deliveries so far."""
    return {name: store.read("silver", name).drop(RECORD) for name in S.SILVER_RELATIONS}


def _merge_dimension(store: TableStore, name: str, rows: DataFrame, delivery: str) -> int:
    """Write a dimension whose known rows keep their keys; returns its rows."""
    done = store.last_commit("gold", name)
    if done is None or done["run_id"] != delivery:
        id_col, key = DIMENSION_KEYS[name]
        before = store.group_commits("gold", STAR).get(name)
        last = before["last_key"] if before else 0
        if before:
            keyed = carry_keys(rows, store.read_group("gold", STAR)[name], id_col, key, last).select(key, *rows.columns)
        else:
            keyed = surrogate_key(rows, [F.col(c).asc_nulls_first() for c in rows.columns], key)
        # keys of rows that are gone are not given again
        done = store.replace_observed(keyed, "gold", name, {"last_key": F.greatest(F.max(key), F.lit(last))}, run_id=delivery)
    return int(done["rows"])


def _moved_shares(store: TableStore, name: str, line_col: str, shares: list[str]) -> set[str]:
    """Those of ``shares`` with lines whose dimension rows are not those published."""
    id_col, key = DIMENSION_KEYS[name]
    new, old = (df.select(id_col, key) for df in (store.read("gold", name), store.read_group("gold", STAR)[name]))
    moved = new.exceptAll(old).unionByName(old.exceptAll(new)).select(F.col(id_col).alias(line_col)).distinct().checkpoint()
    if small_enough(moved, moved.count()):
        moved = F.broadcast(moved)
    lines = store.read_shares("silver", "stg_sales", shares).select("share", line_col)
    return {r[0] for r in lines.join(moved, line_col, "left_semi").select("share").distinct().collect()}


def apply_delivery(store: TableStore, delivery: str, extracts: dict[str, DataFrame], as_of=C.DEFAULT_AS_OF, load_ts=None) -> bool:
    """Add the raw rows of ``extracts`` (by bronze relation; absent ones bring
    nothing) to the warehouse. ``delivery`` names them: applied before, it
    changes nothing and False is returned. Rows repeated within a delivery
    stay. Rows are stamped with ``load_ts``, or with the time when the
    delivery was first begun.
    """
    applied = (store.last_commit("gold", STAR) or {}).get("deliveries", [])
    if delivery in applied:
        return False
    begun = {(store.last_commit("silver", n) or {"run_id": delivery})["run_id"] for n in S.SILVER_RELATIONS} - {delivery, *applied}
    if begun:
        raise RuntimeError(f"delivery {begun.pop()} is unfinished; apply it first")
    number = f"{len(applied):06d}"
    _merge_silver(store, extracts, delivery, number, as_of, load_ts or store.run_started(delivery))

    silver = read_silver(store)
    n_customers = _merge_dimension(
        store, "dim_customers", G.customer_rows(silver["stg_customers"], silver["stg_demographics"], silver["stg_locations"]), delivery
    )
    n_products = _merge_dimension(store, "dim_products", G.product_rows(silver["stg_products"], silver["stg_categories"]), delivery)

    if (store.last_commit("gold", "fact_sales") or {}).get("run_id") != delivery:
        shares = list(store.last_commit("silver", "stg_sales")["shares"])
        due = {s for s in shares if s.startswith(number)}
        if applied:
            earlier = [s for s in shares if s not in due]
            due |= _moved_shares(store, "dim_customers", "sls_cust_id", earlier) | _moved_shares(store, "dim_products", "sls_prd_key", earlier)
        lines = store.read_shares("silver", "stg_sales", sorted(due))
        dims = (store.read("gold", n) for n in DIMENSION_KEYS)
        fact = G.fact_sales(lines, *dims, n_customers, n_products, carry=("share",))
        store.replace_shares(fact, "gold", "fact_sales", sorted(due), run_id=delivery, mixed=True)
    store.publish("gold", STAR, GOLD_RELATIONS, run_id=delivery, deliveries=[*applied, delivery])
    return True


def row_counts(store: TableStore) -> dict[str, int]:
    """Rows of the nine silver and gold relations."""
    return {n: df.count() for n, df in {**read_silver(store), **store.read_group("gold", STAR)}.items()}
