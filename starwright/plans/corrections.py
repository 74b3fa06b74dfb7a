"""Replace one year's order lines throughout a loaded warehouse.

When a source sends a year again, only that year's lines are written anew, in
bronze, silver and gold; the stored files of all other years stay as they are.
For that the three sales relations count as dealt by order year
(``deal_by_year``, once after a full load); a year that was replaced is left
out when the files of the full load are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.plans.load import GOLD_RELATIONS, LOAD_STATUS, STAR, bronze_lines
from starwright.sources.layers import TableStore
from starwright.sources.schemas import BRONZE_SCHEMAS

RAW, SILVER, FACT = ("bronze", "crm_sales_details"), ("silver", "stg_sales"), ("gold", "fact_sales")

# The order year of a stored line, by the rule of ``clean.parse_int_date`` for raw lines.
YEAR_SHARE = {
    RAW: """CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 AND sls_order_dt DIV 100 % 100 BETWEEN 1 AND 12 THEN
        CASE WHEN sls_order_dt % 100 BETWEEN 1 AND day(last_day(make_date(int(sls_order_dt DIV 10000), int(sls_order_dt DIV 100 % 100), 1)))
        THEN string(sls_order_dt DIV 10000) ELSE 'none' END ELSE 'none' END""",
    SILVER: "coalesce(string(year(sls_order_dt)), 'none')",
    FACT: "coalesce(string(year(order_date)), 'none')",
}


def deal_by_year(store: TableStore, run_id: str = "") -> None:
    """Let single order years be replaced in all three layers. No line is moved."""
    read = {RAW: bronze_lines(store, RAW[1]), SILVER: store.read(*SILVER), FACT: store.read_group("gold", STAR)[FACT[1]]}
    for relation, df in read.items():
        if "shares" not in store.last_commit(*relation):
            store.deal_shares(df, *relation, YEAR_SHARE[relation], run_id=run_id)
    store.publish("gold", STAR, GOLD_RELATIONS, run_id)


def correct_year(store: TableStore, year: int, lines: DataFrame, run_id: str) -> None:
    """Put the raw order ``lines`` in the place of all lines of ``year``.

    The fact gets the keys of the existing dimensions. Each relation changes
    in one step, so readers see the year as it was or as it is now. A
    correction that stopped is finished by calling it again with its
    ``run_id``; one that is complete changes nothing. Lines of another year,
    or without an order date, are refused.
    """
    share = str(year)
    lines = lines.select(*BRONZE_SCHEMAS[RAW[1]].fieldNames()).withColumn("share", F.expr(YEAR_SHARE[RAW]))
    if not lines.filter(F.col("share") != share).isEmpty():
        raise ValueError(f"the lines are not all of {year}")

    def replace(relation: tuple[str, str], build) -> None:
        if store.last_commit(*relation)["run_id"] != run_id:
            store.replace_shares(build(), *relation, [share], run_id=run_id, mixed=True)

    def fact() -> DataFrame:
        dims, known = store.read_group("gold", STAR), store.group_commits("gold", STAR)
        names = ("dim_customers", "dim_products")
        return G.fact_sales(store.read_shares(*SILVER, [share]), *(dims[n] for n in names), *(int(known[n]["rows"]) for n in names), carry=("share",))

    text = F.lit(None).cast("string")
    replace(RAW, lambda: lines.withColumns({"_source_file": text, "_line": text, LOAD_STATUS: F.lit("loaded")}))
    replace(SILVER, lambda: store.read_shares(*RAW, [share]).select(*S.sales_columns(), S.load_ts_col(store.run_started(run_id)), "share"))
    replace(FACT, fact)
    if store.last_commit("gold", STAR)["run_id"] != run_id:
        store.publish("gold", STAR, GOLD_RELATIONS, run_id)


def compare_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and sales per order year of two states of the sales fact, for the
    years of the first."""
    states = {"before": before, "after": after}
    rows = [df.select(F.year("order_date").alias("order_year"), F.col("sales_amount").cast("long").alias("_amount"), F.lit(s).alias("_state")) for s, df in states.items()]
    within = {s: F.col("_state") == s for s in states}
    return (
        rows[0].union(rows[1]).groupBy("order_year")
        .agg(
            *[F.count_if(within[s]).alias(f"lines_{s}") for s in states],
            *[F.coalesce(F.sum(F.when(within[s], F.col("_amount"))), F.lit(0).cast("long")).alias(f"sales_{s}") for s in states],
        )
        .filter("lines_before > 0")
    )
