"""The whole warehouse as one set of lazy relations: raw, silver and gold.

Queries over the star schema start here so that every relation of one run
comes from the same build (the dimensions are materialised once by their
surrogate-key step, and the fact and all reports read those rows). Gold
relations are built on first access, so a job that needs only the product
dimension never numbers the customers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.functions import clean as C
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.sources.tables import read_raw


class Relations(dict):
    """A dict of DataFrames whose missing entries are built on first access
    by the builder registered for them, then kept."""

    def __init__(
        self,
        ready: dict[str, DataFrame],
        builders: dict[str, Callable[[], DataFrame]],
        row_counts: dict[str, int] | None = None,
    ):
        super().__init__(ready)
        self._builders = builders
        # row counts known without a scan (the dimensions count themselves
        # while numbering); joins use them to decide on broadcasting
        self.row_counts = row_counts if row_counts is not None else {}

    def rows(self, name: str) -> int | None:
        """Row count of a built relation when known, building it if needed."""
        self[name]
        return self.row_counts.get(name)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._builders:
            raise KeyError(name)
        value = self._builders[name]()
        self[name] = value
        return value


def build_silver_from(
    spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF, load_ts=S.DEFAULT_LOAD_TS
) -> dict[str, DataFrame]:
    """Raw tables and the six silver relations, keyed by name."""
    raw = read_raw(spark, folder)
    return {**raw, **S.build_silver(raw, as_of, load_ts)}


def star_relations(silver: dict[str, DataFrame]) -> Relations:
    """``silver`` plus the three gold relations, each built when first used.

    The dimensions carry their row counts to the fact's key lookups, which
    broadcast a dimension only when its counted size allows it.
    """
    counts: dict[str, int] = {}

    def customers() -> DataFrame:
        df, counts["dim_customers"] = G.dim_customers_counted(
            silver["stg_customers"], silver["stg_demographics"], silver["stg_locations"]
        )
        return df

    def products() -> DataFrame:
        df, counts["dim_products"] = G.dim_products_counted(silver["stg_products"], silver["stg_categories"])
        return df

    rel: Relations

    def fact() -> DataFrame:
        dc, dp = rel["dim_customers"], rel["dim_products"]
        return G.fact_sales(
            silver["stg_sales"], dc, dp,
            customer_dim_rows=counts.get("dim_customers"), product_dim_rows=counts.get("dim_products"),
        )

    rel = Relations(silver, {"dim_customers": customers, "dim_products": products, "fact_sales": fact}, counts)
    return rel


def build_star(
    spark: SparkSession, folder: str, as_of=C.DEFAULT_AS_OF, load_ts=S.DEFAULT_LOAD_TS
) -> Relations:
    """Raw, silver and gold relations of one build, keyed by name."""
    return star_relations(build_silver_from(spark, folder, as_of, load_ts))
