"""Reading the six raw extracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.schemas import BRONZE_SCHEMAS

RAW_TABLES = tuple(BRONZE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw CRM and ERP extracts, keyed by table name (lazy)."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
