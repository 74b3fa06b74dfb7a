"""Column profile of the raw extracts.

One aggregate per table computes, for every column at once, the exact
null count and a HyperLogLog estimate of its distinct non-null values
(Apache DataSketches HLL, built into Spark as ``hll_sketch_agg``), so each
table is scanned once and only one small row per table leaves the
executors. With ``lgConfigK`` 14 the relative standard error is about
0.8%, so the 5% tolerance sits six standard errors away, while the sketch
stays a few kilobytes per column and task and merges across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType

from starwright.sources.tables import RAW_TABLES, read_table

# log2 of the number of HLL buckets of the distinct-count sketch.
SKETCH_LG_K = 14


def sketch_input(df: DataFrame, name: str) -> Column:
    """The column in a type the HLL sketch accepts, one-to-one with its values.

    The sketch skips empty strings and byte arrays, so text and binary
    values get a one-character prefix: the empty string then counts as a
    value like any other, and distinct values stay distinct.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (IntegerType, LongType)):
        return c
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    if isinstance(dtype, BinaryType):
        return F.concat(F.lit(b"\x01"), c)
    if not isinstance(dtype, StringType):
        c = c.cast("string")
    return F.concat(F.lit("\u0001"), c)


def profile_columns(table_name: str, df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """table_name, column_name, rows, nulls, approx_distinct for each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), lg_k)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_d{i}").cast("double").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.col("_rows").alias("rows"), F.inline(per_column)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "approx_distinct"
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the six raw extracts."""
    parts = [profile_columns(t, read_table(spark, folder, t)) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
