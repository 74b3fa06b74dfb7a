"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starwright.session import scratch_path

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read files that every executor sees and
    that outlive any of them. The shuffle files behind the write are not
    needed any more, so Spark is told to drop them at once.
    """
    return _written(df, scratch_path(df.sparkSession, label))


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``keep`` for tables that nothing reads after the block: their
    folders, which it made itself, are deleted at its end."""
    paths = []

    def keep_here(df: DataFrame, label: str) -> DataFrame:
        paths.append(scratch_path(spark, label))
        return _written(df, paths[-1])

    try:
        yield keep_here
    finally:
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_DROP_SHUFFLE_FILES, "false")
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
