"""Shared fixtures: a small local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import lru_cache

import duckdb
import pytest
from pyspark.sql import SparkSession

from starwright.plans.gold import build_gold
from starwright.plans.silver import build_silver
from starwright.sources.tables import RAW_TABLES, read_raw, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starwright-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def small():
    """The smallest table set."""
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small table set with nulls, repeated rows and repeated keys."""
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    cols = columns or [c for c in df.columns if c != "dws_create_date"]
    return sorted((tuple(repr(_norm(x)) for x in r) for r in df.select(*cols).collect()))


@lru_cache(maxsize=None)
def built_relations(folder: str) -> dict[str, str]:
    """The silver and gold relations of ``folder``, written once as Parquet."""
    silver = build_silver(read_raw(SparkSession.getActiveSession(), folder))
    out = tempfile.mkdtemp(prefix="relations-")
    paths = {}
    for name, df in {**silver, **build_gold(silver)}.items():
        paths[name] = f"{out}/{name}"
        df.write.parquet(paths[name])
    return paths


def sql_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for t, path in built_relations(folder).items():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted(tuple(repr(_norm(r[i])) for i in idx) for r in rel.fetchall())


def assert_matches_sql(df, folder: str, sql: str):
    """The DataFrame holds the same multiset of rows as the SQL over the
    relations of ``folder`` (the load timestamp is left out)."""
    cols = [c for c in df.columns if c != "dws_create_date"]
    got = rows_of(df, cols)
    want = sql_rows(folder, sql, cols)
    assert len(got) == len(want)
    assert got == want
