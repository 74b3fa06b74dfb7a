"""Loading the warehouse: bronze from delimited extracts, silver from
bronze, gold from silver, model tests over both, with a load audit.

Every relation is replaced whole through ``TableStore.replace`` (a new
version plus an atomic commit marker), so readers never see a partial
relation. Each layer reads the previous layer from the store, as written.
A run carries a ``run_id``: when a run is restarted with the same id, a
relation whose committed version already belongs to that run is not
written again, so a restart finishes what the interrupted run began and
ends with the relations one uninterrupted run would have written (every
relation is a deterministic function of its inputs).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starwright.functions import clean as C
from starwright.plans import checks as Q
from starwright.plans import gold as G
from starwright.plans import silver as S
from starwright.sources.delimited import read_delimited
from starwright.sources.layers import TableStore
from starwright.sources.schemas import BRONZE_SCHEMAS

AUDIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows_written", LongType(), True),
        StructField("status", StringType(), False),
        StructField("started", TimestampType(), False),
        StructField("finished", TimestampType(), False),
        StructField("seconds", LongType(), False),
        StructField("error", StringType(), True),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields if f.name != "run_id"]


class LoadFailed(RuntimeError):
    """A relation of a layer failed to load; the audit rows are written."""


def new_run_id() -> str:
    return uuid.uuid4().hex


def _now() -> _dt.datetime:
    return _dt.datetime.now()


class LayerLoad:
    """Writes the relations of one layer and records an audit row for each,
    plus a total row ('*') for the layer."""

    def __init__(self, store: TableStore, layer: str, run_id: str):
        self.store, self.layer, self.run_id = store, layer, run_id
        self.rows: list[tuple] = []
        self.report: list[tuple[str, int, str]] = []

    def write(self, name: str, build) -> int:
        """Replace relation ``name`` with ``build()``; skip it when this run
        already committed it. Raises ``LoadFailed`` after auditing a failure."""
        return int(self.write_observed(name, lambda: (build(), {}, ()))["rows"])

    def write_observed(self, name: str, build) -> dict:
        """``write`` for a ``build`` returning (frame, metrics, partition
        columns); returns the observed metrics, ``rows`` included."""
        done = self.store.last_commit(self.layer, name)
        started = _now()
        if done is not None and done.get("run_id") == self.run_id:
            values, started, finished = done, *(_dt.datetime.fromisoformat(done[k]) for k in ("started", "finished"))
        else:
            try:
                df, metrics, partition_by = build()
                values = self.store.replace_observed(
                    df, self.layer, name, metrics, partition_by, run_id=self.run_id, started=started
                )
                finished = _dt.datetime.fromisoformat(values["finished"])
            except Exception as exc:  # recorded, then raised
                finished = _now()
                self.rows.append(self._audit(name, None, "failed", started, finished, f"{type(exc).__name__}: {exc}"))
                self.report.append((name, 0, "failed"))
                self.close()
                raise LoadFailed(f"{self.layer}.{name} failed") from exc
        rows = int(values.get("loaded", values["rows"]))
        self.rows.append(self._audit(name, rows, "ok", started, finished, None))
        self.report.append((name, rows, "ok"))
        return values

    def _audit(self, name, rows, status, started, finished, error) -> tuple:
        seconds = int((finished - started).total_seconds())
        return (self.run_id, self.layer, name, rows, status, started, finished, seconds, error)

    def close(self) -> None:
        """Append the audit rows of the layer and its total row."""
        if not self.rows:
            return
        started = min(r[5] for r in self.rows)
        finished = max(r[6] for r in self.rows)
        failed = any(r[4] != "ok" for r in self.rows)
        total = sum(r[3] or 0 for r in self.rows)
        rows = self.rows + [
            (self.run_id, self.layer, "*", total, "failed" if failed else "ok", started, finished,
             int((finished - started).total_seconds()), None)
        ]
        spark = self.store.spark
        self.store.append(spark.createDataFrame(rows, AUDIT_SCHEMA), "audit", "load_audit")
        self.rows = []


# -- bronze -----------------------------------------------------------------------


LOAD_STATUS = "_load_status"


def bronze_load(spark: SparkSession, files: dict[str, str], store: TableStore, run_id: str | None = None) -> DataFrame:
    """Load the six delimited extracts by their declared schemas.

    ``files`` maps each bronze relation name to its file or folder. Each
    extract is parsed once: good lines and lines that do not parse under
    the declared types are written together as one version of the bronze
    relation, partitioned by load status, the rejects keeping their file
    name and text. Readers of the bronze relation see the good lines only
    (``read_bronze_table``; the status partition is pruned at the scan).
    One report row per relation: table_name, rows_loaded, rows_rejected,
    status.
    """
    run_id = run_id or new_run_id()
    load = LayerLoad(store, "bronze", run_id)
    report = []
    for name, schema in BRONZE_SCHEMAS.items():
        def build(path=files[name], schema=schema):
            parsed = read_delimited(spark, path, schema)
            tagged = parsed.select(
                *schema.fieldNames(),
                "_source_file",
                "_line",
                F.when(F.col("_rejected"), "rejected").otherwise("loaded").alias(LOAD_STATUS),
            )
            metrics = {
                "loaded": F.count_if(F.col(LOAD_STATUS) == "loaded"),
                "rejected": F.count_if(F.col(LOAD_STATUS) == "rejected"),
            }
            return tagged, metrics, (LOAD_STATUS,)

        values = load.write_observed(name, build)
        report.append((name, int(values["loaded"]), int(values["rejected"]), "ok"))
    load.close()
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint, status string")


def bronze_lines(store: TableStore, name: str) -> DataFrame:
    """All lines of an extract with their file, text and load status."""
    # by the declared schema: an empty extract leaves no file to take it from
    text = [StructField(c, StringType()) for c in ("_source_file", "_line", LOAD_STATUS)]
    return store.read("bronze", name, StructType([*BRONZE_SCHEMAS[name].fields, *text]))


def read_bronze_table(store: TableStore, name: str) -> DataFrame:
    """The loaded lines of a bronze relation, in its declared columns."""
    return bronze_lines(store, name).filter(F.col(LOAD_STATUS) == "loaded").select(*BRONZE_SCHEMAS[name].fieldNames())


def bronze_rejects(store: TableStore, name: str) -> DataFrame:
    """Lines of an extract that did not parse: file name and text."""
    return bronze_lines(store, name).filter(F.col(LOAD_STATUS) == "rejected").select("_source_file", "_line")


def read_bronze(store: TableStore) -> dict[str, DataFrame]:
    return {name: read_bronze_table(store, name) for name in BRONZE_SCHEMAS}


# -- silver and gold ---------------------------------------------------------------

GOLD_RELATIONS = ["dim_customers", "dim_products", "fact_sales"]
STAR = "star"  # the gold relations, published together


def silver_load(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    store: TableStore,
    as_of=C.DEFAULT_AS_OF,
    load_ts=None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the six silver relations, each stamped with ``load_ts``, or with
    the time when the run began.

    One report row per relation: relation, rows_written, status.
    """
    run_id = run_id or new_run_id()
    load = LayerLoad(store, "silver", run_id)
    silver = S.build_silver(bronze, as_of, load_ts or store.run_started(run_id))
    for name, df in silver.items():
        load.write(name, lambda d=df: d)
    load.close()
    return spark.createDataFrame(load_report(load), "relation string, rows_written bigint, status string")


def load_report(load: LayerLoad) -> list[tuple[str, int, str]]:
    return list(load.report)


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read("silver", name) for name in S.SILVER_RELATIONS}


def gold_build(spark: SparkSession, silver: dict[str, DataFrame], store: TableStore, run_id: str | None = None) -> DataFrame:
    """Write both dimensions, then the fact keyed against the written
    dimension rows, and publish the three together: until then, and if the
    build stops, ``read_gold`` gives the three of the build before.

    One report row per relation: relation, rows_written, status.
    """
    run_id = run_id or new_run_id()
    load = LayerLoad(store, "gold", run_id)
    nc = load.write(
        "dim_customers",
        lambda: G.dim_customers(silver["stg_customers"], silver["stg_demographics"], silver["stg_locations"]),
    )
    np_ = load.write("dim_products", lambda: G.dim_products(silver["stg_products"], silver["stg_categories"]))
    dims = {n: store.read("gold", n) for n in ("dim_customers", "dim_products")}
    load.write(
        "fact_sales",
        lambda: G.fact_sales(silver["stg_sales"], dims["dim_customers"], dims["dim_products"], nc, np_),
    )
    published = store.last_commit("gold", STAR)
    if published is None or published["run_id"] != run_id:
        store.publish("gold", STAR, GOLD_RELATIONS, run_id)
    load.close()
    return spark.createDataFrame(load_report(load), "relation string, rows_written bigint, status string")


def read_gold(store: TableStore) -> dict[str, DataFrame]:
    """The dimensions and the fact of one build, with keys that match."""
    return store.read_group("gold", STAR)


CURRENT = "current_build"  # the view that says which build the gold names show
LAYER_RELATIONS = {"bronze": list(BRONZE_SCHEMAS), "silver": list(S.SILVER_RELATIONS), "gold": GOLD_RELATIONS}


def create_views(store: TableStore) -> None:
    """Let SQL read every relation that is written by name, as ``bronze.crm_cust_info``,
    ``silver.stg_sales`` or ``gold.fact_sales``.

    The names show the versions committed now; a call after the next load
    moves them on. The gold names move in one step: all three look up their
    version in one view, and Spark resolves that view once in a query. So a
    query that joins them never mixes two builds.
    """
    spark = store.spark
    if dealt := [n for layer, names in LAYER_RELATIONS.items() for n in names if "shares" in (store.last_commit(layer, n) or {})]:
        raise ValueError(f"relations stored in shares have no single folder to name: {', '.join(dealt)}; read them through the store")
    for layer in LAYER_RELATIONS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{store.root}/{layer}'")
    for layer in ("bronze", "silver"):
        for name in LAYER_RELATIONS[layer]:
            if not store.exists(layer, name):
                continue
            path = store.version_path(layer, name, store.last_commit(layer, name)["version"])
            columns, loaded = "*", ""
            if layer == "bronze":
                columns, loaded = ", ".join(BRONZE_SCHEMAS[name].fieldNames()), f" WHERE {LOAD_STATUS} = 'loaded'"
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {columns} FROM parquet.`{path}`{loaded}")
    versions = store.last_commit("gold", STAR)["versions"]
    spark.sql(f"CREATE OR REPLACE VIEW gold.{CURRENT} AS SELECT " + ", ".join(f"{v} AS {n}" for n, v in versions.items()))
    for name in GOLD_RELATIONS:
        # the build is resolved before the files are listed, so they include its own
        columns = ", ".join(f"r.{c}" for c in store.read("gold", name).columns)
        text = f"SELECT {columns} FROM gold.{CURRENT} b JOIN parquet.`{store.location('gold', name)}` r ON r.version = b.{name}"
        known = spark.catalog.tableExists(f"gold.{name}") and spark.sql(f"SHOW CREATE TABLE gold.{name}").first()[0]
        if not known or not known.rstrip().endswith(text):
            spark.sql(f"CREATE OR REPLACE VIEW gold.{name} AS {text}")


def sql_catalog(spark: SparkSession) -> DataFrame:
    """Every column of the relations that ``create_views`` names, with its
    position, SQL type and the row count of its relation."""
    rows = []
    for layer, names in LAYER_RELATIONS.items():
        for name in names:
            table = spark.table(f"{layer}.{name}")
            count = table.count()
            rows += [(layer, name, f.name, k, f.dataType.simpleString(), count) for k, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(rows, "layer string, relation string, column_name string, position int, data_type string, rows bigint")


def run_model_tests(store: TableStore, as_of=C.DEFAULT_AS_OF, run_id: str = "") -> DataFrame:
    """Run every model test over the written silver and gold relations and
    keep the report as relation ``tests/model_test_report``."""
    rel = {**read_silver(store), **read_gold(store)}
    report = Q.model_test_report(rel, as_of)
    store.replace(report, "tests", "model_test_report", run_id=run_id)
    return store.read("tests", "model_test_report")


# -- audit and refresh ---------------------------------------------------------------


def audit_rows(store: TableStore, run_id: str) -> DataFrame:
    """Audit rows of one run: one per relation and one total per layer.

    A restarted run audits its relations again; of several rows the one that
    succeeded last counts. Relations that were not written again keep the
    times of their load.
    """
    rows = store.read_appended("audit", "load_audit").filter(F.col("run_id") == run_id)
    latest = F.max_by(F.struct(*AUDIT_COLUMNS), F.struct(F.col("status") == "ok", "finished"))
    return rows.groupBy("layer", "table_name").agg(latest.alias("row")).select("row.*")


def load_bronze_and_silver(
    spark: SparkSession, files: dict[str, str], store: TableStore, run_id: str | None = None,
    as_of=C.DEFAULT_AS_OF, load_ts=None,
) -> DataFrame:
    """Bronze then silver load; returns the audit rows of the run."""
    run_id = run_id or new_run_id()
    load_ts = load_ts or store.run_started(run_id)
    bronze_load(spark, files, store, run_id)
    silver_load(spark, read_bronze(store), store, as_of, load_ts, run_id)
    return audit_rows(store, run_id)


def warehouse_refresh(
    spark: SparkSession,
    files: dict[str, str],
    store: TableStore,
    run_id: str | None = None,
    as_of=C.DEFAULT_AS_OF,
    load_ts=None,
) -> DataFrame:
    """Bronze, silver and gold loads and the model tests, end to end.

    A failing model test is recorded in the test report and does not stop
    the run. Restarting with the same ``run_id`` after a stop resumes and
    yields what an uninterrupted run yields. One row per written relation:
    layer, relation, rows_written.
    """
    run_id = run_id or new_run_id()
    load_ts = load_ts or store.run_started(run_id)
    bronze_load(spark, files, store, run_id)
    silver_load(spark, read_bronze(store), store, as_of, load_ts, run_id)
    gold_build(spark, read_silver(store), store, run_id)
    run_model_tests(store, as_of, run_id)
    rows = []
    for layer, names in (
        ("bronze", list(BRONZE_SCHEMAS)),
        ("silver", S.SILVER_RELATIONS),
        ("gold", GOLD_RELATIONS),
    ):
        for name in names:
            info = store.last_commit(layer, name)
            rows.append((layer, name, int(info.get("loaded", info["rows"]))))
    return spark.createDataFrame(rows, "layer string, relation string, rows_written bigint")


# -- jobs over a folder of raw tables ---------------------------------------------


def warehouse_store(spark: SparkSession, label: str = "warehouse") -> TableStore:
    """A store in a fresh folder under the shared checkpoint folder."""
    from starwright.session import scratch_path

    return TableStore(spark, scratch_path(spark, label))


def load_silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six silver relations from the raw tables in ``folder``
    (read as bronze) into a fresh store; one report row per relation."""
    from starwright.sources.tables import read_raw

    return silver_load(spark, read_raw(spark, folder), warehouse_store(spark))


def build_gold_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema built from the raw tables in ``folder`` into a
    fresh store; one report row per gold relation."""
    from starwright.plans.star import build_silver_from

    return gold_build(spark, build_silver_from(spark, folder), warehouse_store(spark))


def model_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run every model test over the relations built from the raw tables in
    ``folder``, keep the report in a fresh store and return it."""
    store = warehouse_store(spark)
    store.replace(Q.model_test_suite(spark, folder), "tests", "model_test_report")
    return store.read("tests", "model_test_report")
