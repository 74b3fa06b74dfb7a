"""Versioned relations with an atomic commit per write.

Each relation lives under ``<root>/<layer>/<name>/``. A write puts the
whole relation into a new folder ``version=<seq>`` and then creates the marker
file ``_commits/<seq>`` holding the run id, batch id and row count. Readers
take the highest committed version, so nobody sees a partly written
relation: a write that stops half-way leaves a folder without a marker,
which readers ignore and the next write skips past. A marker is written under
another name and then renamed, so it is never seen half-written. A
relation has one writer at a time.

Old versions stay in place (they were written by earlier runs and are
not this library's to delete); a retention job may remove versions below
the committed one.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


BUCKETS = 64  # shares of a relation that is dealt by key


def bucket_of(key: str) -> Column:
    """The share, of ``BUCKETS``, to which a key belongs."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")


class TableStore:
    """Relations of a warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- filesystem helpers -------------------------------------------------
    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        return self._path().getFileSystem(self._conf)

    def _list_names(self, *parts: str) -> list[str]:
        fs, p = self._fs(), self._path(*parts)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def location(self, layer: str, name: str) -> str:
        return "/".join([self.root, layer, name])

    # -- commits -----------------------------------------------------------
    def _commits(self, layer: str, name: str) -> list[int]:
        return sorted(int(n) for n in self._list_names(layer, name, "_commits") if n.isdigit())

    def _read_marker(self, *parts: str) -> dict:
        stream = self._fs().open(self._path(*parts))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def _create_marker(self, info: dict, *parts: str) -> bool:
        """Create a marker file; False when it already exists.

        An empty marker, as a stop during its creation can leave, counts as
        absent and is written over.
        """
        fs, p = self._fs(), self._path(*parts)
        empty = fs.exists(p)
        if empty and self._read_marker(*parts):
            return False
        target = p if empty else self._path(*parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex}.new")
        out = fs.create(target, empty)
        try:
            out.write(bytearray(json.dumps(info).encode("utf-8")))
        finally:
            out.close()
        return empty or fs.rename(target, p)

    def last_commit(self, layer: str, name: str) -> dict | None:
        """Marker of the committed version (run_id, batch_id, rows, version), or None."""
        commits = self._commits(layer, name)
        if not commits:
            return None
        return self._commit_info(layer, name, commits[-1])

    def _commit_info(self, layer: str, name: str, version: int) -> dict:
        return self._read_marker(layer, name, "_commits", f"{version:08d}") | {"version": version}

    def _next_version(self, layer: str, name: str) -> int:
        seen = [int(n[8:]) for n in self._list_names(layer, name) if n.startswith("version=")]
        seen += self._commits(layer, name)
        return max(seen, default=0) + 1

    def _commit(self, layer: str, name: str, version: int, info: dict) -> None:
        if not self._create_marker(info, layer, name, "_commits", f"{version:08d}"):
            raise RuntimeError(f"{layer}.{name} version {version} was committed by another writer")

    def run_started(self, run_id: str) -> _dt.datetime:
        """When a run began: recorded at the first call and kept for restarts."""
        marker = ("_runs", uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex)
        self._create_marker({"run_id": run_id, "started": _dt.datetime.now(_dt.timezone.utc).isoformat()}, *marker)
        return _dt.datetime.fromisoformat(self._read_marker(*marker)["started"])

    # -- reading and writing --------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return bool(self._commits(layer, name))

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """The committed version of a relation, by ``schema`` if given."""
        info = self.last_commit(layer, name)
        if info is None:
            raise FileNotFoundError(f"{layer}.{name} has no committed version under {self.root}")
        return self._open(layer, name, info, schema)

    def _open(self, layer: str, name: str, info: dict, schema: StructType | None = None) -> DataFrame:
        if "shares" in info:
            return self._open_shares(layer, name, info, list(info["shares"]))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.version_path(layer, name, info["version"]))

    def version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.location(layer, name)}/version={version}"

    def publish(self, layer: str, group: str, names: list[str], run_id: str = "", **info) -> None:
        """Make the committed versions of several relations visible together
        as ``group``, by one marker that names them and holds ``info``."""
        versions = {n: self.last_commit(layer, n)["version"] for n in names}
        self._commit(layer, group, self._next_version(layer, group), {"run_id": run_id, "versions": versions, **info})

    def group_commits(self, layer: str, group: str) -> dict[str, dict]:
        """Markers of the versions published together last; none before that."""
        versions = (self.last_commit(layer, group) or {"versions": {}})["versions"]
        return {n: self._commit_info(layer, n, v) for n, v in versions.items()}

    def read_group(self, layer: str, group: str) -> dict[str, DataFrame]:
        """The relations of a group in the versions published together last."""
        commits = self.group_commits(layer, group)
        if not commits:
            raise FileNotFoundError(f"{layer}.{group} was never published under {self.root}")
        return {n: self._open(layer, n, info) for n, info in commits.items()}

    def replace(self, df: DataFrame, layer: str, name: str, run_id: str = "", batch_id: int | None = None) -> int:
        """Write ``df`` as the new whole version of a relation; returns its rows.

        The row count is observed while writing, so no second scan runs.
        """
        return int(self.replace_observed(df, layer, name, {}, run_id=run_id, batch_id=batch_id)["rows"])

    def replace_observed(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        metrics: dict,
        partition_by: tuple[str, ...] = (),
        run_id: str = "",
        batch_id: int | None = None,
        started: _dt.datetime | None = None,
    ) -> dict:
        """``replace`` that also observes named aggregate ``metrics`` during
        the write and can partition the version by columns. Returns the
        observed values, ``rows`` included, and when the write ``started`` and
        ``finished``; they go into the commit marker."""
        started = started or _dt.datetime.now()
        version = self._next_version(layer, name)
        obs = Observation(f"obs_{layer}_{name}_{version}")
        aggs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
        writer = df.observe(obs, *aggs).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(layer, name, version))
        values = {k: (int(v) if v is not None else 0) for k, v in obs.get.items()}
        values |= {"started": started.isoformat(), "finished": _dt.datetime.now().isoformat()}
        self._commit(layer, name, version, {"run_id": run_id, "batch_id": batch_id, **values})
        return values

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows to an append-only relation (one job commit per call)."""
        df.write.mode("append").parquet(f"{self.location(layer, name)}/rows")

    def read_appended(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location(layer, name)}/rows")

    # -- relations replaced share by share -------------------------------------
    # The rows of a relation are dealt into shares by the value of a column. A
    # write holds some shares only; its marker says which version has each
    # share now, so the others stay where they are. A version keeps its shares
    # in folders of their own, or mixed in the same files: then the marker holds,
    # under ``mixed``, the SQL expression that names a row's share and how many
    # shares the version was written with.

    def replace_shares(
        self, df: DataFrame, layer: str, name: str, shares: list[str] = (), run_id: str = "", batch_id: int | None = None, mixed: bool = False
    ) -> None:
        """Write the shares in ``df``, named by its text column ``share``, in
        place of those of the same names. ``shares`` names those that end
        empty where ``df`` has no row for them.

        ``mixed`` writes the rows as they come, with no shuffle: for large
        writes of which mostly all shares are read together."""
        old = self.last_commit(layer, name) or {}
        version = self._next_version(layer, name)
        path = self.version_path(layer, name, version)
        kept = {s: v for s, v in old.get("shares", {}).items() if s not in shares}
        how = old.get("mixed", {})
        if mixed:
            seen = Observation(f"shares_{layer}_{name}_{version}")
            df.observe(seen, F.collect_set("share").alias("shares")).write.mode("errorifexists").parquet(path)
            written = list(seen.get["shares"])
            how = how | {str(version): ["share", len(written)]}
        else:
            # shares of any size get files of even size
            df.hint("rebalance", "share").write.mode("errorifexists").partitionBy("share").parquet(path)
            written = [n[6:] for n in self._list_names(layer, name, f"version={version}") if n.startswith("share=")]
        info = {"run_id": run_id, "batch_id": batch_id, "schema": df.drop("share").schema.json(), "shares": kept | dict.fromkeys(written, version)}
        self._commit(layer, name, version, info | {"mixed": how})

    def deal_shares(self, df: DataFrame, layer: str, name: str, share: str, run_id: str = "") -> None:
        """Let single shares of a relation be replaced that was written whole,
        and that ``df`` reads. The SQL expression ``share`` names a row's share.
        The stored rows stay as they are."""
        whole = self.last_commit(layer, name)["version"]
        shares = [r[0] for r in df.select(F.expr(share)).distinct().collect()]
        info = {"run_id": run_id, "batch_id": None, "schema": df.schema.json(), "shares": dict.fromkeys(shares, whole)}
        self._commit(layer, name, self._next_version(layer, name), info | {"mixed": {str(whole): [share, len(shares)]}})

    def read_shares(self, layer: str, name: str, shares: list[str]) -> DataFrame:
        """The rows of some shares, with the column ``share``."""
        info = self.last_commit(layer, name)
        return self._open_shares(layer, name, info, [s for s in shares if s in info["shares"]], named=True)

    def merge_shares(self, incoming: DataFrame, layer: str, name: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], **ids) -> None:
        """Replace the shares that ``incoming`` names by ``merge`` of their stored
        rows (None before the first write) and ``incoming``."""
        touched = [r[0] for r in incoming.select("share").distinct().collect()]
        stored = self.read_shares(layer, name, touched).drop("share") if self.exists(layer, name) else None
        self.replace_shares(merge(stored, incoming.drop("share")), layer, name, touched, **ids)

    def _open_shares(self, layer: str, name: str, info: dict, shares: list[str], named: bool = False) -> DataFrame:
        schema = StructType.fromJson(json.loads(info["schema"]))
        columns = [*schema.fieldNames(), *(["share"] if named else [])]
        mixed, folders, parts = {}, [], []
        for s in shares:
            version = info["shares"][s]
            if str(version) in info.get("mixed", {}):
                mixed.setdefault(version, []).append(s)
            else:
                folders.append(f"{self.version_path(layer, name, version)}/share={s}")
        if folders:
            share = F.regexp_extract("_metadata.file_path", "/share=([^/]*)/", 1)
            rows = self.spark.read.schema(schema).parquet(*folders)
            parts.append(rows.withColumn("share", share) if named else rows)
        for version, held in mixed.items():
            share, of = info["mixed"][str(version)]
            stored = StructType([*schema, StructField("share", StringType())]) if share == "share" else schema
            rows = self.spark.read.schema(stored).parquet(self.version_path(layer, name, version)).withColumn("share", F.expr(share))
            if len(held) < of:
                rows = rows.filter(F.col("share").isin(held))
            parts.append(rows.select(*columns))
        if not parts:
            return self.spark.createDataFrame([], StructType([*schema, StructField("share", StringType())]) if named else schema)
        return reduce(DataFrame.unionByName, parts)

    # -- relations made of parts ----------------------------------------------
    # A part is written once per id (a streaming batch id, say): each attempt
    # goes to its own folder and the marker ``_parts/<id>`` names the one that
    # counts, so a replayed id is skipped and a half-written attempt is
    # ignored. Nothing is deleted.

    def part_ids(self, layer: str, name: str) -> list[int]:
        return sorted(int(n) for n in self._list_names(layer, name, "_parts") if n.isdigit())

    def write_part(self, df: DataFrame, layer: str, name: str, part_id: int) -> int:
        """Write ``df`` as part ``part_id`` unless that part is committed;
        returns the part's rows."""
        marker = ("_parts", f"{part_id:012d}")
        if self._fs().exists(self._path(layer, name, *marker)) and (known := self._read_marker(layer, name, *marker)):
            return int(known["rows"])
        folder = f"parts/{part_id:012d}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"part_{layer}_{name}_{part_id}_{folder[-12:]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{self.location(layer, name)}/{folder}"
        )
        rows = int(obs.get["rows"])
        if not self._create_marker({"folder": folder, "rows": rows}, layer, name, *marker):
            return int(self._read_marker(layer, name, *marker)["rows"])
        return rows

    def read_parts(self, layer: str, name: str, schema: StructType, after: int = -1) -> DataFrame:
        """The committed parts with an id above ``after``, as one DataFrame."""
        markers = [self._read_marker(layer, name, "_parts", f"{i:012d}") for i in self.part_ids(layer, name) if i > after]
        paths = [f"{self.location(layer, name)}/{m['folder']}" for m in markers if m]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
