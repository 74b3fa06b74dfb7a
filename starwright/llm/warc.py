"""Web archives (WARC) written from and read into tables of payload chunks.

A payload travels as rows of a record name and a chunk number, so a task
holds one chunk at a time, however large the record is. Each chunk read
carries the digest of the payload up to its end: that of a record's last chunk
is the digest of the whole.

Archives are compressed record by record, as crawlers write them. They are
opened with pyarrow's file systems (local or mounted folders, HDFS and object
stores), by a path that all executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import left_join_spread

from .tables import keep

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # compressed; then the next archive begins
_BATCH_BYTES = 8 << 20
_NAME = "urn:record:"
_GZIP = 31  # zlib's word for a gzip member
_UNSAFE = re.compile(rb"[\x00-\x20\x7f]")

CHUNKS = pa.schema(
    [
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("chunk", pa.int64()),
        ("data", pa.binary()),
        ("bytes_so_far", pa.int64()),
        ("digest_so_far", pa.string()),
        ("last", pa.bool_()),
        ("intact", pa.bool_()),
    ]
)


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to rows of ``id`` and ``payload``: of the rows with
    equal payloads of ``least_bytes`` or more, all but the one with the greatest
    ``id`` refer to that one. Adds ``payload_bytes`` and ``digest`` (SHA-1) too.

    Payloads are told apart by SHA-256. Only the digests of payloads that
    repeat are looked up; while these fit a broadcast, no payload is shuffled.
    """
    records = records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    records = records.withColumn("same", F.when(F.col("payload_bytes") >= least_bytes, F.sha2("payload", 256)))
    repeated = records.where("same is not null").groupBy("same").agg(F.max("id").alias("whole"), F.count("*").alias("n"))
    repeated = keep(repeated.where("n > 1 and whole is not null").drop("n"), "repeated-payloads")
    refers = F.when(F.col("whole").isNotNull() & ~F.col("id").eqNullSafe(F.col("whole")), F.col("whole"))
    return left_join_spread(records, repeated, "same", repeated.count()).withColumn("refers_to", refers).drop("same", "whole")


def _header(row: dict, date: str) -> bytes:
    """The head of a record, up to its payload."""
    digest = b"sha1:" + base64.b32encode(bytes.fromhex(row["digest"]))
    fields = [b"WARC-Record-ID: <%s>" % row["name"].encode(), b"WARC-Date: " + date.encode(), b"WARC-Payload-Digest: " + digest]
    if row["url"] is not None:
        fields.append(b"WARC-Target-URI: " + _UNSAFE.sub(lambda m: b"%%%02X" % m[0][0], row["url"].encode()))
    if row["refers_to"] is None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
        fields += [b"WARC-Type: response", b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % (len(http) + row["payload_bytes"])]
    else:
        http = b""
        fields += [b"WARC-Type: revisit", b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        # an added field: the size that the reader would have to look up in the other record
        fields += [b"WARC-Refers-To: <%s>" % row["refers_to"].encode(), b"Payload-Length: %d" % row["payload_bytes"], b"Content-Length: 0"]
    return b"WARC/1.1\r\n" + b"\r\n".join(fields) + b"\r\n\r\n" + http


def write_archives(records: DataFrame, folder: str, date: datetime | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one archive record per row of ``mark_revisits`` (and ``url``) to new
    files in ``folder``; returns their names in column ``path``.

    The names are those of tasks that ended: a file that a lost executor left
    unfinished is not among them.
    """
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, member = None, None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["chunk"] == 0:
                    if out is not None and out.tell() > ARCHIVE_BYTES:
                        out.close()
                        yield pa.record_batch([[path]], ["path"])
                        out = None
                    if out is None:
                        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{path.rsplit('/', 1)[1]}", compression=None)
                    member = zlib.compressobj(wbits=_GZIP)
                    out.write(member.compress(_header(row, date)))
                out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.record_batch([[path]], ["path"])

    name = lambda c: F.concat(F.lit(_NAME), F.url_encode(F.col(c).cast("string")))
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(payload) - 1, F.lit(0)), F.lit(chunk_bytes))
    # all chunks are cut first, so that the payload itself is not copied into each row
    chunks = F.transform(starts, lambda at: F.substring(payload, at + 1, F.lit(chunk_bytes)))
    heads = records.select(F.coalesce(name("id"), F.lit(_NAME)).alias("name"), "url", name("refers_to").alias("refers_to"), "payload_bytes", "digest", chunks.alias("chunks"))
    rows = heads.select("*", F.size("chunks").alias("n"), F.posexplode("chunks").alias("chunk", "data"))
    rows = rows.withColumn("last", F.col("chunk") == F.col("n") - 1).drop("n", "chunks")
    return keep(rows.mapInArrow(write, "path string"), "archive-names")


class _Payload:
    """Reads at most ``left`` bytes of a record's block."""

    def __init__(self, stream, left: int):
        self.stream, self.left = stream, left

    def take(self, size: int) -> bytes:
        data = self.stream.read(min(size, self.left))
        if not data and self.left:
            raise EOFError("the archive ends within a record")
        self.left -= len(data)
        return data

    def skip_http(self) -> None:
        """Pass over the HTTP head, which an empty line ends."""
        while self.left:
            line = self.stream.readline(min(self.left, CHUNK_BYTES))
            self.left -= len(line)
            if line in (b"\r\n", b"\n", b""):
                return


def _records(stream) -> Iterator[tuple[dict[str, str], _Payload]]:
    """Head and payload of each record; the payload is read before the next record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a web archive record")
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        payload = _Payload(stream, int(head.get("content-length", 0)))
        if "application/http" in head.get("content-type", ""):
            payload.skip_http()
        yield head, payload
        while payload.left:
            payload.take(CHUNK_BYTES)


def _chunks(stream, chunk_bytes: int) -> Iterator[dict]:
    """One row per chunk of every record, in their order."""
    for head, payload in _records(stream):
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(stated).hex() if stated else None
        row = {"record_id": head.get("warc-record-id", "").strip("<>"), "url": head.get("warc-target-uri"), "record_type": head.get("warc-type")}
        row["refers_to"] = head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "bytes_so_far": int(head.get("payload-length", 0)), "digest_so_far": stated, "last": True, "intact": None}
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = payload.take(chunk_bytes)
            digest.update(data)
            size += len(data)
            so_far, last = digest.hexdigest(), not payload.left
            intact = so_far == stated if last and stated else None
            yield row | {"chunk": chunk, "data": data, "bytes_so_far": size, "digest_so_far": so_far, "last": last, "intact": intact}
            chunk += 1
            if last:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the archives named in column ``path``, as a row per chunk.

    Columns: ``record_id``, ``url``, ``record_type``, ``refers_to`` (a record
    id), ``chunk`` (from 0), ``data``, ``bytes_so_far`` and ``digest_so_far`` (of
    the payload up to this chunk's end), ``last`` and ``intact`` (on the last
    chunk: whether the digest is the one that the archive states). A revisit
    is one row without data, with size and digest of the payload it refers to.
    An archive that breaks off within a record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_stream(place, compression=None, buffer_size=CHUNK_BYTES) as raw, gzip.open(raw) as stream:
                for row in _chunks(stream, chunk_bytes):
                    held.append(row)
                    size += len(row["data"]) + 256
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, CHUNKS)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, CHUNKS)

    paths = archives.select("path").repartition(max(archives.count(), 1))
    return paths.mapInArrow(
        read,
        "record_id string, url string, record_type string, refers_to string, chunk long, data binary, bytes_so_far long, digest_so_far string, last boolean, intact boolean",
    )


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a page per record to archives in ``folder`` and return their names.

    The payload is the page in UTF-8; a null page is empty. Pages that are
    equal and of 1000 bytes or more are stored once, under the greatest id;
    the others revisit it. A null id is written as an empty name and never
    stands for others; rows that share an id share its name, and those that
    share the greatest are all stored whole. An empty table gives no archive.
    Other columns are not written.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    return write_archives(mark_revisits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))), folder, chunk_bytes=chunk_bytes)


def id_of(name, kind: str):
    """The id from which ``write_archives`` made a record's name."""
    return F.url_decode(F.nullif(F.substring(name, len(_NAME) + 1, 1 << 30), F.lit(""))).cast(kind)
