import gzip
import hashlib
import os
from collections import defaultdict

import pytest
from llm.helpers import ODD_TEXTS

from pyspark.sql import functions as F
from starwright.llm.warc import archive_pages, id_of, read_chunks

SCHEMA = "page_id long, url string, html string, digest int"


def read_back(spark, rows, folder):
    archives = archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(2), folder, chunk_bytes=300)
    found = defaultdict(list)
    for r in read_chunks(archives, chunk_bytes=700).withColumn("id", id_of("record_id", "long")).withColumn("to", id_of("refers_to", "long")).collect():
        found[r["id"]].append(r)
    return archives, {k: sorted(v, key=lambda r: r["chunk"]) for k, v in found.items()}


def test_round_trip(spark, tmp_path):
    long, short = "x" * 5000 + "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "y" * 3000, "s" * 999
    # made up: odd pages, an address that tries to add a field, pages that repeat
    texts = ODD_TEXTS + [long, short, "z" * 1000, long, short, "z" * 1000, long, "\r\n" * 350, "a" * 700]
    rows = [(i, "http://a/\r\nWARC-Type: x" if i % 2 else None, t, 1) for i, t in enumerate(texts)]
    archives, found = read_back(spark, rows, str(tmp_path / "archives"))
    assert set(found) == set(range(len(rows)))
    for i, text in enumerate(texts):
        payload, last = (text or "").encode(), found[i][-1]
        larger = [k for k, t in enumerate(texts) if t == text and k > i and len(payload) >= 1000]
        assert (last["bytes_so_far"], last["digest_so_far"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (last["record_type"], last["to"]) == (("revisit", max(larger)) if larger else ("response", None))
        assert [r["last"] for r in found[i]] == [False] * (len(found[i]) - 1) + [True]
        assert last["url"] == ("http://a/%0D%0AWARC-Type:%20x" if i % 2 else None)
        if not larger:
            assert b"".join(r["data"] for r in found[i]) == payload and last["intact"]
            for r in found[i]:
                assert len(r["data"]) <= 700
                assert r["digest_so_far"] == hashlib.sha1(payload[: r["bytes_so_far"]]).hexdigest()
    names = [r["path"] for r in archives.collect()]
    assert sorted(names) == sorted(str(tmp_path / "archives" / n) for n in os.listdir(tmp_path / "archives"))
    assert sum(gzip.open(n).read().count(b"WARC-Record-ID") for n in names) == len(rows)


def test_missing_and_repeated_ids(spark, tmp_path):
    page = "p" * 2000  # made up
    _, found = read_back(spark, [(None, "u", page, 1), (4, "u", page, 1), (4, "u", page, 2), (3, None, page, 1)], str(tmp_path / "archives"))
    assert {k: {(r["record_type"], r["to"]) for r in v} for k, v in found.items()} == {None: {("revisit", 4)}, 4: {("response", None)}, 3: {("revisit", 4)}}


def test_damage_is_seen(spark, tmp_path):
    archives = archive_pages(spark.createDataFrame([(1, None, "clean text", 0)], SCHEMA), str(tmp_path / "archives"))
    data = gzip.open(archives.first()["path"]).read()
    for name, changed in (("changed", data.replace(b"clean", b"dirty")), ("short", data[:-12])):
        (tmp_path / name).write_bytes(gzip.compress(changed))
    of = lambda name: read_chunks(spark.createDataFrame([(str(tmp_path / name),)], "path string"))
    assert [r["intact"] for r in of("changed").collect()] == [False]
    with pytest.raises(Exception, match="ends within a record"):
        of("short").collect()


def test_empty_table(spark, tmp_path):
    assert read_chunks(archive_pages(spark.createDataFrame([], SCHEMA), str(tmp_path / "archives"))).where(F.col("last")).count() == 0
