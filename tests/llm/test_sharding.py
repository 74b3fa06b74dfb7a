import zlib

from llm.helpers import ODD_TEXTS, prose

from starwright.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, size string"


def test_shards_are_contiguous_and_balanced(spark):
    texts = ODD_TEXTS + [prose(k, 5 + k % 50) for k in range(600)]
    rows = list(enumerate(texts))
    out = sorted(balanced_shards(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in out] == [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows]
    places = [(r["shard"], r["slot"]) for r in out]
    assert places == sorted(places)
    sizes = [sum(r["size"] for r in out if r["shard"] == k) for k in range(16)]
    largest = max(r["size"] for r in out)
    assert max(abs(s - sum(sizes) / 16) for s in sizes) <= largest
    for k in range(16):
        assert [s for shard, s in places if shard == k] == list(range(sum(shard == k for shard, _ in places)))


def test_repeated_and_missing_ids(spark):
    out = balanced_shards(spark.createDataFrame([(None, "", ""), (None, None, ""), (1, None, ""), (1, None, "")], SCHEMA), shards=2).collect()
    assert sorted((r["shard"], r["slot"]) for r in out) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0
