"""Similarity join of documents on word n-grams, by vertical partitioning.

The 64-bit hashes of all n-grams form one global order. The order is cut
into fragments, and every set falls into one segment per fragment. Two sets
that differ in at most ``d`` n-grams have equal segments in all but ``d``
fragments, so equal segments find every pair that can reach the threshold.
The overlap of such a pair is then counted fragment by fragment and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import keep, passing
from .text_arrays import LOWER_ASCII, mix, runs, slices, word_hashes, word_spans

# Per slice of documents, a set element is one number: the document's place in
# the slice above _HASH_BITS bits of n-gram hash. Sorting it sorts each set.
_HASH_BITS = 50
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
OVERLAP_FRAGMENTS = 8
BLOCK_SETS = 256
SLICE_BYTES = 1 << 20  # a slice takes many times its size while it is worked on


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct word n-grams as ascending hashes, one document
    after another, and the number of n-grams of each.

    A-Z is lower-cased; words are separated by ASCII white space. A document
    of fewer than ``n`` words has its whole word sequence as the only n-gram;
    one without words has none.
    """
    data = LOWER_ASCII[data]
    starts, ends, first = word_spans(data, offsets)
    words = np.concatenate([word_hashes(data, starts, ends), np.zeros(n, np.uint64)])
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
    at = np.repeat(first[:-1], counts) + runs(counts)
    left = np.repeat(n_words, counts)
    grams = np.zeros(len(at), np.uint64)
    for i in range(n):
        grams = mix(grams + np.where(left > i, words[at + i], np.uint64(i)))
    docs = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    items = np.sort((docs << np.uint64(_HASH_BITS)) | (grams >> np.uint64(64 - _HASH_BITS)))
    items = items[np.append(True, items[1:] != items[:-1])] if len(items) else items
    sizes = np.bincount((items >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(counts))
    return items & _HASH_MASK, sizes


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def set_ids(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id per set; equal sets have equal ids."""
    return mix(_sums(mix(items), sizes) + sizes.astype(np.uint64)).view(np.int64)


def segment_keys(items: np.ndarray, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set index, key, need): segments by which similar sets find each other.

    Sets are grouped by size, each group ranging up to twice its least size.
    A set reports to the group of its own size and, if a partner can be small
    enough, to the group below. With ``d`` the largest possible difference
    from a partner, it reports its ``d + need`` segments of most n-grams:
    among the equal segments of a similar pair, the ``need`` ranked highest
    are then reported by both. A set that shares fewer has no partner.
    """
    num, den = 100 - similarity, 100 + similarity
    group = np.log2(np.maximum(sizes, 1)).astype(np.int64)
    some = np.flatnonzero(sizes > 0)
    below = some[(100 * (1 << group[some]) > similarity * sizes[some]) & (group[some] > 0)]
    own = (sizes + sizes * 100 // similarity) * num // den
    lower = (sizes + (1 << group) - 1) * num // den
    starts = np.cumsum(sizes) - sizes
    found = []
    for who, groups, differ in ((some, group[some], own[some]), (below, group[below] - 1, lower[below])):
        at = np.repeat(starts[who], sizes[who]) + runs(sizes[who])
        found += _ranked_segments(items[at], sizes[who], who, groups, differ, similarity)
    who, keys, need = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
    return who, keys.view(np.int64), need


def _ranked_segments(items, sizes, who, groups, differ, similarity, attempt: int = 0):
    """Keys of the ``differ + need`` largest segments of each set. A set whose
    n-grams fill no more than ``differ`` fragments is cut once more by another
    order, as is any partner it could miss."""
    if not len(who):
        return []
    largest = (2 << groups) - 1
    cuts = (15 * ((largest + largest * 100 // similarity) * (100 - similarity) // (100 + similarity)) // 10 + 4).astype(np.uint64)
    sets = np.repeat(np.arange(len(who)), sizes)
    if attempt:
        items = mix(items + np.uint64(attempt)) >> np.uint64(64 - _HASH_BITS)
        order = np.lexsort((items, sets))
        items = items[order]
    fragment = ((items >> np.uint64(_HASH_BITS - 30)) * cuts[sets]) >> np.uint64(30)
    new = np.flatnonzero(np.append(True, (sets[1:] != sets[:-1]) | (fragment[1:] != fragment[:-1])))
    length = np.diff(np.append(new, len(items)))
    owner = sets[new]
    label = fragment[new] + (groups[owner].astype(np.uint64) << np.uint64(40)) + (np.uint64(attempt) << np.uint64(50))
    keys = mix(_sums(mix(items), length) + mix(label))
    rank = (owner.astype(np.uint64) << np.uint64(48)) | ((np.uint64(0xFFFF) - np.minimum(length, 0xFFFF).astype(np.uint64)) << np.uint64(32)) | (keys >> np.uint64(32))
    order = np.argsort(rank)
    filled = np.bincount(owner, minlength=len(who))
    need = 2 + (1 << groups) // 8
    chosen = order[runs(filled) < np.repeat(differ + need, filled)]
    need = np.clip(filled - differ, 1, need)
    out = [(who[owner[chosen]], keys[chosen], need[owner[chosen]])]
    short = filled <= differ
    if short.any():
        if attempt < 4:
            out += _ranked_segments(items[short[sets]], sizes[short], who[short], groups[short], differ[short], similarity, attempt + 1)
        else:
            out.append((who[short], mix(groups[short].astype(np.uint64) + np.uint64(1 << 60)), need[short]))
    return out


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # the hash tells apart the texts of a repeated id
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))


def _reports(docs: DataFrame, id_col: str, text_col: str, n: int, similarity: int) -> DataFrame:
    """One pass over the texts: a row (id, text_hash, n_shingles, node) per
    document and a row (key, node, need) per reported segment, equal sets of a
    slice of documents reporting once."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                items, sizes = ngram_sets(data, offsets, n)
                nodes = set_ids(items, sizes)
                id_column = rows.column("id")
                yield batch_of(id_column, rows.column("text_hash"), pa.array(sizes), pa.array(nodes), pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), pa.int32()))
                once = np.zeros(len(nodes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                items, sizes, nodes = items[np.repeat(once, sizes)], sizes[once], nodes[once]
                who, keys, need = segment_keys(items, sizes, similarity)
                none = len(who)
                yield batch_of(pa.nulls(none, id_column.type), pa.nulls(none, pa.int64()), pa.nulls(none, pa.int64()), pa.array(nodes[who]), pa.array(keys), pa.array(need.astype(np.int32)))

    batch_of = lambda *columns: pa.RecordBatch.from_arrays(list(columns), ["id", "text_hash", "n_shingles", "node", "key", "need"])
    return _texts(docs, id_col, text_col).mapInArrow(report, f"id {id_type}, text_hash long, n_shingles long, node long, key long, need int")


def _shared(keys: DataFrame) -> DataFrame:
    """The rows (key, node, need) whose key several nodes hold.

    Both uses of ``keys`` read one shuffle, as long as they read the same
    columns; so the aggregate takes in ``need``, which is never below 1.
    """
    keys = keys.select("key", "node", "need").repartition("key")
    several = keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.max("need").alias("most")).where("lo <> hi and most > 0").select("key")
    return keys.join(several.hint("shuffle_hash"), "key")


def _enough(members: DataFrame) -> DataFrame:
    """The rows of nodes that share as many keys as a similar pair must."""
    nodes = members.groupBy("node", "need").agg(F.count_distinct("key").alias("n")).where("n >= need").select("node").distinct()
    return members.join(nodes, "node")


def _segments(docs: DataFrame, n: int) -> DataFrame:
    """(node, n_shingles, fragment, items) of documents given as (node, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                items, sizes = ngram_sets(data, offsets, n)
                fragment = np.repeat(np.arange(len(sizes)), sizes) * OVERLAP_FRAGMENTS + (items * np.uint64(OVERLAP_FRAGMENTS) >> np.uint64(_HASH_BITS)).astype(np.int64)
                new = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1])) if len(items) else np.zeros(0, np.int64)
                owner = fragment[new] // OVERLAP_FRAGMENTS
                lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(items)), pa.int32()), pa.array(items.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node").take(pa.array(owner)), pa.array(sizes[owner]), pa.array((fragment[new] % OVERLAP_FRAGMENTS).astype(np.int32)), lists],
                    ["node", "n_shingles", "fragment", "items"],
                )

    return docs.select("node", "text").mapInArrow(cut, "node long, n_shingles long, fragment int, items array<long>")


def _linked(pairs: DataFrame, segments: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity: partial overlaps are
    counted per fragment and summed per pair."""
    a, b = (segments.select(F.col("node").alias(c), "fragment", F.col("items").alias(f"{c}_items"), F.col("n_shingles").alias(f"{c}_size")) for c in "ab")
    partial = pairs.join(b, "b").join(a, ["a", "fragment"]).select("a", "b", F.size(F.array_intersect("a_items", "b_items")).alias("n"), (F.col("a_size") + F.col("b_size")).alias("sizes"))
    total = partial.groupBy("a", "b").agg(F.sum("n").alias("n"), F.first("sizes").alias("sizes"))
    return total.where((100 + similarity) * F.col("n") >= similarity * F.col("sizes")).select("a", "b")


def _spanning(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Those of the links (a, b) that join nodes no earlier one has joined."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.setdefault(x, x)) != x:
            up[x] = x = up[y]
        return x

    out = []
    for link in zip(a, b):
        x, y = map(top, link)
        if x != y:
            up[x] = y
            out.append(link)
    return out


def _linked_in_blocks(members: DataFrame, segments: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that reach the similarity among nodes joined by keys.

    Nodes that keys join directly or through others form a cluster. A cluster
    is cut into blocks of about ``BLOCK_SETS`` sets, and a task compares two
    blocks: overlaps are counted fragment by fragment as products of
    membership matrices and summed. Of the links, a task returns as many as
    it takes to join the same nodes. Small clusters share one.
    """
    least = members.groupBy("key").agg(F.min("node").alias("least"))
    edges = keep(members.join(least, "key").where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct(), "cluster-edges")
    if edges.isEmpty():
        return edges
    clusters = connected_components(edges)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    total = clusters.count()
    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    placed = clusters.join(sizes, "component").select(
        "node",
        blocks.alias("blocks"),
        F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(total // BLOCK_SETS + 1))).otherwise(F.col("component")).alias("cluster"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"),
    )
    copies = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right")
    )

    def compare(table: pa.Table) -> pa.Table:
        node, place = np.unique(table.column("node").to_numpy(), return_inverse=True)
        left, right, size = (np.zeros(len(node), kind) for kind in (bool, bool, np.int64))
        for values, name in ((left, "left"), (right, "right"), (size, "n_shingles")):
            values[place] = table.column(name).to_numpy()
        shared = np.zeros((int(left.sum()), int(right.sum())), np.float32)
        fragments = table.column("fragment").to_numpy()
        for fragment in np.unique(fragments):
            some = np.flatnonzero(fragments == fragment)
            lists = table.column("items").take(pa.array(some)).combine_chunks()
            owner = np.repeat(place[some], lists.value_lengths().to_numpy())
            _, item, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
            twice = np.flatnonzero(count > 1)
            column = np.full(len(count), -1)
            column[twice] = np.arange(len(twice))
            for at in range(0, len(twice), 4096):  # so many n-grams at a time
                inside = (column[item] >= at) & (column[item] < at + 4096)
                held = np.zeros((len(node), min(4096, len(twice) - at)), np.float32)
                held[owner[inside], column[item][inside] - at] = 1
                shared += held[left] @ held[right].T
        a, b = node[left], node[right]
        reach = (100 + similarity) * shared >= similarity * (size[left][:, None] + size[right][None, :])
        i, j = np.nonzero(reach & (a[:, None] != b[None, :]))
        forest = _spanning(a[i].tolist(), b[j].tolist())
        return pa.table({"a": pa.array([x for x, _ in forest], pa.int64()), "b": pa.array([y for _, y in forest], pa.int64())})

    return copies.join(segments, "node").groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 4, similarity: int = 85) -> DataFrame:
    """Group documents linked by similar sets of word ``n``-grams.

    Two documents link when the Jaccard similarity of their sets, in percent,
    is at least ``similarity``. Returns per row of ``docs``: ``id_col``,
    ``n_shingles`` (size of the set) and ``component_id`` (the smallest id
    reachable by links, itself included).

    A null, empty or blank text has an empty set and links with nothing.
    Repeated rows and equal texts share a component. Other columns are not
    read. An empty table gives an empty result.

    A group of near copies never forms all its pairs. Every key first compares
    its members with one of them only, and members found similar merge. The
    members of keys that several components still hold are then compared in
    blocks, so no link between components is lost.
    """
    spark = docs.sparkSession
    with passing(spark) as hold:
        with passing(spark) as early:
            reports = early(_reports(docs, id_col, text_col, n, similarity), "ngram-sets")
            sets = keep(reports.where("key is null").select("id", "text_hash", "n_shingles", "node"), "ngram-sets")
            members = early(_shared(reports.where("key is not null").select("key", "node", "need")), "shared-segments")
            members = hold(_enough(_shared(_enough(members))).select("key", "node").distinct(), "shared-segments")
        # a row that holds the text of each node, one with an id if there is any
        first = sets.join(members.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("row"))
        first = first.select("node", F.col("row.id").alias("first_id"), F.col("row.text_hash").alias("text_hash"))
        texts = _texts(docs, id_col, text_col).join(first, "text_hash").where(F.col("id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"])
        segments = hold(_segments(texts, n), "segments")

        # one member of every key against the others
        lead = members.groupBy("key").agg(F.min("node").alias("a"))
        pairs = members.join(lead, "key").where("node <> a").select("a", F.col("node").alias("b")).distinct()
        links = hold(_linked(pairs, segments, similarity), "links")
        labels = connected_components(links)
        # the rest of the keys that several components still hold
        held = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_keys = held.groupBy("key").agg(F.min("node").alias("lead"), F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("key", "lead")
        rest = hold(held.join(open_keys, "key").where("node <> lead").select("key", "node"), "open-segments")
        labels = connected_components(links.union(hold(_linked_in_blocks(rest, segments, similarity), "links")))

    out = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = out.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("least"))
    return out.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with
    the smallest id. Rows that repeat an id go or stay together; rows without
    an id stay."""
    groups = similar_components(docs, id_col, text_col, n, similarity)
    return docs.join(groups.where(F.col("component_id") < F.col(id_col)).select(id_col), id_col, "left_anti").select(*docs.columns)
