"""Removal of byte strings that repeat across documents.

A position is sampled wherever the bytes that start there have the least hash
nearby, so any two equal strings of ``length`` bytes are sampled at the same
place. Spark brings equal hashes together; the hashes of the text around them
tell which neighbourhoods an earlier document holds too. No suffix array is
built. Single positions are compared only where the text around two equal
samples differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import keep
from .text_arrays import mix, prefix_hash, rolling_hash, runs, slices, window_hash

SLICE_BYTES = 1 << 20  # a slice takes some 60 times its size while it is worked on


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def neighbourhoods(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all ``length``-byte strings into runs whose strings
    hold the same sampled suffix: (document, first start, number of starts,
    sample, content). ``content`` is a hash of all bytes of the run."""
    prefix = prefix_hash(data)
    seed = max(length * 2 // 5, 1)
    width = length - seed + 1
    total = len(data) - length + 1
    empty = np.zeros(0, np.int64)
    if total <= 0:
        return empty, empty, empty, empty, empty
    least = _least_in_window(rolling_hash(prefix, seed), width)
    whole = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(offsets)
    np.add.at(whole, offsets[:-1][sizes >= length], 1)
    np.add.at(whole, offsets[1:][sizes >= length] - length + 1, -1)
    whole = np.cumsum(whole[:total]) > 0
    new = np.append(True, (least[1:] != least[:-1]) | ~whole[:-1])
    new[offsets[:-1][offsets[:-1] < total]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, total))
    held = whole[first]
    # a run ends where its document's last whole string starts
    doc = np.searchsorted(offsets, first, "right") - 1
    count = np.minimum(count, offsets[doc + 1] - length + 1 - first)
    first, count, doc = first[held], count[held], doc[held]
    content = window_hash(prefix, first, first + count + length - 1)
    return doc, first, count, least[first].view(np.int64), content.view(np.int64)


def _run_id(sample: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mix(mix(sample.view(np.uint64)) + content.view(np.uint64)).view(np.int64)


def _packed(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Lists of 64-bit numbers as bytes, which Spark hands to Python much faster."""
    ends = 8 * np.cumsum(sizes)
    raw = values.tobytes()
    return [raw[first:last] for first, last in zip((ends - 8 * sizes).tolist(), ends.tolist())]


def _reports(sample: np.ndarray, content: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """(sample, content, doc, known): one row per sample and content, for the
    first of the documents that hold it; the others are known to repeat it and
    are listed per document."""
    run = _run_id(sample, content)
    order = np.lexsort((owner, run))
    run, owner = run[order], owner[order]
    new = np.append(True, run[1:] != run[:-1])[: len(run)]
    first = np.repeat(owner[new], np.diff(np.append(np.flatnonzero(new), len(run))))
    later = owner > first
    repeats, who = run[later], owner[later]
    by_doc = np.argsort(who, kind="stable")
    named, sizes = np.unique(who, return_counts=True)
    sample, content = sample[order][new], content[order][new]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([sample, mix(named.view(np.uint64)).view(np.int64)])),
            pa.array(np.concatenate([content, np.zeros(len(named), np.int64)])),
            pa.array(np.concatenate([owner[new], named])),
            pa.array([None] * len(sample) + _packed(repeats[by_doc], sizes), pa.binary()),
        ],
        ["sample", "content", "doc", "known"],
    )


_REPORTS = "sample long, content long, doc long, known binary"


def _samples(docs: DataFrame, length: int) -> DataFrame:
    """The neighbourhoods of all documents, reported per slice of documents."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                doc, _, _, sample, content = neighbourhoods(data, offsets, length)
                yield _reports(sample, content, rows.column("id").to_numpy(zero_copy_only=False)[doc])

    return docs.select("id", "text").mapInArrow(emit, _REPORTS)


def _judged(samples: DataFrame) -> DataFrame:
    """(doc, run, open) from the sorted samples: runs whose whole content an
    earlier document holds, and open ones, of which it may hold a part."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            known = batch.filter(batch.column("known").is_valid())
            if known.num_rows:
                lists = known.column("known").to_pylist()
                doc = np.repeat(known.column("doc").to_numpy(), [len(x) // 8 for x in lists])
                yield _verdicts(doc, np.frombuffer(b"".join(lists), np.int64), np.zeros(len(doc), bool))
            batch = batch.filter(batch.column("known").is_null())
            part = [batch.column(c).to_numpy() for c in ("sample", "content", "doc")]
            part = part if rest is None else [np.concatenate(x) for x in zip(rest, part)]
            if len(part[0]):
                # the last sample may go on in the next batch
                cut = int(np.searchsorted(part[0], part[0][-1]))
                rest = [x[cut:] for x in part]
                yield from _compare(*(x[:cut] for x in part))
        if rest is not None:
            yield from _compare(*rest)

    return samples.repartition("sample").sortWithinPartitions("sample").mapInArrow(judge, "doc long, run long, open boolean")


def _verdicts(doc, run, is_open) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(run), pa.array(is_open)], ["doc", "run", "open"])


def _compare(sample: np.ndarray, content: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    equal = sample[1:] == sample[:-1]
    several = np.append(False, equal) | np.append(equal, False)
    if not several.any():
        return
    sample, content, doc = sample[several], content[several], doc[several]
    order = np.lexsort((doc, content, sample))
    sample, content, doc = sample[order], content[order], doc[order]
    group = np.append(True, sample[1:] != sample[:-1])
    same = group | np.append(True, content[1:] != content[:-1])
    first = doc[np.maximum.accumulate(np.where(same, np.arange(len(doc)), 0))]
    starts = np.flatnonzero(group)
    sizes = np.diff(np.append(starts, len(doc)))
    kinds = np.repeat(np.add.reduceat(same.astype(np.int64), starts), sizes)
    least, most = (np.repeat(f.reduceat(first, starts), sizes) for f in (np.minimum, np.maximum))
    covered, unsure = doc > first, (doc == first) & (kinds > 1) & (least < most)
    some = covered | unsure
    if some.any():
        yield _verdicts(doc[some], _run_id(sample[some], content[some]), unsure[some])


def _inside(rows: pa.RecordBatch, column: str, doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each (document, value) is in the document's list ``column``."""
    lists = rows.column(column)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    spread = lambda d, v: mix(v.view(np.uint64) + np.uint64(0x9E37) * (d.astype(np.uint64) + np.uint64(1)))
    return np.isin(spread(doc, values), spread(np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy()))


def _strings(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int, column: str):
    """Document, start and hash of each string in the runs listed in ``column``."""
    doc, first, count, sample, content = neighbourhoods(data, offsets, length)
    some = _inside(rows, column, doc, _run_id(sample, content))
    first, count, doc = first[some], count[some], doc[some]
    at = np.repeat(first, count) + runs(count)
    return np.repeat(doc, count), at, window_hash(prefix_hash(data), at, at + length).view(np.int64)


def _open_strings(docs: DataFrame, length: int) -> DataFrame:
    """Every string of the open runs, reported as a sample of one content."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                doc, _, string = _strings(rows, data, offsets, length, "open_runs")
                yield _reports(string, np.zeros(len(string), np.int64), rows.column("id").to_numpy()[doc])

    return docs.mapInArrow(emit, _REPORTS)


def _cut(docs: DataFrame, length: int, whole_characters: bool) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                doc, first, count, sample, content = neighbourhoods(data, offsets, length)
                some = _inside(rows, "runs", doc, _run_id(sample, content))
                starts, ends = [first[some]], [first[some] + count[some] + length - 1]
                doc, at, string = _strings(rows, data, offsets, length, "open_runs")
                some = _inside(rows, "strings", doc, _run_id(string, np.zeros(len(string), np.int64)))
                starts, ends = np.append(starts[0], at[some]), np.append(ends[0], at[some] + length)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and len(data):
                    at = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, at), np.diff(np.append(at, len(data))))
                edge = gone & ~np.append(False, gone[:-1])[: len(gone)]
                edge[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
                at = np.flatnonzero(edge)
                stop = gone & ~np.append(gone[1:], False)[: len(gone)]
                last = offsets[1:][offsets[1:] > 0] - 1
                stop[last] |= gone[last]
                n_spans = np.diff(np.searchsorted(at, offsets))
                base = np.repeat(offsets[:-1], n_spans)
                spans = pa.StructArray.from_arrays([pa.array(at - base), pa.array(np.flatnonzero(stop) + 1 - base)], ["start", "end"])
                total = np.append(0, np.cumsum(gone))
                left = np.append(0, np.cumsum(~gone))[offsets]
                kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        rows.column("row"),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(total[offsets])),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_spans)), pa.int32()), spans),
                        kept.cast(pa.binary()),
                    ],
                    ["id", "row", "n_bytes", "n_removed", "spans", "kept"],
                )

    row = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id long, row {row}, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")


def find_repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int, row: Column, whole_characters: bool) -> DataFrame:
    """(id, row, n_bytes, n_removed, spans, kept); see ``remove_repeated_spans``."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row.alias("row"))
    named = docs.where("id is not null").select("id", "text")
    verdicts = keep(_judged(_samples(named, length)), "repeats")
    lists = verdicts.groupBy(F.col("doc").alias("id")).agg(
        F.collect_set(F.when(~F.col("open"), F.col("run"))).alias("runs"), F.collect_set(F.when(F.col("open"), F.col("run"))).alias("open_runs")
    )
    open_docs = named.join(lists.where(F.size("open_runs") > 0).select("id", "open_runs"), "id")
    strings = keep(_judged(_open_strings(open_docs, length)), "repeated-strings")
    repeated = strings.groupBy(F.col("doc").alias("id")).agg(F.collect_set("run").alias("strings"))
    return _cut(docs.join(lists.join(repeated, "id", "left"), "id", "left"), length, whole_characters)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    in a document with a smaller id.

    Returns per document: ``id_col``, ``n_bytes``, ``n_removed``, ``spans``
    (the maximal removed runs, as byte offsets) and ``kept`` (the remaining
    bytes joined). Strings are compared on the input, never across documents.

    ``id_col`` holds whole numbers. A null text is empty. Texts shorter than
    ``length`` stay whole. Rows that repeat an id keep what no smaller id
    holds. Rows without an id cannot be ordered and stay whole. Other columns
    are not read; an empty table gives an empty result.
    """
    found = find_repeated_spans(docs, id_col, text_col, length, F.struct(F.lit(True).alias("none")), False)
    return found.drop("row").withColumnRenamed("id", id_col)


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with the repeated spans cut out of the texts, and with them
    any character that they cover in part. All columns stay as they are."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    found = find_repeated_spans(docs, id_col, text_col, length, F.struct(*others), True)
    return found.select(*[F.col("kept").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
