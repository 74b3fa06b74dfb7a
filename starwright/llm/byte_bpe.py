"""Byte-level BPE encoding and decoding of text columns.

Pieces are found without regular expressions: every code point becomes a
symbol, every symbol a function from splitter state to splitter state. These
functions compose associatively, so a blocked prefix scan gives the state at
every position of a whole slice of documents at once.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import PieceCache
from .text_arrays import runs, slices

# Symbols. An apostrophe that could open a contraction tells how many letters
# follow it; white space is apart where it is the last before other text.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_SPACE, LAST_BLANK = range(8)
# States: what the piece so far can take in.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, OPEN_SPACE, ONE_LEFT, TWO_LEFT = range(8)

WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this symbol."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state not in (OTHERS, OPEN_SPACE):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol in (LETTER, NUMBER, OTHER, SHORT, LONG):
        run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(symbol, OTHERS)
        return run, state not in (run, OPEN_SPACE)
    if symbol == SPACE:
        return SPACES, state != SPACES
    return (OPEN_SPACE if symbol == LAST_SPACE else CLOSED), True


@lru_cache(maxsize=1)
def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols make: their composition table,
    their values by state, and the start flags by (state, symbol). The first
    eight are the symbols; the next eight begin a document."""
    plain = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)]
    functions = plain + [(f[CLOSED],) * 8 for f in plain] + [tuple(range(8))]
    place = {f: i for i, f in reversed(list(enumerate(functions)))}
    done = 0
    while done < len(functions):
        for g in functions[:16]:
            both = tuple(g[x] for x in functions[done])
            if both not in place:
                place[both] = len(functions)
                functions.append(both)
        done += 1
    table = np.array([[place[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(s, x)[1] for x in range(8)] for s in range(8)])
    return table, np.array(functions, np.uint8), starts


def _scan(steps: np.ndarray, table: np.ndarray, block: int = 256) -> np.ndarray:
    """Inclusive prefix composition: within blocks side by side, then over
    the blocks' totals, then both joined."""
    n, identity = len(table), 16
    padded = np.full(-(-len(steps) // block) * block, identity, np.int32)
    padded[: len(steps)] = steps
    grid = np.ascontiguousarray(padded.reshape(-1, block).T)
    flat = table.ravel().astype(np.int32)
    for i in range(1, block):
        grid[i] = flat[grid[i - 1] * n + grid[i]]
    if grid.shape[1] > 1:
        before = np.append(identity, _scan(grid[-1], table, block)[:-1])
        grid = flat[before * n + grid]
    return grid.T.ravel()[: len(steps)]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    points = lead.copy()
    tail = np.append(data, np.zeros(3, np.uint8)).astype(np.int32) & 0x3F
    for least, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        some = np.flatnonzero((lead >= least) & (lead < (least | (bits + 1) if more < 3 else 0xF8)))
        value = lead[some] & bits
        for i in range(1, more + 1):
            value = (value << 6) | tail[at[some] + i]
        points[some] = value
    return points, at


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start, for documents laid end to end."""
    if not len(data):
        return np.zeros(0, np.int64)
    points, at = _code_points(data)
    symbols = _classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    after = lambda k: np.where(np.logical_or.reduce([first[i : len(points) - k + i] for i in range(1, k + 1)]), 0, points[k:])
    quotes = np.flatnonzero(points == ord("'"))
    one, two = (np.append(after(k), np.zeros(k, np.int32)) for k in (1, 2))
    symbols[quotes[np.isin(one[quotes], [ord(c) for c in "stmd"])]] = SHORT
    pair = one[quotes] * 256 + two[quotes]
    symbols[quotes[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    blank = symbols == SPACE
    last = blank & ~np.append(blank[1:], True) & ~first[1:]
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    table, functions, starts = _transitions()
    states = functions[_scan(symbols + 8 * first[:-1].astype(np.uint8), table), CLOSED]
    return at[first[:-1] | starts[np.append(CLOSED, states[:-1]), symbols]]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours of lowest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    size = len(piece)
    heap = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        # stale if either part has changed since
        if not ends[i] or ends[i] >= size or ends[ends[i]] != end:
            continue
        middle = ends[i]
        ends[i], ends[middle] = end, 0
        if end < size:
            before[end] = i
            if (r := ranks.get(piece[i : ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(piece[before[i] : end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    out, i = [], 0
    while i < size:
        out.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return out


# several arrays with a position of 8 bytes for each byte live at once
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: bytes) -> tuple[PieceCache, np.ndarray, np.ndarray]:
    """Of a rank file: the encoder, all tokens' bytes in a row, their ends by id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    encode = lambda pieces: [array("I", merge_pairs(x, ranks)).tobytes() for x in pieces]
    return PieceCache(encode), np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(x) for x in tokens]))


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary array whose item i is ``values`` from offset i to i + 1."""
    bounds = np.ascontiguousarray(offsets * values.itemsize, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _ranks(df: DataFrame, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Token ids of each text: (``id_col``, ``ids``, ``starts``), the ids and
    their byte offsets in the text packed as little-endian 32-bit integers.

    ``ranks_path`` names a file of base64 tokens and ranks, read by the
    driver. A null text is empty and has no ids. Repeated rows are encoded
    each; other columns are not read.
    """
    ranks = _ranks(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, _, ends = _vocabulary(ranks.value)
        lengths = np.diff(ends)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES):
                starts = piece_starts(data, offsets)
                ids, counts, _ = cache.tokens(data, starts, np.append(starts[1:], len(data))) if len(starts) else (np.zeros(0, np.uint32), np.zeros(0, np.int64), None)
                bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
                at = np.append(0, np.cumsum(lengths[ids]))[:-1] - np.repeat(offsets[:-1], np.diff(bounds))
                yield pa.RecordBatch.from_arrays([rows.column("id"), _binary(ids, bounds), _binary(at.astype(np.uint32), bounds)], ["id", "ids", "starts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, ids binary, starts binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with the bytes its ids stand for, as ``decoded``.

    ``ids`` and ``starts`` are those of ``encode``: every token's bytes are
    copied to its offset. Null ids decode to nothing.
    """
    ranks = _ranks(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, text, ends = _vocabulary(ranks.value)
        lengths = np.diff(ends)
        for batch in batches:
            for rows, raw, offsets in slices(batch, "ids", SLICE_BYTES):
                ids, bounds = np.frombuffer(raw.tobytes(), np.uint32), offsets // 4
                starts = np.frombuffer(b"".join(x or b"" for x in rows.column("starts").to_pylist()), np.uint32).astype(np.int64)
                sizes = lengths[ids]
                docs = np.diff(np.append(0, np.cumsum(sizes))[bounds])
                base = np.cumsum(docs) - docs
                out = np.zeros(int(docs.sum()), np.uint8)
                within = runs(sizes)
                out[np.repeat(starts + np.repeat(base, np.diff(bounds)), sizes) + within] = text[np.repeat(ends[ids], sizes) + within]
                yield pa.RecordBatch.from_arrays([*rows.columns, _binary(out, np.append(base, len(out)))], [*rows.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")
