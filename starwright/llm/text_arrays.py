"""Text columns as flat NumPy arrays: rolling hashes and word positions.

Arrow stores a text column as one run of UTF-8 bytes plus offsets, so a
whole slice of documents is handled with a few array operations and no
Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 13
_BLOCK = 1 << 18  # bytes hashed at a time, to keep temporary arrays small

# An odd multiplier has an inverse modulo 2**64, so the hash of any window
# follows from two prefix sums.
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows of about ``size`` bytes of text:
    (rows, bytes, offsets). A null text counts as empty; a text longer than
    the target makes a slice of its own and is never cut."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(texts))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the powers 0..4095, and to the multiples of 4096 up to 2**31."""
    low, high = np.full(1 << 12, base, np.uint64), np.full(1 << 19, pow(base, 1 << 12, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.accumulate(low), np.multiply.accumulate(high)


def _powers_between(base: int, first: int, last: int) -> np.ndarray:
    low, high = _powers(base)
    return (high[first >> 12 : (last + 4095) >> 12, None] * low).ravel()[: last - first]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``window_hash`` takes the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    for first in range(0, len(data), _BLOCK):
        last = min(first + _BLOCK, len(data))
        values = (data[first:last].astype(np.uint64) + np.uint64(1)) * _powers_between(_MULTIPLIER, first, last)
        out[first + 1 : last + 1] = np.cumsum(values) + out[first]
    return out


def window_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end)."""
    low, high = _powers(_INVERSE)
    return mix((prefix[ends] - prefix[starts]) * (low[starts & 4095] * high[starts >> 12]))


def rolling_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """``window_hash`` of every byte range of ``width`` bytes."""
    out = prefix[width:] - prefix[:-width]
    for first in range(0, len(out), _BLOCK):
        last = min(first + _BLOCK, len(out))
        out[first:last] = mix(out[first:last] * _powers_between(_INVERSE, first, last))
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts and ends, and the index
    of each document's first word (one entry more than documents). A word
    never crosses documents."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[1:-1][edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[edges] = inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def distinct_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The different ones of the pieces data[start:end], which follow one
    another, and for each piece its place among them. Bytes are compared."""
    # what lies between the pieces is left out, so that each ends where the next begins
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    data = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    bounds = np.append(0, np.cumsum(ends - starts))
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of pieces of any length. The sums behind ``window_hash`` are
    for ranges of up to a few hundred bytes: crafted ones of a thousand collide."""
    at, words = distinct_pieces(data, starts, ends)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))[at]


def runs(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``counts``, one after another."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
