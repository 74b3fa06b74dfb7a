"""Encoding text pieces once per distinct piece."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from .text_arrays import distinct_pieces, runs


class PieceCache:
    """Token ids of byte strings, remembered as packed 32-bit integers.

    ``encode`` turns a list of byte strings into a list of packed id strings.
    Once it holds more than ``limit`` pieces, the memory keeps only those of
    the text at hand.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], limit: int = 1 << 18):
        self.encode, self.limit, self.known = encode, limit, {}

    def tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the pieces data[start:end]: all ids in a row, the number of ids
        of each piece, and a number per piece that equal pieces share."""
        same, pieces = distinct_pieces(data, starts, ends)
        if len(self.known) > self.limit:
            # common pieces are among those met now
            self.known = {x: self.known[x] for x in pieces if x in self.known}
        new = [x for x in pieces if x not in self.known]
        self.known.update(zip(new, self.encode(new)))
        packed = [self.known[x] for x in pieces]
        pool = np.frombuffer(b"".join(packed), np.uint32)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        at = np.cumsum(sizes) - sizes
        counts = sizes[same]
        return pool[np.repeat(at[same], counts) + runs(counts)], counts, same
