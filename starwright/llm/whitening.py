"""Whitening of embeddings with an exact, bit-sliced covariance.

Entries become integers on a grid. Of each dimension the smallest value is
taken off and what is left is cut into bit planes: one bit per row, packed
into 64-bit words. The sum over all rows of the product of two dimensions is
then a weighted sum of popcounts of ANDed planes. These sums are integers,
so every split of the rows gives the same covariance, to the last bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import passing

GRID = 64  # steps per unit
OFFSET = 1_000_000
_LIMB = 40  # bits of a sum that travel in one row
_LEAST = 1e-12  # an eigenvalue below this share of the largest is rounding


def on_grid(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's length, 0 if it is null or an entry is null or not finite,
    and the entries of the others in a row as integers ``floor(64 * c) + 1000000``."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    lengths[row[~np.isfinite(entries)]] = 0
    # longs end at 2**63; a bound below leaves room for the offset
    return lengths, np.clip(np.floor(entries[lengths[row] > 0] * GRID), -(2.0**62), 2.0**62).astype(np.int64) + OFFSET


def _grid_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, x = on_grid(batch.column(0))
        ends, raw = 8 * np.cumsum(lengths), x.tobytes()
        yield pa.record_batch([pa.array([raw[b - 8 * n : b] for b, n in zip(ends.tolist(), lengths.tolist()) if n], pa.binary())], ["x"])


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs of the fitted vectors: their number, the sums of
    their dimensions and, of each component, the projection, the share of
    all variance, and how far the whitened covariance is from the identity."""

    n: int
    sums: tuple[int, ...]
    projection: np.ndarray  # dimensions x components, over the root of the eigenvalue
    explained: tuple[float, ...]
    identity_error: float


def _matrix(column: pa.BinaryArray) -> np.ndarray:
    """Packed vectors of equal length as one array, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def _planes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bit planes that hold a bit, with the dimension and the power of two of each."""
    words = np.zeros((y.shape[1], -(-len(y) // 64) * 8), np.uint8)
    planes, dims, powers = [], [], []
    for power in range(int(y.max(initial=0)).bit_length()):
        words[:, : -(-len(y) // 8)] = np.packbits((y.T >> power) & 1 == 1, axis=1)
        some = np.flatnonzero(words.any(axis=1))
        planes.append(words.view(np.uint64)[some])
        dims.append(some)
        powers.append(np.full(len(some), power))
    if not planes:
        return np.zeros((0, 1), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(planes), np.concatenate(dims), np.concatenate(powers)


def cross_counts(y: np.ndarray, counts: dict[int, np.ndarray]) -> None:
    """Add to ``counts[s]`` how often a bit of one dimension and a bit of another,
    whose powers of two add up to ``s``, are both set, for all pairs of dimensions."""
    planes, dims, powers = _planes(y)
    for k in range(len(planes)):
        both = np.bitwise_count(planes & planes[k]).sum(axis=1, dtype=np.int64)
        for power in np.unique(powers):
            some = powers == power
            into = counts.setdefault(int(power + powers[k]), np.zeros((y.shape[1], y.shape[1]), np.int64))
            into[dims[k], dims[some]] += both[some]


def _fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct ``x`` vectors, all those of the commonest length."""
    size = (F.octet_length("x") / 8).cast("int")
    lengths = vectors.groupBy(size.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).head(1)
    if not lengths:
        return None
    d, n = lengths[0]
    vectors = vectors.where(size == d)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, sums = None, np.zeros(d, object)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                low = x.min(axis=0) if low is None else np.minimum(low, x.min(axis=0))
                sums += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        if low is not None:
            # a sum of longs can exceed a long: its upper and lower part travel apart
            yield pa.record_batch([np.arange(d), low, pa.array(list(sums >> 32), pa.int64()), pa.array(list(sums & 0xFFFFFFFF), pa.int64())], ["i", "low", "upper", "lower"])

    found = vectors.mapInArrow(bounds, "i long, low long, upper long, lower long").groupBy("i")
    found = sorted(found.agg(F.min("low"), F.sum("upper"), F.sum("lower")).collect())
    low = np.array([r[1] for r in found])
    sums = [(r[2] << 32) + r[3] for r in found]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                cross_counts((_matrix(batch.column(0)) - low).astype(np.uint64), counts)
        total = np.zeros((d, d), object)
        for power, part in counts.items():
            total += part.astype(object) << power
        i, j = np.triu_indices(d)
        total, limb = total[i, j], 0
        while total.any():
            some = np.flatnonzero(total)
            part = pa.array(list(total[some] & ((1 << _LIMB) - 1)), pa.int64())
            yield pa.record_batch([i[some], j[some], np.full(len(some), limb), part], ["i", "j", "limb", "part"])
            total, limb = total >> _LIMB, limb + 1

    rows = vectors.mapInArrow(scatter, "i long, j long, limb long, part long").groupBy("i", "j", "limb").agg(F.sum("part"))
    products = np.zeros((d, d), object)
    for i, j, limb, part in rows.collect():
        products[i, j] += part << (_LIMB * limb)
    return solve(products, [s - n * int(b) for s, b in zip(sums, low)], n, sums, components)


def solve(products: np.ndarray, shifted: list[int], n: int, sums: list[int], components: int) -> Whitening:
    """The model from the exact sums of products (upper triangle) and the sums
    of the shifted dimensions: centred as integers, then decomposed."""
    d = len(shifted)
    covariance = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            covariance[i, j] = covariance[j, i] = (n * products[i, j] - shifted[i] * shifted[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > _LEAST * max(values[0], 0)
    projection = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), 0)
    trace = float(np.trace(covariance))
    whitened = projection.T @ covariance @ projection
    return Whitening(
        n,
        tuple(sums),
        projection,
        tuple(float(v) / trace if r else 0.0 for v, r in zip(values, real)),
        float(np.abs(whitened - np.diag(real.astype(float))).max()),
    )


def _deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """``n * x - sums`` exactly: as longs where squares fit, else as Python's integers."""
    base = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    widest = (float(np.abs(x.astype(float) - base).max(initial=0)) + 2) * n
    kind = np.int64 if widest * widest * len(sums) < 2.0**62 else object
    return (x.astype(kind) - base.astype(kind)) * n - rest.astype(kind)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened coordinates of all vectors along the leading principal axes.

    Returns per vector ``id_col``, ``n`` (distinct vectors learned from),
    ``deviation`` (decimal: squared distance from the mean on the grid, times
    ``n`` squared, exact) and ``axes``, an array of one struct per component,
    by falling variance: ``component`` (from 1), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (largest deviation of the
    whitened covariance from the identity, the same everywhere).

    Each different vector counts once in the covariance, so copies do not
    pull the axes. A null or empty vector, or one with a null or non-finite
    entry, gives no row; neither does one whose length is not the commonest.
    A direction in which the vectors do not differ has coordinates 0 and
    explains 0. Repeated ids give a row each; other columns are not read.
    What reaches the driver is bounded by the square of the dimensions.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n long, deviation decimal(38,0), axes array<struct<component: int, whitened: double, explained: double, identity_error: double>>"
    with passing(spark) as keep_here:
        x = vectors.select(vector_col).mapInArrow(_grid_rows, "x binary")
        model = _fit(keep_here(x.distinct(), "distinct-vectors"), components)
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    d = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, x = on_grid(batch.column(1))
            x = x[np.repeat(lengths == d, lengths)].reshape(-1, d)
            off = _deviations(x, model.n, model.sums)
            squares = pa.array([int(v) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            coordinates = (off / model.n).astype(float) @ model.projection
            k = coordinates.shape[1]
            axes = pa.StructArray.from_arrays(
                [
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(coordinates.ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(k * len(x), model.identity_error)),
                ],
                ["component", "whitened", "explained", "identity_error"],
            )
            axes = pa.ListArray.from_arrays(pa.array(np.arange(0, k * len(x) + 1, k, dtype=np.int32)), axes)
            yield pa.record_batch([batch.column(0).filter(pa.array(lengths == d)), pa.array(np.full(len(x), model.n)), squares, axes], ["id", "n", "deviation", "axes"])

    return vectors.select(F.col(id_col).alias("id"), vector_col).mapInArrow(project, schema).withColumnRenamed("id", id_col)
