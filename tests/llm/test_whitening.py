import math
from collections import Counter

import numpy as np

from starwright.llm.whitening import cross_counts, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def flat(df):
    return [
        (r["vec_id"], a["component"], r["n"], int(r["deviation"]), a["whitened"], a["explained"], a["identity_error"])
        for r in df.collect()
        for a in r["axes"]
    ]


def test_popcounts_give_the_exact_products():
    y = np.random.default_rng(1).integers(0, 300, (131, 5)).astype(np.uint64)
    y[0, 2] = 1 << 40
    counts = {}
    cross_counts(y[:70], counts)
    cross_counts(y[70:], counts)
    total = sum(part.astype(object) << power for power, part in counts.items())
    exact = y.astype(object)
    assert (total == exact.T @ exact).all()


def test_against_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 6)) * [9, 5, 3, 2, 1, 0.6]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    # made up: copies, which must not pull the axes, and vectors that cannot be used
    rows += [(1000 + i, data[0].tolist(), None) for i in range(300)]
    rows += [(2000, None, None), (2001, [], None), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (2003, [math.nan] + [0.0] * 5, None)]
    rows += [(2004, [math.inf] + [0.0] * 5, None), (2005, [1.0, 2.0], None)]
    got = flat(whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4))
    assert Counter(r[0] for r in got) == {i: 4 for i in [*range(400), *range(1000, 1300)]}

    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    x = np.unique(x, axis=0)
    n, sums = len(x), x.sum(axis=0)
    assert {r[2] for r in got} == {n}
    own = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    for doc, component, _, deviation, whitened, explained, error in got:
        v = own[doc if doc < 1000 else 0]
        assert deviation == ((n * v - sums) ** 2).sum()
        want = (v - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])
        assert abs(abs(whitened) - abs(want)) < 1e-6
        assert abs(explained - values[-component] / values.sum()) < 1e-9
        assert error < 1e-9


def test_directions_without_variance_and_huge_entries(spark):
    # made up: the second dimension never changes, one entry exceeds every usual range
    rows = [(k, [float(k), 2.0, 1e15 if k == 3 else 0.0], "") for k in range(20)]
    got = flat(whiten(spark.createDataFrame(rows, SCHEMA)))
    assert {r[1] for r in got} == {1, 2, 3}
    exact = [[64 * k + 1_000_000, 128 + 1_000_000, (64 * int(np.float32(1e15)) if k == 3 else 0) + 1_000_000] for k in range(20)]
    sums = [sum(c) for c in zip(*exact)]
    assert {r[0]: r[3] for r in got} == {k: sum((20 * v - s) ** 2 for v, s in zip(exact[k], sums)) for k in range(20)}
    assert all(r[4] == 0 and r[5] == 0 for r in got if r[1] == 3)


def test_one_vector_and_none(spark):
    assert flat(whiten(spark.createDataFrame([(1, [1.0, 2.0], "")] * 3, SCHEMA)))[0][2:] == (1, 0, 0.0, 0.0, 0.0)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
