import random

import numpy as np
from llm.helpers import ODD_TEXTS, prose

from starwright.llm.repeated_spans import _reports, _run_id, remove_repeated_spans, without_repeated_spans

SCHEMA = "doc_id long, text string, row long"


def expected(rows, length):
    """Every string of ``length`` bytes looked up in all earlier documents."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        starts = [k for k, g in enumerate(gone) if g and not (k and gone[k - 1])]
        ends = [k + 1 for k, g in enumerate(gone) if g and not (k + 1 < len(gone) and gone[k + 1])]
        out[i] = (len(data), sum(gone), list(zip(starts, ends)), bytes(b for b, g in zip(data, gone) if not g))
    return out


def corpus():
    rng = random.Random(2)
    passages = [prose(100 + k, 14) for k in range(6)] + ["ü日" * 30, "ab" * 60, " " * 80]
    texts = list(ODD_TEXTS)
    for k in range(60):
        parts = [prose(k, rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts += [p[a : a + rng.randrange(20, 120)], prose(1000 * k + len(parts), rng.randrange(0, 12))]
        texts.append("".join(parts))
    texts += texts[20:24]
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


def test_removed_bytes_equal_those_of_a_full_lookup(spark):
    rows = corpus()
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA).repartition(4)
    for length in (50, 7):
        got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], [(s["start"], s["end"]) for s in r["spans"]], bytes(r["kept"])) for r in remove_repeated_spans(df, length=length).collect()}
        assert got == expected(rows, length)


def test_texts_keep_whole_characters_and_all_columns(spark):
    shared = "é" * 40
    df = spark.createDataFrame([(1, "start " + shared, 5), (2, shared + "x", 6), (None, shared, 7), (4, None, 8)], SCHEMA)
    out = without_repeated_spans(df)
    assert out.columns == df.columns
    assert {r["row"]: (r["doc_id"], r["text"]) for r in out.collect()} == {5: (1, "start " + shared), 6: (2, "x"), 7: (None, shared), 8: (4, "")}


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_contents_that_differ_in_their_high_bits_stay_apart():
    sample, content = np.array([7, 7]), np.array([5, 5 + (1 << 32)])
    assert len(set(_run_id(sample, content).tolist())) == 2
    rows = _reports(sample, content, np.array([1, 2])).to_pylist()
    assert [r["known"] for r in rows] == [None, None]
    assert {r["content"] for r in rows} == set(content.tolist())
