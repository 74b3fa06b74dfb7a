import random
import re

from llm.helpers import ODD_TEXTS, prose

from starwright.llm import components, tables
from starwright.llm.jaccard_join import drop_near_duplicates, similar_components

SCHEMA = "doc_id long, text string, component long"


def shingles(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def expected(rows, n, similarity):
    """Every pair compared; the smallest id of each group by union-find."""
    sets = [(i, shingles(t, n)) for i, t in rows]
    up = {i: i for i, _ in rows}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= similarity * len(a | b):
                x, y = sorted((top(i), top(j)))
                up[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def edited(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    texts = list(ODD_TEXTS) + ["One TWO three"]
    for group in range(25):
        base = prose(group, rng.choice([5, 12, 30, 80, 200, 600]))
        texts.append(base)
        texts += [edited(base, rng, rng.randrange(0, 1 + len(base.split()) // 25)) for _ in range(rng.randrange(1, 9))]
    # a chain whose ends are not alike
    words = prose(99, 120).split()
    texts += [" ".join(words[3 * k : 3 * k + 90]) for k in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_components_equal_those_of_all_pairs(spark):
    rows = corpus()
    for n, similarity in ((4, 85), (5, 80)):
        df = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA).repartition(3)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_components(df, n=n, similarity=similarity).collect()}
        assert got == expected(rows, n, similarity)


def test_a_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(1)
    base = prose(3, 150)
    rows = [(i, edited(base, rng, 2)) for i in range(700)] + [(1000, prose(4, 150))]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: r["component_id"] for r in similar_components(df, n=4, similarity=85).collect()}
    assert got == {i: c for i, (_, c) in expected(rows, 4, 85).items()}


def test_repeated_and_missing_ids(spark):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(1, a, 0), (1, b, 0), (1, a, 0), (2, b + " end", 0), (None, a + " end", 0), (None, b, 0)]
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in similar_components(spark.createDataFrame(rows, SCHEMA), n=4, similarity=85).collect())
    assert got == [(0, 1), (0, 1), (1, 1), (1, 1), (1, 1), (2, 1)]


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, c) in expected(rows, 5, 80).items() if i == c)


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crafted_words_are_told_apart(spark):
    # made up: a word and its mirror, equal under sums of powers modulo a power of two
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    docs = spark.createDataFrame([(k, "".join(letters[b] for b in bits)) for k, letters in enumerate(["ab", "ba"])], "doc_id long, text string")
    assert {r["component_id"] for r in similar_components(docs, n=4, similarity=85).collect()} == {0, 1}


def test_components_broadcast_nothing(spark, monkeypatch):
    plans, written = [], tables._written
    monkeypatch.setattr(tables, "_written", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df, path))
    edges = spark.createDataFrame([(1, 2), (3, 2), (4, 3), (5, 6)], "a long, b long")
    groups = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert len({groups[n] for n in (1, 2, 3, 4)}) == 1 and groups[5] == groups[6] != groups[1]
    assert plans and not any("Broadcast" in p for p in plans)
