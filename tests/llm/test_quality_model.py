import random

from llm.helpers import ODD_TEXTS, prose

from starwright.llm.quality_model import learns, score_quality, train

SCHEMA = "doc_id long, text string, score string"


def corpus():
    """Invented texts; the bad ones have one passage of symbols among prose."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        good = i % 2
        junk = " ".join(rng.choice("#*$%&|<>") * rng.randrange(1, 5) for _ in range(60))
        parts = [prose(i * 10 + k, 60) for k in range(rng.randrange(2, 6))]
        if not good:
            parts.insert(rng.randrange(len(parts) + 1), junk)
        rows.append((i, " ".join(parts), good))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows] + [(1, None), (99999, 1)], "doc_id long, quality int")
    scored = score_quality(docs, train(docs, labels)).where(~learns("row.doc_id")).select("row.doc_id", "score").collect()
    right = sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored)
    assert len(scored) > 60 and right >= 0.95 * len(scored)


def test_odd_texts_are_scored_and_training_repeats(spark):
    rows = corpus()[:100]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, quality int")
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    first, second = ([r["score"] for r in score_quality(odd, train(d, labels)).collect()] for d in (docs, docs.repartition(3)))
    assert first == second and len(first) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in first)


def test_without_labels_or_rows(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, train(docs, labels)).count() == 0
