import hashlib

from llm.helpers import ODD_TEXTS, WORDS, prose

from starwright.llm.spot_signatures import fingerprints, with_next

SCHEMA = "doc_id long, text string, spots string"


def running_text(seed):
    return " the ".join(prose(seed * 100 + k, 5) for k in range(40))


def test_fingerprints_follow_texts(spark):
    texts = ODD_TEXTS + [running_text(k) for k in range(30)] + [running_text(3)]
    rows = [(7 * i - 20, t) for i, t in enumerate(texts)]
    out = {r["doc_id"]: r for r in fingerprints(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)).collect()}
    assert len(out) == len(rows)
    falling = sorted(rows, key=lambda r: -r[0])
    by_text = {}
    for (i, text), (_, following) in zip(falling, falling[1:] + falling[:1]):
        text, following, r = text or "", following or "", out[i]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if len(text) > 800 and " the " in text and len(following) > 800 and " the " in following and text != following:
            assert r["near_edited"] > 0.3 > r["near_next"]


def test_only_texts_without_words_have_no_signature(spark):
    texts = [f"{w}" for w in WORDS] + ["zebra " * 300, "", " .,; "]
    out = {r["doc_id"]: r["fingerprint"] for r in fingerprints(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    n = len(WORDS) + 1
    assert len({out[i] for i in range(n)} - {""}) == n
    assert out[n] == out[n + 1] == ""


def test_ids_spread_over_all_longs(spark):
    # made up: most ids close together, a few at the ends of the range
    ids = [-(2**63), -9 * 10**18, *range(5000), 9 * 10**18, 2**63 - 1]
    docs = with_next(spark.createDataFrame([(i, f"text {i}", "") for i in ids], SCHEMA), rows_per_group=100)
    assert {r["id"]: r["next_text"] for r in docs.collect()} == {i: f"text {j}" for i, j in zip(ids, ids[-1:] + ids[:-1])}


def test_missing_and_repeated_ids(spark):
    assert fingerprints(spark.createDataFrame([(None, "a b", ""), (1, "a b", ""), (1, "a b", "")], SCHEMA)).count() == 3


def test_empty_table(spark):
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
