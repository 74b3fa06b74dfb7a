import re
from collections import Counter, defaultdict

import pytest
from llm.helpers import ODD_TEXTS, prose

from starwright.llm.source_divergence import divergent_sources

SCHEMA = "text string, lang string, source string, value int"


def expected(rows, least, top):
    """The same report by looking at every group and term."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        words = [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = Counter()
        for (other, _), c in counts.items():
            if other == lang:
                whole.update(c)

        def shares(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 1000000000 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = shares(counts[lang, source]), shares(whole)
        pairs = [(sum(f(p[t], r[t]) for t in kept), other) for (where, other), c in counts.items() if where == lang and other != source for r in [shares(c)]]
        terms = [(f(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("least", [1, 4, 1000])
def test_against_every_group_and_term(spark, least):
    rows = [(re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], prose(k, 5 + k)), "en" if k % 3 else "de", f"s{k % 7}", 0) for k in range(160)]
    # made up: odd texts, missing values, a source without a word and a language of one source
    rows += [(t, "en", "odd", None) for t in ODD_TEXTS] + [("Only Words", None, None, 1), ("only words", None, "a", 1), ("123", "en", "digits", 1), ("ÉÉ éÉ", "fr", "x", 1)]
    got = divergent_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_documents=least).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows, least, 10)


def test_empty_table(spark):
    assert divergent_sources(spark.createDataFrame([], SCHEMA)).count() == 0
