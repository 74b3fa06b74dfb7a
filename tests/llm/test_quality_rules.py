import re
from collections import Counter

from llm.helpers import ODD_TEXTS, prose

from starwright.llm.quality_rules import by_rejection_per_cost, judge_quality, keep_good, rules

SCHEMA = "doc_id long, text string, n_words string, row int"
WORD = r"[^\x20\x09-\x0D]+"
TEXTS = ODD_TEXTS + [
    prose(1, 400),
    prose(2, 50) + "\n" + prose(2, 50) + "\n" + prose(3, 200),
    "a b c d e f a b c d e g h i a b c d e",
    "x x x x x x x x x x x x",
    "# * | <b> 50% & $ " + prose(4, 30),
    "same line here\n \nsame line here\nother\nsame line here\n",
]


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    n, repeats = len(words), len(covered)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats, n < 10 or 100 * repeats > 20 * n


def test_measures_and_verdicts(spark):
    df = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], SCHEMA)
    out = {r["row"]["doc_id"]: r for r in judge_quality(df).collect()}
    for i, text in enumerate(TEXTS):
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == measures(text), repr(text)
        assert not (r["base_failed"] and r["kept"])
    assert out[len(ODD_TEXTS)]["kept"]


def test_kept_documents_have_their_own_columns(spark):
    df = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], SCHEMA)
    good = keep_good(df)
    assert good.columns == df.columns
    assert sorted(r["doc_id"] for r in good.collect()) == sorted(r["row"]["doc_id"] for r in judge_quality(df).where("kept").collect())


def test_the_order_names_every_rule(spark):
    df = spark.createDataFrame([(1, prose(1, 20), "x", 1)], SCHEMA)
    assert sorted(by_rejection_per_cost(df)) == sorted(rules())


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
