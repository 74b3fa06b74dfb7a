"""Quality rules run as a short-circuit cascade, in Spark expressions only."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import keep

BREAKS = r"[\x20\x09-\x0D]+"
WINDOW = 5


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the text, the
    first occurrence included."""

    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = lambda a: F.filter(a, lambda x, k: (F.get(a, k - 1)["w"] == x["w"]) | (F.get(a, k + 1)["w"] == x["w"]))
        places = F.array_sort(F.transform(_bind(by_hash, lambda a: F.transform(twice(a), lambda x: x["i"])), lambda i: i))
        # a window adds its five words, or fewer if the next one starts before its end
        steps = lambda p: F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(_bind(places, steps), F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))

    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(_bind(F.transform(words, lambda w: F.xxhash64(w)), count))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` in front of its own columns, which
    are kept in a struct ``row``. A null text has no words."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", BREAKS), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        "text",
        "row",
    )


def rules() -> dict[str, Column]:
    """What rejects a document, by name, over the columns of ``text_measures``."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n")),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) > 0.4 * F.col("word_chars"),
    }


def by_rejection_per_cost(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000) -> list[str]:
    """Rule names by falling share of rejected documents per second, measured
    on the first ``sample_rows`` documents read. The order changes the time
    that a cascade takes, never its verdict."""
    sample = keep(docs.select(F.col(text_col).alias("text")).limit(sample_rows), "rule-sample")
    measured, value = text_measures(sample), {}
    for name, rule in rules().items():
        began = time.perf_counter()
        rejected = measured.agg(F.count_if(rule)).first()[0]
        value[name] = rejected / (time.perf_counter() - began)
    return sorted(value, key=value.get, reverse=True)


def judge_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Judge every document by the rules, stopping at the first that rejects it.

    Returns the measures, ``base_failed`` (too few or too many repeated
    words), ``kept`` and the document as struct ``row``. A null, empty or
    blank text has no words and is rejected. Equal rows get equal verdicts;
    columns of any name pass through in ``row``.
    """
    known = rules()
    verdict = F.lit(True)
    for name in reversed(by_rejection_per_cost(docs, text_col, sample_rows)):
        verdict = F.when(known[name], F.lit(False)).otherwise(verdict)
    return text_measures(docs, text_col).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (known["few_words"] | known["repeated_words"]).alias("base_failed"),
        verdict.alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    # as a filter the verdict would be computed twice, before and after the measures
    return judge_quality(docs, text_col).select(F.inline(F.when(F.col("kept"), F.array("row"))))
