"""How far the vocabulary of each source of a language lies from the others.

The share of a term in a source follows from its count there alone, so two
sources differ by the same amount at all terms with the same two counts. For
every source and count a bitmap marks the terms with that count; ANDing the
bitmaps of two sources and counting bits says how many terms share a pair of
counts. The bitmap of the absent terms is the complement of the others.

All arithmetic is on integers: shares are in billionths, smoothed by two
occurrences of every term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep, passing

UNIT = 1_000_000_000
# runs of letters; every byte of a letter beyond ASCII is above 0x7F
TERM = re.compile(rb"[a-z\x80-\xff]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HELD = 1 << 18  # counted terms, or sums, that a task holds before it passes them on
TEXTS = 64  # rows turned into Python strings at a time


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source."""
    held: dict[tuple[bytes, bytes], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            terms = list(occurrences)
            columns = [[lang] * len(terms), [source] * len(terms), terms]
            columns = [pa.array(c, pa.binary()).cast(pa.string()) for c in columns]
            counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (occurrences, documents)]
            yield pa.record_batch(columns + counts, ["lang", "source", "term", "occurrences", "documents"])
        held.clear()

    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS):
            rows = batch.slice(first, TEXTS)
            for lang, source, text in zip(*(rows.column(i).cast(pa.large_binary()).to_pylist() for i in range(3))):
                words = Counter(TERM.findall(text.translate(LOWER)))
                occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
                occurrences.update(words)
                documents.update(words.keys())
            if sum(len(c[0]) for c in held.values()) > HELD:
                yield from flush()
    yield from flush()


def share(count: int, total: int, kept: int) -> int:
    """Smoothed share of a term in billionths, at least one of them."""
    return 1 + UNIT * (count + 2) // (total + 2 * kept)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whole part of the squared difference of two shares over their sum."""
    return (p - q) ** 2 // (p + q)


def between_groups(counts: list[np.ndarray], terms: list[np.ndarray], n_terms: int, shares: list) -> np.ndarray:
    """Summed divergence of every two groups over at most 64 terms.

    ``counts[g]`` and ``terms[g]`` hold the counts above 0 in group ``g`` and
    the numbers of their terms; ``shares[g]`` turns a count into a share.
    """
    every = (1 << n_terms) - 1
    bitmaps, levels, starts = [], [], []
    for own, at, to_share in zip(counts, terms, shares):
        starts.append(len(bitmaps))
        values, level = np.unique(own, return_inverse=True)
        marks = np.zeros(len(values), np.uint64)
        np.bitwise_or.at(marks, level, np.uint64(1) << at.astype(np.uint64))
        bitmaps += [every & ~int(np.bitwise_or.reduce(marks, initial=0)), *marks.tolist()]
        levels += [to_share(0), *map(to_share, values.tolist())]
    bitmaps, levels = np.array(bitmaps, np.uint64), np.array(levels, np.int64)
    out = np.zeros((len(starts), len(starts)), np.int64)
    for g, (a, b) in enumerate(zip(starts, [*starts[1:], len(bitmaps)])):
        cells = np.bitwise_count(bitmaps[a:b, None] & bitmaps).astype(np.int64)
        out[g] = np.add.reduceat((cells * divergence(levels[a:b, None], levels)).sum(axis=0), starts)
    return out


def _pair_sums(table: DataFrame, totals: dict[str, tuple[int, dict[str, int]]]) -> DataFrame:
    """(lang, source, item, value): divergence of two sources over all kept terms.

    ``table`` has a row per kept term with its ``counts`` by source; terms
    that are about as frequent share a word of 64 bits, since few different
    counts occur among them.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        waiting: dict[str, list] = {}
        places = {lang: {s: k for k, s in enumerate(sources)} for lang, (_, sources) in totals.items()}

        def score(lang: str) -> None:
            kept, sources = totals[lang]
            counts, terms = [[] for _ in sources], [[] for _ in sources]
            for k, row in enumerate(waiting[lang]):
                for c in row:
                    counts[places[lang][c["source"]]].append(c["occurrences"])
                    terms[places[lang][c["source"]]].append(k)
            shares = [lambda c, n=n: share(c, n, kept) for n in sources.values()]
            found = between_groups([np.array(c, np.int64) for c in counts], [np.array(t, np.int64) for t in terms], len(waiting[lang]), shares)
            sums[lang] = sums.get(lang, 0) + found
            waiting[lang] = []

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                for lang, row in zip(*(batch.column(i).slice(first, TEXTS).to_pylist() for i in range(2))):
                    waiting.setdefault(lang, []).append(row)
                    if len(waiting[lang]) == 64:
                        score(lang)
        for lang in waiting:
            if waiting[lang]:
                score(lang)
        for lang, found in sums.items():
            sources = pa.array(places[lang], pa.string())
            for name, values in zip(places[lang], found):
                yield pa.record_batch([pa.array([lang] * len(sources)), pa.array([name] * len(sources)), sources, values], ["lang", "source", "item", "value"])

    rows = table.select("lang", "counts", "total").sortWithinPartitions("lang", F.desc("total")).select("lang", "counts")
    sums = rows.mapInArrow(add_up, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergent_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Rank, for each source of a language, the other sources by divergence
    and the terms that it uses more than the language does.

    A term is a run of letters, ASCII ones in lower case, and counts if at
    least ``min_documents`` documents of the language hold it. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by
    falling ``value``, then ``item`` by its bytes). In part ``pair`` ``item``
    is each other source; in part ``term`` it is one of the ``top_terms``
    terms with the greatest divergence from the language.

    A null text, lang or source is read as empty. Sources without a counted
    term are compared like others; all values are 0 where a language has no
    counted term. Each row counts, repeated ones too; an empty table gives an
    empty result; other columns are not read. The number of sources of a
    language is taken to be small enough for a table of their pairs, which is
    what this returns; nothing else is held whole in one place.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    with passing(spark) as keep_here:
        counted = docs.mapInArrow(_counted, "lang string, source string, term string, occurrences long, documents long")
        # one shuffle serves both groupings: a term of a language lies in one partition
        counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
        terms = counted.groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.sum("occurrences").alias("total"), F.collect_list(F.struct("source", "occurrences")).alias("counts")
        )
        terms = keep_here(terms.where(F.col("documents") >= min_documents).drop("documents"), "source-terms")
        uses = terms.select("lang", "term", "total", F.inline("counts"))
        groups = docs.select("lang", "source").distinct()
        sizes = groups.join(uses.groupBy("lang", "source").agg(F.sum("occurrences").alias("n")), ["lang", "source"], "left")
        kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("n_lang"))
        sizes = keep_here(sizes.join(kept, "lang", "left").na.fill(0), "source-sizes")
        totals: dict[str, tuple[int, dict[str, int]]] = {}
        for r in sizes.orderBy("lang", "source").collect():
            totals.setdefault(r["lang"], (r["kept"], {}))[1][r["source"]] = r["n"]

        groups = sizes.select("lang", "source")
        other = groups.withColumnRenamed("source", "item")
        pairs = groups.join(other, "lang").where("source <> item").join(_pair_sums(terms, totals), ["lang", "source", "item"], "left").na.fill(0, ["value"])
        ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

        # decimals hold the products of very large counts
        scaled = "1 + ({0} * (cast({1} as decimal(20,0)) + 2)) div ({2} + 2 * kept)"
        shares = uses.join(sizes, ["lang", "source"]).select(
            "lang", "source", F.col("term").alias("item"), F.expr(scaled.format(UNIT, "occurrences", "n")).alias("p"), F.expr(scaled.format(UNIT, "total", "n_lang")).alias("q")
        )
        peculiar = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
        peculiar = peculiar.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
        return keep(pairs.unionByName(peculiar), "source-divergence")
