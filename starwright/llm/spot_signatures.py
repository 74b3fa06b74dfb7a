"""Document fingerprints from spot signatures, in Spark expressions only.

A spot is a common word; its signature is that word with the chain of content
words after it. Common words are spread evenly over running text and rare in
menus and lists, so the set of signatures follows the prose of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from had has he in is it not of on or that the this to was were will with "
    "aber als auch auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux ce dans de des du elle en est et il la le les ne pas pour qui sur un une "
    "al como con del el es las lo los más no para pero por que se su una y"
).split()
CHAIN = 2
REACH = 8
CLASS_BASE = 5
_RANGES = 1 << 12  # of ids, at most


def signatures(text: Column) -> Column:
    """Ascending 32-bit hashes of the distinct spot signatures of a text.

    Besides the common words, one content word in sixteen is a spot. In a text
    that has neither, every word is, so only texts without words have no
    signature.
    """
    common = lambda w: w.isin(*sorted(set(COMMON_WORDS)))
    spot = lambda w: common(w) | (F.xxhash64(w) % 16 == 0)
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))

    def of(words: Column) -> Column:
        def sign(word: Column, i: Column, every: Column) -> Column:
            chain = F.filter(F.slice(words, i + 2, F.lit(REACH)), lambda w: ~common(w))
            return F.when(every | spot(word), bind(chain, lambda c: F.xxhash64(word, *[F.get(c, F.lit(k)) for k in range(CHAIN)]).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")))

        signs = bind(~F.exists(words, spot), lambda every: F.transform(words, lambda word, i: sign(word, i, every)))
        return F.array_sort(F.array_distinct(F.array_compact(signs)))

    return bind(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), of)


def length_class(spots: Column) -> Column:
    """Sets two classes apart differ more than fivefold in size."""
    return F.floor(F.log(float(CLASS_BASE), F.size(spots) + F.lit(1))).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets. Sets two length classes
    apart cannot be similar and are not compared; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
        .when(F.abs(length_class(a) - length_class(b)) > 1, F.lit(0.0))
        .otherwise(both / F.greatest(F.size(a) + F.size(b) - both, F.lit(1)))
    )


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts``, fewer than ``_RANGES``, are not above
    ``value``, by halving."""
    padded = F.from_json(F.lit(str(cuts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(_RANGES.bit_length() - 1))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(padded, at + step - 1) <= value, step).otherwise(0))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_per_group: int = 1000) -> DataFrame:
    """(id, text, spots, next_text, next_spots): each document beside the next
    one by falling id; the first one follows the last.

    Ids are cut into ranges of about as many rows, each sorted on its own. The first document of
    the next range is added to the end of each, so no range waits for another.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    low, n = docs.agg(F.min("id"), F.count("*")).first()
    low = max((low or 0) - 1, -(1 << 63))
    docs = docs.withColumn("place", F.coalesce("id", F.lit(low)))
    shares = [k / _RANGES for k in range(1, _RANGES)][:: max(_RANGES * rows_per_group // max(n, 1), 1)]
    cuts = docs.agg(F.percentile_approx("place", shares, 10 * _RANGES)).first()[0] or []
    docs = docs.withColumn("range", _range_of(F.col("place"), sorted(set(cuts))))
    top = docs.groupBy("range").agg(F.max("place").alias("place"))
    falling = Window.orderBy(F.desc("range"))  # one row per range
    whole = falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = top.select("range", F.coalesce(F.lead("place").over(falling), F.first("place").over(whole)).alias("place"))
    guests = docs.drop("range").join(following, "place").select("id", "text", "place", "range", F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), "text")
    grouped = docs.select("id", "text", "place", "range", F.lit(False).alias("guest")).union(guests).repartition("range")
    return grouped.withColumn("spots", signatures(F.col("text"))).select(
        "id", "text", "spots", "guest", F.lead("text").over(order).alias("next_text"), F.lead("spots").over(order).alias("next_spots")
    ).where("not guest").drop("guest")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents and how they react to an edit.

    The edited text has the last third of its characters replaced by as many
    first characters of the next document by falling id. Returns ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``
    (the signatures as text), ``near_edited``, ``near_next`` (likeness to the
    edited text and to the next document) and ``length_class``.

    Equal texts have equal fingerprints. A null text is empty; a text without
    words has an empty fingerprint. Rows without an id come last; rows that
    repeat an id follow each other by text. Other columns are not read.
    """
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - third), F.substring(F.col("next_text"), F.lit(1), third))
    rows = with_next(docs, id_col, text_col).withColumn("edited", edited).withColumn("edited_spots", signatures(F.col("edited")))
    as_text = lambda spots: F.array_join(F.col(spots).cast("array<string>"), " ")
    return rows.select(
        F.col("id").alias(id_col),
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("spots").alias("fingerprint"),
        as_text("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        length_class(F.col("spots")).alias("length_class"),
    )
