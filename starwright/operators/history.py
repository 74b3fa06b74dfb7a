"""History operators: latest record per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.keys import left_join_spread


def dedup_latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one whole record per key: the one with the greatest ``order``
    value, a null ``order`` ranking below every value.

    Ties are broken by the remaining columns (descending, nulls below
    values), so the pick is deterministic and exact repeats collapse.

    Expressed as a aggregate of ``max(struct(...))`` rather than a
    ``row_number`` window: the aggregate is partially evaluated before the
    shuffle (one candidate per key per map task leaves each task), so a key
    holding a large share of all rows never lands whole in one sort.
    Rows whose key is null are kept as their own group; callers filter them
    first when the key must be present.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    ranked = F.struct(
        F.col(order).isNotNull().alias("_has_order"),
        F.col(order).alias("_order"),
        *[F.col(c).alias(f"_v{i}") for i, c in enumerate(rest)],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(
        *keys,
        *[
            (F.col("_best._order") if c == order else F.col(f"_best._v{rest.index(c)}")).alias(c)
            for c in df.columns
            if c not in keys
        ],
    ).select(*df.columns)


def as_of_lookup(rows: DataFrame, versions: DataFrame, key: str, at: str, start: str, tiebreak: str, columns: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """Left-join onto each row the version of its ``key`` that held at its date
    ``at``: the last one with a ``start`` not after it, the greatest
    ``tiebreak`` among equal starts.

    Adds ``found`` and ``columns``, null without a version. Versions without
    a start or a key never hold. The versions of a key, one for each date, travel
    as one sorted array, so the rows meet their key once and no range of dates
    is joined. The calendar bounds its length, however often a key repeats.
    ``counted`` is that of ``left_join_spread``.
    """
    held = versions.filter(F.col(start).isNotNull() & F.col(key).isNotNull())
    version = F.struct(F.col(start).alias("_start"), F.col(tiebreak).alias("_tie"), *columns)
    daily = held.groupBy(key, start).agg(F.max(version).alias("_last"))
    history = daily.groupBy(key).agg(F.sort_array(F.collect_list("_last")).alias("_history"))
    # an array takes the space of its versions
    joined = left_join_spread(rows, history, key, held.count() * (len(columns) + 2), counted)
    last = F.try_element_at(F.filter("_history", lambda v: v["_start"] <= F.col(at)), F.lit(-1))
    joined = joined.withColumn("_version", last)
    return joined.select(*rows.columns, F.col("_version").isNotNull().alias("found"), *[F.col(f"_version.{c}").alias(c) for c in columns])


def next_start_end(
    partition: Sequence[Column | str], start: str, tiebreak: Sequence[str], null_starts_first: bool = False
) -> Column:
    """End of a validity interval: the next version's start minus one day.

    Versions of one partition are ordered by ``start`` (nulls last, or
    first with ``null_starts_first``) and then by ``tiebreak``; the last
    version, and a version followed by a null start, stay open (null end).
    Versions sharing a start date are adjacent, so all but the last of them
    end the day before their own start.
    """
    first = F.col(start).asc_nulls_first() if null_starts_first else F.col(start).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(first, *[F.col(t).asc_nulls_last() for t in tiebreak])
    return F.date_sub(F.lead(F.col(start)).over(w), 1)
