"""Distributed surrogate keys and dimension key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A side known to be below these bounds may be broadcast; above them a join
# shuffles, with AQE splitting skewed partitions. The rows bound keys alone.
BROADCAST_MAX_ROWS = 2_000_000
# The driver builds a broadcast table, in some ten times these bytes.
BROADCAST_MAX_BYTES = 8 << 20
TEXT_BYTES = 48  # what a text value is reckoned to take

# A key with more than this share of all rows is looked up apart; there can
# be no more than 1 / HEAVY_SHARE such keys.
HEAVY_SHARE = 0.001
_SPREAD = 1024
_HASHES = 1 << 14  # far more than there can be heavy keys
TASK_ROWS = 1_000_000  # what a task is given of a large table


def small_enough(df: DataFrame, rows: int | None) -> bool:
    """Whether ``df`` with its counted ``rows`` may be broadcast: its columns'
    estimated bytes stay within ``BROADCAST_MAX_BYTES``."""
    width = sum(TEXT_BYTES if isinstance(f.dataType, StringType) else 8 for f in df.schema.fields)
    return rows is not None and rows * width <= BROADCAST_MAX_BYTES


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about
    ``TASK_ROWS`` of its ``rows``. Where the session's number of shuffle
    partitions is enough for that, ``df`` is left to Spark."""
    tasks = rows // TASK_ROWS + 1
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number the rows 1..n densely in ``order``; returns the numbered frame
    (column ``name``, bigint, in front) and n.

    A global ``row_number()`` window would move every row into a single
    partition. Instead the rows are range-partitioned on the order and
    sorted inside each partition; each partition's row count gives it an
    offset, and a row's key is its offset plus its position inside the
    partition. Only one count per partition reaches the driver, so what
    travels there is bounded by the partition count, never by the data.

    The ranged, sorted data is checkpointed to the shared checkpoint folder
    once, so the counting pass and the numbering pass see the same rows in
    the same partitions even when an executor is lost and tasks rerun.

    ``order`` should make the order total (add tiebreak columns); rows
    equal on all of ``order`` get consecutive keys in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, n), *order)
        .sortWithinPartitions(*order)
        .select(
            F.spark_partition_id().alias("_sk_pid"),
            F.monotonically_increasing_id().alias("_sk_mid"),
            *[F.col(c) for c in df.columns],
        )
    ).checkpoint(eager=True)
    counts = sorted(
        (r["_sk_pid"], r["_sk_n"])
        for r in ranged.groupBy("_sk_pid").agg(F.count(F.lit(1)).alias("_sk_n")).collect()
    )
    # rows before each partition, found by its number; 0 for empty partitions
    offsets = [0] * (counts[-1][0] + 1 if counts else 1)
    total = 0
    for pid, cnt in counts:
        offsets[pid] = total
        total += cnt
    offset = F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_sk_pid"))
    # monotonically_increasing_id puts the partition id in the upper bits
    # and the row's position inside the partition in the lower 33 bits.
    local_pos = F.col("_sk_mid") - F.shiftleft(F.col("_sk_pid").cast("long"), 33)
    keyed = ranged.select(
        (offset + local_pos + F.lit(1)).alias(name),
        *[F.col(c) for c in df.columns],
    )
    return keyed, total


def surrogate_key(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``number_rows`` without the row count."""
    return number_rows(df, order, name, num_partitions)[0]


def carry_keys(rows: DataFrame, known: DataFrame, id_col: str, key: str, last_key: int) -> DataFrame:
    """Number ``rows`` so that those in ``known`` keep their ``key``.

    The rows of one ``id_col`` value meet its known keys in order, so a value
    with one row before and now keeps its key. All others get new keys after
    ``last_key``, densely, in the order of their columns.
    """
    ranked = Window.partitionBy(id_col)
    placed = rows.withColumn("_n", F.row_number().over(ranked.orderBy(*[F.col(c).asc_nulls_first() for c in rows.columns])))
    held = known.select(id_col, key, F.row_number().over(ranked.orderBy(key)).alias("_n"))
    joined = placed.join(held, [id_col, "_n"], "left").drop("_n")
    fresh = joined.filter(F.col(key).isNull()).select(*rows.columns)
    fresh = surrogate_key(fresh, [F.col(c).asc_nulls_first() for c in rows.columns], key)
    return joined.filter(F.col(key).isNotNull()).unionByName(fresh.withColumn(key, F.col(key) + last_key))


def heavy_keys(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """The non-null values of ``key`` that more than ``share`` of all rows hold.

    Rows are counted by a hash of the key first. Only keys whose hash is that
    frequent are then counted one by one, so few keys are shuffled.
    """
    return _heavy_keys_counted(df, key, share)[0]


def _heavy_keys_counted(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> tuple[list, int]:
    """``heavy_keys`` and the number of all rows."""
    hashed = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(_HASHES)))
    sizes = {r[0]: r[1] for r in df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).collect()}
    total = sum(sizes.values())
    least = share * total
    frequent = [h for h, n in sizes.items() if h is not None and n > least]
    if not frequent:
        return [], total
    counts = df.filter(hashed.isin(frequent)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.filter(F.col("_n") > least).collect()], total


def left_join_spread(
    rows: DataFrame, table: DataFrame, key: str, table_rows: int | None = None, counted: DataFrame | None = None
) -> DataFrame:
    """Left-join ``table`` onto ``rows`` on the column ``key`` of both, so that
    no value of ``key``, null included, gathers its ``rows`` in one task.

    A ``table`` whose counted ``table_rows`` are ``small_enough`` is broadcast.
    Otherwise both sides shuffle, except for the heavy values of ``key``: their
    few table rows are broadcast, and their ``rows`` and those without a key
    are dealt over all tasks. The other columns of both sides must differ.

    The values of ``key`` are counted first, in ``counted`` if given: what
    ``rows`` were made of, with about the same values and less work behind it.
    """
    if small_enough(table, table_rows):
        return rows.join(F.broadcast(table), key, "left")
    heavy, total = _heavy_keys_counted(rows if counted is None else counted, key)
    apart = table.filter(F.col(key).isin(heavy))
    if heavy and not small_enough(table, apart.count()):
        heavy = []  # too many table rows repeat these keys
    others = [c for c in table.columns if c != key]
    alone = F.col(key).isNull() | (F.col(key).isin(heavy) if heavy else F.lit(False))
    # from the row itself: a task that runs again deals its rows alike
    seat = F.pmod(F.xxhash64(*rows.columns), F.lit(_SPREAD)) + 1
    dealt = rows.withColumn("_seat", F.when(alone, seat).otherwise(F.lit(0).cast("long")))
    dealt = deal_rows(dealt, total, key, "_seat")
    # 0 for every row, but not a constant: Spark would leave that out of the join, and deal by the key alone
    seated = table.withColumn("_seat", F.pmod(F.xxhash64(key), F.lit(1).cast("long")))
    out = dealt.join(seated, [key, "_seat"], "left")
    if heavy:
        near = apart.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_near_{c}") for c in others])
        out = out.join(F.broadcast(near), (F.col("_seat") > 0) & (F.col(key) == F.col("_key")), "left")
        filled = {c: F.when(F.col("_seat") > 0, F.col(f"_near_{c}")).otherwise(F.col(c)) for c in others}
        out = out.withColumns(filled)
    return out.select(*rows.columns, *others)


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key: str,
    dim_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``dim[key]`` onto ``fact`` where ``fact[fact_col] = dim[dim_col]``.

    Only the two needed dimension columns travel. Unmatched fact rows keep
    a null key; several matching dimension rows multiply the fact row. The
    dimension side is broadcast only when its row count ``dim_rows`` is
    known and its bytes are ``small_enough``; otherwise both sides shuffle on
    the key, heavy keys apart (``left_join_spread``). A stream cannot be
    counted first; its batches leave hot keys to adaptive execution.
    """
    d = dim.select(F.col(dim_col).alias(fact_col), F.col(key).alias("_lk_key"))
    if fact.isStreaming:
        joined = fact.join(F.broadcast(d) if small_enough(d, dim_rows) else d, fact_col, "left")
    else:
        joined = left_join_spread(fact, d, fact_col, dim_rows, counted)
    return joined.withColumnRenamed("_lk_key", key)
