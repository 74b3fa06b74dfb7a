"""Data-quality operators.

Row-returning checks give back the offending rows (an empty result
passes). Counting checks are built so that one relation is scanned once
for all its row-level rules: ``count_rule_failures`` evaluates every rule
as a ``count_if`` inside a single aggregate. Grouped rules (repeated keys,
values outside a list) are one hash aggregate each, partially evaluated
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.clean import is_untrimmed
from starwright.operators.keys import left_join_spread


def repeated_keys(df: DataFrame, key: str, count_name: str = "row_count", include_null: bool = True) -> DataFrame:
    """Key values held by more than one row, plus the null key when any row
    has it (``include_null``), with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if include_null:
        cond = cond | F.col(key).isNull()
    else:
        cond = cond & F.col(key).isNotNull()
    return counts.filter(cond)


def untrimmed_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` carries a leading or trailing blank;
    null values never qualify."""
    cond = None
    for c in columns:
        one = F.coalesce(is_untrimmed(c), F.lit(False))
        cond = one if cond is None else cond | one
    return df.filter(cond)


def count_rule_failures(df: DataFrame, rules: dict[str, Column], values: dict[str, Column] | None = None) -> DataFrame:
    """Rows failing each rule and different failing values, all in one scan
    of ``df``.

    ``rules`` maps a check name to a boolean Column that is true on a failing
    row (null counts as passing); ``values`` maps one to a Column whose different
    non-null values are counted. Returns (check_name, failures).
    """
    counts = {n: F.count_if(F.coalesce(rule, F.lit(False))) for n, rule in rules.items()}
    counts |= {n: F.count_distinct(value) for n, value in (values or {}).items()}
    if not counts:
        raise ValueError("no rules")
    names = list(counts)
    agg = df.agg(*[counts[n].alias(f"_r{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_r{i}").alias("failures")) for i, n in enumerate(names)])
    return agg.select(F.inline(pairs))


def duplicate_value_counts(df: DataFrame, column: str) -> DataFrame:
    """For one column: how many distinct non-null values occur more than
    once and how many rows hold them. One row: duplicate_values, duplicate_rows."""
    dup = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    return dup.agg(
        F.count(F.lit(1)).alias("duplicate_values"),
        F.coalesce(F.sum("_n"), F.lit(0).cast("long")).alias("duplicate_rows"),
    )


def values_outside(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``allowed`` (exact
    comparison) with their row counts: value, rows."""
    allowed = list(allowed)
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("value").isNotNull() & ~F.col("value").isin(allowed))


def value_profile(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (null included) with row counts."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def mark_missing_references(fact: DataFrame, dims: dict[str, tuple[DataFrame, str, str]], broadcast_max_rows: int) -> DataFrame:
    """Every fact row with ``missing``: which reference is null or unmatched.

    ``dims`` maps a label to (dimension, dimension key column, fact column).
    Each dimension contributes its distinct keys with a presence flag
    through a left join, so a fact row is never multiplied; a dimension is
    broadcast only when its distinct key count is at most
    ``broadcast_max_rows``, and beyond that null and heavy references are
    spread over all tasks. ``missing`` is the label of the failed
    reference, 'both' when every reference fails, or null.
    """
    out = fact
    flags = []
    for i, (label, (dim, dim_key, fact_col)) in enumerate(dims.items()):
        keys = dim.select(F.col(dim_key).alias(fact_col)).filter(F.col(fact_col).isNotNull()).distinct()
        n = keys.count()
        keys = keys.withColumn(f"_mr_hit{i}", F.lit(True))
        out = left_join_spread(out, keys, fact_col, n if n <= broadcast_max_rows else None, counted=fact)
        flags.append((label, F.col(f"_mr_hit{i}").isNull()))
    all_missing = None
    for _, miss in flags:
        all_missing = miss if all_missing is None else all_missing & miss
    missing = F.when(all_missing, F.lit("both")) if len(flags) > 1 else None
    for label, miss in flags:
        missing = F.when(miss, F.lit(label)) if missing is None else missing.when(miss, F.lit(label))
    return out.withColumn("missing", missing).drop(*[f"_mr_hit{i}" for i in range(len(flags))])


def missing_references(fact: DataFrame, dims: dict[str, tuple[DataFrame, str, str]], broadcast_max_rows: int) -> DataFrame:
    """The rows that ``mark_missing_references`` marks."""
    return mark_missing_references(fact, dims, broadcast_max_rows).filter(F.col("missing").isNotNull())
