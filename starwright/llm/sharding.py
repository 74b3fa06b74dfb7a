"""Contiguous shards of nearly equal size, by prefix sums over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents, in order of their id, into contiguous shards of nearly
    equal size in bytes.

    A document's size is the UTF-8 length of its text (null: none) plus one.
    The shard is where the middle of the document lies in the whole, so a
    shard misses its share by less than one document. Returns ``id_col``,
    ``size``, ``text_crc32``, ``shard`` and ``slot`` (the place in the shard,
    from 0).

    Ids are ordered as they are, null first; repeated ids are dealt each.
    Other columns are not read. Only one total per partition reaches the
    driver. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    # kept, so that counting and dealing see the same partitions
    ranged = keep(sizes.repartitionByRange("id", "size", "text_crc32").withColumn("part", F.spark_partition_id()), "document-sizes")
    totals = ranged.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("part").collect()
    whole, before, passed = sum(r["size"] for r in totals), [], [0, 0]
    for r in totals:
        before.append((r["part"], *passed))
        passed = [passed[0] + r["size"], passed[1] + r["n"]]
    starts = docs.sparkSession.createDataFrame(before, "part int, bytes_before long, rows_before long")
    order = Window.partitionBy("part").orderBy("id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumns({"up_to": F.sum("size").over(order), "place": F.count("*").over(order)})
        .join(F.broadcast(starts), "part")
        .withColumns({"middle": F.col("bytes_before") + F.col("up_to") - F.col("size") / 2, "row": F.col("rows_before") + F.col("place") - 1})
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.lit(float(max(whole, 1)))), F.lit(shards - 1)).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
