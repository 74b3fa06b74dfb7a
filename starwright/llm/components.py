"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep, passing


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b).

    Each pass points every node at its smallest neighbour, shortens the
    chains of pointers, and replaces the edges by those that still join two
    groups. Every group with an edge left merges in each pass, so the number
    of passes is logarithmic. The component is named by one of its nodes.
    No side of a join is broadcast: of many passes, that would fill the driver.
    """
    with passing(edges.sparkSession) as hold:
        labels = None
        edges = edges.where("a <> b").select("a", "b")
        while True:
            both = edges.union(edges.select("b", "a"))
            parent = hold(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("up")), "parents")
            while True:
                above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
                moved = parent.join(above.hint("merge"), "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved"))
                moved = hold(moved, "parents")
                parent = moved.select("node", "up")
                if moved.where("moved").isEmpty():
                    break
            if labels is None:
                labels = parent.select("node", F.col("up").alias("component"))
            else:
                step = parent.select(F.col("node").alias("component"), "up")
                labels = labels.join(step.hint("merge"), "component", "left").select("node", F.coalesce("up", "component").alias("component"))
            labels = keep(labels, "labels")
            a, b = (parent.select(F.col("node").alias(c), F.col("up").alias(f"{c}_up")) for c in "ab")
            edges = hold(edges.join(a.hint("merge"), "a").join(b.hint("merge"), "b").where("a_up <> b_up").select(F.col("a_up").alias("a"), F.col("b_up").alias("b")).distinct(), "edges")
            if edges.isEmpty():
                return labels
