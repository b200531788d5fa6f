"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its least node.

    Every node takes the least label among its neighbours and then that label's own
    label, which shortens long chains by half each round. The rounds stop when no
    label changes. Labels are aggregated before they are shuffled, so a node with
    very many neighbours does not gather them in one task.
    """
    both = stored(
        edges.select("a", "b").union(edges.select("b", "a")).where(F.col("a") != F.col("b")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("_near"))
        reached = labels.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        moved = stored(
            reached.join(jump, "component", "left").select(
                "node", "_old", F.least("component", F.coalesce("_next", "component")).alias("component")),
            "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("_old") != F.col("component")).isEmpty():
            return labels
