"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.common import stored


def _roots(parent: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers (node, up) to their ends, doubling the reach in each round."""
    while True:
        up = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        far = stored(parent.join(up, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "roots")
        parent = far.drop("moved")
        if far.filter("moved").isEmpty():
            return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``); a component is its smallest node.

    In each round every node points to its smallest neighbour, the trees that
    this makes shrink to their roots, and the edges between different roots
    remain. The number of trees at least halves, so few rounds are needed, also
    for long chains. A node with very many edges is safe: minima are combined
    before the shuffle, and the joins read stored tables, whose large
    partitions Spark splits.
    """
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).withColumn("up", F.least("node", "up")), "parents")
        root = _roots(parent)
        if labels is None:
            labels = root.withColumnRenamed("up", "component")
        else:
            moved = root.select(F.col("node").alias("component"), F.col("up"))
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
            labels = stored(labels, "labels")
        a, b = root.select(F.col("node").alias("a"), F.col("up").alias("ra")), root.select(F.col("node").alias("b"), F.col("up").alias("rb"))
        edges = edges.join(a, "a").join(b, "b").filter("ra != rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        edges = stored(edges, "edges")
        if edges.isEmpty():
            return labels
