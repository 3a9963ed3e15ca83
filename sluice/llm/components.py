"""Connected components of a large graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sluice.session import materialize


def _both(a: str, b: str, c: str, d: str) -> Column:
    """Two edges from each row, a-b and c-d.  A union would plan and run everything before it twice."""
    edge = lambda x, y: F.struct(F.col(x).alias("a"), F.col(y).alias("b"))
    return F.inline(F.array(edge(a, b), edge(c, d)))


def components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node of its component: columns node, root.

    Each round hangs nodes under smaller neighbours, first the larger neighbours of every node and then the smaller
    ones, until the graph is a set of stars.  The number of rounds grows with the logarithm of the longest path.
    Minima are aggregated before the shuffle, so a node with very many neighbours is no burden.
    """
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        state = mark
        lowest = edges.select(_both("a", "b", "b", "a")).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = edges.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b"))
        linked = hung.join(hung.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = materialize(linked.select(_both("b", "low", "a", "low")).filter("a <> b").distinct())
