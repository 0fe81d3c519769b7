"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import Steps, release_shuffles


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that ``edges`` (a, b) connects to another; root is the component's least node.

    Rounds of two steps hang each node on the least node within reach, first the
    larger neighbours, then the smaller ones, until all edges of a component meet in
    one root. The number of rounds grows with the logarithm of the longest path.
    No step gathers the neighbours of a node: a hub with a third of all edges is a
    partial minimum and a join that Spark can split. Each round is written, so a
    lost executor costs one round at most.
    """
    steps = Steps(edges.sparkSession, "components")
    pairs = steps.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    release_shuffles(edges.sparkSession)
    before = None
    while True:
        pairs = steps.keep(_small(_large(pairs)))
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _large(pairs: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is hung on the node's least neighbour, or on the node itself."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small(pairs: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are hung on the least of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    rest = pairs.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rest.union(least.select("a", F.col("low").alias("b"))).distinct()
