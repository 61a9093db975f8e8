"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step is
    a minimum per node and a join, so a node with very many links is combined
    map-side and its join can be split; the number of steps grows with the
    logarithm of the longest chain. Links to itself count as a node alone.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while before != (now := _state(edges)):
        before = now
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = (
            both.where("b > a").join(lowest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(edges.where("a = b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        joined = large.join(lowest, F.col("a") == F.col("n"))
        edges = cut(joined.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).union(lowest.select("n", "m")).distinct())
    # every node now points at the smallest one, which points at itself
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.where("a != b").agg(F.count("*"), digest).first())
